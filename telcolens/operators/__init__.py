"""Reusable distributed operators: deduplication, ranking, sizing, metrics."""
