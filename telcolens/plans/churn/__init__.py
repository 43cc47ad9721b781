"""Churn modelling: features, labels, split, preprocessing, models, scoring."""
