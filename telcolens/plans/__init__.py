"""The analytics jobs: each builds a DataFrame plan from the source tables."""
