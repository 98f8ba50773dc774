"""Fitted models, each evaluated on held-out data."""

from datetime import date

# Default training cutoff (exclusive) for models with a time-based train/test split.
TRAINING_END = date(2023, 9, 1)
