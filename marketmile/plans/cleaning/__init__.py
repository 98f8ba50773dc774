"""Cleaning and imputation of the raw exports."""
