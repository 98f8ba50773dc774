"""Cleaning, staging and analytics for the exports of an online marketplace, on Spark."""

__version__ = "0.1.0"
