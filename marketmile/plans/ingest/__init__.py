"""Ingestion from CSV files, databases and monthly directories, plus incremental updates."""
