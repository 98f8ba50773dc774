"""Data sources and sinks: Parquet, CSV, JDBC and the cluster's shared scratch folder."""
