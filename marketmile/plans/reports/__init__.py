"""Daily batch pipeline: staging, the located-item fact table, and distance and revenue reports."""
