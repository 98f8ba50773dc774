"""Data quality audits of the raw exports, which enforce no keys or constraints."""
