"""Versioned Parquet tables and the load state that jobs persist between runs."""
