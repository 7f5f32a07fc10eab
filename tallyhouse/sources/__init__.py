"""Readers for input tables, landed files, logs and external databases."""
