"""Batch jobs that take DataFrames and settings and produce stored tables and reports."""
