"""PySpark jobs for loading, aggregating and maintaining an advertising data warehouse."""

__version__ = "0.1.0"
