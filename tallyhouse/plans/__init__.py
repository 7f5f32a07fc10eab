"""Advertising warehouse pipelines that wire jobs to their inputs, tables and configuration.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that persist data also accept
``warehouse_dir`` and resume from its existing state. If it is omitted, they create an empty
warehouse in the shared scratch directory.

The ``sql`` directory holds equivalent DuckDB queries, which the tests use for expected results.
"""

from importlib.resources import files


def get_expected_sql(plan_name: str) -> str:
    """Return a plan's reference DuckDB query, which reads views named after the plan's inputs."""
    return files(__name__).joinpath("sql", f"{plan_name}.sql").read_text()
