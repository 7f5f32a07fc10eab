"""Read the corpus input tables, each stored as one Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables. Each may have additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
