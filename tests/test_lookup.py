"""Tests for lookup joins: parity with plain joins, broadcast thresholds and hot key salting."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tallyhouse.operators.lookup import (
    BROADCAST_SETTING,
    filter_pruned,
    join_lookup,
    join_lookup_pruned,
    measure_lookup,
)
from tallyhouse.session import create_local_df, materialize, session_settings
from tallyhouse.storage.table import TableSpec
from tests.support import get_query_plan, collect_sorted_rows


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    key_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id % 500 END AS key"
    df = spark.range(6000).selectExpr("id", key_expr)
    # Key 7 is duplicated, key -1 is missing, and the join key type differs between the two sides.
    lookup_rows = [(None, "none"), (7, "again"), *[(n, str(n)) for n in range(400)]]
    lookup_df = create_local_df(spark, lookup_rows, "key int, name string")
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert joined_df.columns[:2] == df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how), *joined_df.columns
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_key_is_distributed_across_partitions(spark, hot_key):
    df = spark.range(0, 64_000, 1, 64).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(count("*").alias("copies")), ["key"], "left"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        partition_ids = joined_df.select(
            spark_partition_id().alias("task"), "copies"
        ).toPandas()["task"]
    assert len(partition_ids) == 64_000
    assert partition_ids.value_counts().max() < 64_000 / 4


def test_size_is_measured_in_bytes_not_rows(spark):
    with session_settings(spark, {BROADCAST_SETTING: 1000}):
        assert measure_lookup(
            create_local_df(spark, [("short",)] * 3, "text string")
        ).is_small
        assert not measure_lookup(
            create_local_df(spark, [("é" * 600,)], "text string")
        ).is_small
        assert measure_lookup(create_local_df(spark, [], "text string")).is_small
        assert not measure_lookup(
            create_local_df(spark, [([1] * 600,)], "list array<int>")
        ).is_small


def test_small_aggregate_of_large_table_is_broadcast(spark):
    df = spark.range(10_000).selectExpr("id % 3 AS key")
    thresholds = {BROADCAST_SETTING: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, thresholds):
        assert "BroadcastHashJoin" in get_query_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_materialized_lookup_joins_back_to_source_without_aqe(spark, warehouse):
    empty_df = warehouse.table(TableSpec("new", "key bigint")).read()
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        df = empty_df.union(materialize(spark.range(0, 4, 1, 2).selectExpr("id % 2")))
        joined_df = join_lookup(df, measure_lookup(df.groupBy("key").count()), ["key"])
        assert collect_sorted_rows(joined_df) == [(0, 2), (0, 2), (1, 2), (1, 2)]


def test_partition_pruning_skips_unmatched_partitions(spark, tmp_path):
    spark.range(30).selectExpr("id", "int(id div 10) AS day").write.parquet(
        str(tmp_path / "days"), partitionBy="day"
    )
    df = spark.read.parquet(str(tmp_path / "days"))
    filtered_df = filter_pruned(df, col("id") % 100 == 12, "day")
    # Corrupt this partition so that any later scan of it fails.
    for file in (tmp_path / "days" / "day=2").glob("*.parquet"):
        file.write_bytes(b"not parquet")
    lookup_df = create_local_df(spark, [(1, 12)], "day int, id bigint")
    assert collect_sorted_rows(
        join_lookup_pruned(df, lookup_df, ["day", "id"], "day")
    ) == [(12, 1)]
    assert collect_sorted_rows(filtered_df) == [(12, 1)]
