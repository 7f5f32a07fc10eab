"""Keyed merges for tables that are rewritten rather than updated in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallyhouse.operators.lookup import join_lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``changes`` plus the target rows that have no matching key in ``changes``.

    As in SQL, keys that contain null never match. Neither side is deduplicated.
    """
    if not keys:
        raise ValueError("a merge needs at least one key column")
    unmatched_df = join_lookup(
        target, changes.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_df.unionByName(changes)


def upsert_with_origin(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``upsert`` and add an ``origin`` column set to 'kept', 'replaced' or 'inserted'."""
    existing_keys = (
        target.select(*keys).distinct().withColumn("origin", lit("replaced"))
    )
    tagged_changes = changes.join(existing_keys, list(keys), "left").fillna(
        {"origin": "inserted"}
    )
    return upsert(target.withColumn("origin", lit("kept")), tagged_changes, keys)


def apply_updates(
    df: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the values in ``updates``, including nulls, where ``key`` matches.

    ``updates`` must have one row per key. All rows and all other columns are preserved.
    """
    joined_df = df.join(
        updates.select(key, struct(*columns).alias("_update")), key, "left"
    )
    return joined_df.selectExpr(
        *[
            (
                f"IF(_update IS NULL, `{name}`, _update.`{name}`) AS `{name}`"
                if name in columns
                else f"`{name}`"
            )
            for name in df.columns
        ]
    )
