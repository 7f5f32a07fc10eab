"""Land CRM records as text, cast them using field metadata, and roll up account hierarchies."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, trim, when

from tallyhouse.functions.parsing import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    parse_as,
    parse_iso_timestamp,
    parse_scientific,
    read_time,
)
from tallyhouse.functions.text import single_line
from tallyhouse.operators.aggregate import sums, totals
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.sources.landing import (
    write_landing_files,
    read_landing_files,
    build_text_schema,
)
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

# CRM field types, grouped by how they are converted. Unrecognised types are treated as free text.
ID_TYPES = ("id", "reference")
DECIMAL_TYPES = ("double", "percent", "currency")
INTEGER_TYPES = ("int", "long")
ADDRESS_PARTS = ("street", "city", "postal_code", "country")


@dataclass(frozen=True)
class Field:
    """Metadata for a CRM field."""

    name: str
    type: str = "string"
    precision: int = 18
    scale: int = 0

    def as_text(self) -> Column:
        """Format the value as a single-line string for landing. Ids are left unchanged."""
        value = col(self.name)
        if self.type in ID_TYPES:
            return value
        if self.type == "boolean":
            return value.cast("int").cast("string")
        if self.type == "address":
            parts = [coalesce(value[part], lit("")) for part in ADDRESS_PARTS]
            value = when(value.isNotNull(), concat_ws(" ", *parts))
        return single_line(value.cast("string"))

    def typed(self) -> Column:
        """Cast the landed text to its warehouse type, or null if it is malformed or overflows."""
        text = trim(self.name)
        if self.type in INTEGER_TYPES:
            return parse_as(text, INTEGER_PATTERN, self.type)
        if self.type in DECIMAL_TYPES:
            return parse_scientific(text, f"decimal({self.precision},{self.scale})")
        if self.type == "datetime":
            return parse_iso_timestamp(text, r"\+0000")
        if self.type == "date":
            return read_time(text, DATE_PATTERN)
        if self.type == "boolean":
            return text.try_cast("boolean")
        return col(self.name)


def load_records(
    name: str, df: DataFrame, fields: Sequence[Field], warehouse: Warehouse
) -> Table:
    """Land ``df`` as CSV, cast its columns and overwrite table ``name``. Landing files are kept."""
    landing_path = f"{warehouse.path}/landing/{name}/{uuid.uuid4().hex}"
    write_landing_files(
        df.select(*[field.as_text().alias(field.name) for field in fields]),
        landing_path,
    )
    raw_df = read_landing_files(
        warehouse.spark, landing_path, build_text_schema(field.name for field in fields)
    )
    table = warehouse.table(name)
    table.rebuild(raw_df.select(*[field.typed().alias(field.name) for field in fields]))
    warehouse.load_state.record_run(f"{name}_load")
    return table


def spend_by_root_account(accounts_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Aggregate spend by root account and currency. Accounts in a cycle share a null root.

    An advertiser linked to several accounts is attributed to the lowest ``account_id``.
    """
    owners_df = accounts_df.groupBy("advertiser_account_nk").agg(
        F.min("account_id").alias("account_id")
    )
    roots_df = find_roots(
        accounts_df.select("account_id", "parent_id"), "account_id", "parent_id"
    )
    spend_df = (
        totals(facts_df, ["advertiser_account_nk", "currency"], ["tot_spend"])
        .join(owners_df, "advertiser_account_nk")
        .join(roots_df, "account_id")
    )
    # An account has one advertiser, so it occurs once per currency.
    return spend_df.groupBy(col("root").alias("root_account_id"), "currency").agg(
        count("*").alias("accounts"),
        F.max("depth").alias("max_depth"),
        *sums(spend_df, ["row_count", "tot_spend"]),
    )
