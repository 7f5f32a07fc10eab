"""Landing files: headerless, quoted CSV with backslash escapes, read as string columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Every field is quoted, so a sentinel (a Unicode noncharacter) distinguishes null from "".
LANDING_FORMAT = {"escape": "\\", "nullValue": "\uffff", "lineSep": "\n"}
SCHEMA_SUFFIX = "_SCHEMA"


def build_text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of non-nullable string fields, replacing dots in names with underscores."""
    return StructType(
        [StructField(name.replace(".", "_"), StringType(), False) for name in columns]
    )


def get_configured_schemas(
    config: Mapping[str, Sequence[str]],
) -> dict[str, StructType]:
    """Return a schema for each ``<NAME>_SCHEMA`` config entry, keyed by lowercase name."""
    return {
        key.removesuffix(SCHEMA_SUFFIX).lower(): build_text_schema(columns)
        for key, columns in config.items()
        if key.endswith(SCHEMA_SUFFIX)
    }


def write_landing_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a new directory, preserving leading and trailing whitespace."""
    df.write.options(
        **LANDING_FORMAT,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(folder)


def read_landing_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landing files from a directory or glob.

    Values may span lines, so files are not splittable and each is read by a single task.
    """
    return spark.read.options(**LANDING_FORMAT, multiLine=True).schema(schema).csv(path)
