"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.session import create_local_df

SYLLABLES = "ba do fi gu ka le mo nu pé ri sa tü vo wi xe zo".split()
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """row start end check key score kept verdict label ids length rank count node root cell
              anchor digest edges found_id doc term position spans owner host path rule""".split()

Row = tuple[int | None, str | None]


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: object, count: int = 80) -> str:
    """Generate text with eight words per sentence and two sentences per line."""
    separators = {7: ". ", 15: ".\n"}
    parts = [
        word + separators.get(n % 16, " ")
        for n, word in enumerate(generate_words(seed, count))
    ]
    return "".join(parts).strip()


def make_edge_case_rows() -> list[Row]:
    """Return null, empty, blank and long texts, duplicate rows, and duplicate, null and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (9004, prose("long", 60_000)),
        (9005, prose("twice")),
        (9005, prose("twice")),
        (9006, prose("one id")),
        (9006, prose("two texts")),
        (None, prose("no id")),
        (None, None),
        (-(1 << 62), "ÀÉ 漢字\u00a0😀\x00 İ\u2003ſ K " * 3),
        (1 << 62, "x" * 5000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text``, extra and conflicting columns."""
    df = create_local_df(spark, rows, f"doc_id long, text string{extra_schema}")
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def labels(spark: SparkSession, rows: Iterable[tuple], label_col: str) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, f"doc_id long, {label_col} int")
    )
