"""Text clean-up for landing files and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_replace, replace


def single_line(text: Column) -> Column:
    """Replace line breaks and tabs with spaces and remove NUL characters; return null if empty."""
    normalized = regexp_replace(text, r"\r\n|[\r\n\t]", " ")
    return nullif(replace(normalized, lit("\0")), lit(""))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(" \t\n\r\f\v"))


def escape_angle_brackets(text: Column) -> Column:
    """Escape ``<`` and ``>`` so that ``text`` is safe to use as HTML element content."""
    return replace(replace(text, lit("<"), lit("&lt;")), lit(">"), lit("&gt;"))
