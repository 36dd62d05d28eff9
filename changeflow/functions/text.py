"""JSON helpers on binary topic values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_text(value: Column) -> Column:
    """Topic value bytes as UTF-8 text."""
    return value.cast("string")


def variant_present(v: Column, path: str) -> Column:
    """True when ``path`` exists in the parsed JSON, even if its value is JSON null.

    ``try_variant_get(..., 'variant')`` returns a variant holding JSON null for
    a member that is present with null, and SQL NULL for an absent member.
    """
    return F.try_variant_get(v, path, "variant").isNotNull()


def fenced(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add ``columns`` through a generator so each is evaluated exactly once per row.

    Catalyst pushes filters below projections and inlines aliased
    expressions into them; for a JSON parse that would repeat the parse once
    per reference. A generator's output is an attribute the optimizer cannot
    inline.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*columns))))
