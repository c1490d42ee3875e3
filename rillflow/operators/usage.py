"""Row filters and ordering used by the web-usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_filter(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive). Placed right after a
    Parquet scan, the test reaches the reader as a pushed ``StringStartsWith`` filter."""
    return rows.where(F.col(column).startswith(prefix))


def ratio_filter(rows: DataFrame, left: str, right: str, factor: int = 10) -> DataFrame:
    """Rows with ``left > right * factor``, strictly; a null on either side drops the row."""
    return rows.where(F.col(left) > F.col(right) * F.lit(factor))


def sort_descending(rows: DataFrame, column: str) -> DataFrame:
    """Rows ordered by ``column`` descending (strings by code point). A range-partitioned
    sort: every task sorts one key range, so no task holds all rows."""
    return rows.orderBy(F.col(column).desc())
