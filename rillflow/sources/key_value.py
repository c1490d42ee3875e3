"""Tab-separated key/value text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_key_value(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``key`` is the text before the first tab and ``value`` everything after it,
    further tabs included; a line without a tab gives the whole line as key and a null
    value. Nothing is trimmed and empty text stays empty."""
    parts = F.split(F.col(line_col), "\t", 2)
    return lines.select(*keep, F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
