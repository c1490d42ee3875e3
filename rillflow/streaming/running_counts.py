"""Numbers for every use of a word, dealt out from totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most numbers in one range, so that a very common word is written by many tasks.
MAX_RANGE = 1 << 16


def count_ranges(counts: DataFrame, totals: DataFrame, max_range: int = MAX_RANGE) -> DataFrame:
    """``word``, ``first`` and ``last`` number of its new uses, which follow those in ``totals``.

    Both inputs hold one ``count`` per word. A long range comes in parts of at most
    ``max_range`` numbers."""
    joined = counts.join(totals.withColumnRenamed("count", "before"), "word", "left")
    before = F.coalesce("before", F.lit(0))
    starts = F.explode(F.sequence(before + 1, before + F.col("count"), F.lit(max_range).cast("long"))).alias("first")
    ranges = joined.select("word", (before + F.col("count")).alias("total"), starts)
    return ranges.select("word", "first", F.least("total", F.col("first") + max_range - 1).alias("last"))


def numbered(ranges: DataFrame) -> DataFrame:
    """One ``word``, ``count`` row per number of each range.

    The few ranges are dealt out evenly first, since their rows take all the time; a fixed
    number of partitions keeps them from being drawn together for being small."""
    partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = ranges.repartition(partitions, "word", "first")
    return dealt.select("word", F.explode(F.sequence("first", "last")).alias("count"))
