"""Running position of each row within its key, in a given order, without sending a
hot key, a hot time range or a huge document to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import work_root

# Bits of a rank from ``with_rank`` that select the sorted partition it came from.
RANK_PARTITION_SHIFT = 33


def with_rank(rows: DataFrame, order_cols: list[str], rank_col: str = "_rank") -> DataFrame:
    """Add ``rank_col``, a long that increases along ``order_cols`` (a unique order).

    Rows are range-partitioned and sorted by ``order_cols``; the range partitioner
    samples the full key, so a value shared by a third of all rows still spreads over
    many partitions. Spark's ``monotonically_increasing_id`` then numbers them: the
    sorted partition in the upper bits, the position inside it in the lower 33. The
    result is checkpointed in the shared work folder, because a recomputed sort may
    sample different range bounds and so hand out different numbers.
    """
    work_root(rows.sparkSession)
    ordered = rows.orderBy(*order_cols)
    return ordered.withColumn(rank_col, F.monotonically_increasing_id()).checkpoint()


def rank_buckets(rank: Column, shifts: tuple[int, ...] = (RANK_PARTITION_SHIFT, 14)) -> list[Column]:
    """Nested buckets of ranks from :func:`with_rank`, coarsest first: each ``shift``
    keeps the rank's upper bits, so a bucket at shift ``s`` holds at most ``2**s`` ranks
    and every level splits the one above it."""
    return [F.shiftright(rank, s) for s in shifts]


def running_count(
    occurrences: DataFrame, key: str, order_cols: list[str], buckets: list[Column], weight: str | None = None
) -> DataFrame:
    """Add ``count``: rows with the same ``key`` up to and including this one, in
    ``order_cols`` order (which must be unique per key); with ``weight``, the sum of that
    column over those rows instead.

    A window over ``key`` alone would send every occurrence of a hot key to one task.
    Instead ``buckets`` (coarsest first) cut the order into nested ranges: each bucket
    column must be non-decreasing along ``order_cols`` and determined by the next finer
    one. Then

    1. occurrences are counted per (key, buckets), combined map-side;
    2. at every level, the counts of earlier sibling buckets (same key and parent
       buckets) are prefix-summed over one small row per bucket;
    3. occurrences are numbered within their finest bucket and the offsets of all
       levels are added. The join reuses the numbering window's partitioning and
       order, so the occurrences are shuffled and sorted once.

    With levels sized so that a bucket holds a bounded number of children, no task
    ever holds more than one finest bucket of a key or one level's siblings.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    occ = occurrences.withColumns(dict(zip(names, buckets)))
    # The bucket sizes feed every level's window; a checkpoint in the shared work folder
    # keeps them from being recomputed (and the input re-read) once per level.
    work_root(occurrences.sparkSession)
    size = F.sum(weight) if weight else F.count(F.lit(1))
    per_bucket = occ.groupBy(key, *names).agg(size.cast("long").alias("_n")).checkpoint()

    before = Window.unboundedPreceding
    # Finest level: one window straight over the per-bucket rows.
    finest = Window.partitionBy(key, *names[:-1]).orderBy(names[-1]).rowsBetween(before, -1)
    offsets = per_bucket.select(key, *names, F.coalesce(F.sum("_n").over(finest), F.lit(0)).alias("_before"))
    # Coarser levels: sizes per bucket (far fewer rows), prefix-summed and joined on.
    for level, name in enumerate(names[:-1]):
        parents = names[:level]
        sizes = per_bucket.groupBy(key, *parents, name).agg(F.sum("_n").alias("_m"))
        siblings = Window.partitionBy(key, *parents).orderBy(name).rowsBetween(before, -1)
        earlier = sizes.select(
            key, *parents, name, F.coalesce(F.sum("_m").over(siblings), F.lit(0)).alias(f"_before{level}")
        )
        offsets = offsets.join(earlier, [key, *parents, name]).select(
            key, *names, (F.col("_before") + F.col(f"_before{level}")).alias("_before")
        )

    in_bucket = Window.partitionBy(key, *names).orderBy(*order_cols)
    if weight:
        within = F.sum(weight).over(in_bucket.rowsBetween(before, 0))
    else:
        within = F.row_number().over(in_bucket)
    numbered = occ.withColumn("_within", within)
    counted = numbered.join(offsets, [key, *names])
    return counted.withColumn("count", (F.col("_before") + F.col("_within")).cast("long")).drop(
        *names, "_before", "_within"
    )


def id_buckets(id_col: Column) -> list[Column]:
    """Nested buckets of a unique long id, coarsest first: its upper 16, 32 and 48 bits.
    However sparse or large the ids, a bucket holds at most 2**16 children and a
    finest bucket at most 2**16 ids, with no sort needed to form them."""
    return [F.shiftright(id_col, s) for s in (48, 32, 16)]


def exclusive_prefix_sum(
    rows: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    buckets: list[Column] | None = None,
    key: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before this one in
    ``order_col`` order (unique), or over those with the same ``key`` if one is given.
    ``buckets`` (see :func:`running_count`) cut that order into bounded nested ranges;
    without them rows are first ranked by a range-partitioned sort. Either way no task
    ever holds the whole table."""
    if key is None:
        rows = rows.withColumn("_all", F.lit(0))
    if buckets is None:
        rows = with_rank(rows, [order_col])
        buckets = rank_buckets(F.col("_rank"))
    summed = running_count(rows, key or "_all", [order_col], buckets, weight=value_col)
    return summed.withColumn(out_col, F.col("count") - F.col(value_col)).drop("count", "_all", "_rank")
