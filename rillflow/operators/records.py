"""Exactly-once views of topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(records: DataFrame, record_id: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per record: redelivered copies (equal in every column) collapse.

    Project to the columns a job needs, including ``record_id``, before calling this,
    so the shuffle carries only those. In batch, copies are whole-row equal, so a plain
    ``distinct`` plans as a hash aggregate with a map-side pass that drops local copies
    before the shuffle (dropping by id alone would sort and carry ``first`` of every
    text column). Streams drop copies with :class:`rillflow.streaming.sinks.SeenRecords`.
    """
    return records.distinct()


def redelivered(records: DataFrame, record_id: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Records carried by more than one row, with ``copies`` (at least 2).

    Counting is partially aggregated before the shuffle, so a hot partition costs nothing extra.
    """
    return (
        records.groupBy(*record_id)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
