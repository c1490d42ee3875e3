"""Tables that a stream adds to, and what of a topic it has seen already.

Every micro-batch adds its rows under its number, and only the first committed write of a
number counts. A batch that is replayed after a failure therefore changes nothing, whichever
of its tables it had reached, and no table is rewritten for a small batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.operators.tables import committed_writes, write_once

#: Offsets of one topic partition, a bit each, in blocks of 32,768.
SEEN_SCHEMA = "topic string, partition int, block long, seen binary"
BLOCK = ["topic", "partition", "block"]


class BatchTable:
    """The rows that all batches have added below ``path``.

    With ``merge``, rows of different batches are combined when read, such as counts per
    word or the latest row per key; ``merge`` must give the same result whether it sees all
    rows at once or results of its own. Every ``merge_every`` batches the combined rows are
    stored, so that a reader has few batches to combine. Rows are stored by day or the like
    with ``partition_by``.
    """

    def __init__(
        self,
        path: str,
        schema: str | T.StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        merge_every: int = 20,
        partition_by: str | None = None,
    ):
        self.path, self.merge, self.merge_every, self.partition_by = path.rstrip("/"), merge, merge_every, partition_by
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit ``rows`` as those of the batch, unless it has some already; returns them."""
        spark = rows.sparkSession
        path = write_once(rows.select(*self.schema.names), f"{self.path}/batches/batch_id={batch_id}", self.partition_by)
        if self.merge and (batch_id + 1) % self.merge_every == 0:
            write_once(self.current(spark, batch_id + 1), f"{self.path}/merged/batch_id={batch_id}")
        return self._read(spark, "batches", [path])

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch."""
        old = lambda batch_id: before is None or batch_id < before
        merged = {k: p for k, p in committed_writes(spark, f"{self.path}/merged", "batch_id").items() if old(k)}
        last = max(merged, default=None)
        added = committed_writes(spark, f"{self.path}/batches", "batch_id")
        rows = self._read(spark, "batches", [p for k, p in added.items() if old(k) and (last is None or k > last)])
        if last is not None:
            rows = rows.unionByName(self._read(spark, "merged", [merged[last]]))
        return self.merge(rows) if self.merge else rows

    def _read(self, spark: SparkSession, part: str, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", f"{self.path}/{part}").parquet(*paths)
        return rows.select(*self.schema.names)


def merged_blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BLOCK).agg(F.bitmap_or_agg("seen").alias("seen"))


class SeenRecords:
    """Which records of a topic earlier batches have held: about 4 KB for 32,768 records.

    Unlike a set of ids this stays small for the life of a topic, so a copy is recognised
    however late it comes, and a new record counts however far its partition lags behind."""

    def __init__(self, path: str):
        self.table = BatchTable(path, SEEN_SCHEMA, merged_blocks)

    @staticmethod
    def _placed(records: DataFrame) -> DataFrame:
        number = F.coalesce(F.col("offset") + 1, F.lit(0))
        return records.withColumns({"block": F.bitmap_bucket_number(number), "bit": F.bitmap_bit_position(number)})

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records that no earlier batch has held, each once. Copies are equal in every
        column, so they collapse within each task before any shuffle."""
        seen = self.table.current(batch.sparkSession, batch_id)
        seen = seen.select(*(F.col(c).alias(f"_{c}") for c in BLOCK), "seen")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BLOCK]
        byte = F.expr("cast(conv(hex(substring(seen, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
        known = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")), F.lit(0))
        return self._placed(batch.distinct()).join(seen, same, "left").where(known == 0).select(batch.columns)

    def add(self, records: DataFrame, batch_id: int) -> None:
        blocks = self._placed(records.select("topic", "partition", "offset")).groupBy(*BLOCK)
        self.table.add(blocks.agg(F.bitmap_construct_agg("bit").alias("seen")), batch_id)
