"""Written intermediate tables and row helpers shared by the corpus jobs."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import run_dir


#: Folders that :func:`stored` has made in this process, by the table it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet below the shared work folder and read back.

    Later steps read the files instead of computing the rows again, also after an
    executor is lost."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    return table


def quoted(name: str) -> str:
    """``name`` as a reference to the column of exactly this name."""
    return "`" + name.replace("`", "``") + "`"


def free_name(rows: DataFrame, name: str) -> str:
    """``name`` behind as many underscores as it takes to differ from all columns of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number of its own for each in the new column ``name``, written so that
    every later reader finds the same numbers."""
    return stored(rows.withColumn(name, F.monotonically_increasing_id()), "numbered_rows")


def discard(spark: SparkSession, *tables: DataFrame) -> None:
    """Free the disk that finished steps hold: the files of ``tables`` returned by
    :func:`stored`, and shuffle files, which Spark deletes once the JVM has collected the
    plans that wrote them. What Python or a job just ended still refers to goes in a second
    collection, shortly after the first."""
    jvm = spark.sparkContext._jvm
    for table in tables:
        folder = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    for _ in range(2):
        gc.collect()
        jvm.System.gc()
        time.sleep(0.5)


def map_arrow(
    rows: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], Iterator[dict[str, object]]]
) -> DataFrame:
    """Apply ``convert`` to each Arrow batch; each dict it yields holds whole columns."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in convert(batch):
                yield pa.RecordBatch.from_arrays([as_array(columns[n]) for n in names], names=names)

    return rows.mapInArrow(run, schema)


def as_array(values: object) -> pa.Array:
    return values if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values)


def groups_in_order(batches: Iterator[pa.RecordBatch], key: str, least_rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows (but for the last) that never cut a run of
    equal ``key`` values, from batches that arrive sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    n_held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if n_held >= least_rows:
            last = held[-1].column(key)[held[-1].num_rows - 1].as_py()
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cut = int((keys != last).argmax()) if (keys != last).any() else batch.num_rows
            held.append(batch.slice(0, cut))
            if cut == batch.num_rows:
                n_held += cut
                continue
            yield pa.Table.from_batches(held)
            held, n_held, batch = [], 0, batch.slice(cut)
        held.append(batch)
        n_held += batch.num_rows
    if n_held:
        yield pa.Table.from_batches(held)
