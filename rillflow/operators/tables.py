"""Keyed tables: upsert as a pure transform, null-key checks, and a table kept as
numbered versions, where every write is a new folder and never goes over its input."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder name of one table version, and of one write attempt inside a write-once folder.
_VERSION_DIR = re.compile(r"v(\d{12})")
_ATTEMPT_DIR = re.compile(r"attempt=[0-9a-f]{32}")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed write attempt below ``folder`` (one whose ``_SUCCESS``
    marker exists), or None when nothing has been committed there yet."""
    target, fs = _hadoop_path(spark, folder.rstrip("/"))
    if not fs.exists(target):
        return None
    names = sorted(
        status.getPath().getName()
        for status in fs.listStatus(target)
        if status.isDirectory() and _ATTEMPT_DIR.fullmatch(status.getPath().getName())
    )
    for name in names:
        marker, _ = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{folder.rstrip('/')}/{name}"
    return None


def committed_writes(spark: SparkSession, root: str, label: str) -> dict[int, str]:
    """The first committed attempt in each folder ``{label}=<number>`` below ``root``, by number."""
    markers, fs = _hadoop_path(spark, f"{root.rstrip('/')}/{label}=*/attempt=*/_SUCCESS")
    found: dict[int, str] = {}
    for path in sorted(str(status.getPath().getParent()) for status in fs.globStatus(markers) or []):
        folder, attempt = path.split("/")[-2:]
        if _ATTEMPT_DIR.fullmatch(attempt):
            found.setdefault(int(folder.partition("=")[2]), path)
    return found


def write_once(rows: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``rows`` below ``folder`` unless a committed write is already there, and
    return the committed attempt's path.

    Each attempt goes to its own ``attempt=<id>`` sub-folder, so a retry after a lost
    job or a replayed streaming batch never overwrites or deletes anything; readers
    take the first committed attempt, and an attempt that never committed is ignored.
    """
    existing = committed_attempt(rows.sparkSession, folder)
    if existing:
        return existing
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return committed_attempt(rows.sparkSession, folder) or path


def read_committed(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """The committed attempts of ``folders`` read together (folders without one skipped)."""
    paths = [p for p in (committed_attempt(spark, f) for f in folders) if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_per_key(rows: DataFrame, keys: list[str], seq_col: str) -> DataFrame:
    """The row with the highest ``seq_col`` per key, all columns taken together.

    ``max_by`` is combined map-side, so a hot key never sends all its rows to one task.
    """
    values = [c for c in rows.columns if c not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(seq_col)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def upsert(base: DataFrame, changes: DataFrame, keys: list[str], seq_col: str) -> DataFrame:
    """Insert changed keys, or replace the whole stored row (nulls included); the change
    with the highest ``seq_col`` (any orderable column, a struct included) wins and any
    change beats the stored row. ``base`` holds one row per key.

    Only the changes are reduced per key (one shuffle of the changes, with a map-side
    pass, so a hot key is combined per task first). Stored rows then meet the reduced
    changes in an anti join: when the changes are small, adaptive execution broadcasts
    them and the stored table streams through without being shuffled. Applying the
    same changes again gives the same table.
    """
    columns = base.columns
    latest = latest_per_key(changes.select(*dict.fromkeys([*columns, seq_col])), keys, seq_col).select(*columns)
    changed = latest.select(*[F.col(k).alias(f"_changed_{k}") for k in keys])
    same_key = [F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in keys]
    condition = same_key[0]
    for part in same_key[1:]:
        condition = condition & part
    kept = base.join(changed, condition, "left_anti")
    return kept.unionByName(latest)


def split_null_keys(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key part set, rows with a null key part)."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return rows.where(ok), rows.where(~ok)


class KeyedTable:
    """A keyed Parquet table kept as numbered versions below one folder.

    Version ``n`` lives in ``{root}/v{n:012d}``, written once (:func:`write_once`): it
    counts only once Spark's committer has written its ``_SUCCESS`` marker, so a folder
    half-written by a lost job is never read, and nothing is ever overwritten or
    deleted. Every write goes to a new version, never over the version it reads.
    Versions are found by listing the folder, so the table outlives the session; when
    ``name`` is given the newest version is also registered in the session catalog
    (key columns in ``TBLPROPERTIES``) for SQL readers. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], name: str | None = None):
        self.spark, self.root, self.schema, self.keys, self.name = spark, root.rstrip("/"), schema, list(keys), name

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        target, fs = _hadoop_path(self.spark, self.root)
        if not fs.exists(target):
            return []
        found = []
        for status in fs.listStatus(target):
            match = _VERSION_DIR.fullmatch(status.getPath().getName())
            if match and status.isDirectory() and committed_attempt(self.spark, self._path(int(match.group(1)))):
                found.append(int(match.group(1)))
        return sorted(found)

    def latest(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def create(self, rows: DataFrame | None = None) -> "KeyedTable":
        """Create the table from ``rows`` (or empty) unless a version exists already, in
        which case its rows are kept and ``rows`` is ignored."""
        if self.latest() is None:
            seed = rows if rows is not None else self.spark.createDataFrame([], self.schema)
            self._write(seed, 0)
        self._register()
        return self

    def current(self) -> DataFrame:
        """The newest committed version."""
        latest = self.latest()
        if latest is None:
            raise ValueError(f"table at {self.root} has no committed version; call create() first")
        return self.spark.read.schema(self.schema).parquet(committed_attempt(self.spark, self._path(latest)))

    def write_version(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``rows`` as the next version (or as ``version``) and return the table.

        A ``version`` that is already committed is left as it is: replaying the write
        that made it, for example a streaming batch after a failure, changes nothing.
        """
        latest = self.latest()
        target = (latest + 1 if latest is not None else 0) if version is None else version
        if latest is None or target > latest:
            self._write(rows, target)
            self._register()
        return self.current()

    def upsert(self, changes: DataFrame, seq_col: str, version: int | None = None) -> DataFrame:
        """Apply ``changes`` (latest ``seq_col`` per key wins, whole rows) as a new version."""
        latest = self.latest()
        if version is not None and latest is not None and version <= latest:
            return self.current()
        return self.write_version(upsert(self.current(), changes, self.keys, seq_col), version)

    def _write(self, rows: DataFrame, version: int) -> None:
        write_once(rows.select(*self.schema.fieldNames()), self._path(version))

    def _register(self) -> None:
        if not self.name:
            return
        location = committed_attempt(self.spark, self._path(self.latest()))
        if not self.spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                f"LOCATION '{location}' TBLPROPERTIES ('primary_key' = '{','.join(self.keys)}')"
            )
        else:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.name)
