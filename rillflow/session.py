"""Session settings and the shared work folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rillflow session wants: adaptive execution re-plans joins and
# shuffle sizes at run time, and timestamps print in UTC.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen record ids, counts per key) is kept for every key, since late
    # records must still count; RocksDB holds it off-heap and on local disk instead of
    # in executor memory, and changelog checkpoints upload only what each batch changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job drops state by time, so batches without new data would have nothing to do.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_local_work_dirs: dict[str, str] = {}


def build_session(
    app_name: str = "rillflow",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the default settings plus ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts all live below it, so every
    executor can reach them and a lost executor never takes a job's output with it.
    Only a local-mode session without the setting gets a fresh temporary folder,
    since there all executors share one machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = sc.applicationId
    if app not in _local_work_dirs:
        folder = tempfile.mkdtemp(prefix="rillflow-")
        sc.setCheckpointDir(folder)
        _local_work_dirs[app] = folder
    return _local_work_dirs[app]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of the job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
