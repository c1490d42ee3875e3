"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="rillflow-tests",
        master="local[4]",
        settings={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def table_dir(tmp_path):
    """A fresh folder plus a helper that writes invented tables into it as Parquet."""

    def write(name: str, rows: list[dict], schema: pa.Schema) -> None:
        table = pa.Table.from_pandas(pd.DataFrame(rows, columns=schema.names), schema=schema, preserve_index=False)
        pq.write_table(table, tmp_path / f"{name}.parquet")

    write.dir = str(tmp_path)
    return write


TOPIC_ARROW = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("key", pa.string()),
        ("value", pa.string()),
        ("ts", pa.timestamp("us", tz="UTC")),
    ]
)
