"""Compare a Spark job's result with expected-result SQL run in DuckDB over the same tables.

Both results are turned into sorted lists of normalised rows: floats rounded to a
relative precision, timestamps to UTC wall-clock text, decimals to their exact text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    return value


def normalised_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def differences(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> str | None:
    """None when the two results hold the same rows (as multisets), else a short report."""
    cols, expected = sql_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    got = normalised_rows(spark_rows(spark_df), digits)
    want = normalised_rows(expected, digits)
    if got == want:
        return None
    got_set, want_set = pd.Series(got).value_counts(), pd.Series(want).value_counts()
    extra = got_set.subtract(want_set, fill_value=0)
    extra = extra[extra > 0]
    missing = want_set.subtract(got_set, fill_value=0)
    missing = missing[missing > 0]
    return (
        f"{len(got)} rows vs {len(want)} expected; "
        f"unexpected {list(extra.index[:5])}; missing {list(missing.index[:5])}"
    )
