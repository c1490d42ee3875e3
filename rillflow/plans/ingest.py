"""Load jobs: web-usage CSV lines, typed bulk lines, JSON user documents, key/value
blocks and stock symbols, each into a keyed table written as a new version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.text import WORD_PATTERN
from rillflow.operators.ordering import running_count
from rillflow.operators.tables import KeyedTable, latest_per_key, split_null_keys, write_once
from rillflow.plans.reports import WEB_STAT_KEYS, distinct_usage
from rillflow.session import run_dir
from rillflow.sources import delimited, json_docs
from rillflow.sources.key_value import split_key_value
from rillflow.sources.tables import read_table, table_scan
from rillflow.streaming.sinks import BatchTable

SYMBOL_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("company", T.StringType())])
BLOCK_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("seq", T.LongType())]
)
# White space trimmed from titles: the same set that separates words.
_WS = WORD_PATTERN[2:-2]
WEB_STAT_REJECT_SCHEMA = "file_name string, reason string, raw string"


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _write_side_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- web-usage CSV lines


def csv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming CSV lines as typed web-usage rows by column position."""
    return delimited.load_web_stat_lines(read_table(spark, data_dir, "web_stat_csv"))


def _checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = delimited.web_stat_fields(read_table(spark, data_dir, "web_stat_csv"))
    return typed.withColumn("reason", F.when(~F.col("_blank"), delimited.web_stat_reject_reason()))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected non-blank lines with the first broken rule, written as a side table."""
    rejects = _checked_lines(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "seq", "reason", F.col("line").alias("raw")
    )
    return _write_side_table(spark, rejects, "web_stat_rejects")


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming file: lines, blank, rejected and valid lines, and keys touched."""
    checked = _checked_lines(spark, data_dir)
    valid = ~F.col("_blank") & F.col("reason").isNull()
    key_text = F.when(valid, F.concat_ws("\u0000", *[F.get(F.col("_fields"), i) for i in range(4)]))
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count_distinct(key_text).alias("keys"),
    )


def web_stat_table(path: str, stored: DataFrame, seq_type: str = "bigint") -> BatchTable:
    """The web-usage table below ``path``: the latest row per key by ``seq``, which is null for
    rows that were ``stored`` before any load. An existing table keeps its rows."""
    schema = T.StructType([*delimited.WEB_STAT_SCHEMA.fields, *T.StructType.fromDDL(f"seq {seq_type}").fields])

    def latest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows.withColumn("_order", F.struct("seq")), list(WEB_STAT_KEYS), "_order").drop("_order")

    table = BatchTable(path, schema, latest)
    table.add(distinct_usage(stored, ("core", "db", "active_visitor")).withColumn("seq", F.lit(None).cast(seq_type)), -1)
    return table


def checked_web_stat(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of valid incoming CSV lines (``seq``, ``file_name``, ``line``), and the
    other lines with their reason."""
    checked = delimited.web_stat_fields(lines).withColumn("reason", F.when(~F.col("_blank"), delimited.web_stat_reject_reason()))
    valid = checked.where(~F.col("_blank") & F.col("reason").isNull()).select("seq", *delimited.WEB_STAT_SCHEMA.fieldNames())
    return valid, checked.where(F.col("reason").isNotNull()).select("file_name", "reason", F.col("line").alias("raw"))


def web_stat_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the load: every stored web-usage row that a valid incoming line replaces,
    with the old and new values and the replacing line (highest ``seq`` per key), and
    whether any value actually changed. Keys new to the table are not revisions."""
    checked = delimited.web_stat_fields(read_table(spark, data_dir, "web_stat_csv")).withColumn(
        "reason", F.when(~F.col("_blank"), delimited.web_stat_reject_reason())
    )
    valid = checked.where(~F.col("_blank") & F.col("reason").isNull()).select(
        "seq", "file_name", *delimited.WEB_STAT_SCHEMA.fieldNames()
    )
    latest = latest_per_key(valid, list(WEB_STAT_KEYS), "seq")
    stored = distinct_usage(read_table(spark, data_dir, "web_stat"), ("core", "db", "active_visitor"))
    old = stored.select(
        *WEB_STAT_KEYS, *[F.col(c).alias(f"old_{c}") for c in ("core", "db", "active_visitor")]
    )
    joined = latest.join(old, list(WEB_STAT_KEYS))
    changed = ~(
        F.col("core").eqNullSafe(F.col("old_core"))
        & F.col("db").eqNullSafe(F.col("old_db"))
        & F.col("active_visitor").eqNullSafe(F.col("old_active_visitor"))
    )
    return joined.select(
        *WEB_STAT_KEYS,
        "old_core",
        "old_db",
        "old_active_visitor",
        F.col("core").alias("new_core"),
        F.col("db").alias("new_db"),
        F.col("active_visitor").alias("new_active_visitor"),
        "seq",
        "file_name",
        changed.alias("changed"),
    )


# ---------------------------------------------------------------- typed bulk lines


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated bulk lines typed by position into a, b, c, d, e."""
    return delimited.typed_bulk_fields(read_table(spark, data_dir, "bulk_lines"))


def bulk_store(
    spark: SparkSession, rows: DataFrame, keys: list[str], root: str, seq_col: str = "seq", name: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Store typed rows in the keyed table below ``root``: rows with a null key part are
    set aside, and repeated keys collapse to the row with the highest ``seq_col``.
    Returns ``(table, rejects)``."""
    table = KeyedTable(spark, root, delimited.BULK_SCHEMA, keys, name).create()
    good, bad = split_null_keys(rows, keys)
    rejects = write_once(bad, f"{root}_rejects")
    return table.upsert(good, seq_col), spark.read.parquet(rejects)


def bulk_store_job(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("a",)) -> DataFrame:
    """Bulk lines typed and stored by key ``keys``; the last loaded row per key wins."""
    table, _ = bulk_store(spark, typed_load(spark, data_dir), list(keys), run_dir(spark, "bulk_store"))
    return table


def bulk_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (first field) whose lines disagree, so collapsing by key would lose data."""
    lines = read_table(spark, data_dir, "bulk_lines").select(F.substring_index("line", "\t", 1).alias("a"), "line")
    return (
        lines.groupBy("a")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines"))
        .where(F.col("distinct_lines") > 1)
    )


# ---------------------------------------------------------------- JSON user documents


def json_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each document's users array."""
    return json_docs.user_rows(read_table(spark, data_dir, "user_docs"))


def json_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cannot be read as user lists, written as a side table."""
    rejects = json_docs.document_rejects(read_table(spark, data_dir, "user_docs"))
    return _write_side_table(spark, rejects, "user_doc_rejects")


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest name and title per user id (by document and position), and how many
    documents mention the id."""
    users = json_records_load(spark, data_dir).where(F.col("id").isNotNull())
    return users.groupBy("id").agg(
        F.max_by(F.struct("name", "title"), F.struct("seq", "pos")).alias("_u"),
        F.count_distinct("seq").alias("documents"),
    ).select("id", "_u.name", "_u.title", "documents")


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per job title, ignoring case and surrounding white space."""
    users = json_records_load(spark, data_dir).where(F.col("id").isNotNull())
    title = F.lower(F.regexp_replace("title", f"^[{_WS}]+|[{_WS}]+$", ""))
    return users.groupBy(title.alias("title")).agg(F.count_distinct("id").alias("users"))


# ---------------------------------------------------------------- key/value blocks


def key_value_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines split into a key and its payload."""
    return split_key_value(read_table(spark, data_dir, "block_lines"))


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_key_value(read_table(spark, data_dir, "block_lines")).where(F.col("value").isNotNull())


def block_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store contents after applying all lines in order: the last value per key,
    written as a keyed table."""
    table = KeyedTable(spark, run_dir(spark, "blocks"), BLOCK_SCHEMA, ["key"]).create()
    return table.write_version(latest_per_key(_blocks(spark, data_dir), ["key"], "seq").select("key", "value", "seq"))


def block_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: lines written, total and longest value length in characters."""
    return _blocks(spark, data_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.length("value")).cast("long").alias("total_chars"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
    )


# ---------------------------------------------------------------- stock symbols


def symbol_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the symbol table if missing (keeping its rows), apply the changes so the
    latest per symbol wins, write a new version and scan it."""
    table = KeyedTable(spark, run_dir(spark, "stock_symbol"), SYMBOL_SCHEMA, ["symbol"], _table_name("stock_symbol"))
    table.create(read_table(spark, data_dir, "stock_symbol"))
    changes = read_table(spark, data_dir, "symbol_changes").select("symbol", "company", "seq")
    table.upsert(changes, "seq")
    return spark.table(table.name)


def scan_symbol_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of all current rows of the stored symbol table, through a SQL view."""
    view = _table_name("stock_symbol_scan")
    table_scan(spark, data_dir, "stock_symbol", view)
    return spark.sql(f"SELECT * FROM {view}")


def symbol_change_history(spark: SparkSession, data_dir: str, seqs_per_bucket: int = 1024) -> DataFrame:
    """Every version of each symbol's company name with its validity interval.

    Version 0 is the stored row; changes are versions 1, 2, ... in ``seq`` order. A
    hot symbol may carry a large share of all changes, so versions are numbered with
    :func:`running_count` over ``seq`` ranges instead of one window per symbol, and
    each version finds its successor by joining on (symbol, version + 1), a key that
    is unique and so spreads evenly.
    """
    stored = read_table(spark, data_dir, "stock_symbol").select(
        "symbol", F.lit(0).cast("long").alias("version"), "company", F.lit(None).cast("timestamp").alias("valid_from")
    )
    changes = read_table(spark, data_dir, "symbol_changes").select("symbol", "company", "changed_at", "seq")
    numbered = running_count(
        changes,
        "symbol",
        ["seq"],
        [F.expr(f"seq div {seqs_per_bucket * seqs_per_bucket}"), F.expr(f"seq div {seqs_per_bucket}")],
    ).select("symbol", F.col("count").alias("version"), "company", F.col("changed_at").alias("valid_from"))
    versions = stored.unionByName(numbered)
    successors = versions.select(
        "symbol", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"), F.lit(False).alias("_next")
    )
    return versions.join(successors, ["symbol", "version"], "left").select(
        "symbol",
        F.col("version").cast("int").alias("version"),
        "company",
        "valid_from",
        "valid_to",
        F.col("_next").isNull().alias("is_current"),
    )


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over views named
# after the tables. Tests run it next to the job and compare the rows.

# Incoming web-usage lines split and typed by position, with the first rule each breaks.
_WEB_STAT_LINES_SQL = """
WITH l AS (SELECT seq, file_name, line, string_split(line, ',') AS f FROM web_stat_csv),
t AS (
  SELECT seq, file_name, line, f, len(f) AS nf, line = '' AS blank,
         nullif(f[1], '') AS host, nullif(f[2], '') AS domain, nullif(f[3], '') AS feature,
         CASE WHEN regexp_full_match(f[4], '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
              THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS date,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS core,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS db,
         CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN try_cast(f[7] AS INTEGER) END AS active_visitor
  FROM l
),
c AS (
  SELECT *, CASE WHEN blank THEN NULL
                 WHEN nf <> 7 THEN 'field_count'
                 WHEN host IS NULL THEN 'null_host'
                 WHEN domain IS NULL THEN 'null_domain'
                 WHEN feature IS NULL THEN 'null_feature'
                 WHEN date IS NULL THEN 'null_date'
                 WHEN length(host) > 2 THEN 'host_too_long' END AS reason
  FROM t
)
"""

CSV_TABLE_LOAD_SQL = _WEB_STAT_LINES_SQL + """
SELECT seq, file_name, host, domain, feature, date, core, db, active_visitor FROM c WHERE NOT blank AND nf = 7
"""

CHECK_CONSTRAINTS_SQL = _WEB_STAT_LINES_SQL + """
SELECT seq, reason, line AS raw FROM c WHERE reason IS NOT NULL
"""

CSV_LOAD_AUDIT_SQL = _WEB_STAT_LINES_SQL + """
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE blank)::BIGINT AS blank,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL)::BIGINT AS valid,
       count(DISTINCT CASE WHEN NOT blank AND reason IS NULL THEN [f[1], f[2], f[3], f[4]] END)::BIGINT AS keys
FROM c GROUP BY file_name
"""

WEB_STAT_REVISION_LOG_SQL = _WEB_STAT_LINES_SQL + """,
latest AS (
  SELECT seq, file_name, host, domain, feature, date, core, db, active_visitor FROM c WHERE NOT blank AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY host, domain, feature, date ORDER BY seq DESC) = 1
),
stored AS (SELECT DISTINCT host, domain, feature, date, core, db, active_visitor FROM web_stat)
SELECT l.host, l.domain, l.feature, l.date, s.core AS old_core, s.db AS old_db, s.active_visitor AS old_active_visitor,
       l.core AS new_core, l.db AS new_db, l.active_visitor AS new_active_visitor, l.seq, l.file_name,
       NOT (l.core IS NOT DISTINCT FROM s.core AND l.db IS NOT DISTINCT FROM s.db
            AND l.active_visitor IS NOT DISTINCT FROM s.active_visitor) AS changed
FROM latest l JOIN stored s USING (host, domain, feature, date)
"""

_BULK_LINES_SQL = """
WITH l AS (SELECT seq, string_split(line, chr(9)) AS f FROM bulk_lines),
typed AS (
  SELECT seq, nullif(f[1], '') AS a, nullif(f[2], '') AS b,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS c,
         nullif(f[4], '') AS d,
         CASE WHEN regexp_full_match(f[5], '\\d{4}-\\d\\d-\\d\\d') THEN try_strptime(f[5], '%Y-%m-%d')
              WHEN regexp_full_match(f[5], '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d')
              THEN try_strptime(f[5], '%Y-%m-%dT%H:%M:%S') END AS e
  FROM l
)
"""

TYPED_LOAD_SQL = _BULK_LINES_SQL + """
SELECT seq, a, b, c, d, e FROM typed
"""

BULK_STORE_JOB_SQL = _BULK_LINES_SQL + """
SELECT a, b, c, d, e FROM typed WHERE a IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a ORDER BY seq DESC) = 1
"""

BULK_KEY_CONFLICTS_SQL = """
SELECT split_part(line, chr(9), 1) AS a, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS distinct_lines
FROM bulk_lines GROUP BY a HAVING count(DISTINCT line) > 1
"""

# Documents that are JSON objects with a users array, one row per element.
_USER_ELEMENTS_SQL = """
WITH d AS (SELECT seq, file_name, body, json_valid(body) AS ok FROM user_docs),
docs AS (
  SELECT seq, body::JSON AS j FROM d
  WHERE ok AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.users') = 'ARRAY'
),
e AS (
  SELECT seq, (generate_subscripts(arr, 1) - 1)::INT AS pos, unnest(arr) AS el
  FROM (SELECT seq, json_extract(j, '$.users[*]') AS arr FROM docs)
),
users AS (
  SELECT seq, pos,
         CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS name,
         CASE WHEN json_type(el, '$.title') = 'VARCHAR' THEN json_extract_string(el, '$.title') END AS title
  FROM e
)
"""

JSON_RECORDS_LOAD_SQL = _USER_ELEMENTS_SQL + """
SELECT seq, pos, id, name, title FROM users
"""

JSON_LOAD_REJECTS_SQL = """
SELECT seq, file_name,
       CASE WHEN NOT json_valid(body) THEN 'unparsable' ELSE 'no_users' END AS reason
FROM user_docs
WHERE NOT json_valid(body)
   OR json_type(body::JSON) <> 'OBJECT'
   OR coalesce(json_type(body::JSON, '$.users'), '') <> 'ARRAY'
"""

USER_DIRECTORY_SQL = _USER_ELEMENTS_SQL + """
SELECT id, arg_max_null(name, (seq, pos)) AS name, arg_max_null(title, (seq, pos)) AS title,
       count(DISTINCT seq)::BIGINT AS documents
FROM users WHERE id IS NOT NULL GROUP BY id
"""

TITLE_COUNTS_SQL = _USER_ELEMENTS_SQL + """
SELECT lower(trim(title, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
                  || chr(32) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
                  || chr(8198) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8287) || chr(12288)))
         AS title,
       count(DISTINCT id)::BIGINT AS users
FROM users WHERE id IS NOT NULL GROUP BY 1
"""

_BLOCKS_SQL = """
WITH kv AS (
  SELECT seq, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value
  FROM block_lines
)
"""

KEY_VALUE_LOAD_SQL = _BLOCKS_SQL + """
SELECT seq, key, value FROM kv
"""

BLOCK_LATEST_VALUES_SQL = _BLOCKS_SQL + """
SELECT key, arg_max(value, seq) AS value, max(seq) AS seq FROM kv WHERE value IS NOT NULL GROUP BY key
"""

BLOCK_KEY_STATS_SQL = _BLOCKS_SQL + """
SELECT key, count(*)::BIGINT AS lines, sum(length(value))::BIGINT AS total_chars, max(length(value))::INT AS max_chars
FROM kv WHERE value IS NOT NULL GROUP BY key
"""

SYMBOL_UPSERT_JOB_SQL = """
WITH latest AS (SELECT symbol, arg_max_null(company, seq) AS company FROM symbol_changes GROUP BY symbol)
SELECT symbol, company FROM latest
UNION ALL
SELECT s.symbol, s.company FROM stock_symbol s ANTI JOIN latest l USING (symbol)
"""

SCAN_SYMBOL_TABLE_SQL = """
SELECT * FROM stock_symbol
"""

SYMBOL_CHANGE_HISTORY_SQL = """
WITH v AS (
  SELECT symbol, 0 AS version, company, NULL::TIMESTAMPTZ AS valid_from FROM stock_symbol
  UNION ALL
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq), company, changed_at FROM symbol_changes
)
SELECT symbol, version::INT AS version, company, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(version) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY symbol ORDER BY version)
"""
