"""Jobs over the sentence topic (``sentence_records``) and the shared ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.text import split_words as explode_words
from rillflow.functions.text import word_total, words, words_with_positions
from rillflow.functions.time import utc_date
from rillflow.operators import words as ops
from rillflow.operators.ordering import exclusive_prefix_sum, id_buckets, rank_buckets, running_count, with_rank
from rillflow.operators.records import distinct_records
from rillflow.session import run_dir, work_root
from rillflow.sources.tables import read_table

SENTENCE_TABLE = "sentence_records"


def _records(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("partition", "offset", "value")) -> DataFrame:
    """Distinct sentence records, projected to ``cols`` before the de-duplication shuffle."""
    return distinct_records(read_table(spark, data_dir, SENTENCE_TABLE).select(*cols))


def _occurrences(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return explode_words(_records(spark, data_dir, keep + ("value",)), "value", keep=keep)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its 0-based position in the record."""
    return _occurrences(spark, data_dir).select("partition", "offset", F.col("pos").cast("int"), "word")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word over all distinct sentence records."""
    return ops.word_counts(_occurrences(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return ops.top_k(word_counts(spark, data_dir), k).select("rank", "word", "count")


def heavy_words_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all occurrences, with their counts.

    Counts are exact (partial aggregation makes them cheap), which meets any error bound
    an estimate would. The counts are cut from their lineage with a checkpoint in the
    shared work folder, so the total (a scalar subquery) and the filter read them instead
    of splitting the text twice.
    """
    work_root(spark)
    counts = word_counts(spark, data_dir).checkpoint()
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(support) * total).select(
        "word", F.col("count").cast("double").alias("estimated_count")
    )


def word_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of adjacent word pairs within a record; pairs never cross records."""
    recs = _records(spark, data_dir)
    pairs = recs.select(F.explode(ops.word_pairs(words(F.col("value")))).alias("_p"))
    return pairs.groupBy(F.col("_p.first").alias("first"), F.col("_p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("count")
    )


def casefold_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts ignoring case, Unicode form and surrounding punctuation."""
    return ops.casefold_word_counts(word_counts(spark, data_dir))


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word occurrence, how often the word has been seen so far in arrival order
    (ts, partition, offset, position).

    Distinct records are first ranked along arrival order (a range-partitioned sort of
    records, not of word occurrences), so the buckets of the running count hold a
    bounded number of records even when one broker time or minute holds a large share
    of the topic.
    """
    ranked = with_rank(_records(spark, data_dir, ("ts", "partition", "offset", "value")), ["ts", "partition", "offset"])
    occ = explode_words(ranked, "value", keep=("partition", "offset", "_rank"))
    counted = running_count(occ, "word", ["_rank", "pos"], rank_buckets(F.col("_rank")))
    return counted.select("partition", "offset", F.col("pos").cast("int"), "word", "count")


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each distinct sentence record, counted before the shuffle that removes copies."""
    records = read_table(spark, data_dir, SENTENCE_TABLE)
    return distinct_records(records.select("partition", "offset", "ts", word_total(F.col("value")).alias("_n")))


def sentence_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: records, words, mean and longest record length in words."""
    per = _lengths(spark, data_dir).select(utc_date(F.col("ts")).alias("day"), "_n")
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_n").cast("long").alias("words"),
        (F.sum("_n") / F.count(F.lit(1))).cast("double").alias("avg_words"),
        F.max("_n").cast("int").alias("max_words"),
    )


def words_per_record_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of words per record (rank error 1/accuracy)."""
    per = _lengths(spark, data_dir).select(F.col("_n").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def distinct_words_daily_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct words per UTC day from mergeable HyperLogLog sketches
    (Apache DataSketches, about 0.8% relative error at the default size; small sets are
    held exactly). Copies cannot change a distinct count, so records are not
    de-duplicated, and only one sketch per day and task crosses the shuffle."""
    recs = read_table(spark, data_dir, SENTENCE_TABLE).select(utc_date(F.col("ts")).alias("day"), "value")
    occ = recs.select("day", F.explode(words(F.col("value"))).alias("word"))
    return occ.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("double").alias("words")
    )


def _document_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_words(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text", keep=("doc_id",))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every row of ``documents`` (repeated texts included)."""
    return ops.word_counts(_document_occurrences(spark, data_dir))


def document_running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word over ``documents`` in (doc_id, position) order.

    A document gives one row per different word, with the word's positions. What a word
    counts before a document is a prefix sum over these rows, bucketed by the bits of
    doc_id, so that no task holds more than 65,536 of them for one word. Each position
    then counts by its place in the row. Texts are read once and never shuffled; the
    rows are written to the shared work folder, as both the sums and the result need them.
    """
    docs = read_table(spark, data_dir, "documents")
    found = words_with_positions(docs, "text", keep=("doc_id",)).withColumn("_n", F.size("positions"))
    path = run_dir(spark, "document_words")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    summed = exclusive_prefix_sum(found, "doc_id", "_n", "_before", id_buckets(F.col("doc_id")), key="word")
    each = summed.select("doc_id", "word", "_before", F.posexplode("positions").alias("_place", "pos"))
    return each.select("doc_id", "pos", "word", (F.col("_before") + F.col("_place") + 1).alias("count"))


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over views named
# after the tables. Tests run it next to the job and compare the rows.

# A word: a maximal run of characters outside Java's white-space set.
_WORD_REGEX = (
    "[^\\x{09}-\\x{0d}\\x{1c}-\\x{20}\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{205f}\\x{3000}]+"
)

_SENTENCE_WORDS_SQL = f"""
WITH rec AS (SELECT DISTINCT partition, "offset", ts, value FROM sentence_records),
ws AS (SELECT partition, "offset", ts, value, regexp_extract_all(value, '{_WORD_REGEX}') AS w FROM rec),
occ AS (SELECT partition, "offset", ts, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS word FROM ws)
"""

SPLIT_WORDS_SQL = _SENTENCE_WORDS_SQL + """
SELECT partition, "offset", pos, word FROM occ
"""

WORD_COUNTS_SQL = _SENTENCE_WORDS_SQL + """
SELECT word, count(*)::BIGINT AS count FROM occ GROUP BY word
"""

TOP_WORDS_SQL = _SENTENCE_WORDS_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*)::BIGINT AS count
  FROM occ GROUP BY word
) WHERE rank <= 100
"""

RUNNING_WORD_COUNTS_SQL = _SENTENCE_WORDS_SQL + """
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, partition, "offset", pos ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM occ
"""

HEAVY_WORDS_EXACT_SQL = _SENTENCE_WORDS_SQL + """
SELECT word, count(*)::DOUBLE AS estimated_count FROM occ GROUP BY word
HAVING count(*) >= 0.001 * (SELECT count(*) FROM occ)
"""

WORD_BIGRAMS_SQL = _SENTENCE_WORDS_SQL + """,
pairs AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY partition, "offset" ORDER BY pos) AS second FROM occ
)
SELECT first, second, count(*)::BIGINT AS count FROM pairs WHERE second IS NOT NULL GROUP BY ALL
"""

SENTENCE_STATS_DAILY_SQL = _SENTENCE_WORDS_SQL + """,
per AS (SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, coalesce(len(w), 0) AS n FROM ws)
SELECT day, count(*)::BIGINT AS records, sum(n)::BIGINT AS words, sum(n) / count(*) AS avg_words,
       max(n)::INT AS max_words
FROM per GROUP BY day
"""

WORDS_PER_RECORD_QUANTILES_EXACT_SQL = _SENTENCE_WORDS_SQL + """
SELECT quantile_disc(coalesce(len(w), 0), 0.5)::INT AS p50, quantile_disc(coalesce(len(w), 0), 0.9)::INT AS p90,
       quantile_disc(coalesce(len(w), 0), 0.99)::INT AS p99
FROM ws
"""

DISTINCT_WORDS_DAILY_EXACT_SQL = _SENTENCE_WORDS_SQL + """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT word)::DOUBLE AS words FROM occ GROUP BY day
"""

_DOCUMENT_WORDS_SQL = f"""
WITH ws AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_REGEX}') AS w FROM documents),
occ AS (SELECT doc_id, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS word FROM ws)
"""

DOCUMENT_WORD_COUNTS_SQL = _DOCUMENT_WORDS_SQL + """
SELECT word, count(*)::BIGINT AS count FROM occ GROUP BY word
"""

DOCUMENT_RUNNING_WORD_COUNTS_SQL = _DOCUMENT_WORDS_SQL + """
SELECT doc_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY doc_id, pos ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM occ
"""

CASEFOLD_WORD_COUNTS_SQL = _SENTENCE_WORDS_SQL + """,
f AS (SELECT regexp_replace(lower(nfc_normalize(word)), '^\\p{P}+|\\p{P}+$', '', 'g') AS word FROM occ)
SELECT word, count(*)::BIGINT AS count FROM f WHERE word <> '' GROUP BY word
"""
