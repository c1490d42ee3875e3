"""How far the words of each source differ from those of other sources in its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.storage import stored
from rillflow.sources.tables import read_table

#: Terms are runs of ASCII letters and of anything beyond ASCII; only A-Z get lower case.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
#: Bytes of a text that are split at once, and different terms that a task counts before it
#: passes them on.
SECTION, MAX_COUNTED = 1 << 20, 1_000_000
#: Numbers in one table of terms by sources.
CELLS = 4_000_000
#: Shares are whole numbers of one part in so many, over counts raised by ``SMOOTHING``.
UNIT, SMOOTHING = 1_000_000_000, 5

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
terms AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT id) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM terms JOIN kept USING (lang, term) GROUP BY ALL),
dense AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
),
whole AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM dense GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // (sum(n) OVER g + 5 * count(*) OVER g)::HUGEINT AS p
    FROM dense WINDOW g AS (PARTITION BY lang, source)
),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // (sum(n) OVER g + 5 * count(*) OVER g)::HUGEINT AS q
    FROM whole WINDOW g AS (PARTITION BY lang)
),
apart AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
),
found AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in their order, some at a time."""
    data, at = text.encode().translate(LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + SECTION)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``digest``, ``n`` (uses), ``docs`` (documents) and ``term``, counted
    within each task. A digest is a number of fixed width that stands for the term."""
    names = ["lang", "source", "digest", "n", "docs", "term"]

    def rows(uses: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counted in uses.items():
            if counted:
                digests = np.fromiter(map(xxhash.xxh64_intdigest, counted), np.uint64, len(counted))
                digests = (digests >> np.uint64(64 - digest_bits)).view(np.int64)
                own = docs[lang, source]
                columns = [pa.array([x] * len(counted)) for x in (lang, source)]
                columns += [pa.array(digests), pa.array(list(counted.values())), pa.array([own[t] for t in counted])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(list(counted), pa.binary()).cast("string")], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = {}
        found: dict[tuple[str, str], Counter] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                group = lang.as_py(), source.as_py()
                own, once = uses.setdefault(group, Counter()), set()
                for terms in terms_of(text.as_py()):
                    own.update(terms)
                    once.update(terms)
                found.setdefault(group, Counter()).update(once)
            if sum(map(len, uses.values())) > MAX_COUNTED:
                yield from rows(uses, found)
                uses, found = {}, {}
        yield from rows(uses, found)

    return docs.mapInArrow(count, "lang string, source string, digest long, n long, docs long, term string")


def common_terms(counts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """``counts`` and the ``lang``, ``digest`` and ``term`` found in at least ``least_docs``
    documents of the language.

    Only digests are shuffled to find these. Their texts follow: where the smallest and the
    largest text of a digest differ, several terms share it, and each gets a digest of its
    own before the documents are counted anew."""
    while True:
        common = counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        texts = counts.join(common.drop("docs"), ["lang", "digest"]).select("lang", "digest", "term").distinct()
        texts = texts.groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
        texts = stored(texts, "common_terms")
        shared = texts.where("term <> last").select("lang", "digest", F.lit(True).alias("shared"))
        if shared.isEmpty():
            return counts, texts.drop("last")
        own = F.when(F.col("shared"), F.xxhash64("term", "digest")).otherwise(F.col("digest"))
        counts = stored(counts.join(shared, ["lang", "digest"], "left").withColumn("digest", own).drop("shared"), "term_counts")


def share(n: str, total: str, terms: str) -> str:
    """SQL for the share of a term with ``n`` uses among ``total`` uses of all ``terms``, in
    whole numbers wide enough for any count."""
    top = f"cast({UNIT} as decimal(10,0)) * cast({n} + {SMOOTHING} as decimal(20,0))"
    return f"1 + ({top}) div cast({total} + {SMOOTHING} * {terms} as decimal(20,0))"


def distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the summed differences of
    their shares over blocks of terms."""
    blocks = F.expr(f"cast(greatest(1, ceil(terms * sources / {CELLS})) as int)")
    base = groups.where("terms > 0").select("lang", "source", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("long").alias("digest"), F.expr(share("0", "total", "terms")).alias("p"))
    used = shares.select("lang", "source", F.pmod("digest", blocks).cast("int").alias("block"), "digest", "p")
    schema = "lang string, source string, item string, value long"

    def compare(table: pa.Table) -> pa.Table:
        zero = table["digest"].is_null().to_numpy()
        sources, place = np.unique(table["source"].to_numpy(), return_inverse=True)
        p, digests = table["p"].to_numpy(), table["digest"].drop_null().to_numpy()
        terms, slot = np.unique(digests, return_inverse=True)
        unused = np.zeros(len(sources), np.int64)
        unused[place[zero]] = p[zero]
        dense = np.repeat(unused[:, None], len(terms), axis=1)
        dense[place[~zero], slot] = p[~zero]
        value = np.concatenate([np.abs(dense - own).sum(axis=1) for own in dense])
        one, other = np.repeat(sources, len(sources)), np.tile(sources, len(sources))
        keep = one != other
        lang = pa.array([table["lang"][0].as_py()] * int(keep.sum()), pa.string())
        columns = [lang, pa.array(one[keep], pa.string()), pa.array(other[keep], pa.string()), pa.array(value[keep], pa.int64())]
        return pa.Table.from_arrays(columns, names=["lang", "source", "item", "value"])

    found = base.unionByName(used).groupBy("lang", "block").applyInArrow(compare, schema)
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each source of a language.

    In part ``pair`` the items are the other sources of the language, the most different
    first. In part ``term`` they are at most ``top_terms`` terms that the source uses more than
    its language does. Values are differences of shares among the terms that stand in at
    least ``least_docs`` documents of the language. Null texts, languages and sources count
    as empty ones, a repeated row is one more document, equal values are ranked by item,
    and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, texts = common_terms(stored(term_counts(docs, digest_bits), "term_counts"), least_docs)
    counts = counts.join(texts.select("lang", "digest"), ["lang", "digest"])
    counts = stored(counts.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")), "common_counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct()
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = groups.join(sources, "lang").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.fillna(0, ["terms", "total"]), "source_groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", F.expr(share("n", "total", "terms")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(distances(shares, groups), ["lang", "source", "item"], "left").fillna(0, ["value"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.first("terms").alias("lang_terms"))
    whole = counts.groupBy("lang", "digest").agg(F.sum("n").alias("lang_n")).join(whole, "lang")
    whole = whole.select("lang", "digest", F.expr(share("lang_n", "lang_total", "lang_terms")).alias("q"))
    above = shares.join(whole, ["lang", "digest"]).where("p > q").select("lang", "source", "digest", (F.col("p") - F.col("q")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    above = above.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top_terms)
    above = above.join(texts, ["lang", "digest"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(above).withColumn("rank", F.row_number().over(in_order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most different sources and the most telling terms of every source and language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
