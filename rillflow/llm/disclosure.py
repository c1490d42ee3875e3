"""Personal data in texts, and the words that give away whose it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.spans import by_kind, listed, located, of_kind, with_matches
from rillflow.llm.storage import discard, stored
from rillflow.sources.tables import read_table

# A match can only begin where a run of its first characters begins, or where the match
# before it ended; saying so spares long runs a new attempt at each character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"\p{L}{3,}"
#: What personal data is cut out at to find the words around it; numbers count as cards by length.
ENTITY = "|".join([PATTERNS["email"], PATTERNS["ip"], PATTERNS["phone"], r"[0-9](?:[\x20-]?[0-9]){15,18}+"])


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """True if the check digit of ``number`` is right: from the right, every second digit
    counts double, less nine where that exceeds nine."""
    each = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.substring(F.reverse(number), i, 1).cast("int"))
    each = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda m: F.length(digits(m)).between(16, 19) & luhn(digits(m)),
    "phone": lambda m: F.length(digits(m)).between(8, 15),
}


def personal_data(docs: DataFrame) -> DataFrame:
    """``row`` (a number for each row), ``doc_id``, ``text`` and ``found``, the array of
    personal data in the text."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_matches(rows, "text", {f"_{k}": p for k, p in PATTERNS.items()})
    found = F.concat(*(located(F.col("text"), F.col(f"_{k}"), k, PATTERNS[k], VALID[k]) for k in KINDS))
    plain = F.transform(found, lambda s: s.dropFields("value"))
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", plain.alias("found"))


def nearby_words(found: DataFrame) -> DataFrame:
    """``entity``, ``word``, ``setting`` and ``n``: how often a word stands between the same
    two neighbours (``setting``) in the text around an entity.

    The text around an entity reaches to the personal data before and after it, or to the
    ends of the document. So each word belongs to two entities at most, however many the
    document names."""
    texts = with_matches(found.where(F.size("found") > 0).select("text"), "text", {"names": ENTITY})
    gaps = texts.select("names", F.posexplode(F.split("text", ENTITY, -1)).alias("i", "gap"))
    ends = F.array(F.get("names", F.col("i") - 1), F.get("names", F.col("i")))
    ends = F.array_distinct(F.transform(F.array_compact(ends), lambda name: F.xxhash64(F.lower(name))))
    gaps = gaps.select(ends.alias("entities"), F.regexp_extract_all(F.lower("gap"), F.lit(WORD), F.lit(0)).alias("words"))
    placed = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w).alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("setting")
    ))
    each = gaps.select("entities", F.explode(placed).alias("at")).select(F.explode("entities").alias("entity"), "at.*")
    return each.groupBy("entity", "word", "setting").agg(F.count(F.lit(1)).alias("n"))


def revealing_words(found: DataFrame, near: DataFrame, min_share: float, min_settings: int, min_bits: float) -> DataFrame:
    """``word`` (a hash) and ``share`` of the words that give an entity away.

    ``share`` estimates how likely the entity is, given the word: the part of the word's
    uses in the corpus that stand around the entity. The word reveals it if that part is at
    least ``min_share``, if it rests on ``min_settings`` different settings, so that copies
    of one text prove nothing, and if the word tells at least ``min_bits`` about the entity
    beyond how common that is anyway.
    """
    pairs = near.groupBy("entity", "word").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("settings"))
    pairs = pairs.where(F.col("settings") >= min_settings)
    every = found.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
    every = stored(every.groupBy(F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("n_word")), "word_totals")
    entities = near.groupBy("entity").agg(F.sum("n").alias("n_entity"))
    total = every.agg(F.sum("n_word").alias("n_all"))
    known = pairs.join(every, "word").join(entities, "entity").join(F.broadcast(total))
    share = F.least(F.col("together") / F.col("n_word"), F.lit(1.0))
    known = known.select("word", share.alias("share"), F.log2(share * F.col("n_all") / F.col("n_entity")).alias("bits"))
    known = known.where((F.col("share") >= min_share) & (F.col("bits") >= min_bits))
    return known.groupBy("word").agg(F.max("share").alias("share"))


def find_personal_data(
    docs: DataFrame, min_share: float = 0.5, min_settings: int = 3, min_bits: float = 3.0
) -> DataFrame:
    """``doc_id``, ``found`` (personal data), ``revealing`` (words that give it away, wherever
    they stand) and ``clean``, the text without either.

    Co-occurrence over the whole corpus tells which words are revealing. Personal data is
    replaced by its kind, a revealing word by a general term, or by nothing where nearly
    every use of it lies around the entity, so that even the gap's term would tell. Null
    texts count as empty, which have no personal data; repeated rows get equal results; an
    empty table gives no rows.
    """
    found = stored(personal_data(docs), "personal_data")
    near = stored(nearby_words(found), "nearby_words")
    words = stored(revealing_words(found, near, min_share, min_settings, min_bits), "revealing_words")
    discard(docs.sparkSession, near)
    used = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    used = found.select("row", F.explode(used).alias("word")).select("row", F.xxhash64("word").alias("word"))
    kept = F.collect_list(F.when(F.col("share") < 0.9, F.col("word"))).alias("general")
    listed_words = used.join(words, "word").groupBy("row").agg(F.collect_list("word").alias("all"), kept)

    # One join carries the texts; only those with a revealing word are searched for it.
    joined = found.join(listed_words, "row", "left")
    matches = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    joined = joined.withColumn("_words", F.when(F.col("all").isNotNull(), matches))
    hashed = lambda word: F.xxhash64(F.lower(word))
    spans = located(F.col("text"), F.col("_words"), "word", WORD, lambda w: F.array_contains("all", hashed(w)))
    plain = F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
        (~F.array_contains("general", hashed(s["value"]))).alias("remove"),
    ))
    joined = joined.select("doc_id", "text", "found", plain.alias("revealing"))
    return with_clean_text(joined).select("doc_id", "found", "revealing", "clean")


def with_clean_text(rows: DataFrame) -> DataFrame:
    """Add ``clean``: ``text`` with personal data (``found``) replaced by its kind in brackets,
    ``revealing`` words by ``[word]``, and those with a ``remove`` flag left out. What
    overlaps an earlier span is left out with it."""
    flagged = F.transform("found", lambda s: s.withField("remove", F.lit(False)))
    spans = F.array_sort(F.transform(F.concat(flagged, "revealing"), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["remove"].alias("remove")
    )))
    # How far the spans up to each one reach.
    furthest = lambda reach, s: F.concat(reach, F.array(F.greatest(F.get(reach, F.size(reach) - 1), s["stop"])))
    rows = rows.withColumn("_spans", spans)
    rows = rows.withColumn("_reach", F.aggregate("_spans", F.array().cast("array<int>"), furthest))

    def piece(s: Column, i: Column) -> Column:
        at = F.coalesce(F.get("_reach", i - 1), F.lit(0))
        gap = F.substring("text", at + 1, F.greatest(s["start"] - at, F.lit(0)))
        mark = F.when(s["remove"] | (s["start"] < at), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.concat(gap, mark)

    rest = F.substring("text", F.array_max("_reach") + 1, F.length("text"))
    clean = F.concat(F.array_join(F.transform("_spans", piece), ""), rest)
    return rows.withColumn("clean", F.when(F.size("_spans") > 0, clean).otherwise(F.col("text"))).drop("_spans", "_reach")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and places of the personal data in every document, and the digest of
    its text without personal data and revealing words."""
    rows = find_personal_data(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id",
        *(of_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(by_kind(F.col("found"), KINDS)), 256).alias("base_sha256"),
        listed(by_kind(F.concat("found", F.transform("revealing", lambda s: s.dropFields("remove"))), (*KINDS, "word"))).alias("spans"),
        F.size("revealing").cast("long").alias("n_revealing"),
        F.sha2("clean", 256).alias("clean_sha256"),
    )
