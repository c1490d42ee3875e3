"""Secrets in texts, with weak candidates confirmed by complementary parts close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.spans import by_start, listed, located, of_kind, with_matches
from rillflow.llm.storage import stored
from rillflow.sources.tables import read_table

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "_assign": ASSIGN,
    "_access": r"AKIA[A-Z0-9]{14,}",
    "_hex": r"[0-9a-f]{16,}",
    "_login": r"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "_key": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "_endpoint": r"""\b[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+""",
}
BASE = ("assign", "access", "hex")
#: Kinds that are reported only beside complementary parts.
WEAK = ("password", "login", "key", "endpoint")
SECRETS = ("assign", "hex", "password", "key")
LOGINS = ("access", "login")


def mixed(match: Column) -> Column:
    """True for strings with capital and small letters and digits, as random keys have."""
    return match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]")


def credential_parts(docs: DataFrame) -> DataFrame:
    """``row`` (a number for each row), ``doc_id`` and the array ``parts`` of every possible
    part of a credential."""
    found = with_matches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", PATTERNS)
    value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2))
    text, every = F.col("text"), lambda match: F.lit(True)
    parts = F.concat(
        located(text, F.col("_assign"), "assign", ASSIGN, lambda m: value(m) >= 12),
        located(text, F.col("_assign"), "password", ASSIGN, lambda m: value(m).between(4, 11)),
        located(text, F.col("_key"), "key", PATTERNS["_key"], mixed),
        *(located(text, F.col(f"_{k}"), k, PATTERNS[f"_{k}"], every) for k in ("access", "hex", "login", "endpoint")),
    )
    plain = F.transform(parts, lambda s: s.dropFields("value")).alias("parts")
    return found.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain)


def confirmed(parts: DataFrame, scope: int) -> DataFrame:
    """``row``, ``kind``, ``start``, ``stop`` and ``credential`` of parts that others complete.

    The scope of a part reaches ``scope`` code points to each side. Parts are joined to the
    scopes that they lie in by a range frame over their sorted starts, so that texts with
    many parts cost no pairs. A secret, such as a short password or a key without a name,
    needs a login, a key id or an endpoint in its scope, and each of these needs a secret. A
    key inside another part is no part of its own. Parts that follow each other within
    ``scope`` have one number ``credential``.
    """
    one = parts.where(F.exists("parts", lambda s: s["kind"].isin(*WEAK)))
    one = one.select("row", F.explode("parts").alias("part")).select("row", "part.*")
    in_order = Window.partitionBy("row").orderBy("start", F.col("kind") == "key", "stop", "kind")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("kind") != "key", F.col("stop"))).over(before)
    one = one.withColumn("reach", F.coalesce(reach, F.lit(0))).where((F.col("kind") != "key") | (F.col("start") >= F.col("reach")))

    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    has = lambda kinds: F.max(F.col("kind").isin(*kinds)).over(near)
    one = one.withColumns({"secret": has(SECRETS), "use": has((*LOGINS, "endpoint"))})
    rule = F.when(F.col("kind").isin(*SECRETS), F.col("use")).otherwise(F.col("secret"))
    apart = F.col("start") - F.lag("start").over(in_order) > scope
    numbered = one.where(rule).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    credential = F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return numbered.select("row", "kind", "start", "stop", credential.alias("credential"))


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id``, ``strong`` and ``weak``: arrays of the secrets found in each text, and
    ``linked``: for each credential the array of its parts, by start.

    Strong ones stand on their own: values assigned to names such as ``token``, access
    key ids and long hexadecimal runs. Weak ones (short passwords, logins, long keys without
    a name, endpoints) are reported only where complementary parts lie within ``scope`` code
    points. Null and empty texts have none; repeated rows get equal results; an empty table
    gives no rows.
    """
    parts = stored(credential_parts(docs), "credential_parts")
    part = F.struct("start", "stop", "kind")
    linked = confirmed(parts, scope).groupBy("row", "credential").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    linked = linked.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("credential", "parts"))), lambda c: c["parts"]).alias("linked"))
    none = F.array().cast("array<array<struct<start:int,stop:int,kind:string>>>")
    joined = parts.join(linked, "row", "left").withColumn("linked", F.coalesce("linked", none))
    strong = F.filter("parts", lambda s: s["kind"].isin(*BASE)).alias("strong")
    weak = F.filter(F.flatten("linked"), lambda s: s["kind"].isin(*WEAK))
    weak = F.transform(weak, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return joined.select("doc_id", strong, weak.alias("weak"), "linked")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(of_kind(F.col("strong"), kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(by_start(F.col("strong"), BASE)), 256).alias("base_sha256"),
        listed(by_start(F.concat("strong", "weak"), BASE + WEAK)).alias("spans"),
        F.size("weak").cast("long").alias("n_linked"),
        F.array_join(F.transform("linked", listed), ";").alias("credentials"),
    )
