"""Mix documents of several sources to target shares with balanced (cube) sampling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.storage import free_name, quoted, stored, with_row_numbers
from rillflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Most documents that are balanced together in one task.
BLOCK_ROWS = 20_000
#: Documents of a source that are left for the landing, besides those the flight leaves open.
LANDING_ROWS = 12


def targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all words, dealt out by weight. Sources take
    weights in the order of their names, null last. None gets over ``most`` times its own
    size; what it can't take goes to the others by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    rest, open_, result = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[n] for n in names if n in open_)
        full = [n for n in names if n in open_ and rest * weight[n] / total > most * sizes[n]]
        if not full:
            return result | {n: rest * weight[n] / total for n in names if n in open_}
        result |= {n: most * sizes[n] for n in full}
        rest -= sum(result[n] for n in full)
        open_ -= set(full)
    return result


def cube_flight(chance: np.ndarray, size: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move ``chance`` towards 0 and 1 while its sum and its sum times ``size`` stay the same.

    Three open units at a time move along the one direction that keeps both sums, as far as
    the first bound, in one sense or the other with odds that keep each expected value. At
    most two units stay open. With ``land`` these and the last few, which don't fly, all go to
    the combination of bounds that misses the second sum the least."""
    rng = np.random.default_rng(seed)
    chance, draws = chance.astype(float).copy(), rng.random(len(chance) + 3)
    flying = max(0, len(chance) - LANDING_ROWS) if land else len(chance)
    active: list[int] = []
    for unit in range(flying):
        if not 0 < chance[unit] < 1:
            continue
        active.append(unit)
        if len(active) < 3:
            continue
        p, (a, b, c) = [chance[i] for i in active], (float(size[i]) for i in active)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - x) / m if m > 0 else -x / m for x, m in zip(p, move) if m)
        down = min(x / m if m > 0 else (x - 1) / m for x, m in zip(p, move) if m)
        by = up if draws[unit] * (up + down) < down else -down
        for i, x, m in zip(active, p, move):
            value = x + by * m
            chance[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        active = [i for i in active if 0 < chance[i] < 1]
    if land:
        last = np.append(np.array(active, int), np.arange(flying, len(chance)))
        ends = np.arange(2 ** len(last))[:, None] >> np.arange(len(last)) & 1
        missed = np.abs((ends - chance[last]) @ size[last].astype(float))
        chance[last] = ends[np.argmin(missed)]
    return chance


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block_rows: int = BLOCK_ROWS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each row,
    and its columns named in ``keys``.

    ``size`` counts words (null text: none), ``target`` is what the source should give, and
    ``copies`` how often the mix takes the document, at most ``most`` times. Each document
    gets the whole part of its source's rate; the remaining fractions are settled by the
    cube method, which balances words and documents. Large sources are dealt into blocks
    by a hash of the id; the few documents each leaves open meet in the next round. Reruns
    agree. Null sources form one source; repeated rows are drawn one by one.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keys)
    sized = stored(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()  # a row per source
    sizes = {r["source"]: r["size"] for r in totals}
    goal = targets(sizes, weights, share, most)
    plan = [(n, sizes[n], float(goal[n]), goal[n] / sizes[n] if sizes[n] else 0.0) for n in sizes]
    spark = docs.sparkSession
    rates = spark.createDataFrame(plan, "_source string, source_size long, target double, rate double")
    joined = sized.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor("rate")
    rows = joined.select("doc_id", "source", "size", "source_size", "target", whole.alias("copies"), (F.col("rate") - whole).alias("chance"), *keys)

    settled = rows.where("chance = 0")
    pending = rows.where("chance > 0")
    counts = {r["source"]: r["n"] for r in totals}
    while True:
        blocks = {name: -(-n // block_rows) for name, n in counts.items()}
        last = all(n <= 1 for n in blocks.values())
        flown = stored(balanced(pending, blocks, last), "mixture")
        settled = settled.unionByName(flown.where("chance in (0, 1)"))
        if last:
            break
        pending = flown.where("chance > 0 and chance < 1")
        counts = {name: 2 * n for name, n in blocks.items()}
    return settled.withColumn("copies", (F.col("copies") + F.col("chance")).cast("long")).drop("chance")


def balanced(rows: DataFrame, blocks: dict[str | None, int], land: bool) -> DataFrame:
    """``rows`` after one flight in each of the given number of ``blocks`` per source."""
    order = F.xxhash64("doc_id", "size")
    table = rows.sparkSession.createDataFrame(list(blocks.items()), "_source string, _blocks long")
    dealt = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumns({"_order": order, "_block": F.pmod(order, F.greatest("_blocks", F.lit(1)))}).drop("_blocks")

    def fly(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_order", "doc_id", "size"])
        seed = int(group["_order"].iloc[0]) & 0xFFFFFFFF
        group["chance"] = cube_flight(group["chance"].to_numpy(), group["size"].to_numpy(), seed, land)
        return group.drop(columns=["_order", "_block"])

    return dealt.groupBy("source", "_block").applyInPandas(fly, rows.schema)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    rows = mixture(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with ``copies``: how often each is taken, and its ``size``,
    ``source_size``, ``target`` and ``taken`` words. A column of ``docs`` with one of these
    names gives way.

    Rows are told apart by a number that is written with them first, so rows without
    ``doc_id`` and repeated rows are taken as often as the mix says, like any other. An
    empty table gives no rows."""
    added = ("copies", "size", "source_size", "target", "taken")
    docs = docs.select(*(quoted(name) for name in docs.columns if name.lower() not in added))
    row = free_name(docs, "row")
    numbered = with_row_numbers(docs, row)
    drawn_by = F.coalesce("doc_id", F.xxhash64("source", "text"))
    taken = mixture(numbered.withColumn("doc_id", drawn_by), keys=[row]).where("copies > 0")
    taken = taken.select(row, "copies", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
    return numbered.join(taken, row).drop(row)
