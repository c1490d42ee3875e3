"""Quality filter with a decision list of readable threshold rules learned from labels."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.storage import free_name
from rillflow.llm.text_stats import labelled_sample, ratios, text_stats
from rillflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Most labelled documents that rules are learned from.
MAX_LABELLED = 20_000


class Condition(NamedTuple):
    """``stat`` (a position in the list of statistics) lies above or at most at ``bound``."""

    stat: int
    above: bool
    bound: float

    def holds(self, stats: np.ndarray) -> np.ndarray:
        return (stats[:, self.stat] > self.bound) == self.above


Rule = list[Condition]


def covered(rule: Rule, stats: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(stats) for c in rule] or [np.ones(len(stats), bool)])


def precision(bad: np.ndarray) -> float:
    """Share of bad documents, drawn towards one half where there are few."""
    return (bad.sum() + 1) / (len(bad) + 2)


def grow(stats: np.ndarray, bad: np.ndarray, bounds: list[np.ndarray]) -> Rule:
    """Add the condition with the best information gain until only bad documents are left."""
    rule: Rule = []
    while not bad.all():
        options = [Condition(s, above, b) for s, at in enumerate(bounds) for b in at for above in (True, False)]

        def gain(c: Condition) -> float:
            inside = bad[c.holds(stats)]
            return inside.sum() * np.log2(precision(inside) / precision(bad)) if inside.any() else 0.0

        best = max(options, key=gain, default=None)
        if best is None or gain(best) <= 1e-9:
            break
        rule.append(best)
        inside = best.holds(stats)
        stats, bad = stats[inside], bad[inside]
    return rule


def prune(rule: Rule, stats: np.ndarray, bad: np.ndarray) -> Rule:
    """The leading conditions that do best on documents that the rule was not grown on."""

    def worth(n: int) -> float:
        inside = bad[covered(rule[:n], stats)]
        return (2 * inside.sum() - len(inside)) / max(1, len(inside))

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]


def thresholds(values: np.ndarray, bad: np.ndarray, n_bounds: int) -> np.ndarray:
    """Midpoints between neighbouring values, next to evenly spaced quantiles of the bad ones."""
    distinct = np.unique(values)
    at = np.searchsorted(distinct, np.quantile(values[bad], np.linspace(0, 1, n_bounds)))
    at = np.unique(np.concatenate([at, at + 1]))
    at = at[(at > 0) & (at < len(distinct))]
    return (distinct[at - 1] + distinct[at]) / 2


def surprise(inside: np.ndarray, rate: float) -> float:
    """How unlikely (in nats) it is to draw documents with this share of bad ones by chance,
    where ``rate`` of all are bad."""
    share, n = inside.mean(), len(inside)
    parts = [(share, rate), (1 - share, 1 - rate)]
    return n * sum(p * np.log(p / q) for p, q in parts if p > 0) if share > rate else 0.0


def learn_rules(
    stats: np.ndarray, bad: np.ndarray, min_precision: float = 0.95, n_bounds: int = 32, max_chance: float = 0.01
) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest,
    set aside what it covers, and go on while rules catch bad documents precisely enough.

    A rule counts if ``min_precision`` of what it covers is bad, and if the best of all
    conditions tried would do as well by chance with odds of ``max_chance`` at most. So a
    few labels are enough for a clear rule, and many don't prove a vague one."""
    rules: list[Rule] = []
    stats, bad = np.asarray(stats, float), np.asarray(bad, bool)
    held = np.arange(len(bad)) % 3 == 2
    while (bad & ~held).any() and (bad & held).any() and not bad.all():
        bounds = [thresholds(s, bad[~held], n_bounds) for s in stats[~held].T]
        rule = grow(stats[~held], bad[~held], bounds)
        if not rule:
            break
        rule = prune(rule, stats[held], bad[held])
        inside = covered(rule, stats)
        tried = 2 * sum(map(len, bounds)) * len(rule)
        if not bad[inside].any() or bad[inside].mean() < min_precision:
            break
        if surprise(bad[inside], bad.mean()) < np.log(tried / max_chance):
            break
        rules.append(rule)
        stats, bad, held = stats[~inside], bad[~inside], held[~inside]
    return rules


def verdict(rules: list[Rule], stats: list[Column]) -> Column:
    """One ordered conditional expression: false at the first rule that holds, else true."""
    result = F
    for rule in rules:
        tests = [stats[c.stat] > c.bound if c.above else stats[c.stat] <= c.bound for c in rule]
        result = result.when(reduce(Column.__and__, tests), F.lit(False))
    return result.otherwise(True) if rules else F.lit(True)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def judged(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, name: str = "_judged") -> DataFrame:
    """``docs`` with a struct ``name`` of the text's counts, ``base_failed`` and ``kept``.

    Texts of under ``MIN_WORDS`` words, or with over ``MAX_REPEAT_PERCENT`` percent of
    words in repeated three-word windows, fail at once; null and empty texts are among
    them. Rules learned from labelled texts that don't fail decide on the others; without
    labels of both kinds there are no rules and these are kept. Repeated rows get equal
    results; an empty table gives no rows.
    """
    stats, quality = labelled_sample(
        docs, labels, max_labelled, lambda counts: ~base_failed(counts["n_words"], counts["n_repeat_words"])
    )
    rules = learn_rules(stats, quality == 0)
    counts = F.col(name)
    failed = base_failed(counts["n_words"], counts["n_repeat_words"])
    kept = ~failed & verdict(rules, list(ratios(counts).values()))
    found = docs.withColumn(name, text_stats("text"))
    return found.withColumn(name, counts.withField("base_failed", failed).withField("kept", kept))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return found.select("doc_id", *(F.col("_judged")[n].alias(n) for n in names))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    name = free_name(docs, "judged")
    return judged(docs, read_table(spark, data_dir, "labels"), name=name).where(F.col(name)["kept"]).drop(name)
