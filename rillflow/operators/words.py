"""Word counts: totals, running counts per occurrence, bigrams, case-folded counts and top-k."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's Python code with the tasks that run it, so executors need no
# separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_counts(occurrences: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, count`` over word occurrences. Counting is combined map-side, so a hot
    word costs one partial count per task before the shuffle."""
    return occurrences.groupBy(word_col).agg(F.count(F.lit(1)).alias("count"))


def word_pairs(word_array: Column) -> Column:
    """Array of ``(first, second)`` structs for adjacent words of ``word_array``."""
    return F.arrays_zip(
        F.slice(word_array, 1, F.greatest(F.size(word_array) - 1, F.lit(0))).alias("first"),
        F.slice(word_array, 2, F.greatest(F.size(word_array) - 1, F.lit(0))).alias("second"),
    )


def casefold_word(word: str | None) -> str | None:
    """NFC, then Unicode default full lower-casing, then leading and trailing
    punctuation (general category P) removed. Empty results become None."""
    if word is None:
        return None
    text = unicodedata.normalize("NFC", word).lower()
    start, end = 0, len(text)
    while start < end and unicodedata.category(text[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(text[end - 1]).startswith("P"):
        end -= 1
    return text[start:end] or None


@F.pandas_udf(T.StringType())
def casefold(words: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`casefold_word` (Arrow batches, no per-row round trip)."""
    return words.map(casefold_word)


def casefold_word_counts(counts: DataFrame) -> DataFrame:
    """Fold exact ``word, count`` rows into case-, form- and punctuation-free words.

    Folding runs on distinct words only, after the exact counts are combined, so the
    Python step sees each spelling once however often it occurs.
    """
    folded = counts.select(casefold(F.col("word")).alias("word"), "count").where(F.col("word").isNotNull())
    return folded.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def top_k(counts: DataFrame, k: int, by: str = "count", tie: str = "word") -> DataFrame:
    """First ``k`` rows by ``by`` descending then ``tie`` ascending, with ``rank`` from 1.

    ``orderBy().limit()`` plans as a top-k per task whose ``k`` rows per task are merged
    in a single task; only the final ``k`` rows are ranked.
    """
    order = [F.col(by).desc(), F.col(tie).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *counts.columns)
