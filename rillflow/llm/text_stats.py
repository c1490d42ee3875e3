"""Counts that describe the form of a text, for quality rules and classifiers."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_stops",
    "n_shouts",
)
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        earlier = first.setdefault(window, i)
        if earlier != i:
            covered[i : i + 3] = covered[earlier : earlier + 3] = b"\x01\x01\x01"
    return sum(covered)


def text_counts(text: str | None) -> list[int]:
    """The ``COUNTS`` of one text; words are runs of anything but ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return [
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(data.count, (bytes([c]) for c in UPPER))),
        sum(map(data.count, (bytes([c]) for c in DIGITS))),
        text.count(".") + text.count(","),
        text.count("!") + text.count("?"),
    ]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_stats(texts: pa.Array) -> pa.Array:
    """A struct of the ``COUNTS`` of each text; null counts as empty."""
    rows = np.array([text_counts(x.as_py()) for x in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(COUNTS))


def ratios(counts: Column) -> dict[str, Column]:
    """Statistics that don't depend on the length of the text, by name."""

    def per(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "words": F.log1p(counts["n_words"]),
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "n_words"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
        "line_words": F.log1p(per("n_words", "n_lines")),
        "upper": per("n_upper", "word_chars"),
        "digits": per("n_digits", "word_chars"),
        "stops": per("n_stops", "n_words"),
        "shouts": per("n_shouts", "n_words"),
    }


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, wanted: Callable[[Column], Column] = lambda counts: F.lit(True)
) -> tuple[np.ndarray, np.ndarray]:
    """Ratios and ``quality`` of at most ``max_rows`` labelled documents, always the same ones,
    without those whose counts are not ``wanted``.

    Only the chosen labels are sent to the scan of the texts, so their number is bounded."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").alias("_id"), "quality")
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "quality").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    counted = texts.select("doc_id", F.col("quality").cast("double"), text_stats("text").alias("counts"))
    counted = counted.where(wanted(F.col("counts")))
    rows = counted.select("doc_id", "quality", *(c.alias(n) for n, c in ratios(F.col("counts")).items())).toPandas()
    table = rows.sort_values(list(rows.columns)).to_numpy(float)
    return table[:, 2:], table[:, 1]
