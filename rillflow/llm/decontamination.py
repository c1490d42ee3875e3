"""Find passages of benchmark items in documents by SimHash windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.sources.tables import read_table

SHINGLE = 5
#: Most benchmark items that are held in memory at once; more are searched for in turns.
ITEMS_AT_ONCE = 5_000
FOUND = T.ArrayType(
    T.StructType(
        [T.StructField("item_id", T.LongType()), T.StructField("first_word", T.LongType()), T.StructField("similarity", T.DoubleType())]
    )
)


class Window(NamedTuple):
    """An item's words from ``start``, as many as its length class has."""

    item: int
    start: int


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class WordHashes(dict[bytes, int]):
    """Hash of each word, worked out when the word is first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def word_bits(words: list[bytes], known: WordHashes, longest: int) -> np.ndarray:
    """Running number of ones per hash bit before each word; row ``i`` covers ``i`` words.

    The numbers may wrap around: differences over up to ``longest`` words stay right."""
    kind = np.uint16 if longest < 2**16 else np.uint32
    hashes = np.fromiter(map(known.__getitem__, words), "<u8", len(words))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(words) + 1, 64), kind)
    np.cumsum(bits, axis=0, dtype=kind, out=sums[1:])
    return sums


def window_prints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each ``size`` neighbouring words."""
    ones = sums[size:] - sums[:-size]
    return np.packbits(ones > size // 2, axis=1, bitorder="little").view("<u8").ravel()


def similarity(a: list[bytes], b: list[bytes]) -> float:
    """Shared weight over all weight of the word shingles, each weighted by its count."""
    x, y = (Counter(tuple(w[i : i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))) for w in (a, b))
    return (x & y).total() / (x | y).total()


class ItemIndex:
    """Benchmark items by the SimHash of windows of their own size.

    Sizes are rounded down to classes, each twice the one before, and an item is cut to the
    first and the last window of its class. Fingerprints are cut into one block more than the
    bits that may differ, so that every fingerprint within ``max_bits`` equals an item's in a
    whole block; a table per block tells which values occur."""

    def __init__(self, items: list[tuple[int, str]], max_bits: int, least: float) -> None:
        self.items = [(item_id, words_of(text)) for item_id, text in items]
        self.max_bits, self.least = max_bits, least
        bounds = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
        self.blocks = [(np.uint64(lo), np.uint64((1 << (hi - lo)) - 1)) for lo, hi in zip(bounds, bounds[1:])]
        self.classes: dict[int, tuple[np.ndarray, list[Window], list[np.ndarray]]] = {}
        members: dict[int, list[tuple[int, Window]]] = {}
        for i, (_, words) in enumerate(self.items):
            if words:
                size = len(words) if len(words) < 15 else 15 * 2 ** int(np.log2(len(words) / 15))
                prints = window_prints(word_bits(words, WordHashes(), size), size)
                for start in {0, len(words) - size}:
                    members.setdefault(size, []).append((int(prints[start]), Window(i, start)))
        for size, found in members.items():
            prints = np.array([p for p, _ in found], np.uint64)
            tables = []
            for shift, mask in self.blocks:
                table = np.zeros(int(mask) + 1, bool)
                table[(prints >> shift) & mask] = True
                tables.append(table)
            self.classes[size] = prints, [w for _, w in found], tables

    def search(self, text: str | None, known: WordHashes) -> list[dict[str, object]]:
        """Items of which the text holds a passage that is similar enough, each at its best place."""
        words = words_of(text)
        best: dict[int, tuple[float, int]] = {}
        sums = word_bits(words, known, max(self.classes, default=0))
        for size, (prints, windows, tables) in self.classes.items():
            if len(words) < size:
                continue
            own = window_prints(sums, size)
            near = np.zeros(len(own), bool)
            for (shift, mask), table in zip(self.blocks, tables):
                near |= table[(own >> shift) & mask]
            for at in np.flatnonzero(near).tolist():
                for w in np.flatnonzero(np.bitwise_count(prints ^ own[at]) <= self.max_bits).tolist():
                    item, start = windows[w]
                    item_id, wanted = self.items[item]
                    first = max(0, at - start)
                    alike = similarity(wanted, words[first : first + len(wanted)])
                    if alike >= self.least:
                        best[item_id] = max(best.get(item_id, (0.0, 0)), (alike, -first))
        return [{"item_id": i, "first_word": -at, "similarity": s} for i, (s, at) in sorted(best.items())]


def benchmark_passages(text: Column, items: DataFrame, max_bits: int = 3, least: float = 0.8) -> Column:
    """Array of ``item_id``, ``first_word`` and ``similarity`` of the benchmark passages in ``text``.

    Words count in lower case. Null and empty texts hold none; items without words or id are
    never found; an item id given twice is one item. Items are a stated query set: they are
    read in slices of bounded size, and each slice is held against all texts.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    slices = max(1, -(-items.count() // ITEMS_AT_ONCE) * 2 - 1)
    found = []
    for n in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == n)
        index = ItemIndex([tuple(r) for r in part.orderBy("item_id", "text").collect()], max_bits, least)
        found.append(search_with(index)(text))
    return F.concat(*found)


def search_with(index: ItemIndex) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        known = WordHashes()
        return pa.array([index.search(t.as_py(), known) for t in texts], kind)

    return search


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item, place and similarity."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return docs.select("doc_id", F.explode(benchmark_passages(F.col("text"), items)).alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    items = read_table(spark, data_dir, "benchmark")
    return docs.where(F.size(benchmark_passages(F.col("text"), items)) == 0)
