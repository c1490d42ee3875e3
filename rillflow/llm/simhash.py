"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.llm.storage import free_name, groups_in_order, map_arrow, quoted, stored, with_row_numbers
from rillflow.sources.tables import read_table

FANOUT = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included, with A-Z in
    lower case. A text with fewer words is one shingle; one without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        some = (b" ".join(words[i : i + shingle_words]) for i in range(at, min(n, at + 65536)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in some), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long, the 64 bits as a signed number) of each row."""

    def convert(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        found = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
        yield {"doc_id": batch.column("doc_id"), "fingerprint": np.array(found, np.uint64).view(np.int64)}

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, fingerprint long", convert)


def block_keys(codes: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Keys of which two fingerprints within ``max_bits`` share at least one: the 64 bits
    are cut into ``2 * max_bits`` blocks, and each key holds half of them."""
    n = max(2, 2 * max_bits)
    bounds = [64 * i // n for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]
    for i, chosen in enumerate(combinations(masks, n - max_bits)):
        mixed = (codes & np.uint64(sum(chosen))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
        yield (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, whose neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(keys: np.ndarray, codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs with equal key and at most ``max_bits`` differing bits.

    Codes must be sorted by key, then Gray rank. Runs of ``FANOUT`` codes form the
    lowest nodes, runs of nodes the next level, and so on. A node keeps the bits that all
    its codes share. A search goes down from the top, adds up the differences on bits
    that each level newly fixes, and drops a whole node once they exceed ``max_bits``.
    """
    full = ~np.uint64(0)
    levels = [(codes, np.full(len(codes), full), keys, keys)]
    while len(levels[-1][0]) > FANOUT:
        value, mask, low, high = levels[-1]
        starts = np.arange(0, len(value), FANOUT)
        ones = np.bitwise_and.reduceat(value & mask, starts)
        zeros = np.bitwise_and.reduceat(~value & mask, starts)
        ends = np.append(starts[1:], len(value)) - 1
        levels.append((ones, ones | zeros, low[starts], high[ends]))
    step = 4096
    at = 0
    while at < len(codes):
        query = np.arange(at, min(at + step, len(codes)))
        at += step
        top = len(levels[-1][0])
        q, node = np.repeat(query, top), np.tile(np.arange(top), len(query))
        apart, fixed = np.zeros(len(q), np.uint8), np.zeros(len(q), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            value, mask, low, high = levels[depth]
            apart = apart + np.bitwise_count((codes[q] ^ value[node]) & mask[node] & ~fixed)
            keep = (apart <= max_bits) & (low[node] <= keys[q]) & (keys[q] <= high[node])
            if depth == 0:
                keep &= node > q
                yield q[keep], node[keep]
                break
            q, node, apart, fixed = q[keep], node[keep], apart[keep], mask[node[keep]]
            below = len(levels[depth - 1][0])
            child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            q, apart, fixed = (np.repeat(x, FANOUT) for x in (q, apart, fixed))
            real = child < below
            q, node, apart, fixed = q[real], child[real], apart[real], fixed[real]


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the classes of each pair; a class is named by its least position."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            break
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    return label


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """``a``, ``b``: links that join all ``fingerprint`` values (distinct) within
    ``max_bits`` of each other, through other values where that saves links."""

    def emit(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        own = batch.column("fingerprint").to_numpy()
        for key in block_keys(own.view(np.uint64), max_bits):
            yield {"key": key.view(np.int64), "code": own}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_in_order(batches, "key", 200_000):
            keys, found = table["key"].to_numpy(), table["code"].to_numpy().view(np.uint64)
            _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
            keys, found = keys[n[at] > 1], found[n[at] > 1]
            order = np.lexsort((gray_rank(found), keys))
            keys, found = keys[order], found[order]
            label = np.arange(len(found))
            for a, b in near_pairs(keys, found, max_bits):
                label = merge_labels(label, a, b)
            moved = label != np.arange(len(found))
            ends = [found[moved].view(np.int64), found[label[moved]].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    keyed = map_arrow(codes, "key long, code long", emit)
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Each distinct
    fingerprint is searched once, however many documents carry it. Null and empty texts
    have fingerprint zero and are linked like any other; a repeated row is one more
    document; a component without any ``doc_id`` gets a null id; an empty table gives no
    rows.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = connected_components(near_links(codes.select("fingerprint"), max_bits))
    classes = classes.withColumnRenamed("node", "fingerprint")
    named = codes.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(least, "component").select("fingerprint", "component_id")
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(ids, "fingerprint").select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id, or any of
    them if none has an id. Of repeated rows one stays."""
    row = free_name(docs, "row")
    numbered = with_row_numbers(docs, row)
    texts = numbered.select("text", F.col(row).alias("doc_id"))
    ids = numbered.select(F.col(row).alias("_row"), F.col("doc_id").cast("long").alias("_id"))
    classes = near_duplicates(texts).select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row")
    first = F.min_by("_row", F.struct(F.col("_id").isNull(), "_id", "_row"))
    kept = classes.groupBy("component_id").agg(first.alias(row)).select(row)
    return numbered.join(kept, row, "left_semi").select(*map(quoted, docs.columns))
