"""Score documents with a bigram language model of the corpus and stupid backoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.storage import groups_in_order, map_arrow, stored
from rillflow.sources.tables import read_table

BACKOFF = 0.4
#: Words of the documents that are looked up together, and words per partition of the counts.
BLOCK_WORDS = 1 << 20


class WordHashes(dict[bytes, int]):
    """Hash of each word, worked out when the word is first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: equal places of all numbers side by side, compressed."""
    places = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    places = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.frombuffer(places.reshape(8, n).T.tobytes(), "<u8")


def packed_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned numbers, kept as the steps between them."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def coded_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Documents in blocks: ``doc_ids``, their ``sizes`` in words, the hashes of the distinct
    words (``vocabulary``) and the place of each word in it (``codes``)."""

    def block(ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, codes = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = pa.array([[len(t) for t in texts]], pa.list_(pa.int64()))
        columns = [pa.array([ids], pa.list_(pa.int64())), sizes, pa.array([packed_sorted(vocabulary)]), pa.array([packed(codes)])]
        return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "sizes", "vocabulary", "codes"])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, n_words, known = [], [], 0, WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or "").encode().split()
                ids.append(doc_id)
                texts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
                n_words += len(words)
                if n_words >= block_words or len(ids) >= block_words:
                    yield block(ids, texts)
                    ids, texts, n_words, known = [], [], 0, WordHashes()
        if ids:
            yield block(ids, texts)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows = rows.mapInArrow(convert, "doc_ids array<long>, sizes array<long>, vocabulary binary, codes binary")
    return rows.withColumn("block", F.monotonically_increasing_id())


def grams(vocabulary: bytes, codes: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, hash of the pair that it ends, and whether it is the first of its text."""
    words = unpacked_sorted(vocabulary)[unpacked(codes)]
    first = np.zeros(len(words) + 1, bool)
    first[np.cumsum(sizes) - sizes] = True
    pairs = (np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15)) ^ (words >> np.uint64(31))
    pairs = (pairs + words) * np.uint64(0xBF58476D1CE4E5B9)
    return words, pairs ^ (pairs >> np.uint64(32)), first[:-1]


def by_partition(keys: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys`` by the partition that counts them, the partitions met and where each begins."""
    part = keys % np.uint64(n_parts)
    order = np.argsort(part, kind="stable")
    found, begins = np.unique(part[order], return_index=True)
    return order, found.astype(np.int64), begins


def backoff_scores(docs: DataFrame, min_count: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_seen`` and ``score`` for each document id.

    ``score`` is the mean natural logarithm of each word's backoff score. A word pair
    found at least ``min_count`` times in the corpus counts as its share of the uses of its
    first word; any other word, and the first of a text, counts as ``BACKOFF`` times its
    share of all words. Counts cover all documents and are held in tables partitioned by
    hash. The words and pairs of a block of documents are joined to them as one packed row
    per block and partition, each once however often the block repeats it, and summed up
    again per document. Null and blank texts have no words and a null score; rows that share
    an id are scored together; those without one are scored as one document.
    """
    blocks = stored(coded_blocks(docs, block_words), "word_blocks")
    n_all = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    n_parts = n_all // block_words + 1

    def distinct_grams(row: dict[str, object]) -> tuple[np.ndarray, ...]:
        words, pairs, first = grams(row["vocabulary"], row["codes"], np.array(row["sizes"], np.int64))
        keys, at, times = np.unique(np.concatenate([words, pairs[~first]]), return_inverse=True, return_counts=True)
        return keys, times, at, first

    def ask(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            keys, times, *_ = distinct_grams(row)
            order, parts, begins = by_partition(keys, n_parts)
            cut = lambda pack, values: [pack(v) for v in np.split(values[order], begins[1:])] if len(keys) else []
            yield {
                "part": parts,
                "block": np.full(len(parts), row["block"]),
                "keys": pa.array(cut(packed_sorted, keys // np.uint64(n_parts)), pa.binary()),
                "times": pa.array(cut(packed, times), pa.binary()),
            }

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_in_order(batches, "part", 1):
            cuts = np.flatnonzero(np.diff(table["part"].to_numpy())) + 1
            for start, stop in zip([0, *cuts], [*cuts, table.num_rows]):
                own = table.slice(start, stop - start)
                asked = [unpacked_sorted(k) for k in own["keys"].to_pylist()]
                times = np.concatenate([unpacked(t) for t in own["times"].to_pylist()])
                _, at = np.unique(np.concatenate(asked), return_inverse=True)
                totals = np.bincount(at, weights=times)[at].astype(np.int64)
                found = [packed(t) for t in np.split(totals, np.cumsum([len(a) for a in asked])[:-1])]
                columns = [own["block"].combine_chunks(), own["part"].combine_chunks(), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["of", "part", "totals"])

    def score(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            keys, _, at, first = distinct_grams(row)
            order, *_ = by_partition(keys, n_parts)
            totals = np.zeros(len(keys), np.int64)
            answers = sorted(row["answers"] or [], key=lambda a: a["part"])
            totals[order] = np.concatenate([np.zeros(0, np.int64), *(unpacked(a["totals"]).astype(np.int64) for a in answers)])
            word, pair = totals[at[: len(first)]], np.zeros(len(first), np.int64)
            pair[~first] = totals[at[len(first) :]]
            seen = pair >= max(1, min_count)
            before = np.roll(word, 1)
            logs = np.where(seen, np.log(np.maximum(pair, 1) / np.maximum(before, 1)), np.log(BACKOFF * word / max(1, n_all)))
            ends = np.cumsum(row["sizes"])
            begins = ends - row["sizes"]
            sums = [np.append(0, np.cumsum(v)) for v in (seen, logs)]
            yield {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_words": pa.array(row["sizes"], pa.int64()),
                "n_seen": (sums[0][ends] - sums[0][begins]).astype(np.int64),
                "total": sums[1][ends] - sums[1][begins],
            }

    asked = map_arrow(blocks, "part long, block long, keys binary, times binary", ask)
    totals = asked.repartition("part").sortWithinPartitions("part").mapInArrow(count, "of long, part long, totals binary")
    answers = totals.groupBy("of").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    joined = blocks.join(answers, F.col("block") == F.col("of"), "left").drop("of")
    scored = map_arrow(joined, "doc_id long, n_words long, n_seen long, total double", score).groupBy("doc_id")
    sums = scored.agg(F.sum("n_words").alias("n_words"), F.sum("n_seen").alias("n_seen"), F.sum("total").alias("total"))
    return sums.select("doc_id", "n_words", "n_seen", F.expr("try_divide(total, n_words)").alias("score"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return backoff_scores(read_table(spark, data_dir, "documents"))
