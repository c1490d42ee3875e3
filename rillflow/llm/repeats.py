"""Passages that occur more than once in a corpus, found with enhanced suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.storage import discard, groups_in_order, map_arrow, stored
from rillflow.sources.tables import read_table

#: Bytes of the short strings by whose smallest hash passages are gathered.
GRAM = 32
#: Most bytes of a text, and most window starts of one piece, handled at once.
CHUNK, MAX_STARTS = 1 << 20, 512
#: What tells the rows of a table apart. Rows that share both have the same repeats.
ROW = ("doc_id", "text_hash")
#: Most different pieces with one key that are searched together.
MAX_PIECES = 10_000


def rolling_hash(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` bytes, put together from halves."""
    spread = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    power, level = 1, spread[data]
    result, done = None, 0
    while True:
        if length & power:
            part = level[done:]
            result = part if result is None else mixed(result[: len(part)], part[: len(result)], 2 * done + 1)
            done += power
        if done == length:
            return result
        level = mixed(level[:-power], level[power:], 2 * power)
        power *= 2


def mixed(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    out = (left ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def pieces(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``key``, ``start``, number of window starts and ``times`` of the pieces of one text.

    A piece is a run of windows of ``length`` bytes with the same smallest hash of a short
    string inside. Equal windows have equal keys, wherever they stand. ``times`` tells how
    often the short string occurs in the piece, which may also repeat windows of its own."""
    found = []
    for at in range(0, len(data) - length + 1, CHUNK):
        grams = rolling_hash(np.frombuffer(data[at : at + CHUNK + length - 1], np.uint8), GRAM)
        least = sliding_min(grams, length - GRAM + 1)
        change = np.flatnonzero(least[1:] != least[:-1]) + 1
        starts, ends = np.append(0, change), np.append(change, len(least))
        long = np.flatnonzero(ends - starts > MAX_STARTS)
        starts = np.unique(np.concatenate([starts, *(np.arange(starts[i], ends[i], MAX_STARTS) for i in long)]))
        n = np.diff(np.append(starts, len(least)))
        keys, ends = least[starts], starts + n + length - GRAM
        times = [np.count_nonzero(grams[s:e] == k) for s, e, k in zip(starts.tolist(), ends.tolist(), keys)]
        found.append((keys, starts + at, n, np.array(times)))
    if not found:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    return tuple(np.concatenate(part) for part in zip(*found))


def common_prefix(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        low, high = (half, high) if a[:half] == b[:half] else (low, half - 1)
    return low


def maximal_repeats(suffixes: list[tuple[bytes, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """``first``, ``last`` and common length of each group of sorted suffixes that repeat at
    least ``length`` bytes and can't all be extended to the left by the same byte.

    The stack holds the open intervals of the tree of common prefixes, with the byte to the
    left of their suffixes, or -1 once these differ. A suffix at the start of its piece has a
    negative byte of its own."""
    stack: list[list[int]] = []  # common length, first suffix, left byte
    for i, (suffix, left) in enumerate(suffixes):
        common = common_prefix(suffixes[i - 1][0], suffix) if i else 0
        first, before = i - 1, suffixes[i - 1][1] if i else -1
        while stack and stack[-1][0] > common:
            size, first, inside = stack.pop()
            if inside == -1:
                yield first, i - 1, size
            if stack and stack[-1][0] >= common:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == inside else -1
            before = inside
        if common >= length:
            if not stack or stack[-1][0] < common:
                stack.append([common, first, before])
            stack[-1][2] = left if stack[-1][2] == left and left >= 0 else -1
    while stack:
        size, first, inside = stack.pop()
        if inside == -1:
            yield first, len(suffixes) - 1, size
        if stack and stack[-1][2] != inside:
            stack[-1][2] = -1


def repeats_in(texts: list[bytes], starts: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Piece, offset, length, id and parent id of the repeated passages within some pieces.

    ``starts`` counts the windows that begin in each piece. Suffixes that can't begin a
    maximal repeat are left out before sorting: those whose first ``length`` bytes are
    unique, or always follow the same byte."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])[:-1]])
    piece = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
    prefix = rolling_hash(data, length)[begin[piece] + offset]
    left = np.where(offset > 0, data[begin[piece] + offset - 1].astype(np.int64), -2 - piece)
    order = np.argsort(prefix, kind="stable")
    prefix, left = prefix[order], left[order]
    same = prefix[1:] == prefix[:-1]
    group = np.concatenate([[0], np.cumsum(~same)])
    turns = np.bincount(group[1:], weights=same & (left[1:] != left[:-1]), minlength=group[-1] + 1)
    chosen = turns[group] > 0
    order, group, left = order[chosen], group[chosen], left[chosen]
    for members in np.split(np.arange(len(order)), np.flatnonzero(np.diff(group)) + 1):
        places = [(int(piece[order[m]]), int(offset[order[m]]), int(left[m])) for m in members]
        places = sorted((texts[p][o:], byte, p, o) for p, o, byte in places)
        nodes = list(maximal_repeats([x[:2] for x in places], length))
        ids = [passage_id(places[first][0][:size]) for first, _, size in nodes]
        parents = [0] * len(nodes)
        below: list[int] = []
        free: list[int] = []
        seen = 0
        owners = []
        for n, (first, last, size) in enumerate(nodes):  # inner groups come before outer ones
            free.extend(range(seen, last + 1))
            seen = max(seen, last + 1)
            while below and nodes[below[-1]][0] >= first:
                parents[below.pop()] = ids[n]
            below.append(n)
            while free and free[-1] >= first:
                owners.append((free.pop(), n))
        for place, n in owners:
            yield *places[place][2:], nodes[n][2], ids[n], parents[n]


def passage_id(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def digest(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


def crowded_keys(places: DataFrame, max_pieces: int) -> DataFrame:
    """Each ``key`` that more than ``max_pieces`` different pieces share."""
    return places.select("key", "piece_id").distinct().groupBy("key").count().where(F.col("count") > max_pieces).select("key")


def different_pieces(places: DataFrame, crowded: DataFrame) -> DataFrame:
    """``piece_id``, ``key``, ``piece`` and ``many`` (it stands in several places) of each
    different piece whose key isn't crowded."""
    kept = places.join(crowded, "key", "left_anti").groupBy("piece_id")
    return kept.agg(F.first("key").alias("key"), F.first("piece").alias("piece"), (F.count(F.lit(1)) > 1).alias("many"))


def repeated_windows(places: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """The repeats in pieces with crowded keys, as single strings of ``length`` bytes."""

    def convert(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for *row, start, piece in zip(*(batch.column(c).to_pylist() for c in (*ROW, "start", "piece"))):
            n = len(piece) - length + 1
            ids = [digest(piece[i : i + length]) for i in range(n)]
            yield {"window": ids, "start": np.arange(start, start + n)} | {c: pa.array([x] * n, pa.int64()) for c, x in zip(ROW, row)}

    chosen = places.join(crowded, "key", "left_semi").select(*ROW, "start", "piece")
    windows = stored(map_arrow(chosen, "window binary, doc_id long, text_hash long, start long", convert), "windows")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    size, parent = F.lit(length).cast("long").alias("length"), F.lit(0).cast("long").alias("parent_id")
    return windows.join(repeated, "window").select(*ROW, "start", size, F.xxhash64("window").alias("repeat_id"), parent)


def row_texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def with_row_data(texts: DataFrame, data: DataFrame, how: str) -> DataFrame:
    """``texts`` with the columns of ``data`` for the same row, rows without id included."""
    other = data.withColumnsRenamed({c: f"_{c}" for c in ROW})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW]
    return texts.join(other, same, how).drop(*(f"_{c}" for c in ROW))


def repeated_passages(docs: DataFrame, length: int = 200, max_pieces: int = MAX_PIECES) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``length`` (bytes), ``repeat_id`` and ``parent_id`` of
    the occurrences of each maximal repeat of at least ``length`` bytes.

    A place is listed with the longest repeat that begins there. ``parent_id`` names the
    shorter repeat that this one begins with, or is 0: all occurrences of a repeat are its
    own and those of the repeats below it. A long repeat is listed as overlapping parts,
    which together cover just the bytes in strings of ``length`` bytes that also start
    elsewhere, in the same text or another. Texts are gathered by keys that equal strings
    share; only pieces whose key occurs more than once are ever moved. Equal pieces are
    searched once, however many texts hold them. At the ends of a common passage pieces
    run on into different texts; where more than ``max_pieces`` different ones share a key,
    their strings of ``length`` bytes are counted one by one instead. Null and short texts
    have no repeats. A repeated row counts as one more text, and so do rows that share a
    ``doc_id`` or have none; ``text_hash`` tells them apart.
    """
    return passages_in(shared_places(docs, length), length, max_pieces)


def shared_places(docs: DataFrame, length: int) -> DataFrame:
    """Each place (``doc_id``, ``text_hash``, ``start``) of a ``piece`` whose key occurs again."""
    texts = row_texts(docs)

    def cut(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for doc_id, text_hash, text in zip(*(batch.column(c) for c in (*ROW, "text"))):
            key, start, n, times = pieces(text.as_py().encode(), length)
            if len(key):
                row = {c: pa.array([x.as_py()] * len(key), pa.int64()) for c, x in zip(ROW, (doc_id, text_hash))}
                yield row | {"key": key.view(np.int64), "start": start, "n": n, "times": times}

    schema = "key long, doc_id long, text_hash long, start long, n long, times long"
    found = stored(map_arrow(texts, schema, cut), "pieces")
    shared = found.groupBy("key").agg(F.sum("times").alias("times")).where("times > 1").select("key")
    wanted = found.join(shared, "key").groupBy(*ROW).agg(F.collect_set(F.struct("start", "n", "key")).alias("pieces"))

    def extract(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for doc_id, text_hash, text, chosen in zip(*(batch.column(c) for c in (*ROW, "text", "pieces"))):
            rows, data = chosen.as_py(), text.as_py().encode()
            found = [data[r["start"] : r["start"] + r["n"] + length - 1] for r in rows]
            own = {k: [r[k] for r in rows] for k in ("key", "start")}
            own |= {c: pa.array([x.as_py()] * len(rows), pa.int64()) for c, x in zip(ROW, (doc_id, text_hash))}
            yield own | {"piece_id": list(map(digest, found)), "piece": found}

    joined = with_row_data(texts, wanted, "inner").select(*ROW, "text", "pieces")
    schema = "key long, doc_id long, text_hash long, start long, piece_id binary, piece binary"
    places = stored(map_arrow(joined, schema, extract), "shared_pieces")
    discard(docs.sparkSession, found)
    return places


def passages_in(places: DataFrame, length: int, max_pieces: int) -> DataFrame:
    """The maximal repeats within the pieces of :func:`shared_places`."""
    crowded = stored(crowded_keys(places, max_pieces), "crowded_keys")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_in_order(batches, "key", 10_000):
            # Two copies stand for any number of them: they have the same repeats.
            own = np.repeat(np.arange(len(table)), 1 + table["many"].to_numpy())
            texts = table["piece"].to_pylist()
            starts = np.array([len(t) - length + 1 for t in texts])
            rows = list(repeats_in([texts[i] for i in own], starts[own], length))
            piece, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            first = np.append(True, own[1:] != own[:-1])[piece]
            columns = [table["piece_id"].combine_chunks().take(pa.array(own[piece[first]])), *(pa.array(c[first]) for c in columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["piece_id", "offset", "length", "repeat_id", "parent_id"]
    pieces_in_order = different_pieces(places, crowded).repartition("key").sortWithinPartitions("key")
    inside = pieces_in_order.mapInArrow(search, "piece_id binary, " + ", ".join(f"{n} long" for n in names[1:]))
    start = (F.col("start") + F.col("offset")).alias("start")
    passages = places.select("piece_id", *ROW, "start").join(inside, "piece_id").select(*ROW, start, *names[2:])
    return passages.unionByName(repeated_windows(places, crowded, length))


def merged(spans: pa.ListScalar) -> tuple[list[int], list[int]]:
    """Begins and ends of the runs that sorted spans (start, length) cover together."""
    if not spans.is_valid or not len(spans.values):
        return [], []
    start, length = (part.to_numpy(zero_copy_only=False) for part in spans.values.flatten())
    reach = np.maximum.accumulate(start + length)
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return start[first].tolist(), reach[np.append(first[1:], len(start)) - 1].tolist()


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``kept`` (binary: the text's bytes outside repeated passages), ``n_bytes``,
    ``n_removed`` and ``n_spans`` of each row; see :func:`repeated_passages`."""
    places = shared_places(docs, length)
    spans = stored(passages_in(places, length, MAX_PIECES).select(*ROW, "start", "length").distinct(), "repeats")
    discard(docs.sparkSession, places)
    spans = spans.groupBy(*ROW).agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"))

    def cut(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
            data, kept, at = text.as_py().encode(), [], 0
            begins, ends = merged(found)
            for begin, end in zip(begins, ends):
                kept.append(data[at:begin])
                at = end
            rest = b"".join([*kept, data[at:]])
            counts = {"n_bytes": [len(data)], "n_removed": [len(data) - len(rest)], "n_spans": [len(begins)]}
            yield {"doc_id": pa.array([doc_id.as_py()], pa.int64()), "kept": [rest]} | counts

    joined = with_row_data(row_texts(docs), spans, "left").select("doc_id", "text", "spans")
    return map_arrow(joined, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long", cut)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes found elsewhere."""
    rows = without_repeats(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
