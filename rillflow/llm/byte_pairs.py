"""Byte-level BPE token ids of texts, and the texts that ids stand for."""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.storage import map_arrow
from rillflow.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the published vocabulary cuts texts into pre-tokens, which are encoded one by one.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are cut at once, and different pre-tokens whose ids a task keeps.
SECTION, MAX_KNOWN = 1 << 20, 400_000


class Vocabulary:
    """Token ids by their bytes, in a minimal perfect hash: as many slots as tokens.

    A token's first hash names a group of tokens. The group's seed gives a second hash with
    a slot for each of them that no other token has; a group of one token names its slot
    itself, as a negative seed."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size, self.ranks = len(ranks), ranks
        self.seeds, self.keys, self.ids = [0] * self.size, [b""] * self.size, [-1] * self.size
        groups: dict[int, list[bytes]] = {}
        for token in ranks:
            groups.setdefault(xxhash.xxh64_intdigest(token) % self.size, []).append(token)
        free = set(range(self.size))
        for group, tokens in sorted(groups.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(tokens) == 1:
                slots = [free.pop()]
                self.seeds[group] = -slots[0] - 1
            else:
                seed, slots = 0, []
                while len(set(slots)) < len(tokens) or not free.issuperset(slots):
                    seed += 1
                    slots = [xxhash.xxh64_intdigest(token, seed) % self.size for token in tokens]
                self.seeds[group] = seed
                free.difference_update(slots)
            for slot, token in zip(slots, tokens):
                self.keys[slot], self.ids[slot] = token, ranks[token]

    def get(self, token: bytes) -> int | None:
        if not self.size:
            return None
        seed = self.seeds[xxhash.xxh64_intdigest(token) % self.size]
        slot = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(token, seed) % self.size
        return self.ids[slot] if self.keys[slot] == token else None

    def tokens(self) -> dict[int, bytes]:
        return dict(zip(self.ids, self.keys))


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def merged_parts(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token that isn't in the vocabulary as a whole.

    Its bytes are linked parts at first. The neighbours that form the token of the lowest
    id are joined, the leftmost first, until no two neighbours form a token. A heap holds
    the candidates; one whose parts have changed since is passed over."""
    n, rank_of = len(piece), ranks.get
    before = list(range(-1, n))
    stop = [*range(1, n + 1), -1]  # a part that was joined to another stops at n, where none begins
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = stop[start]
        if stop[middle] != end:
            continue
        stop[start], stop[middle], before[end] = end, n, start
        if start and (rank := rank_of(piece[before[start] : end])) is not None:
            heapq.heappush(heap, (rank, before[start], end))
        if end < n and (rank := rank_of(piece[start : stop[end]])) is not None:
            heapq.heappush(heap, (rank, start, stop[end]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : stop[start]]])
        start = stop[start]
    return ids


class KnownIds(dict):
    """The ids of pre-tokens, as packed 32-bit numbers, looked up when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        whole = self.vocabulary.get(piece)
        ids = merged_parts(piece, self.vocabulary.ranks) if whole is None else [whole]
        packed = self[pre_token] = struct.pack(f"{len(ids)}i", *ids)
        return packed


def sections(text: str) -> Iterator[str]:
    """``text`` in parts of about ``SECTION`` characters. A part ends where white space
    follows something else, which is always the end of a pre-token."""
    at = 0
    while len(text) - at > SECTION and (end := regex.search(r"\S(?=\s)", text, pos=at + SECTION)):
        yield text[at : end.end()]
        at = end.end()
    yield text[at:] if at else text


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` (the token ids of the whole ``text``) of each row.

    Special tokens are ordinary text. Null and empty texts have no ids, each repeated row
    is encoded, a null ``doc_id`` stays null and an empty table gives no rows."""
    split = regex.compile(PRE_TOKEN)
    known = KnownIds(vocabulary)

    def encode(text: str) -> bytes:
        if len(known) > MAX_KNOWN:
            known.clear()
        return b"".join(b"".join(map(known.__getitem__, split.findall(part))) for part in sections(text))

    def convert(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        packed = [encode(text.as_py() or "") for text in batch.column("text")]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        yield {"doc_id": batch.column("doc_id"), "ids": ids}

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, ids array<int>", convert)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of token ids stands for."""
    tokens = vocabulary.tokens()

    @F.arrow_udf("binary")
    def join(rows: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) for row in rows], pa.binary())

    return join(ids)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of its text
    put together again from them."""
    vocabulary = read_vocabulary(tokenizer_dir)
    rows = encoded(read_table(spark, data_dir, "documents"), vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
