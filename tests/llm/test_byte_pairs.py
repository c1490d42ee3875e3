"""Token ids against a public tokenizer library, and exact round trips."""

import os
import random

import tiktoken

from rillflow.llm import byte_pairs

#: Made-up texts with white space, scripts and bytes that split in unusual ways.
ODD = [
    None,
    "",
    " ",
    "\n\n  \t x  ",
    "I'll we've it's 'S don't",
    "<|endoftext|> is plain text",
    "naïve Ünïcode Ελληνικά 中文字符 ١٢٣ 🙂🙃 é",
    "\x00\x1c\x85 ​",
    "a" * 5000,
    "ab" * 3000 + " " * 700 + "1234567890" * 90,
    "=-" * 2000,
]


def library_encoding():
    vocabulary = byte_pairs.read_vocabulary()
    ranks = {token: rank for rank, token in vocabulary.tokens().items()}
    return vocabulary, tiktoken.Encoding("same", pat_str=byte_pairs.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(spark):
    vocabulary, library = library_encoding()
    rng = random.Random(8)
    some = "abcdefghijklmnopqrstuvwxyzéßдж中 \n\t'0123456789.,;-_#ABC "
    texts = dict(enumerate([*ODD, *("".join(rng.choices(some, k=rng.randrange(400))) for _ in range(300))]))
    rows = byte_pairs.encoded(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary)
    found = rows.select("doc_id", "ids", byte_pairs.decoded(rows.ids, vocabulary).alias("bytes")).collect()
    assert {r.doc_id: r.ids for r in found} == {k: library.encode_ordinary(t or "") for k, t in texts.items()}
    assert {r.doc_id: bytes(r.bytes) for r in found} == {k: (t or "").encode() for k, t in texts.items()}


def test_long_texts_are_cut_between_pre_tokens(monkeypatch):
    _, library = library_encoding()
    monkeypatch.setattr(byte_pairs, "SECTION", 7)
    for text in ODD[1:]:
        parts = list(byte_pairs.sections(text))
        assert "".join(parts) == text
        assert [i for part in parts for i in library.encode_ordinary(part)] == library.encode_ordinary(text)


def test_every_token_has_a_slot_of_its_own():
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"abc": 257}
    vocabulary = byte_pairs.Vocabulary(ranks)
    assert sorted(vocabulary.ids) == list(range(258))
    assert all(vocabulary.get(token) == rank for token, rank in ranks.items())
    assert vocabulary.get(b"ba") is None and byte_pairs.Vocabulary({}).get(b"a") is None
    assert byte_pairs.merged_parts(b"ababcc", ranks) == [256, 257, 99]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    vocabulary, library = library_encoding()
    schema = "doc_id long, text string, ids string"
    docs = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (None, "three", None)], schema)
    found = sorted((r.doc_id or 0, r.ids) for r in byte_pairs.encoded(docs, vocabulary).collect())
    assert found == [(0, library.encode_ordinary("three"))] + [(1, library.encode_ordinary("one two"))] * 2
    assert byte_pairs.encoded(docs.limit(0), vocabulary).count() == 0
