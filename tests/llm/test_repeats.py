"""Repeated passages against a count of every window."""

import hashlib
import random
from collections import Counter

from rillflow.llm import repeats


def expected(texts, length):
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    for key, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        yield key, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_removes_every_byte_of_repeated_strings(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 9))) for _ in range(2000)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(30, 120))) for _ in range(10)]

    def part():
        if rng.random() < 0.4:
            return rng.choice(passages)[rng.randrange(50) :]
        return " ".join(rng.choices(words, k=rng.randrange(5, 80)))

    texts = {i: " ".join(part() for _ in range(rng.randrange(8))) for i in range(150)}
    texts |= {900: None, 901: "", 902: "a" * 3000, 903: "ab" * 300, 904: "a" * 250 + "b" * 199, 905: "x" * 200, 906: "x" * 199}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeats.without_repeats(docs).toPandas()
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.itertuples()}
    assert got == set(expected(texts, 200))


def test_occurrences_of_one_repeat_share_its_id(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(260))
    docs = spark.createDataFrame([(1, "x1" + passage + "y"), (2, "z2" + passage + "w"), (3, "q3" + passage + "v")], "doc_id long, text string")
    found = repeats.repeated_passages(docs).toPandas()
    assert set(found.groupby("repeat_id").doc_id.nunique()) == {3}


def test_common_passage_is_searched_in_few_pieces(spark):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(900)
    texts = {i: some(300) + passage + some(300) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # Made-up places: a piece that all texts hold, and a key that as many different pieces share.
    places = [(1, i, 0, b"same", b"same") for i in range(60)] + [(2, i, 9, b"%d" % i, b"%d" % i) for i in range(60)]
    places = spark.createDataFrame(places, "key long, doc_id long, start long, piece_id binary, piece binary")
    crowded = repeats.crowded_keys(places, 5)
    assert [(r.key, bytes(r.piece), r.many) for r in repeats.different_pieces(places, crowded).collect()] == [(1, b"same", True)]
    found = [repeats.repeated_passages(docs, 200, most).select("doc_id", "start", "length").collect() for most in (5, 10_000)]
    for rows in found:
        covered = {(r.doc_id, at) for r in rows for at in range(r.start, r.start + r.length)}
        sizes = Counter(doc_id for doc_id, _ in covered)
        removed = {key: n for key, _, n, _, _ in expected(texts, 200)}
        assert sizes == removed and min(removed.values()) >= 900


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    rng = random.Random(7)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(400)
    rows = [(1, some(90) + passage), (1, None), (1, some(500)), (None, passage + some(50)), (None, "x"), (2, same := some(300)), (2, same)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    got = Counter((None if r.doc_id != r.doc_id else int(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.itertuples())
    assert got == Counter((rows[i][0], *rest) for i, *rest in expected({i: text for i, (_, text) in enumerate(rows)}, 200))
