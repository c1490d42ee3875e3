"""Near copies, repeated lines, benchmark passages and mixing on small made-up texts."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rillflow.llm import decontamination, mixing, simhash
from rillflow.llm.components import connected_components


def texts_of(rng, n):
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(500)]
    texts = [rng.choices(words, k=rng.randrange(30, 80)) for _ in range(n)]
    for text in texts[: n // 2]:
        copy = list(text)
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(copy)
    return [" ".join(t) for t in texts]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    texts = dict(enumerate([*texts_of(random.Random(3), 200), None, "", "one", "ONE", " "]))
    found = simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 6).toPandas()
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert dict(zip(found.doc_id, found.fingerprint)) == {k: f"{p:016x}" for k, p in prints.items()}
    least = {k: k for k in prints}
    for _ in prints:
        new = {a: min(least[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 6) for a in prints}
        if new == least:
            break
        least = new
    assert dict(zip(found.doc_id, found.component_id)) == least


def test_index_finds_dense_groups():
    codes = np.array(sorted(random.Random(1).sample(range(4000), 1500)), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(a, b) for p in simhash.near_pairs(np.ones_like(codes), codes, 2) for a, b in zip(*map(np.ndarray.tolist, p))}
    assert found == {(i, j) for i in range(1500) for j in range(i + 1, 1500) if int(codes[i] ^ codes[j]).bit_count() <= 2}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, words, n_edits):
    line = list(line)
    for _ in range(n_edits):
        at = rng.randrange(len(line))
        line[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
    return line


def test_benchmark_passages(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(800)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(3, 70)))) for i in range(40)]
    other = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    docs = [(i, f"{other[i]} {items[i][1].upper()} {other[i + 40]}") for i in range(40)]
    docs += [(100 + i, text) for i, text in enumerate(other)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    column = decontamination.benchmark_passages(docs.text, items)
    found = {(r.doc_id, x.item_id) for r in docs.select("doc_id", column.alias("f")).collect() for x in r.f}
    assert found == {(i, i) for i in range(40)}


def test_mixture_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(300)) for i in range(1500)] + [(9000, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mixture(docs, block_rows=100).toPandas()
    again = mixing.mixture(docs, block_rows=100).toPandas()
    key = ["doc_id"]
    assert found.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    assert len(found) == 1501 and found.copies.between(0, 2).all()
    taken = (found.copies * found["size"]).groupby(found.source.fillna("-")).sum()
    assert (taken - found.groupby(found.source.fillna("-")).target.first()).abs().max() < 50


def test_mix_keeps_rows_without_id_and_repeated_rows_apart(spark):
    rows = [(i, "a", "w " * 20) for i in range(40)] + [(7, "a", "w " * 20)] * 3 + [(None, "b", f"x{i} " * 10) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(spark, docs, "").toPandas()
    expected = mixing.mixture(docs).where("copies > 0").toPandas()
    assert len(mixed) == len(expected) and mixed.doc_id.isna().any()
    taken = mixed.groupby("source").taken.sum()
    assert (taken - mixed.groupby("source").target.first()).abs().max() <= 20


def test_targets_share_out_what_small_sources_cannot_take():
    assert mixing.targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.0, 2) == {"a": 20, "b": 190 / 3, None: 380 / 3}
