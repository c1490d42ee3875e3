"""Quality rules, classifier and language model on made-up texts."""

import math
import random
from collections import Counter

import numpy as np

from rillflow.llm import language_model, quality_classifier, quality_rules
from rillflow.llm.text_stats import text_counts


def corpus(spark):
    """Made-up texts: every fourth one is junk full of symbols."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(600)]
    docs, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=rng.randrange(60, 200))
        good = i % 4 > 0
        docs.append((i, " ".join(text if good else [w + rng.choice(["#", "$", ""]) for w in text])))
        labels.append((i, int(good)))
    docs += [(1000, None), (1001, ""), (1002, "same old words " * 60), (1002, "same old words " * 60)]
    labels += [(None, 1), (5000, None)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_counts_of_one_text():
    counts = dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), text_counts("é b c\né b c\n\n\nx|y")))
    assert counts == {"n_words": 7, "word_chars": 9, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 6}


def test_rules_reject_junk_and_keep_the_rest(spark):
    docs, labels = corpus(spark)
    found = {r.doc_id: r._judged for r in quality_rules.judged(docs, labels).collect()}
    assert all(found[i].kept == (i % 4 > 0) for i in range(400))
    assert all(found[i].base_failed and not found[i].kept for i in (1000, 1001, 1002))


def test_without_labels_only_the_base_rules_hold(spark):
    docs, labels = corpus(spark)
    found = quality_rules.judged(docs, labels.where("false")).where("_judged.kept = _judged.base_failed")
    assert found.count() == 0


def test_scores_hold_on_documents_that_were_left_out(spark):
    docs, labels = corpus(spark)
    found = quality_classifier.quality_scores(docs, labels).where("held_out and doc_id < 400").collect()
    assert len(found) > 50
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in found]) > 0.95
    plain = quality_classifier.quality_scores(docs, labels.where("false")).collect()
    assert {round(r.score, 9) for r in plain} == {0.5}


def test_language_scores_equal_plain_counts(spark):
    texts = {1: "a b a b c", 2: "a b", 3: "c", 4: None, 5: "a  b\td"}
    words = {k: (t or "").split() for k, t in texts.items()}
    single = Counter(w for ws in words.values() for w in ws)
    pair = Counter(p for ws in words.values() for p in zip(ws, ws[1:]))

    def score(ws):
        parts = []
        for before, word in zip([None, *ws], ws):
            n = pair[before, word]
            parts.append(math.log(n / single[before]) if n >= 2 else math.log(0.4 * single[word] / single.total()))
        return round(sum(parts) / len(parts), 9) if parts else None

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for block_words in (1, 4, 1000):
        rows = language_model.backoff_scores(docs, block_words=block_words).collect()
        assert {r.doc_id: None if r.score is None else round(r.score, 9) for r in rows} == {k: score(ws) for k, ws in words.items()}
        assert {r.doc_id: r.n_words for r in rows} == {k: len(ws) for k, ws in words.items()}


def test_language_scores_of_odd_rows(spark):
    assert language_model.backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 1), (None, "a b", 2), (None, None, 3)], "doc_id long, text string, block int")
    found = {r.doc_id: (r.n_words, r.n_seen) for r in language_model.backoff_scores(docs).collect()}
    assert found == {1: (4, 2), None: (2, 1)}
