"""Differences between sources against plain SQL."""

import os

import pyarrow as pa
import pytest

from rillflow.llm import source_terms
from tests.duckdb_check import differences, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = source_terms.document_source_divergence(spark, folder)
    assert found.where("part = 'term'").count() > 0
    assert differences(found, duckdb_over(folder), source_terms.SOURCE_DIVERGENCE_SQL) is None


def test_terms_that_share_a_digest_and_small_blocks(spark, data_root, monkeypatch):
    monkeypatch.setattr(source_terms, "CELLS", 500)
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = source_terms.source_divergence(docs, digest_bits=7)
    assert differences(found, duckdb_over(folder), source_terms.SOURCE_DIVERGENCE_SQL) is None


def test_nulls_ties_and_sources_without_terms(spark, table_dir):
    rows = [{"text": t, "lang": g, "source": s, "digest": 1} for t, g, s in [("Éa bB-ba É", "x", "one"), ("bb ba", "x", None)] * 31]
    rows += [{"text": None, "lang": None, "source": "empty"}, {"text": "1 2", "lang": None, "source": None}]
    rows += [{"text": "only " * 9, "lang": "x", "source": "rare"}]
    table_dir("documents", rows, pa.schema([("text", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("digest", pa.int64())]))
    found = source_terms.document_source_divergence(spark, table_dir.dir)
    assert differences(found, duckdb_over(table_dir.dir), source_terms.SOURCE_DIVERGENCE_SQL) is None
    values = {(r.lang, r.source, r.item): r.value for r in found.collect()}
    assert values["", "", "empty"] == 0 and values["x", "one", "Éa"] > 0


def test_empty_table(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    text = "Some words, ÉCOLE and more-words" * 5
    whole = [t for part in source_terms.terms_of(text) for t in part]
    monkeypatch.setattr(source_terms, "SECTION", 3)
    assert [t for part in source_terms.terms_of(text) for t in part] == whole
    assert whole[:5] == [b"some", b"words", "École".encode(), b"and", b"more"]
