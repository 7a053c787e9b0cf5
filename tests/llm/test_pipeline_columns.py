"""Stages that filter or redact documents keep every column and row, whatever the columns are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm import near_dedup, packing, personal_data, quality, toxicity
from tessera.llm.encoding import tokenizer_file

COLUMNS = ["doc_id", "spans", "_row", "_twin", "doc", "text", "whole", "row", "hits", "score", "label", "group", "n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, repeated rows and ids, an empty and a very long text."""
    texts = ["write to ann@example.com", "write to ann@example.com", None, "", "word " * 60_000, "two words", "call +1 555 010 1234 now"]
    ids = [1, 1, 2, 3, 4, None, 1]
    rows = [tuple(i if c == "doc_id" else t if c == "text" else f"{c} of {n}" for c in COLUMNS) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in COLUMNS))


def same_rows(got, want):
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_filters_keep_columns(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).limit(0)
    same_rows(toxicity.keep_clean(docs, toxicity.train_toxicity(docs, labels)), docs)
    same_rows(quality.keep_good(docs, quality.train_quality(docs, labels)), docs)


def test_redaction_changes_the_text_only(docs):
    redacted = F.regexp_replace(F.regexp_replace("text", "ann@example.com", "[email]"), r"\+1 555 010 1234", "[phone]")
    same_rows(personal_data.redact(docs), docs.withColumn("text", redacted))


def test_one_row_of_each_group_stays_whole(docs):
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == COLUMNS
    rows, before = [tuple(r) for r in kept.collect()], {tuple(r) for r in docs.collect()}
    assert set(rows) <= before
    # The null and the empty text are alike, and so are the two mails.
    assert sorted(str(r[COLUMNS.index("text")])[:5] for r in rows if r[COLUMNS.index("text")]) == ["call ", "two w", "word ", "write"]
    assert len(rows) == 5


def test_packing_reads_such_tables(docs):
    assert packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "piece").where("piece = 0").count() == 7


@pytest.mark.parametrize("stage", [personal_data.redact, near_dedup.keep_one_of_each])
def test_empty_tables(docs, stage):
    assert stage(docs.limit(0)).columns == COLUMNS
    assert stage(docs.limit(0)).count() == 0
