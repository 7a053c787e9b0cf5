"""Samples of very large tables."""

from __future__ import annotations

from tessera.llm.samples import sampled


def test_tiny_shares_still_pick_some(spark):
    ids = spark.range(50_000_000).withColumnRenamed("id", "doc_id")
    assert 10 <= ids.where(sampled(8e-7)).count() <= 90  # 40 expected
    assert ids.limit(1000).where(sampled(1.0)).count() == 1000
