"""Identifiers learnt from the words around them. All numbers are made up."""

from __future__ import annotations

from tessera.llm import personal_data


def redacted(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in personal_data.redact(frame).orderBy("doc_id").collect()]


def test_one_word_before_is_enough(spark):
    names = ["".join(chr(97 + (i * k) % 26) for k in (3, 5, 7, 11)) for i in range(1, 25)]
    texts = [f"{n} Tel: +1 555 010 {1000 + i} {n}" for i, n in enumerate(names)]
    got = redacted(spark, [*texts, "someone Tel: 555-0123 whoever", "Tel: 555-0124", "someone Part: 555-0125 whoever",
                           "x run-55501 Tel: 555-0126"])
    assert got[24:] == ["someone Tel: [other] whoever", "Tel: [other]", "someone Part: 555-0125 whoever", "x run-55501 Tel: [other]"]


def test_the_word_after_is_enough(spark):
    names = ["".join(chr(97 + (i * k) % 26) for k in (3, 5, 7, 11)) for i in range(1, 25)]
    texts = [f"{n} +1 555 010 {1000 + i} (mobile) {n}" for i, n in enumerate(names)]
    assert redacted(spark, [*texts, "555-0123 (mobile)", "555-0124 (pieces)"])[24:] == ["[other] (mobile)", "555-0124 (pieces)"]
