"""The encoder's table of words stays small, and so does what is read at a time. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.encoding import TextEncoder, text_parts, tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def test_a_full_table_keeps_only_words_that_are_met_again():
    encoder = TextEncoder(PATH)
    first = encoder.encode(["so said harbour"])
    encoder.words.update((f"filler{i}", b"") for i in range(400_000))
    assert encoder.encode(["so said harbour"]) == first
    assert 0 < len(encoder.words) < 10
    encoder.words.update((f"other{i}", b"") for i in range(400_000))
    assert encoder.encode(["so said harbour"]) == first
    assert len(encoder.words) < 10 and "filler1" not in encoder.before


def test_ids_equal_the_tokenizers_whatever_the_table_holds():
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeéñüßŁőǆ", k=rng.randint(1, 7))) for _ in range(300)]
    tails = ["", ",", ".", "...", "'s", "'ll", "7", "\n", ".\nÉt", "\t", "́", "你", "_", "×", "²"]
    texts = [" ".join(rng.choice(stems) + rng.choice(tails) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    plain, encoder = Tokenizer.from_file(PATH), TextEncoder(PATH, limit=40)
    for a in range(0, len(texts), 20):
        wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts[a:a + 20]]
        assert [memoryview(c).cast("H").tolist() for c in encoder.encode(texts[a:a + 20])] == wanted


def test_parts_hold_every_text_once():
    texts = ["abc", None, "", "é" * 25, "de", "f" * 9, None]
    for column in (pa.array(texts), pa.array(["x", *texts])[1:]):
        parts = list(text_parts(column, 10))
        assert [t for _, part in parts for t in part] == [t or "" for t in texts]
        assert [start for start, _ in parts] == [0, 4, 6]
    assert list(text_parts(pa.array([], pa.string()))) == []
