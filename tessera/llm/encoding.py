"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# A cut before a space is only safe if that space does not stand inside a run of white space.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
# Latin letters and the marks after them; an apostrophe may start a piece of its own.
_LETTERS_MARKS = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\[-`{-~]*)")
# What the tokenizer returns takes far more memory than the ids, so it gets little text at a time.
_PORTION_WORDS, _PORTION_CHARS = 4096, 50_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file below ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each repeated word only once.

    The tokenizer's split pattern never joins a word with what precedes its leading space,
    so texts are cut before their spaces, the distinct words are looked up in a table of words
    met before, and only new words are encoded. Texts with runs of white space are encoded
    whole. The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.

    When the table holds ``limit`` words, a new one is begun. Words of the table before are taken over
    when they are met again, and the others go with it, which bounds the memory.
    """

    def __init__(self, path: str, limit: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # The same merges for words of letters only, which need no split pattern.
        self.letters = Tokenizer.from_str(self.tokenizer.to_str())
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split("\t", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.tab = self.tokenizer.encode("\t", add_special_tokens=False).ids[0]
        self.limit = limit
        self.words: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for a, b in slices(texts, _PORTION_CHARS)
                for e in self.tokenizer.encode_batch_fast(texts[a:b], add_special_tokens=False)]

    def _unknown(self, words: Iterable[str]) -> list[str]:
        """Those of the distinct ``words`` that neither table has. What only the one before has is taken over."""
        missing = [w for w in words if w not in self.words]
        self.words.update((w, self.before[w]) for w in missing if w in self.before)
        return [w for w in missing if w not in self.before]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words, each with a space before it, to the table. Letters and the marks
        after them are encoded apart, as the tokenizer does, so known letters serve again."""
        split = {w: m.groups() for w in words if (m := _LETTERS_MARKS.fullmatch(w))}
        self._add_plain(self.letters, self._unknown({stem for stem, _ in split.values()}))
        marks = list({tail for _, tail in split.values()})
        tails = dict(zip(marks, self._encode(marks)))
        self.words.update({w: self.words[stem] + tails[tail] for w, (stem, tail) in split.items() if tail})
        others = [w for w in words if w not in split]
        odd = {w for w in others if not w or "\t" in w or w[-1].isspace()}
        self._add_plain(self.tokenizer, [w for w in others if w not in odd])
        self.words.update(zip(odd, self._encode([f" {w}" for w in odd])))

    def _add_plain(self, tokenizer: Tokenizer, words: list[str]) -> None:
        """Encode many words as one text with tabs between them, as the tokenizer never joins a tab with
        a word or with the space after it."""
        for start in range(0, len(words), _PORTION_WORDS):
            own = words[start:start + _PORTION_WORDS]
            done = tokenizer.encode_batch_fast([" " + "\t ".join(own)], add_special_tokens=False)
            ids, width = np.array(done[0].ids, self.dtype), self.dtype.itemsize
            raw, tabs = ids.tobytes(), (np.flatnonzero(ids == self.tab) * width).tolist()
            self.words.update(zip(own, [raw[a:b] for a, b in zip([0, *(t + width for t in tabs)], [*tabs, len(raw)])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``self.dtype``."""
        if len(self.words) > self.limit:
            self.before, self.words = self.words, {}
        cut, coded, distinct = _distinct_words(texts)
        firsts = [t.split(" ", 1)[0] for t in texts]
        if any(not c or c.isspace() for c in {w[:1] for w in distinct}):
            whole = [bool(_INNER_SPACE.search(t)) for t in texts]
            firsts = [t if k else first for t, k, first in zip(texts, whole, firsts)]
            cut, coded, distinct = _distinct_words(["" if k else t for t, k in zip(texts, whole)])
        self._learn(self._unknown(distinct))
        pool = pa.array([*map(self.words.__getitem__, distinct), *self._encode(firsts)], pa.large_binary())
        starts, codes = cut.offsets.to_numpy(), coded.indices.to_numpy().copy()
        codes[starts[:-1]] = len(distinct) + np.arange(len(texts))  # first words have no space before them
        _, ends, ids = pool.take(pa.array(codes)).buffers()
        bounds = np.frombuffer(ends, "<i8")[starts].tolist()
        ids = memoryview(ids)
        return [bytes(ids[a:b]) for a, b in zip(bounds, bounds[1:])]


def _distinct_words(texts: list[str]) -> tuple[pa.ListArray, pa.DictionaryArray, list[str]]:
    """Texts cut at their spaces, all the words dictionary-coded, and the dictionary."""
    cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
    coded = cut.flatten().dictionary_encode()
    return cut, coded, coded.dictionary.to_numpy(zero_copy_only=False).tolist()


_kept: dict = {}


def kept_in_worker(key: Hashable, make: Callable):
    """What ``make`` returns, kept by a Python worker from task to task. A worker keeps only the last thing
    asked for, so tables of one operator don't take memory from the next."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def drop_kept() -> None:
    """Free what earlier tasks of this worker kept, before a task that needs much memory itself."""
    _kept.clear()


def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return kept_in_worker(("encoder", path), lambda: TextEncoder(path))


def text_parts(texts: pa.Array, chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Parts of about ``chars`` characters of an Arrow column: the first row's number and the texts, null
    ones as empty. Only one part at a time is held as Python strings."""
    ends, start = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = min(int(np.searchsorted(ends, done + chars)) + 1, len(texts))
        yield start, [t or "" for t in texts.slice(start, end - start).to_pylist()]
        start = end
        pa.default_memory_pool().release_unused()  # other processes of the machine need it


def slices(texts: list[str | None], chars: int = 2_000_000):
    """Ranges ``(start, end)`` over ``texts`` of about ``chars`` characters each."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
