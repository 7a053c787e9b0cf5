"""Secret scanning with one deterministic automaton for all rules.

The rules' regular expressions are compiled together: to a nondeterministic automaton, by
subset construction to a deterministic one, and that is minimised. It reads a text once,
backwards, and so reports every position at which some rule's match starts. Few positions
remain, at which the rule's own expression then fixes where the match ends.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.plans.tables import table


@dataclass(frozen=True)
class Rule:
    """``least``: the fewest characters of the pattern's last group, or of the whole match.
    Shorter matches are dropped, but what they cover is not searched again."""

    kind: str
    pattern: str
    least: int = 1


def any_case(word: str) -> str:
    """A pattern for ``word`` with ASCII letters in either case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_KEYS = "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_?key")))
RULES = (
    Rule("assign", f"""(?:{_KEYS})["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
    # Further well-known forms: private key headers, code host and chat tokens, signed web tokens.
    Rule("pem", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 40),
)
BASE_KINDS = ("assign", "access", "hex")


class _Reversed:
    """A nondeterministic automaton for reversed matches.

    Expressions may hold characters, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``.
    """

    def __init__(self) -> None:
        self.free: dict[int, list[int]] = defaultdict(list)  # moves that read nothing
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, pattern: str) -> tuple[int, int]:
        """First and last state for ``pattern``."""
        ends, rest = self._choice(pattern)
        if rest:
            raise ValueError(f"not understood: {rest}")
        return ends

    def _choice(self, text: str) -> tuple[tuple[int, int], str]:
        first, last = self.state(), self.state()
        while True:
            here = after = self.state()
            while text and text[0] not in "|)":
                (a, b), text = self._repeated(text)
                self.free[b].append(here)  # what comes later in the text is read first
                here = a
            self.free[first].append(here)
            self.free[after].append(last)
            if text[:1] != "|":
                return (first, last), text
            text = text[1:]

    def _repeated(self, text: str) -> tuple[tuple[int, int], str]:
        ends, rest = self._atom(text)
        atom = text[:len(text) - len(rest)]
        if many := re.match(r"\{(\d+),\}", rest):
            for _ in range(int(many[1]) - 1):
                a, b = self._atom(atom)[0]
                self.free[ends[1]].append(a)
                ends = ends[0], b
            self.free[ends[1]].append(a)
            return ends, rest[many.end():]
        if rest[:1] and rest[0] in "?*+":
            a, b, first, last = *ends, self.state(), self.state()
            self.free[first] += [a] if rest[0] == "+" else [a, last]
            self.free[b] += [last] if rest[0] == "?" else [last, a]
            return (first, last), rest[1:]
        return ends, rest

    def _atom(self, text: str) -> tuple[tuple[int, int], str]:
        if text[0] == "(":
            ends, rest = self._choice(text[3:] if text.startswith("(?:") else text[1:])
            return ends, rest[1:]
        end = text.index("]", 2) + 1 if text[0] == "[" else 1
        accepted = re.compile(text[:end] if end > 1 else re.escape(text[0]))
        a, b = self.state(), self.state()
        self.reads[a] = frozenset(c for c in range(128) if accepted.fullmatch(chr(c))), b
        return (a, b), text[end:]

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(x for x in seen if x in self.reads or not self.free[x])


def compile_rules(patterns: tuple[str, ...]) -> tuple[bytes, list[list[int]], list[tuple[int, ...]]]:
    """Character classes, transitions and, per state, the rules of which a match starts there.

    The classes map a byte to its column of the transition arrays. State 0 is the first.
    """
    made = _Reversed()
    ends = [made.add(p) for p in patterns]
    columns: dict[tuple, int] = {}
    classes = bytes(columns.setdefault(tuple(c in chars for chars, _ in made.reads.values()), len(columns))
                    for c in range(256))
    sample = [classes.index(k) for k in range(len(columns))]

    begin = made.closure({a for a, _ in ends})
    number, table_, todo = {begin: 0}, [], [begin]
    for states in todo:  # grows while it is read
        row = []
        for c in sample:
            to = made.closure({made.reads[s][1] for s in states if s in made.reads and c in made.reads[s][0]}) | begin
            if to not in number:
                number[to] = len(number)
                todo.append(to)
            row.append(number[to])
        table_.append(row)
    found = [tuple(k for k, (_, b) in enumerate(ends) if b in states) for states in todo]

    groups, n = found, 0  # states stay together while no reading tells them apart
    while len(set(groups)) > n:
        n = len(set(groups))
        ids: dict = {}
        keys = [(groups[s], *(groups[t] for t in row)) for s, row in enumerate(table_)]
        groups = [ids.setdefault(k, len(ids)) for k in keys]
    first = {g: s for s, g in reversed(list(enumerate(groups)))}
    return classes, [[groups[t] for t in table_[first[g]]] for g in range(n)], [found[first[g]] for g in range(n)]


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.exact = [re.compile(r.pattern) for r in rules]
        self.classes, rows, found = compile_rules(tuple(r.pattern for r in rules))
        self.states = [[*row, hits] for row, hits in zip(rows, found)]
        for state, row in zip(self.states, rows):
            state[:-1] = [self.states[t] for t in row]  # a move is then one look-up

    def starts(self, text: str) -> list[tuple[int, tuple[int, ...]]]:
        """Positions at which matches start, ascending, with the rules' numbers."""
        read = text.encode("latin-1", "replace")  # one byte for each character
        state, hits = self.states[0], []
        for at, c in enumerate(reversed(read.translate(self.classes)), 1 - len(read)):
            state = state[c]
            if state[-1]:
                hits.append((-at, state[-1]))
        return hits[::-1]

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """``(start, end, kind)``, leftmost and non-overlapping per rule, by start and rule."""
        ends, out = [0] * len(self.rules), []
        for at, rules in self.starts(text):
            for k in rules:
                if at >= ends[k]:
                    match = self.exact[k].match(text, at)
                    ends[k] = match.end()
                    if len(match[match.lastindex or 0]) >= self.rules[k].least:
                        out.append((at, match.end(), self.rules[k].kind))
        return out


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One compiled scanner per rule set and Python worker."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)`` in characters, end exclusive.

    Every row gives one row. A null or empty text has no spans. Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner(rules).spans
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind:string,start:int,end:int>>")


def span_text(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of each span (of the given kinds), joined by commas."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts of the three base kinds, their digest, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    n = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(n, BASE_KINDS),
                        F.sha2(span_text(F.col("spans"), BASE_KINDS), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
