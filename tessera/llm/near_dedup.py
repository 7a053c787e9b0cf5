"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is a weighted set of five-word shingles. Each shingle sends arrivals of a Poisson
process whose rate is its weight to random registers, and a register keeps the shingle that
came first. Two texts agree in a register with the probability Jaccard similarity of their
weighted sets. Arrivals later than the last register's first are never drawn. Texts that agree
in all registers of a band are candidates; their exact shingle sets decide.

A text with repeated shingles has two signatures: one in which every distinct shingle weighs 1,
as in the decision, and one in which repeated shingles weigh more. For other texts they are equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.encoding import slices
from tessera.operators.components import connected_components
from tessera.plans.tables import table
from tessera.session import work_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 6
_MARKS = re.compile(r"\W+")
_ELEMENT_BITS = 44


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of many texts: the text's number, the shingle's hash and count; and a
    hash of each text's whole word sequence. Letter case and punctuation do not count. Texts
    of fewer than five words have one shingle, those without words none."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    plain = (_MARKS.sub("", w.lower()) for w in coded.dictionary.to_pylist())
    of_word = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) if w else 0 for w in plain], np.uint64)
    words, offsets = of_word[coded.indices.to_numpy()], split.offsets.to_numpy() - split.offsets[0].as_py()
    some = words != 0  # marks between words are no words
    lengths = np.diff(np.concatenate([[0], np.cumsum(some)])[offsets])
    words, n, k = words[some], len(lengths), SHINGLE_WORDS
    text = np.repeat(np.arange(n), lengths)
    padded = np.zeros(len(words) + (k - 1) * n, np.uint64)
    at = np.arange(len(words)) + (k - 1) * text
    padded[at] = words
    value = np.zeros(len(words), np.uint64)
    for j in range(k):
        value = _mix(value + padded[at + j] + np.uint64(j + 1))
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.zeros(n, np.uint64)
    np.add.at(whole, text, _mix(words + _mix(place.astype(np.uint64) + np.uint64(1))))
    first = place <= np.maximum(0, lengths - k)[text]
    bits = np.uint64(_ELEMENT_BITS)
    keys = np.sort((text[first].astype(np.uint64) << bits) | (value[first] >> (np.uint64(64) - bits)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> bits).astype(int), keys & np.uint64((1 << _ELEMENT_BITS) - 1), counts, _mix(whole)


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int,
               registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The element that arrives first in each register, for ``n`` texts at once (0: none)."""
    times, owners = np.full((n, registers), np.inf), np.zeros((n, registers), np.uint64)
    flat_times, flat_owners = times.ravel(), owners.ravel()
    clock, last, draw = np.zeros(len(text)), np.full(n, np.inf), 0
    while len(text):
        draw += 1
        random = _mix(element * np.uint64(0x9E3779B97F4A7C15) + np.uint64(draw))
        clock = clock - np.log1p(-(random >> np.uint64(11)).astype(float) * 2.0 ** -53) / weight
        to = text * registers + (_mix(random + np.uint64(1)) % np.uint64(registers)).astype(int)
        np.minimum.at(flat_times, to, clock)
        won = flat_times[to] == clock
        flat_owners[to[won]] = element[won]
        active = np.flatnonzero(np.bincount(text, minlength=n))
        last[active] = times[active].max(1)
        going = clock < last[text]
        text, element, weight, clock = text[going], element[going], weight[going], clock[going]
    return owners


def band_hashes(text: np.ndarray, element: np.ndarray, count: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The band hashes of ``n`` texts one after another, and how many each text has: those of its
    plain signature and, if it repeats shingles, those of the weighted one that differ."""
    def banded(owners: np.ndarray) -> np.ndarray:
        owners = owners.reshape(-1, BANDS, BAND_ROWS)
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), owners.shape[:2])
        for row in range(BAND_ROWS):
            bands = _mix(bands + owners[:, :, row])
        return bands

    bands, used = np.zeros((n, 2 * BANDS), np.uint64), np.zeros((n, 2 * BANDS), bool)
    bands[:, :BANDS] = banded(signatures(text, element, np.ones(len(text)), n))
    used[:, :BANDS] = (np.bincount(text, minlength=n) > 0)[:, None]
    repeats = np.bincount(text, count > 1, n) > 0
    own, place = repeats[text], np.cumsum(repeats) - 1
    bands[repeats, BANDS:] = banded(signatures(place[text[own]], element[own], 1 + np.log(count[own]), int(repeats.sum())))
    used[repeats, BANDS:] = bands[repeats, BANDS:] != bands[repeats, :BANDS]
    return bands[used], used.sum(1)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document a key that equal word sequences share, its number of distinct shingles and
    its band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1).to_pylist(), 6_000_000):
                text, element, count, whole = shingle_sets(batch.column(1).slice(a, b - a))
                n = b - a
                bands, lengths = band_hashes(text, element, count, n)
                sizes = np.bincount(text, minlength=n)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, n), "node": whole.view(np.int64), "size": sizes,
                    "bands": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.view(np.int64)))})

    return docs.mapInArrow(sketch, "doc_id long, node long, size long, bands array<long>")


def _shingles(docs: DataFrame) -> DataFrame:
    """``node`` and ``shingles``, 32-bit hashes of the distinct shingles as bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0).to_pylist(), 6_000_000):
                text, element, _, whole = shingle_sets(batch.column(0).slice(a, b - a))
                cuts = np.cumsum(np.bincount(text, minlength=b - a))[:-1]
                yield pa.RecordBatch.from_pydict({
                    "node": whole.view(np.int64),
                    "shingles": pa.array([x.tobytes() for x in np.split(element.astype("<u4"), cuts)], pa.binary())})

    return docs.select("text").mapInArrow(read, "node long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose shingle sets have at least that Jaccard similarity."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), "<u4") for s in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= least * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_shingles"))
    return (pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_shingles", "b_shingles")
            .mapInArrow(verify, "a long, b long"))


def _common(x: list[np.ndarray], y: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each set of ``x`` shares with each set of ``y``."""
    sizes = np.array([len(s) for s in (*x, *y)])
    _, code, n = np.unique(np.concatenate([*x, *y]), return_inverse=True, return_counts=True)
    row, twice = np.repeat(np.arange(len(sizes)), sizes), n > 1
    column = np.where(twice, np.cumsum(twice) - 1, -1)[code]
    total = np.zeros((len(x), len(y)), "f4")
    for a in range(0, int(twice.sum()), width):
        own = (column >= a) & (column < a + width)
        has = np.zeros((len(sizes), width), "f4")
        has[row[own], column[own] - a] = 1
        total += has[:len(x)] @ has[len(x):].T
    return total


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few pairs ``(row, column)`` that connect all that the given matrix connects."""
    pairs, left = [], linked.any(1)
    while left.any():
        rows = np.zeros(len(left), bool)
        rows[np.argmax(left)] = True
        reached = 0
        while rows.sum() > reached:
            reached = rows.sum()
            columns = linked[rows].any(0)
            rows |= linked[:, columns].any(1)
        pairs += [(np.argmax(rows), c) for c in np.flatnonzero(columns)]
        pairs += [(r, np.argmax(linked[r])) for r in np.flatnonzero(rows)]
        left &= ~rows
    return pairs


def _linked_in_blocks(entries: DataFrame, sets: DataFrame, least: float, block: int = 512) -> DataFrame:
    """Links between the outsiders of large buckets and all their members. Both are dealt into
    blocks, a task compares two blocks at a time and returns only what connects them."""
    def link(rows: pa.Table) -> pa.Table:
        lead = rows["lead"].to_numpy()
        node, group = rows["node"].to_numpy(), rows["group"].to_numpy()
        found = [np.frombuffer(x.as_buffer(), "<u4") for x in rows["shingles"].combine_chunks()]
        x, y = np.flatnonzero(lead), np.flatnonzero(~lead)
        pairs = []
        if len(x) and len(y):
            common, sizes = _common([found[k] for k in x], [found[k] for k in y]), np.array([len(f) for f in found])
            alike = common >= least * (sizes[x][:, None] + sizes[y] - common)
            pairs = _spanning(alike & (group[x][:, None] != group[y]))
        return pa.table({"a": pa.array([node[x[i]] for i, _ in pairs], pa.int64()),
                         "b": pa.array([node[y[j]] for _, j in pairs], pa.int64())})

    blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
    own, every = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    known = entries.join(sets, "node")
    leading = known.where("outsider").withColumns({"i": own("outsiders"), "lead": F.lit(True)}).withColumn("j", every("n"))
    others = known.withColumns({"j": own("n"), "lead": F.lit(False)}).withColumn("i", every("outsiders"))
    columns = ("bucket", "i", "j", "lead", "node", "group", "shingles")
    return (leading.select(*columns).unionAll(others.select(*columns)).groupBy("bucket", "i", "j")
            .applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, small: int = 32) -> DataFrame:
    """The duplicate group of every document: ``doc_id``, ``group_id`` (the least id of the
    group) and ``keep``, true for one document of each group.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``similarity``; linked documents share a group. Equal word sequences, also empty
    ones, are one node from the start. In each band's buckets one leader is compared with all
    others, which links large groups of copies at a comparison each. Where a bucket does not
    hang together after that, the members outside its largest group are compared with all
    others, in blocks if there are more than ``small`` members. So no pair of a bucket is left
    out unless it is connected already. Documents with a null id cannot be told apart; they
    have a null group and are kept. Repeated rows share a group, and all rows of the kept id
    are kept.
    """
    spark, root = docs.sparkSession, work_path(docs.sparkSession, "near_dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def compared(entries: DataFrame, leaders: DataFrame) -> DataFrame:
        """Links between ``leaders`` and the other ``entries`` of their buckets."""
        leading = leaders.select("bucket", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("group").alias("a_group"))
        alike = F.least("size", "a_size") >= similarity * F.greatest("size", "a_size")
        pairs = (entries.join(leading, "bucket").where((F.col("group") != F.col("a_group")) & alike)
                 .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
        return _similar(pairs, sets, similarity)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(_sketches(docs.where("doc_id is not null")), "sketches")
    nodes = sketches.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                         F.first("bands").alias("bands"))
    entries = nodes.select("node", "doc_id", "size", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("leader")).where("n > 1")
    buckets = stored(entries.join(shared.drop("n"), "bucket").withColumn("group", F.col("node")), "buckets")
    wanted = buckets.select("doc_id").distinct()
    sets = stored(_shingles(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["node"]), "shingles")
    links = stored(compared(buckets, buckets.where("node = leader")), "links")
    groups = stored(connected_components(links), "groups")

    marked = (buckets.select("bucket", "node", "size").join(groups, "node", "left")
              .withColumn("group", F.coalesce("component", "node")).drop("component"))
    sizes = marked.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    spread = (sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top"))
              .select("bucket", "n", (F.col("n") - F.col("top.n")).alias("outsiders"), F.col("top.group").alias("most")).where("outsiders > 0"))
    open_ = stored(marked.join(spread, "bucket").withColumn("outsider", F.col("group") != F.col("most")), "open")
    few, many = open_.where(F.col("n") <= small), open_.where(F.col("n") > small)
    more = stored(compared(few, few.where("outsider")).unionAll(_linked_in_blocks(many, sets, similarity)), "more_links")
    groups = stored(connected_components(links.unionAll(more)), "all_groups")

    member = (sketches.select("doc_id", "node").join(groups, "node", "left")
              .select("doc_id", F.coalesce("component", "node").alias("group")))
    # Stored, so that Spark can split the join of a large group.
    least = stored(member.groupBy("group").agg(F.min("doc_id").alias("group_id")), "least")
    grouped = member.join(least, "group").select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("keep"))
    return grouped.unionAll(docs.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("group_id"), F.lit(True).alias("keep")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs``, with all columns, for each group of near-duplicates.

    Rows are told apart by a hash of id and text, so null and repeated ids do no harm. Which row
    of a group stays is arbitrary, but the same in every run.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    whole = docs.select(row, F.xxhash64(F.lit(1), "doc_id", "text").alias("twin"), F.struct(*docs.columns).alias("doc"))
    kept = near_duplicates(docs.select(row.alias("doc_id"), "text"), similarity).where("keep")
    return whole.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").dropDuplicates(["row", "twin"]).select("doc.*")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicates(table(spark, tables_dir, "documents"))
