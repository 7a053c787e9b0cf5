"""Best-fit packing of documents into fixed-length training sequences.

Which lengths share a sequence is planned over the histogram of lengths, so the plan's size
depends on the sequence length only. Documents then take the planned slots by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.encoding import text_encoder, text_parts, tokenizer_file
from tessera.plans.tables import table
from tessera.session import work_path

SEQUENCE_TOKENS = 1024
END_ID = 2
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS = "length long, rank_from long, rank_to long, sequence_from long, offset long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """The token pieces of every document: id, piece number, start, length, CRC-32 of the ids.

    A document's ids end with ``end_id``; a null text counts as empty. Only documents of
    more than ``capacity`` ids are cut: the first piece takes what is left over after
    full pieces. Rows that share a ``doc_id`` are packed separately.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for start, texts in text_parts(batch.column(1)):
                for doc_id, coded in zip(ids[start:start + len(texts)], encoder.encode(texts)):
                    tokens = np.append(np.frombuffer(coded, encoder.dtype), encoder.dtype.type(end_id)).astype("<u4")
                    bounds = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    if len(tokens) <= capacity:
                        bounds = [0, len(tokens)]
                    rows += [(doc_id, k, x, y - x, zlib.crc32(tokens[x:y]))
                             for k, (x, y) in enumerate(zip(bounds, bounds[1:]))]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram ``{length: count}``.

    Returns ``(length, rank_from, rank_to, sequence_from, offset)``: the pieces of that length
    with ranks ``rank_from`` to ``rank_to`` (exclusive) go to as many consecutive sequences,
    at ``offset``. Sequences that are filled alike are handled as one range, so the number
    of slots is bounded by the capacity, whatever the counts.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    free: list[int] = []  # the keys of ranges, ascending
    n_sequences = 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if not ranges[room]:
                insort(free, room)
            ranges[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    free.pop(at)
            else:
                room, first, n = capacity, n_sequences, -(-left // (capacity // length))
                n_sequences += n
            copies = room // length  # best fit fills one sequence before it starts the next
            full = min(n, left // copies)
            for used, each in ((full, copies), (int(full < n), min(copies, left - full * copies))):
                if used and each:
                    for k in range(each):
                        slots.append((length, rank, rank + used, first, capacity - room + k * length))
                        rank += used
                    left -= used * each
                    add(room - each * length, first, used)
                    first, n = first + used, n - used
            add(room, first, n)
    return slots


def rank_within(df: DataFrame, key: str, order: list[str], rows_per_group: int = 500_000) -> DataFrame:
    """Add ``rank``, counting from 0 within each ``key``.

    No key is sorted in one task: rows are dealt to hashed groups of about
    ``rows_per_group`` rows, ranked there, and shifted by the size of the groups before.
    """
    groups = max(1, -(-df.count() // rows_per_group))
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy(key, "_group").count()
    before = Window.partitionBy(key).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(key, "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    local = F.row_number().over(Window.partitionBy(key, "_group").orderBy(*order))
    return (dealt.withColumn("_local", local).join(bases, [key, "_group"])
            .withColumn("rank", F.col("_base") + F.col("_local") - 1).drop("_group", "_local", "_base"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Place every document piece: the columns of ``cut_documents`` plus ``sequence_id`` and
    ``offset``. Sequences are filled from 0 without gaps. No documents give no rows."""
    spark = docs.sparkSession
    stored = work_path(spark, "packing_pieces")
    cut_documents(docs, tokenizer, capacity, end_id).write.parquet(stored)
    pieces = spark.read.schema(_PIECES).parquet(stored)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # <= capacity rows
    slots = spark.createDataFrame(plan_slots(counts, capacity), _SLOTS).alias("s")
    ranked = rank_within(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"]).alias("p")
    taken = ((F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("rank_from"))
             & (F.col("rank") < F.col("rank_to")))
    return ranked.join(F.broadcast(slots), taken).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("sequence_from") + F.col("rank") - F.col("rank_from")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 1024 byte-level BPE tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
