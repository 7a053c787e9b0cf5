"""Flat binary token files for training: unsigned ids, 64-bit offsets, memory-mapped reads.

A dataset is a folder with three files per partition, all little-endian:

* ``*.tokens``: the ids of the partition's documents one after another, as unsigned 16-bit
  integers if the vocabulary fits, else 32-bit;
* ``*.offsets``: signed 64-bit, where each document starts within the partition, and the end;
* ``*.docs``: signed 64-bit document ids.

and ``manifest``, a small Parquet table with one row per partition: its files, counts and
``base``, the number of ids in all partitions before it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.encoding import text_encoder, text_parts, tokenizer_file
from tessera.plans.tables import table
from tessera.session import work_path

END_ID = 2
NO_ID = -(1 << 63)  # stands for a null document id in the files
_MANIFEST = "part int, name string, width int, n_docs long, n_tokens long, base long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      partitions: int | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and store the ids in ascending ``doc_id`` order.

    A null text counts as empty, so every document has at least its end id. Rows that share
    a ``doc_id`` are kept as separate documents, ordered by text; null ids come first.
    Other columns are ignored. Each task writes files under a fresh name and the manifest
    lists those of the attempts that succeeded, so a repeated task does no harm.
    ``folder`` must be reachable by all executors (a path or a URI that Arrow can open).
    """
    spark = docs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        at, n_docs, width = 0, 0, encoder.dtype.itemsize
        files = [store.open_output_stream(posixpath.join(root, f"{name}.{kind}"))
                 for kind in ("tokens", "offsets", "docs")]
        tokens, offsets, ids = files
        for batch in batches:
            ids.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            for _, texts in text_parts(batch.column(1)):
                coded = encoder.encode(texts)
                sizes = np.array([len(c) // width + 1 for c in coded], "<i8")
                offsets.write((at + np.cumsum(sizes) - sizes).astype("<i8").tobytes())
                tokens.write(b"".join(x for c in coded for x in (c, end)))
                at, n_docs = at + int(sizes.sum()), n_docs + len(coded)
        offsets.write(np.array([at], "<i8").tobytes())
        for file in files:
            file.close()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()),
            "n_docs": [n_docs], "n_tokens": [at], "base": [0]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text"))
    parts = sorted(ordered.mapInArrow(write, _MANIFEST).collect())  # one row per partition
    bases = np.cumsum([0, *(p.n_tokens for p in parts)])
    rows = [(p.part, p.name, p.width, p.n_docs, p.n_tokens, int(base)) for p, base in zip(parts, bases)]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens``, its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def mapped(name: str, kind: str, dtype: str) -> np.ndarray:
            path = posixpath.join(root, f"{name}.{kind}")
            if isinstance(store, fs.LocalFileSystem):
                return np.frombuffer(pa.memory_map(path).read_buffer(), dtype)
            with store.open_input_file(path) as file:
                return np.frombuffer(file.read_buffer(), dtype)

        for part in (row for batch in batches for row in batch.to_pylist() if row["n_docs"]):
            name = part["name"]
            tokens = mapped(name, "tokens", f"<u{part['width']}")
            offsets, ids = mapped(name, "offsets", "<i8"), mapped(name, "docs", "<i8")
            sizes, first = np.diff(offsets), 0
            while first < len(ids):  # about four million ids at a time
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 4_000_000, "right")) - 1)
                block = tokens[offsets[first]:offsets[last]].astype("<u4").tobytes()
                at = (offsets[first:last + 1] - offsets[first]) * 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[first:last], mask=ids[first:last] == NO_ID),
                    "start": part["base"] + offsets[first:last],
                    "n_tokens": sizes[first:last],
                    "tokens": pa.array([block[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())})
                first = last

    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (manifest.repartition(tasks, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary"))


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as token files and report each document as read back:
    its start, length and the CRC-32 of its ids (little-endian unsigned 32-bit)."""
    folder = work_path(spark, "token_files")
    write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
