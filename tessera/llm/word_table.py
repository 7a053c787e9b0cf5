"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

For tokenizers that drop white space and encode each word alone. Documents are dealt into
blocks; a block's distinct words are encoded once in a shared table, and the ids return to
the words' positions by a join on the block. What is shuffled are packed lists of distinct words
and of word numbers, never texts or one row per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tessera.llm.encoding import kept_in_worker, slices, tokenizer_file
from tessera.plans.tables import table

BLOCK_CHARS = 4_000_000
TABLE_WORDS = 150_000
PORTION_WORDS = 4096


def _tokenizer(path: str) -> Tokenizer:
    made = Tokenizer.from_file(path)
    made.no_truncation()
    made.no_padding()
    return made


def _pieces(path: str) -> pa.Array:
    """The text of every token id."""
    made = _tokenizer(path)
    return pa.array([made.id_to_token(i) for i in range(made.get_vocab_size())])


def _free_unused() -> None:
    """Return what Arrow has freed to the system, as other workers need it while this one waits."""
    pa.default_memory_pool().release_unused()


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal weight side by side."""
    return pa.compress(values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(packed, 4 * n, codec="zstd", asbytes=True)
    return np.frombuffer(raw, "u1").reshape(4, n).T.copy().view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], parts: int):
    """Per block: its number, the document ids, the words of each document, dictionary-coded, and
    the dictionary's order and bounds when dealt into ``parts`` by a hash of the word.

    Words end at ASCII white space only; other white space stays inside a word, where the
    tokenizer treats it as it would in the whole text. An empty text has one empty word.
    """
    number = TaskContext.get().partitionId() << 24
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        for a, b in slices(texts.to_pylist(), BLOCK_CHARS):
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.slice(a, b - a)))
            coded = words.flatten().dictionary_encode()
            part = np.array([crc32(w.encode()) % parts for w in coded.dictionary.to_pylist()])
            order = np.argsort(part, kind="stable")
            yield (number, batch.column(0).slice(a, b - a), np.diff(words.offsets.to_numpy()), coded, order,
                   np.searchsorted(part[order], np.arange(parts + 1)))
            number += 1
            _free_unused()


def _decode(ids: pa.ListArray, tokenizer: str) -> pa.Array:
    """The pieces of each list of ids joined by spaces, looked up in the worker's table of pieces."""
    pieces = kept_in_worker(("pieces", tokenizer), lambda: _pieces(tokenizer))
    return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), pieces.take(ids.flatten())), " ")


def encode_documents(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """The token ids of every document: ``doc_id`` and ``ids``, an array of integers; with ``decoded`` also
    ``text``, as ``decode_documents`` returns it, which saves handing the ids to another Python worker.

    A null text counts as empty and has no ids. Repeated rows stay. ``docs`` is read twice
    and must give its rows in the same order both times, as a stored table does.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, words, order, bounds in _blocks(batches, parts):
            ordered = words.dictionary.take(pa.array(order))
            for part in np.flatnonzero(np.diff(bounds)):
                own = ordered.slice(bounds[part], bounds[part + 1] - bounds[part])
                text = " ".join(own.to_pylist()).encode()
                yield pa.RecordBatch.from_pydict({
                    "part": [part], "block": [block], "size": [len(text)],
                    "words": pa.array([pa.compress(text, codec="zstd", asbytes=True)], pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, known = kept_in_worker(("words", tokenizer), lambda: _tokenizer(tokenizer)), {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = pa.decompress(row["words"], row["size"], codec="zstd", asbytes=True).decode().split(" ")
            if len(known) > TABLE_WORDS:
                known.clear()
            new = [w for w in words if w not in known]
            for a in range(0, len(new), PORTION_WORDS):  # what the tokenizer returns takes far more memory than the ids
                own = new[a:a + PORTION_WORDS]
                known.update(zip(own, [np.array(e.ids, "<u4").tobytes() for e in made.encode_batch_fast(own, add_special_tokens=False)]))
            ids = [known[w] for w in words]
            flat = np.frombuffer(b"".join(ids), "<u4")
            yield pa.RecordBatch.from_pydict({
                "block": [row["block"]], "part": [row["part"]], "n_words": [len(ids)], "n_ids": [len(flat)],
                "sizes": pa.array([_pack(np.fromiter(map(len, ids), "<u4") // 4)], pa.binary()),
                "ids": pa.array([_pack(flat)], pa.binary())})
        known.clear()
        _free_unused()

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, sizes, words, order, _ in _blocks(batches, parts):
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            yield pa.RecordBatch.from_pydict({
                "block": [block], "doc_id": pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([sizes.tolist()], pa.list_(pa.int32())),
                "codes": pa.array([_pack(place[words.indices.to_numpy()])], pa.binary())})

    def restore(entries: pa.Table, texts: pa.Table) -> pa.Table:
        _free_unused()
        rows = sorted(entries.to_pylist(), key=lambda row: row["part"])
        lengths = np.concatenate([_unpack(row["sizes"], row["n_words"]) for row in rows])
        flat = np.concatenate([_unpack(row["ids"], row["n_ids"]) for row in rows]).astype("i4")
        known = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(flat))
        sizes = texts["sizes"].combine_chunks().flatten().to_numpy()
        ids = known.take(pa.array(_unpack(texts["codes"][0].as_py(), int(sizes.sum()))))
        ends = ids.offsets.to_numpy()[np.concatenate([[0], np.cumsum(sizes)])]
        found = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), ids.flatten())
        columns = {"doc_id": texts["doc_id"].combine_chunks().flatten(), "ids": found}
        return pa.table({**columns, "text": _decode(found, tokenizer)} if decoded else columns)

    encoded = (docs.mapInArrow(distinct, "part long, block long, size long, words binary").repartition(parts, "part")
               .mapInArrow(encode, "block long, part long, n_words long, n_ids long, sizes binary, ids binary"))
    coded = docs.mapInArrow(positions, "block long, doc_id array<long>, sizes array<int>, codes binary")
    return (encoded.groupBy("block").cogroup(coded.groupBy("block"))
            .applyInArrow(restore, "doc_id long, ids array<int>" + ", text string" * decoded))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``: the pieces of ``ids`` joined by spaces, as a tokenizer without a decoder
    does. The table of pieces is the vocabulary, whose size is fixed."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decode(batch.column(1), tokenizer)], names=["doc_id", "ids", "text"])
            _free_unused()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode ``documents``: token counts, and digests of the ids (decimal, joined
    by spaces) and of the decoded text."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = encode_documents(table(spark, tables_dir, "documents"), path, decoded=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
