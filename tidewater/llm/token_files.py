"""Token-id files: Huffman-coded ids in independent blocks, in ascending document order.

A dataset is a folder with two Parquet tables, written by Spark so that a lost executor
leaves no partial file:

* ``codebook``: ``id`` and ``bits``, the length of its canonical Huffman code, from the
  counts of the whole corpus;
* ``blocks``: one row holds whole documents. ``part`` and ``first`` (tokens of the part
  before the block) give its place; ``doc_ids``, ``lengths`` (tokens per document) and
  ``offsets`` (bit position of every 1024th id) are little-endian 64-bit integers;
  ``payload`` holds the codes.

A block is decoded with the codebook alone, and from any of its offsets.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.huffman import Codebook, code_lengths
from tidewater.llm.tables import LARGE_ROWS, small_batches, stored
from tidewater.llm.tokens import load, word_tokens
from tidewater.llm.words import slices, utf8
from tidewater.session import shuffle_partitions

#: Ids between two bit offsets, and the longest code in bits.
EVERY, LONGEST = 1024, 18
_NO_ID = np.iinfo(np.int64).min

_BLOCKS = "part int, first bigint, n_tokens bigint, doc_ids binary, lengths binary, offsets binary, payload binary"


@functools.lru_cache(maxsize=2)
def _codebook(ids: bytes, bits: bytes) -> Codebook:
    return Codebook(np.frombuffer(ids, np.int64), np.frombuffer(bits, np.int64))


def _row(schema: str, values: list) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], types[k]) for v, k in zip(values, kinds)], names)


def _id_blocks(docs: DataFrame, definition: str, end_id: int, kind: str, block_tokens: int) -> DataFrame:
    """Blocks in document order whose payload holds the plain ids, as numbers of ``kind``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(shared.value), np.array([end_id], "<u4").tobytes()
        part, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        tokens: list[bytes] = []

        def block() -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in tokens], "<i8")
            ids = np.frombuffer(b"".join(tokens), "<u4").astype(kind)
            return _row(_BLOCKS, [part, first, size, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), b"", ids.tobytes()])

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                doc_ids.append(_NO_ID if doc_id is None else doc_id)
                tokens.append(words.encode(text or b"") + end)
                size += len(tokens[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    first, size, doc_ids, tokens = first + size, 0, [], []
        if tokens:
            yield block()

    order = F.col("doc_id").asc_nulls_last()
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(shuffle_partitions(docs.sparkSession), order)
    with small_batches(docs.sparkSession):
        return stored(docs.sortWithinPartitions(order, "text").mapInArrow(encode, _BLOCKS), "token-ids", "zstd", LARGE_ROWS)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, block_tokens: int = 1 << 20) -> None:
    """Encode the text of every document and write the ids, each document followed by ``end_id``.

    ``definition`` is the text of a tokenizer file whose tokenizer drops white space. A NULL
    text counts as empty. A NULL doc_id comes last. Rows that repeat a doc_id are kept, in
    the order of their texts. ``path`` must not exist. A block holds about ``block_tokens``
    ids, or one longer document.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(load(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    plain = _id_blocks(docs, definition, end_id, kind, block_tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for payload in batch.column("payload"):
                found = np.bincount(np.frombuffer(payload.as_buffer(), kind), minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], ["id", "n"])

    # One row for each id of the vocabulary at most.
    with small_batches(spark):
        counts = plain.select("payload").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id")
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64), LONGEST)
    spark.createDataFrame(pd.DataFrame({"id": ids, "bits": lengths}), "id bigint, bits bigint").coalesce(1).write.parquet(f"{path}/codebook")
    code = spark.sparkContext.broadcast((ids.tobytes(), lengths.tobytes()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = _codebook(*code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                values = [column[row].as_py() for column in batch.columns]
                payload, offsets = book.pack(np.frombuffer(values[-1], kind), EVERY)
                yield _row(_BLOCKS, [*values[:-2], offsets.astype("<i8").tobytes(), payload])

    with small_batches(spark):
        plain.mapInArrow(pack, _BLOCKS).write.options(**LARGE_ROWS).parquet(f"{path}/blocks", compression="uncompressed")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a dataset, decoded: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, if asked
    for, ``ids``."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    code = spark.sparkContext.broadcast((book["id"].to_numpy(np.int64).tobytes(), book["bits"].to_numpy(np.int64).tobytes()))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row for each file of the dataset.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("first", F.col("first") + F.col("_before")).drop("part", "_before")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = _codebook(*code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                first, n, *parts = (column[row].as_py() for column in batch.columns)
                doc_ids, lengths, offsets = (np.frombuffer(x, "<i8") for x in parts[:3])
                ids = book.unpack(parts[3], offsets, EVERY, n)
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), lengths.tolist())]
                columns = [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(first + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    decoded = placed.select("first", "n_tokens", "doc_ids", "lengths", "offsets", "payload").mapInArrow(decode, schema)
    if with_ids:
        return decoded
    # A few numbers for each document: kept at once, so that the files are read in small batches.
    with small_batches(spark):
        return stored(decoded, "token-digests")
