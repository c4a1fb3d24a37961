"""Token counts of whole texts, very long ones included."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.tokens import Chunks, load, splits_at_spaces, word_tokens
from tidewater.llm.words import slices, utf8


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048, chunk: int = 32_768, overlap: int = 256) -> DataFrame:
    """Per document the UTF-8 bytes and the tokens of its text: doc_id, n_bytes, n_tokens
    and over_limit (more than ``limit`` tokens).

    Counts are those of the tokenizer for the whole text without added special tokens; a
    special token's string inside a text counts as that token. ``definition`` is the text
    of a tokenizer file. Texts of more than ``chunk`` bytes are encoded in chunks that
    overlap by ``overlap`` characters or more, so that memory does not grow with the text.

    A NULL text counts as empty. Repeated rows are counted each. No shuffle is needed.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value)
        words = word_tokens(shared.value) if splits_at_spaces(tokenizer) else None
        chunks = Chunks(tokenizer, chunk, overlap)
        for batch in slices(batches):
            texts = [t or b"" for t in utf8(batch.column("text"))]
            counts = [
                len(chunks.encode(t.decode())) if len(t) > chunk
                else len(words.encode(t)) // 4 if words is not None
                else len(tokenizer.encode(t.decode(), add_special_tokens=False).ids)
                for t in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
