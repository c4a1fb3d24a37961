"""Labelled documents for fitting, and scores added to whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import slices, utf8


def remainder(doc_id: str, divisor: int) -> Column:
    """The crc32 of the id's text modulo ``divisor``, by which rows are held out."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, fit_on: Column, rows: int, longest: int | None = None) -> DataFrame:
    """(text, label) of ``rows`` labelled documents at most, drawn by a hash of their ids.

    ``labels`` is narrowed to ``fit_on`` and to labels 0 and 1. With ``longest``, texts of
    more bytes are left out: for callers that bring the texts to the driver.
    """
    known = labels.where(fit_on & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    drawn = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= longest if longest else F.col("text").isNotNull())
    return texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")


def with_scores(docs: DataFrame, scorer: Callable[[], Callable[[list[bytes]], np.ndarray]], column: str = "score") -> DataFrame:
    """``docs`` with a score for each text in ``column``; a column of that name is replaced.

    ``scorer`` makes, once in each task, the function from texts to scores. A NULL text
    scores as an empty one.
    """
    docs = docs.drop(column)
    names = [*docs.columns, column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scorer()
        for batch in slices(batches, 2 << 20):
            found = scores([t or b"" for t in utf8(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))
