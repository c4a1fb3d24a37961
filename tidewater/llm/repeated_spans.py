"""Removal of long word sequences that an earlier document already has.

The windows of 50 consecutive words are the edges of a De Bruijn graph over all texts. A
window is known by its lowest-hashed run of 12 words, which any text holding the window has
too. Consecutive windows with the same such run form a path, and paths take the place of
single windows, about one for 20 words:

1. Paths whose run occurs in one document only are dropped.
2. Where a run always stands in the same path, the path does not branch: what holds for
   it holds for all its windows, so all occurrences but that in the first document go.
3. Where a run stands in several paths, the graph branches. An occurrence whose whole path
   is in an earlier document goes as well. For the others, the first document of each
   path, the windows are looked up one by one at their places in the text.

Only paths, the few windows of step 3 and the texts themselves are shuffled. Sequences are
compared by two 64-bit hashes, that of the path or window and that of its run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import Sequences, WordHashes, signed, slices, utf8

_LAST = np.iinfo(np.int64).max


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class _Windows:
    """The windows of one text and the hash of each one's lowest run."""

    def __init__(self, values: np.ndarray, window: int, run: int):
        self.sequences, self.window = Sequences(values), window
        self.run = _lowest(self.sequences.grams(run), window - run + 1)

    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run, path, start and number of windows of every path."""
        start = np.flatnonzero(np.r_[True, self.run[1:] != self.run[:-1]])
        end = np.r_[start[1:], len(self.run)]
        return self.run[start], self.sequences.hashes(start, end + (self.window - 1)), start, end - start


def remove_repeats(docs: DataFrame, window: int = 50, run: int = 12) -> DataFrame:
    """What is left of each text without the words that repeat an earlier document.

    A word goes if it is in a window of ``window`` consecutive words that also occurs in a
    document with a smaller doc_id. Windows are judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space)
    and kept (those words). A NULL text has no words, a NULL doc_id comes after all others,
    and rows that repeat a doc_id don't remove each other's words.
    """
    source = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("content"), "text")

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in slices(batches, 4 << 20):
            found = []
            for i, text in enumerate(utf8(batch.column("text"))):
                values = words.of((text or b"").split())
                if len(values) >= window:
                    parts = _Windows(values, window, run).paths()
                    found.append((*parts, np.full(len(parts[0]), i)))
            if found:
                by_run, path, start, count, row = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [signed(by_run), signed(path), batch.column("doc").take(pa.array(row)), batch.column("content").take(pa.array(row)), pa.array(start, pa.int32()), pa.array(count, pa.int32())],
                    ["run", "path", "doc", "content", "start", "count"],
                )

    every = stored(source.select("doc", "content", "text").mapInArrow(paths, "run bigint, path bigint, doc bigint, content bigint, start int, count int"), "paths")
    runs = every.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("path").alias("a"), F.max("path").alias("b"))
    shared = stored(runs.where("first < last").select(F.col("run").alias("_run"), "first", (F.col("a") != F.col("b")).alias("branches")), "runs")
    repeated = stored(every.join(shared, F.col("run") == F.col("_run")).drop("_run"), "repeated-paths")

    place = ["doc", "content", "start", "count"]
    straight = repeated.where("not branches and first < doc").select(*place)
    branching = repeated.where("branches")
    firsts = stored(branching.groupBy("run", "path").agg(F.min("doc").alias("earliest")), "path-firsts").toDF("_run", "_path", "earliest")
    placed = stored(branching.join(firsts, (F.col("run") == F.col("_run")) & (F.col("path") == F.col("_path"))).select("run", "earliest", *place), "branching-paths")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in slices(batches, 4 << 20):
            for row, text in enumerate(utf8(batch.column("text"))):
                found = _Windows(words.of(text.split()), window, run)
                at = np.concatenate([np.arange(p["start"], p["start"] + p["count"]) for p in batch.column("places")[row].as_py()])
                doc, content = (np.full(len(at), batch.column(c)[row].as_py()) for c in ("doc", "content"))
                yield pa.RecordBatch.from_arrays(
                    [signed(found.run[at]), signed(found.sequences.hashes(at, at + window)), pa.array(doc), pa.array(content), pa.array(at, pa.int32())],
                    ["run", "window", "doc", "content", "start"],
                )

    looked_up = placed.where("earliest = doc").groupBy("doc", "content").agg(F.collect_list(F.struct("start", "count")).alias("places"))
    single = stored(
        source.select("doc", "content", "text").join(looked_up, ["doc", "content"]).mapInArrow(windows, "run bigint, window bigint, doc bigint, content bigint, start int"),
        "windows",
    )
    known = single.groupBy("run", "window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    known = stored(known.drop("last"), "known-windows").toDF("_run", "_window", "first")
    again = single.join(known, (F.col("run") == F.col("_run")) & (F.col("window") == F.col("_window"))).where("first < doc")

    gone = (
        straight.union(placed.where("earliest < doc").select(*place))
        .union(again.select("doc", "content", "start", F.lit(1).alias("count")))
        .groupBy("doc", "content").agg(F.collect_list(F.struct("start", "count")).alias("gone"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            rows = []
            for text, spans in zip(utf8(batch.column("text")), batch.column("gone")):
                words = (text or b"").split()
                total = len(words)
                if spans.is_valid:
                    start, count = (spans.values.field(c).to_numpy() for c in ("start", "count"))
                    edges = np.bincount(start, minlength=total + 1) - np.bincount(start + count + (window - 1), minlength=total + 1)
                    words = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
                kept = b" ".join(words)
                rows.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(x, k) for x, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns[:3], columns[3].cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.join(gone, ["doc", "content"], "left").select("doc_id", "text", "gone").mapInArrow(
        keep, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept string"
    )
