"""Benchmark passages in training documents, found with a positional inverted index.

The index is a table of segments. A segment covers some hundred documents and holds, for
each benchmark word, the ascending positions at which it stands (its postings). Segments
are built where the documents are read, so nothing is shuffled, and they stay in the shared
checkpoint folder: a lost executor costs the segments it was reading.

A phrase is looked up from its rarest word, by counts over all documents: the postings of
that word, moved back by its place in the phrase, are the possible starts, and the postings
of the next rarest words thin them out until the phrase stands or no start is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import slices, utf8

#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces.
_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)

_SUMS = "doc bigint, n_words bigint, n_hit bigint, items array<string>, n_items bigint, items_sha256 string, contaminated boolean, near array<string>"
_SEGMENT = "doc_ids binary, contents binary, starts binary, terms binary, counts binary, positions binary"


def benchmark_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORDS).split()


def build_index(docs: DataFrame, terms: dict[bytes, int], segment_words: int = 1 << 20) -> DataFrame:
    """Segments with the postings of ``terms`` (word to number, from 1) in ``docs``.

    ``docs`` has doc (bigint), content (bigint) and text. Between documents one position is
    left free, so that no phrase runs from one into the next.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        held: list[tuple] = []
        size = 0

        def segment() -> pa.RecordBatch:
            doc_ids, contents, found = zip(*held)
            words = np.concatenate([np.append(x, np.int32(0)) for x in found])
            starts = np.cumsum([0] + [len(x) + 1 for x in found])
            known = np.flatnonzero(words)
            positions = known[np.argsort(words[known], kind="stable")]
            terms, counts = np.unique(words[known], return_counts=True)
            columns = (np.array(doc_ids, "<i8"), np.array(contents, "<i8"), starts.astype("<i8"), terms.astype("<i4"), counts.astype("<i8"), positions.astype("<i4"))
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], [c.split()[0] for c in _SEGMENT.split(", ")])

        for batch in slices(batches):
            for doc, content, text in zip(batch.column("doc").to_pylist(), batch.column("content").to_pylist(), utf8(batch.column("text"))):
                words = benchmark_words(text)
                held.append((doc, content, np.fromiter(map(get, words, repeat(0)), np.int32, len(words))))
                size += len(words)
                if size >= segment_words:
                    yield segment()
                    held, size = [], 0
        if held:
            yield segment()

    return stored(docs.mapInArrow(index, _SEGMENT), "postings")


class _Segment:
    def __init__(self, row: list[bytes]):
        self.doc_ids, self.contents, self.starts = (np.frombuffer(x, "<i8") for x in row[:3])
        self.terms, self.counts = np.frombuffer(row[3], "<i4"), np.frombuffer(row[4], "<i8")
        self.positions = np.frombuffer(row[5], "<i4")
        self.ends = np.cumsum(self.counts)

    def postings(self, term: int) -> np.ndarray:
        i = int(np.searchsorted(self.terms, term))
        if i == len(self.terms) or self.terms[i] != term:
            return self.positions[:0]
        return self.positions[self.ends[i] - self.counts[i] : self.ends[i]]


class Phrases(NamedTuple):
    """Distinct phrases of one length, and the items that hold each."""

    words: np.ndarray
    order: np.ndarray
    items: list[list[int]]


def _phrase_starts(segment: _Segment, at: np.ndarray, phrases: Phrases, most: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Start and phrase number of every occurrence. ``at`` has the term at each position."""
    words, order = phrases.words, phrases.order
    rarest = words[np.arange(len(words)), order[:, 0]]
    i = np.minimum(np.searchsorted(segment.terms, rarest), max(len(segment.terms) - 1, 0))
    counts = np.where(segment.terms[i] == rarest, segment.counts[i], 0) if len(segment.terms) else np.zeros(len(words), int)
    found, phrase = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    some = np.flatnonzero(counts)
    # As many phrases at a time as have ``most`` possible starts.
    for part in np.split(some, np.flatnonzero(np.diff(np.cumsum(counts[some]) // most)) + 1) if len(some) else ():
        n = counts[part]
        which = np.repeat(part, n)
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(segment.ends[i[part]] - n, n)
        start = segment.positions[posting].astype(np.int64) - order[which, 0]
        inside = (start >= 0) & (start + words.shape[1] < len(at))
        start, which = start[inside], which[inside]
        for place in range(1, words.shape[1]):
            offset = order[which, place]
            stands = at[start + offset] == words[which, offset]
            start, which = start[stands], which[stands]
        found.append(start)
        phrase.append(which)
    return np.concatenate(found), np.concatenate(phrase)


def _near(segment: _Segment, terms: list[int], within: int) -> np.ndarray:
    """Positions of the first term that have all other terms at most ``within`` words away."""
    at = segment.postings(terms[0]).astype(np.int64)
    for term in terms[1:]:
        if not len(at):
            break
        doc = np.searchsorted(segment.starts, at, "right")
        low, high = np.maximum(at - within, segment.starts[doc - 1]), np.minimum(at + within, segment.starts[doc] - 1)
        postings = segment.postings(term)
        i = np.searchsorted(postings, low)
        at = at[(i < len(postings)) & (np.append(postings, -1)[np.minimum(i, len(postings))] <= high)]
    return at


def _matches(docs: DataFrame, items: list[tuple[str, list[bytes]]], window: int, within: int, summed: bool) -> DataFrame:
    """Per document the stretches of words that ``items`` cover and the items found, or their
    sums, made by the same worker."""
    terms = {w: i + 1 for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    index = build_index(docs, terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for found, n in zip(*(batch.column(c).to_pylist() for c in ("terms", "counts"))):
                totals[np.frombuffer(found, "<i4")] += np.frombuffer(n, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(totals)), pa.array(totals[totals > 0])], ["term", "n"])

    # One row for each benchmark word at most.
    counts = index.select("terms", "counts").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
    frequency = np.zeros(len(terms) + 1, np.int64)
    for term, n in counts:
        frequency[term] = n
    by_length: dict[int, dict[tuple, set[int]]] = {}
    for number, (_, words) in enumerate(items):
        numbers = [terms[w] for w in words]
        length = min(window, len(numbers))
        for start in range(len(numbers) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(tuple(numbers[start : start + length]), set()).add(number)
    phrases = [
        Phrases(w := np.array(list(known), np.int32), np.argsort(frequency[w], axis=1, kind="stable"), [sorted(x) for x in known.values()])
        for known in by_length.values()
    ]
    loose = [(i, sorted({terms[w] for w in words}, key=lambda t: (frequency[t], t))) for i, (_, words) in enumerate(items) if words] if within else []
    shared = docs.sparkSession.sparkContext.broadcast((phrases, [name for name, _ in items], loose))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, names, loose = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                segment = _Segment([column[row].as_py() for column in batch.columns])
                at = np.zeros(int(segment.starts[-1]) + 1, np.int32)
                at[segment.positions] = np.repeat(segment.terms, segment.counts)
                n = len(segment.doc_ids)
                spans: list[list[int]] = [[] for _ in range(n)]
                found: list[set[int]] = [set() for _ in range(n)]
                near: list[set[int]] = [set() for _ in range(n)]
                for group in phrases:
                    starts, which = _phrase_starts(segment, at, group)
                    owner = np.searchsorted(segment.starts, starts, "right") - 1
                    for start, phrase, doc in zip((starts - segment.starts[owner]).tolist(), which.tolist(), owner.tolist()):
                        spans[doc] += (start, start + group.words.shape[1])
                        found[doc].update(group.items[phrase])
                for item, numbers in loose:
                    for doc in set((np.searchsorted(segment.starts, _near(segment, numbers, within), "right") - 1).tolist()):
                        near[doc].add(item)
                named = lambda sets: pa.array([[names[i] for i in s if names[i] is not None] for s in sets], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment.doc_ids), pa.array(segment.contents), pa.array(np.diff(segment.starts) - 1), pa.array(spans, pa.list_(pa.int32())), named(found), named(near)],
                    ["doc", "content", "n_words", "spans", "items", "near"],
                )

    if summed:
        return index.mapInArrow(lambda batches: _summed(match(batches)), _SUMS)
    return index.mapInArrow(match, "doc bigint, content bigint, n_words bigint, spans array<int>, items array<string>, near array<string>")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered words and distinct items of every document."""
    for batch in batches:
        hit = []
        for spans in batch.column("spans"):
            marks = spans.values.to_numpy().reshape(-1, 2)
            if not len(marks):
                hit.append(0)
                continue
            edges = np.bincount(marks[:, 0], minlength=marks.max() + 1) - np.bincount(marks[:, 1], minlength=marks.max() + 1)
            hit.append(int((np.cumsum(edges) > 0).sum()))
        items = [sorted(set(x)) for x in batch.column("items").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"), batch.column("n_words"), pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(map(len, items), pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()), pa.array([n > 0 for n in hit], pa.bool_()),
                pa.array([sorted(set(x)) for x in batch.column("near").to_pylist()], pa.list_(pa.string())),
            ],
            ["doc", "n_words", "n_hit", "items", "n_items", "items_sha256", "contaminated", "near"],
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, within: int = 0, block_bytes: int = 16 << 20
) -> DataFrame:
    """Which words of each document stand in a benchmark passage.

    A passage is ``window`` consecutive words of an item's text, or all words of a shorter
    item. Returns doc_id, n_words, n_hit (words inside any occurrence of a passage), items
    (the item_ids with a passage in the document, sorted as strings), n_items,
    items_sha256 (of those ids, joined by commas), contaminated (n_hit > 0) and near: with
    ``within`` above 0, the item_ids (sorted) all of whose words stand at most that many words
    from one occurrence of their rarest word, in any order.

    NULL texts and texts without words hold and match nothing. An item without item_id
    marks words but is not listed. Rows that repeat a doc_id are judged one by one; exactly
    equal rows give equal results. Benchmark texts of more than ``block_bytes`` bytes are
    taken in blocks of about that size, each against all documents.
    """
    doc = F.col("doc_id").cast("bigint")
    source = docs.select(F.coalesce(doc, F.lit(np.iinfo(np.int64).min)).alias("doc"), F.xxhash64("text").alias("content"), "text")
    texts = benchmark.select(F.col("item_id").cast("string"), "text")
    blocks = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else texts
        items = [(name, benchmark_words(text.encode() if text else None)) for name, text in part.toLocalIterator()]
        matches = _matches(source, items, window, within, blocks == 1)
        found = matches if found is None else found.union(matches)
    if blocks > 1:
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")]
        copies = (F.count(F.lit(1)) / blocks).cast("int").alias("copies")
        found = found.groupBy("doc", "content", "n_words").agg(*lists, copies)
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")
        found = stored(found, "matches").mapInArrow(_summed, _SUMS)

    kind = docs.schema["doc_id"].dataType
    return found.select(F.nullif("doc", F.lit(np.iinfo(np.int64).min)).cast(kind).alias("doc_id"), *found.columns[1:])
