"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures of its characters and words, each cut into bins. The
model is a lookup table for each measure and for some pairs of measures; a text's log-odds
are the sum of one entry of each. Tables are learned by cyclic boosting: in every round each
table in turn gets a small step, a tree of two levels fitted to what is left unexplained.
Pairs are chosen by how much a tree on both measures explains after the single ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidewater.llm.labelled import labelled_texts, with_scores
from tidewater.llm.words import slices, utf8

_KINDS = np.full(256, 5)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:!?'\"()-")):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 0

MEASURES = (
    "letters", "capitals", "digits", "spaces", "stops", "symbols", "words", "word length",
    "distinct words", "most frequent word", "words with symbols at their end", "longest word",
    "words in a row that repeat", "distinct lines", "words for each line", "distinct bytes",
)


def measures(text: bytes) -> np.ndarray:
    """The values of ``MEASURES`` for one text; zeros for an empty one."""
    out = np.zeros(len(MEASURES))
    words = text.split()
    if not words:
        return out
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    counts, lines, n = Counter(words), [line for line in text.split(b"\n") if line], len(words)
    out[:6] = np.bincount(_KINDS, seen, 6) / len(text)
    ends = np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8)
    out[6:] = (
        np.log1p(n), (len(text) - seen[[9, 10, 11, 12, 13, 32]].sum()) / n, len(counts) / n, max(counts.values()) / n, (_KINDS[ends] == 5).mean(),
        np.log1p(max(map(len, counts))), sum(map(bytes.__eq__, words[1:], words)) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)), np.count_nonzero(seen),
    )
    return out


class QualityModel(NamedTuple):
    base: float
    cuts: list[np.ndarray]
    tables: list[tuple[tuple[int, ...], np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, x[:, i], "right") for i, cut in enumerate(self.cuts)], 1) if self.cuts else np.zeros((len(x), 0), int)

    def scores(self, x: np.ndarray) -> np.ndarray:
        bins, odds = self.bins(x), np.full(len(x), self.base)
        for measured, table in self.tables:
            odds += table[tuple(bins[:, i] for i in measured)]
        return 1 / (1 + np.exp(-odds))


def _split(slope: np.ndarray, curve: np.ndarray, least: float) -> tuple[float, int]:
    """The best cut of a row of bins by second-order gain, as (gain, first bin of the right side)."""
    left, weight = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    total, all_weight = slope.sum(), curve.sum()
    gain = left**2 / (weight + 1) + (total - left) ** 2 / (all_weight - weight + 1) - total**2 / (all_weight + 1)
    gain[(weight < least) | (all_weight - weight < least)] = 0
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) and gain[at] > 0 else (0.0, 0)


def _tree(slope: np.ndarray, curve: np.ndarray, least: float = 2.0) -> tuple[float, np.ndarray]:
    """A two-level tree over a table of bins: its gain and its value for each bin.

    A table of two measures is cut along one of them first and along the other then.
    """
    step = np.zeros_like(slope)
    best = (0.0, step)
    for axis in range(slope.ndim):
        side, weight = np.moveaxis(slope, axis, 0), np.moveaxis(curve, axis, 0)
        rest = tuple(range(1, slope.ndim))
        gain, cut = _split(side.sum(rest), weight.sum(rest), least)
        value = np.zeros_like(side)
        for part in (slice(0, cut), slice(cut, None)) if cut else (slice(None),):
            along = (lambda a: a[part].sum(0)) if slope.ndim == 2 else (lambda a: a[part])
            more, second = _split(along(side), along(weight), least)
            gain += more
            for leaf in (slice(0, second), slice(second, None)) if second else (slice(None),):
                where = (part, leaf) if slope.ndim == 2 else np.arange(len(side))[part][leaf]
                value[where] = -side[where].sum() / (weight[where].sum() + 1)
        if gain > best[0]:
            best = (gain, np.moveaxis(value, 0, axis))
    return best


def fit_tables(x: np.ndarray, y: np.ndarray, rounds: int = 200, pairs: int = 6, rate: float = 0.1, bins: int = 32) -> QualityModel:
    """Learn the tables from measures ``x`` and labels ``y``."""
    if not len(y) or y.min() == y.max():
        return QualityModel(30.0 if len(y) and y[0] else -30.0, [], [])
    cuts = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(x.shape[1])]
    base = float(np.log(y.mean() / (1 - y.mean())))
    model = QualityModel(base, cuts, [])
    place, odds = model.bins(x), np.full(len(y), base)

    def tree(measured: tuple[int, ...]) -> tuple[float, np.ndarray, np.ndarray]:
        shape = tuple(len(cuts[i]) + 1 for i in measured)
        cell = np.ravel_multi_index(tuple(place[:, i] for i in measured), shape)
        p = 1 / (1 + np.exp(-odds))
        sums = (np.bincount(cell, w, int(np.prod(shape))).reshape(shape) for w in (p - y, p * (1 - p)))
        return (*_tree(*sums), cell)

    def boost(chosen: list[tuple[int, ...]], rounds: int) -> None:
        tables = [np.zeros(tuple(len(cuts[i]) + 1 for i in measured)) for measured in chosen]
        for _ in range(rounds):
            for measured, table in zip(chosen, tables):
                _, step, cell = tree(measured)
                table += rate * step
                odds[:] += rate * step.ravel()[cell]
        model.tables.extend(zip(chosen, tables))

    boost([(i,) for i in range(x.shape[1])], rounds)
    gains = {both: tree(both)[0] for both in combinations(range(x.shape[1]), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs], rounds // 4)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, fit_on: Column, rows: int = 20_000) -> QualityModel:
    """Learn from ``rows`` labelled documents at most (labels.quality) for which ``fit_on`` holds.

    Without documents of both labels every text gets the same score.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [measures(t).tolist() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["id", "label", "x"])

    known = labelled_texts(docs, labels, "quality", fit_on, rows)
    kind = known.schema["label"].dataType.simpleString()
    known = known.mapInArrow(measure, f"id string, label {kind}, x array<double>").toPandas().sort_values("id")
    x = np.stack(known["x"].to_list()) if len(known) else np.zeros((0, len(MEASURES)))
    return fit_tables(x, known["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality. Empty and NULL texts have a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scorer():
        model = QualityModel(*shared.value)
        return lambda texts: model.scores(np.stack([measures(t) for t in texts]))

    return with_scores(docs, scorer, column)
