"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text. The toxic one has the words of toxic
documents that begin in a way which sets these documents apart, so that inflected and
compound words of any language count, not only words that recur whole. The ordinary one has
the same words without their beginnings. Both go on with the same text of documents without
the label. A window of 48 bytes that compresses better with the toxic dictionary holds such a
beginning; windows of ordinary text compress alike with both, as all else is the same. How
many of a document's windows save how much is calibrated to a probability on the labelled
documents.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from tidewater.llm.labelled import labelled_texts, with_scores

#: Bytes of a window and from one window to the next: words of up to 12 bytes are whole in one.
WINDOW, STEP = 48, 36

#: Bytes saved, from which on windows are counted.
_SAVED = (1, 2, 3, 4, 5, 6, 8)
_FEATURES = 2 * len(_SAVED) + 2


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def _telling_beginnings(toxic: list[bytes], ordinary: list[bytes], share: float = 0.025, lift: float = 5.0) -> list[bytes]:
    """Beginnings, of 4 to 12 bytes, of words in a ``share`` of the toxic texts that are ``lift``
    times as frequent there. One that nearly always goes on in the same way is taken longer."""
    found, usual = (Counter(b for t in texts for b in {w[:n] for w in set(t.split()) for n in range(4, min(len(w), 12) + 1)}) for texts in (toxic, ordinary))
    rate = lambda b: found[b] / len(toxic) >= lift * (usual[b] + 1) / (len(ordinary) + 1)
    telling = {b for b, n in found.items() if n >= max(5, share * len(toxic)) and rate(b)}
    shorter = {b[:-1] for b in telling if found[b] >= 0.8 * found[b[:-1]]}
    whole = telling - shorter
    return sorted(b for b in whole if not any(b[:n] in whole for n in range(4, len(b))))


def _dictionaries(toxic: list[bytes], ordinary: list[bytes], size: int) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary, which differ in the telling beginnings alone."""
    telling = set(_telling_beginnings(toxic, ordinary))
    cut = lambda w: next((n for n in range(4, min(len(w), 12) + 1) if w[:n] in telling), 0)
    found = Counter(w for t in toxic for w in set(t.split()) if cut(w))
    words = sorted(found, key=lambda w: (found[w], w))
    usual = _background([b" ".join(w for w in t.split() if not cut(w)) for t in ordinary], size)
    blank = [bytes(cut(w)) + w[cut(w) :] for w in words]
    return b" ".join([b"", *blank, b""]) + usual, b" ".join([b"", *words, b""]) + usual


def _background(texts: list[bytes], size: int) -> bytes:
    """Text for a dictionary of ordinary documents."""
    samples = [t[i : i + 256] for t in texts for i in range(0, len(t), 256)]
    try:
        return zstandard.train_dictionary(size + 512, samples, k=32, d=8, level=3).as_bytes()[-size:]
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(samples)[-size:]


class _Savings:
    """What windows save with the toxic dictionary, summed up for each text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [
            zstandard.ZstdCompressor(
                level=6, write_content_size=False, write_checksum=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for content in (ordinary, toxic)
        ]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Per text whether windows save each number of bytes, the roots of these windows' shares,
        the logarithm of all windows and their mean saving."""
        lengths = np.array([len(t) for t in texts], np.int64)
        windows = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP)), 0)
        owner = np.repeat(np.arange(len(texts)), windows)
        first = np.cumsum(windows) - windows
        start = (np.arange(len(owner)) - first[owner]) * STEP
        out = np.zeros((len(texts), _FEATURES))
        if len(owner):
            base = np.cumsum(lengths) - lengths
            segments = np.stack([base[owner] + start, np.minimum(WINDOW, lengths[owner] - start)], 1).astype(np.uint64)
            data = zstandard.BufferWithSegments(b"".join(texts).lower(), segments.tobytes())
            sizes = [np.fromiter(map(len, c.multi_compress_to_buffer(data)), np.int64, len(owner)) for c in self.compressors]
            saved = sizes[0] - sizes[1]
            most = np.maximum(windows, 1)
            for place, least in enumerate(_SAVED):
                count = np.bincount(owner[saved >= least], minlength=len(texts))
                out[:, place] = count > 0
                out[:, len(_SAVED) + place] = np.sqrt(count / most)
            out[:, -1] = np.bincount(owner, saved, len(texts)) / most
        out[:, -2] = np.log1p(windows)
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_on: Column, rows: int = 6000, background: int = 1 << 16) -> ToxicityModel:
    """Learn from ``rows`` labelled documents at most (labels.toxic) for which ``fit_on`` holds.

    background: bytes of ordinary text in both dictionaries. Without documents of both
    labels every text gets the same score, the share of toxic ones.
    """
    known = labelled_texts(docs, labels, "toxic", fit_on, rows, longest=1 << 18).toPandas().sort_values("doc_id")
    texts, y = [t.encode().lower() for t in known["text"]], known["label"].to_numpy(np.float64)
    toxic, ordinary = ([t for t, label in zip(texts, y) if label == side] for side in (1, 0))
    if not toxic or not ordinary:
        odds = 30.0 if toxic else -30.0
        return ToxicityModel(b"", b"", np.zeros(_FEATURES), np.ones(_FEATURES), np.r_[odds, np.zeros(_FEATURES)])
    usual, telling = _dictionaries(toxic, ordinary, background)
    x = _Savings(usual, telling)(texts)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - centre) / spread]
    weights = np.zeros(_FEATURES + 1)
    for _ in range(30):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-z @ weights))
        slope = z.T @ (p - y) + np.r_[0, weights[1:]]
        weights -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(_FEATURES + 1), slope)
    return ToxicityModel(usual, telling, centre, spread, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic. Empty and NULL texts have a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scorer():
        model = ToxicityModel(*shared.value)
        savings = _Savings(model.ordinary or b" " * 8, model.toxic or b" " * 8)
        return lambda texts: 1 / (1 + np.exp(-(model.weights[0] + (savings(texts) - model.centre) / model.spread @ model.weights[1:])))

    return with_scores(docs, scorer, column)
