"""Aligning the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tidewater.llm.pieces import processor
from tidewater.llm.tables import stored
from tidewater.llm.tokens import byte_characters, load
from tidewater.llm.words import slices

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: ASCII that ends a run of Latin letters for both tokenizers; an apostrophe may go on with it.
_ENDS = r"\x00-\x1F!-&(-@\[-`{-\x7F"
#: Words with the spaces and other characters before them. Both tokenizers always break between two.
_WORDS = re.compile(rf" *[^ {_LATIN}]*[{_LATIN}]+(?:[^ {_ENDS}{_LATIN}][^ {_LATIN}]*[{_LATIN}]*)*| *[^ {_LATIN}]+| +")
_LETTERS = re.compile(rf" [{_LATIN}]+")
#: Where other white space comes before a space, the next word may depend on it.
_OTHER_SPACE = re.compile(r"[^\S ] ")
_AFTER_WORDS = re.compile(r"(?<=\S)(?= +[^ ])")


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _lengths(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(map(len, lists), np.int64, len(lists))


class AlignedWords(dict):
    """How the tokens of both tokenizers lie against each other, once for each distinct word.

    A word's value holds the number of tokens A and B, its groups as text, and its links; it is
    None if either tokenizer does not give the word's own bytes. New words are aligned many at
    a time. Words not seen lately go at twice ``limit`` words.
    """

    def __init__(self, definition: str, model: bytes, limit: int = 50_000):
        super().__init__()
        # The tokenizer's own copy: special tokens' strings in a text are ordinary text here.
        self.a, self.b = Tokenizer.from_str(load(definition).to_str()), processor(model)
        self.a.encode_special_tokens = True
        characters = {c: b for b, c in enumerate(byte_characters())}
        as_bytes = lambda token: bytes(map(characters.__getitem__, token))
        self.a_bytes = {i: as_bytes(token) for token, i in self.a.get_vocab(False).items()}
        # The same merges in the same order, for a library that joins the tokens of many words in one call.
        merges = json.loads(definition)["model"]["merges"]
        tokens = dict.fromkeys([*characters, *("".join(pair.split() if isinstance(pair, str) else pair) for pair in merges)])
        self.merged = tiktoken.Encoding("merges", pat_str=" [^ ]+", mergeable_ranks={as_bytes(t): i for i, t in enumerate(tokens)}, special_tokens={})
        self.a_ids = np.array([self.a.token_to_id(t) for t in tokens])
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.b.id_to_piece, ids))]
        self.sizes = np.zeros((2, max(max(self.a_bytes) + 1, len(ids))), np.int64)
        self.sizes[0, list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.sizes[1, : len(ids)] = [len(t) for t in self.b_bytes]
        # An id as text, followed by a comma, by the bar after A's ids or by a group's end.
        self.names = [f"{i}{end}" for i in range(self.sizes.shape[1]) for end in ",|;"]
        self.name_sizes = np.array(list(map(len, self.names)))
        self.limit, self.aside = limit, {}

    def _align(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, str, bytes]]:
        """The values of words, given all ids A, then all ids B, and how many of each a word has.

        A and B must cover the same bytes.
        """
        side = np.repeat([0, 1], counts.sum(0))
        sizes = self.sizes[side, ids]
        ends = np.cumsum(sizes)
        ends[side == 1] -= ends[-1] // 2
        starts = ends - sizes
        # A group ends where the next token starts at or after all ends so far.
        order = np.lexsort((side, starts))
        reach = np.maximum.accumulate(ends[order])
        group = np.cumsum(np.r_[0, starts[order][1:] >= reach[:-1]])
        order = order[np.lexsort((side[order], group))]
        ids, side = ids[order], side[order]
        turns = np.diff(side, append=0)
        names = 3 * ids + np.where(turns > 0, 1, 0) + np.where(turns < 0, 2, 0)
        text = "".join(map(self.names.__getitem__, names.tolist()))
        # Of a group's tokens, only the last of A and the last of B end together.
        links = ids[turns > 0] << 32 | ids[turns < 0]
        stops = np.cumsum(counts.sum(1))
        linked = np.r_[0, np.cumsum(turns < 0)[stops - 1]].tolist()
        stops = np.r_[0, np.cumsum(self.name_sizes[names])[stops - 1]].tolist()
        links = links.tobytes()
        for k, (n_a, n_b) in enumerate(counts.tolist()):
            yield n_a, n_b, text[stops[k] : stops[k + 1]], links[8 * linked[k] : 8 * linked[k + 1]]

    def _encode_a(self, letters: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids A of all words, and how many each has. A never splits a space and ``letters``."""
        ids = self.a_ids[self.merged.encode_ordinary("".join(letters))].astype(np.int64)
        word_ends = np.cumsum([len(word.encode()) for word in letters])
        counts = np.diff(np.searchsorted(np.cumsum(self.sizes[0, ids]), word_ends, "right"), prepend=0)
        rest = [self.a.encode(word, add_special_tokens=False).ids for word in others]
        return np.r_[ids, _flat(rest)], np.r_[counts, _lengths(rest)]

    def _encode_b(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids B of all words, and how many each has."""
        # A letter before the word keeps the library from putting a space there; its token goes.
        found = self.b.encode([f"a{word}" for word in words], num_threads=1)
        counts = _lengths(found)
        return np.delete(_flat(found), np.cumsum(counts) - counts), counts - 1

    def learn(self, words: set[str]) -> None:
        """Take up all of ``words``; they stay at least until the next call."""
        if len(self) > self.limit:
            self.aside = dict(self)
            self.clear()
        new = words.difference(self)
        for word in new.intersection(self.aside):
            self[word] = self.aside[word]
        new.difference_update(self)
        if not new:
            return
        letters = list(filter(_LETTERS.fullmatch, new))
        others = list(new.difference(letters))
        new = letters + others
        (a, n_a), (b, n_b) = self._encode_a(letters, others), self._encode_b(new)
        covered = lambda table, ids: b"".join(map(table.__getitem__, ids.tolist()))
        whole = "".join(new).encode()
        if not covered(self.a_bytes, a) == whole == covered(self.b_bytes, b):
            self.update(dict.fromkeys(new))
            parts = zip(new, np.split(a, np.cumsum(n_a)), np.split(b, np.cumsum(n_b)))
            right = np.array([covered(self.a_bytes, x) == word.encode() == covered(self.b_bytes, y) for word, x, y in parts])
            new = [word for word, fits in zip(new, right) if fits]
            a, b, n_a, n_b = a[np.repeat(right, n_a)], b[np.repeat(right, n_b)], n_a[right], n_b[right]
        if new:
            self.update(zip(new, self._align(np.r_[a, b], np.c_[n_a, n_b])))


@functools.lru_cache(maxsize=1)
def aligned_words(definition: str, model: bytes) -> AlignedWords:
    """The words of two tokenizers, kept by a worker from task to task."""
    return AlignedWords(definition, model)


def _words(text: str) -> list[str]:
    text = f" {text}"
    return _AFTER_WORDS.split(text) if _OTHER_SPACE.search(text) else _WORDS.findall(text)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tokens A and B of every whole text, cut into the smallest groups that cover equal bytes.

    A is a byte-level tokenizer given by the text of its file, B a sentencepiece model given by
    its bytes. Both encode a space and the text, without special tokens. Columns: doc_id, n_a
    and n_b (tokens), ``groups`` (their ids, as in ``5,6|7;8|9,10``) and ``links``: for every
    group its last two tokens, which end together, as 2^32 times A's id plus B's.

    A text that is NULL or empty has no tokens, nor has one whose bytes a tokenizer does not
    give back. Repeated rows are aligned each. Other columns are ignored. No shuffle is needed.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    none = (0, 0, "", b"")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligned_words(*shared.value)
        for batch in slices(batches, 1 << 20):
            texts = [_words(text) if text else [] for text in batch["text"].to_pylist()]
            table.learn(set(chain.from_iterable(texts)))
            rows = []
            for words in texts:
                found = list(map(table.__getitem__, words))
                if not found or None in found:
                    rows.append(none)
                    continue
                a, b, groups, links = zip(*found)
                rows.append((sum(a), sum(b), "".join(groups)[:-1], b"".join(links)))
            a, b, groups, links = zip(*rows)
            offsets = np.cumsum([0, *map(len, links)]) // 8
            links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))
            columns = [batch["doc_id"], pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()), links]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, n_a bigint, n_b bigint, groups string, links array<bigint>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its links held against how often each pair of ids is linked anywhere.

    ``links`` gives way to n_links, n_best (links whose pair is linked as often as any with
    the same B id) and count_sum (the pairs' counts, summed over the document's links). The
    rows are stored once, as they are read twice.

    The counts go to every task. They don't grow with the texts: linked tokens end together, so
    the shorter one is an ending of the longer one, and each token has few endings.
    """
    spark = aligned.sparkSession
    aligned = stored(aligned, "aligned-tokens", "zstd")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toPandas().sort_values("link")
    best = counts.groupby(counts["link"] & 0xFFFFFFFF)["n"].transform("max") == counts["n"]
    shared = spark.sparkContext.broadcast((counts["link"].to_numpy(np.int64), np.c_[best, counts["n"]].astype(np.int64)))
    rest = [c for c in aligned.columns if c != "links"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, values = shared.value
        for batch in slices(batches, text="links"):
            links = batch["links"]
            ends = np.cumsum(np.r_[0, links.value_lengths().to_numpy()])
            sums = np.zeros((len(ends) + ends[-1] - batch.num_rows, 2), np.int64)
            np.cumsum(values[np.searchsorted(pairs, links.flatten().to_numpy())], axis=0, out=sums[1:])
            found = np.diff(sums[ends], axis=0)
            columns = [*(batch[c] for c in rest), pa.array(np.diff(ends)), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())]
            yield pa.RecordBatch.from_arrays(columns, [*rest, "n_links", "n_best", "count_sum"])

    schema = StructType([*aligned.select(*rest).schema, *(StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum"))])
    return aligned.select(*rest, "links").mapInArrow(weigh, schema)
