"""Encoding and decoding texts with a sentencepiece model of the merging kind."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tidewater.llm.words import slices

_SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Words that no piece goes beyond: spaces, other characters and Latin letters, in this order.
_WORDS = rf"{_SPACE}*[^{_SPACE}\n{_LATIN}]*[{_LATIN}]+|{_SPACE}*[^{_SPACE}\n{_LATIN}]+|{_SPACE}+|\n"


class _Pairs(dict):
    """Whether two pieces stay as they are next to each other, worked out once for each pair.

    A pair is the left piece times 2^32 plus the right one. The left one is 0, which is no plain
    piece, at the start of a word or after an unknown character.
    """

    def __init__(self, pieces: dict[int, str], costs: dict[str, float]):
        super().__init__()
        self.pieces, self.costs = pieces, costs

    def joined(self, text: str) -> list[str]:
        """``text`` joined up from its characters, best score and then leftmost pair first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = list(map(add, parts, parts[1:]))
            costs = [self.costs.get(pair, np.inf) for pair in pairs]
            best = min(costs)
            if best == np.inf:
                break
            at = costs.index(best)
            parts[at : at + 2] = [pairs[at]]
        return parts

    def __missing__(self, pair: int) -> bool:
        parts = [self.pieces[i] for i in divmod(pair, 1 << 32) if i]
        self[pair] = fits = self.joined("".join(parts)) == parts
        return fits


def piece_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default piece_bpe_32k.model in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    """The library's own processor, loaded once in each worker."""
    return SentencePieceProcessor(model_proto=model)


class PieceEncoder(dict):
    """Exact ids of texts, as 32-bit integers, by backtracking over longest pieces.

    The library joins neighbouring pieces, best score first, until nothing can be joined. The
    result is the only sequence in which every two neighbours, joined up from their characters
    alone, come out as they are. So a word is read from left to right: the longest piece that
    goes with the one before is taken; where none does, the last piece gives way to a shorter
    one. Each position has at most one such sequence before it, so one that has failed is
    marked and never tried again, and the work grows with the length of the word only.

    Texts are encoded word by word if no piece goes beyond a word (``_WORDS``), else in one go.
    Words are kept here; at twice ``limit`` words, those not seen lately go.
    """

    def __init__(self, model: bytes, limit: int = 250_000):
        super().__init__()
        library = processor(model)
        ids = range(library.get_piece_size())
        self.bytes = [i for i in ids if library.is_byte(i)]
        if len(self.bytes) != 256 or library.normalize("ﬁ  Å ") != f"{_SPACE}ﬁ{_SPACE * 2}Å{_SPACE}":
            raise ValueError("only models that keep texts as they are and spell unknown characters in bytes can be used")
        plain = [i for i in ids if i and not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.pairs = _Pairs({i: piece for piece, i in self.ids.items()}, {piece: -library.get_score(i) for piece, i in self.ids.items()})
        self.found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.found.add_word(piece, i)
        self.longest = max(map(len, self.ids))
        self.words = re.compile(_WORDS)
        if any(len(self.words.findall(piece)) > 1 for piece in self.ids):
            self.words = re.compile("(?s).+")
        self.limit, self.aside = limit, {}

    def _search(self, word: str) -> list[int]:
        """The pieces of ``word``; an unknown character is the complement of its code point."""
        whole, fits = self.ids.get(word), self.pairs
        if whole is not None and fits[whole]:
            return [whole]
        ids, reach, most = self.ids, self.found.longest_prefix, self.longest
        failed = bytearray(len(word) + 1)
        taken: list[tuple[int, int]] = []
        at, before, size = 0, 0, reach(word[:most])
        while at < len(word):
            while size:
                piece = ids.get(word[at : at + size])
                if piece is not None and not failed[at + size] and fits[before + piece]:
                    break
                size -= 1
            else:
                if word[at] in ids or failed[at + 1]:
                    failed[at] = 1
                    _, size = taken.pop()
                    at -= size
                    size -= 1
                    before = max(0, taken[-1][0]) << 32 if taken else 0
                    continue
                piece, size = ~ord(word[at]), 1
            taken.append((piece, size))
            at += size
            before = max(0, piece) << 32
            size = reach(word[at : at + most])
        return [piece for piece, _ in taken]

    def __missing__(self, word: str) -> bytes:
        value = self.aside.get(word)
        if value is None:
            ids: list[int] = []
            for piece in self._search(word):
                ids += [piece] if piece >= 0 else [self.bytes[b] for b in chr(~piece).encode()]
            value = array("i", ids).tobytes()
        self[word] = value
        return value

    def encode(self, text: str) -> bytes:
        if len(self) > self.limit:
            self.aside = dict(self)
            self.clear()
            if len(self.pairs) > 4 * self.limit:
                self.pairs.clear()
        return b"".join(map(self.__getitem__, self.words.findall(_SPACE + text.replace(" ", _SPACE)))) if text else b""


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model with its words, kept by a worker from task to task."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """The ids of every whole text, followed by the end id: doc_id, ids (array of int).

    ``model`` holds the bytes of a sentencepiece model of the merging kind; ids are those that
    its library gives. A NULL text counts as empty and has the end id only. Repeated rows are
    encoded each. Other columns are ignored. No shuffle is needed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(shared.value), array("i", [processor(shared.value).eos_id()]).tobytes()
        for batch in slices(batches):
            ids = [encoder.encode(text or "") + end for text in batch["text"].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a further column ``decoded``: the text that the library gives for ``ids``.

    No ids, or a NULL in their place, give an empty text. ``encoded`` must not have a column
    ``decoded`` yet.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="ids"):
            texts = [processor(shared.value).decode(ids) if ids else "" for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
