"""Encoding texts with a tokenizer file, word by word or in overlapping chunks."""

from __future__ import annotations

import functools
import os
import string
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Characters at which words end for certain, whatever stands around them.
_SPACES = " \t\n\r\x0b\x0c"


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; by default the one called ``name`` in $TOKENIZER_DIR.

    It is read where the job is planned and sent to the executors with it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding, loaded once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words, so that words can be encoded one by one."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return all(ids(a + s + b) == ids(a) + ids(b) for a, b in (("word", "word"), ("x1", ",y"), ("", "word")) for s in (" ", "\n", " \t "))


def byte_characters() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


#: ASCII punctuation that always ends a word of letters; an apostrophe may belong to it.
_PUNCTUATION = string.punctuation.replace("'", "")


class WordTokens(dict):
    """Ids of words as unsigned 32-bit integers, encoded once per distinct word.

    For tokenizers that split at spaces only. Most of an encoding's time goes into normalising
    and splitting the text. Western letters need neither, so a word of these goes straight to
    the tokenizer's model, and punctuation after it is looked up apart. That is done if it
    gives the ids of the full way for ``_SAMPLES``.

    Twice ``limit`` words are kept at most: when the table is full it is set aside, and only
    words seen again come back from there.
    """

    _SAMPLES = ("word", "UPPER", "Écrire", "straße", "señorÑ", "unforeseeablynonsensical")

    def __init__(self, tokenizer: Tokenizer, limit: int = 300_000):
        super().__init__()
        if not splits_at_spaces(tokenizer):
            raise ValueError("the tokenizer keeps white space, so its words can't be encoded apart")
        self.tokenizer, self.limit, self.aside = tokenizer, limit, {}
        self.characters = str.maketrans(dict(enumerate(byte_characters())))
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.direct = all(any(map(str.isalnum, token)) for token in special) and all(
            self._whole(w) == self._letters(w) and self._whole(f"{w}.,!)") == self._whole(w) + self._whole(".,!)") for w in self._SAMPLES
        )

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, text: str) -> list[int]:
        """Ids of letters below U+0130, whose lower case and composed form are simple."""
        text = text.lower()
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.tokenizer.model.tokenize(text)]

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if self.direct:
            letters = text.rstrip(_PUNCTUATION)
            if letters.isalpha() and max(letters) < "\u0130":
                if letters != text:
                    return self[letters.encode()] + self[text[len(letters) :].encode()]
                return array("I", self._letters(text)).tobytes()
        return array("I", self._whole(text)).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        value = self.aside.get(word)
        self[word] = value = self._encode(word) if value is None else value
        return value

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.limit:
            self.aside = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The word table of a tokenizer, kept by a worker from task to task."""
    return WordTokens(load(definition))


class Chunks:
    """Encodes a very long text in overlapping chunks and joins them where they agree.

    Two neighbouring chunks are joined at a position of their overlap that follows a word
    and precedes a space, at which neither has a token that goes on, and before which both
    have the same last token. Tokenizers never join a word to the space after it, so what
    follows does not depend on what came before. When an overlap has no such position it is
    widened, and when the whole chunk has none the chunk itself grows.
    """

    def __init__(self, tokenizer: Tokenizer, chunk: int = 32_768, overlap: int = 256):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, min(overlap, chunk // 2)

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2) + start
        return np.array(found.ids, "<u4"), spans[:, 0], spans[:, 1]

    def _join(self, text: str, left: tuple, right: tuple, start: int, end: int) -> int | None:
        """The last position in (start, end) at which both encodings can be cut."""
        for at in range(end - 1, start, -1):
            if text[at] in _SPACES and text[at - 1] not in _SPACES:
                lasts = []
                for ids, starts, ends in (left, right):
                    n = int(np.searchsorted(starts, at))
                    lasts.append((ids[n - 1], starts[n - 1], ends[n - 1]) if n and ends[n - 1] <= at else None)
                if lasts[0] and lasts[0] == lasts[1]:
                    return at
        return None

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, the same as the tokenizer gives for the whole of it."""
        done: list[np.ndarray] = []
        kept, end = 0, min(self.chunk, len(text))
        left = self._encode(text, 0, end)
        while end < len(text):
            cut, width = None, self.overlap
            while cut is None and width < min(self.chunk, end - kept):
                start = end - width
                after = min(start + self.chunk, len(text))
                right = self._encode(text, start, after)
                cut = self._join(text, left, right, start, end)
                width *= 2
            if cut is None:
                end = min(end + max(self.chunk, end - kept), len(text))
                left = self._encode(text, kept, end)
                continue
            first, last = np.searchsorted(left[1], (kept, cut))
            done.append(left[0][first:last])
            kept, end, left = cut, after, right
        return np.concatenate([*done, left[0][np.searchsorted(left[1], kept) :]])
