"""Piece encoding and token alignment against the libraries and plain loops."""

import hashlib
import random
from collections import Counter

import pytest
from rows import documents
from tokenizers import Tokenizer

from tidewater.llm import queries
from tidewater.llm.alignment import align_tokens, weigh_links
from tidewater.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, piece_model, processor
from tidewater.llm.tokens import tokenizer_json

#: Bits of text, made up for the tests, that tokenizers treat in special ways.
BITS = ["a", "e", "the", "in", "▁", " ", "  ", "\n", "\n ", "\r", "\t", ";", "é", "é", "漢", "한", "\0", "<s>", "</s>", "<0x41>", "<|endoftext|>", "\x1c", "\xa0", "😀", "ing", "tion", "'s", "...", "1", "2024", "²."]


def mixed_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choice(BITS) for _ in range(draw.randrange(1, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return piece_model()


def test_pieces_are_those_of_the_library(model):
    encoder, library = PieceEncoder(model, limit=500), processor(model)
    long = "".join(random.Random(4).choices("abcdefghij", k=30_000))
    for text in [*mixed_texts(5000), long, "a" * 20_000, ""]:
        assert list(memoryview(encoder.encode(text)).cast("i")) == library.encode(text)


def test_texts_are_encoded_and_decoded_whole(spark, model):
    docs, library = documents(spark), processor(model)
    got = decode_pieces(encode_pieces(docs, model), model).collect()
    want = []
    for r in docs.collect():
        ids = [*library.encode(r["text"] or ""), library.eos_id()]
        want.append((r["doc_id"], ids, library.decode(ids)))
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).count() == 0


def plain_groups(text, a, a_bytes, b):
    """Groups and links of one text by comparing the ends of all tokens."""
    pieces = [b"".join(bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for p in [b.id_to_piece(i)]) for i in b.encode(text)]
    tokens = {"a": [(i, a_bytes(i)) for i in a.encode(" " + text, add_special_tokens=False).ids], "b": list(zip(b.encode(text), pieces))}
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens.values()):
        return 0, 0, []
    ends = {}
    for side, found in tokens.items():
        at = 0
        ends[side] = {(at := at + len(t)): i for i, t in found}
    groups, last = [], 0
    for cut in sorted(ends["a"].keys() & ends["b"].keys()):
        groups.append(tuple([i for end, i in ends[side].items() if last < end <= cut] for side in "ab"))
        last = cut
    return len(tokens["a"]), len(tokens["b"]), groups


def test_tokens_are_grouped_and_linked_as_in_a_plain_loop(spark, model):
    definition = tokenizer_json(name="byte_bpe_50k.json")
    a, b = Tokenizer.from_str(definition), processor(model)
    a.encode_special_tokens = True
    # The library's own decoding of a byte, where it is a whole character, gives the table of all bytes.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    table = {chr(c if c in plain else next(rest)): c for c in range(256)}
    a_bytes = lambda i: bytes(table[c] for c in a.id_to_token(i))
    rows = [(r["doc_id"], r["text"]) for r in documents(spark).collect()] + [(100 + i, t) for i, t in enumerate(mixed_texts(2000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(i, *plain_groups(t or "", a, a_bytes, b)) for i, t in rows]
    linked = Counter((x[-1], y[-1]) for *_, groups in found for x, y in groups)
    highest = {}
    for (_, y), n in linked.items():
        highest[y] = max(n, highest.get(y, 0))
    want = []
    for i, n_a, n_b, groups in found:
        counts = [(linked[x[-1], y[-1]], highest[y[-1]]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((i, n_a, n_b, text, len(groups), sum(n == top for n, top in counts), sum(n for n, _ in counts)))
    key = lambda r: (r[0] is None, r[0])
    got = weigh_links(align_tokens(docs, definition, model)).collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert weigh_links(align_tokens(docs.limit(0), definition, model)).count() == 0


def test_reports_hold_digests_of_ids_and_texts(spark, model, scratch):
    rows = [(1, "One text, twice."), (2, "One text, twice."), (3, None), (4, "a▁b")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    library = processor(model)
    pieces = {r["doc_id"]: r for r in queries.document_pieces(spark, scratch).collect()}
    for i, text in rows:
        ids = [*library.encode(text or ""), 2]
        assert tuple(pieces[i])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    aligned = {r["doc_id"]: r for r in queries.aligned_tokenizers(spark, scratch).collect()}
    groups = align_tokens(spark.createDataFrame(rows[:1], "doc_id long, text string"), tokenizer_json(name="byte_bpe_50k.json"), model).first()["groups"]
    n = groups.count(";") + 1
    assert tuple(aligned[1])[3:] == (n, n, n, 2 * n, sha(groups))
    assert tuple(aligned[3])[1:] == tuple(aligned[4])[1:] == (0, 0, 0, 0, 0, 0, "")
