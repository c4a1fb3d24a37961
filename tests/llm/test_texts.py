"""Operators on whole texts against plain loops over the same rows."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from rows import SCHEMA, documents, known, prose, texts

from corpus_pipeline import drop_near_duplicates
from tidewater.llm.contamination import find_contamination
from tidewater.llm.huffman import Codebook, code_lengths
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.repeated_spans import remove_repeats
from tidewater.llm.token_counts import count_tokens
from tidewater.llm.token_files import read_token_files, write_token_files
from tidewater.llm.tokens import Chunks, load, tokenizer_json


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def test_words_in_earlier_windows_are_removed(docs):
    window, first, want = 50, {}, {}
    for i, text in enumerate(texts()):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), i) < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in known(remove_repeats(docs)).items()}
    assert got == want and any(n for _, n, _ in want.values())


def test_near_duplicates_are_the_components_of_all_links(spark):
    rows = [*texts(), *(" ".join([*prose(8, 150).split()[:k], "x", *prose(8, 150).split()[k + 1 :]]) for k in range(0, 150, 2))]
    sets = []
    for text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = known(near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"), most=16))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_copies_linked_only_through_their_original_join_it(spark):
    # Made-up copies with three of 220 words changed: 0.87 like the original, at most 0.83 like each other.
    draw, spots = random.Random(9), range(4, 215, 5)
    edited = lambda words, places, mark: [f"{mark}.{k}" if k in places else w for k, w in enumerate(words)]
    original = prose(9, 220, 10**6).split()
    groups = [[original, *(edited(original, p, i) for i, p in enumerate(draw.sample(list(itertools.combinations(spots, 3)), 1000)))]]
    # Twelve originals that are 0.83 like each other, with 20 copies each.
    common = prose(10, 220, 10**6).split()
    for g in range(12):
        original = edited(common, spots[2 * g : 2 * g + 2], f"original{g}")
        places = draw.sample(list(itertools.combinations(spots[24:], 3)), 20)
        groups.append([original, *(edited(original, p, f"{g}.{i}") for i, p in enumerate(places))])
    rows, want = [], {}
    for group in groups:
        first = len(rows)
        for words in draw.sample(group, len(group)):
            want[len(rows)] = first
            rows.append((len(rows), " ".join(words)))
    got = known(near_duplicates(spark.createDataFrame(rows, "doc_id int, text string").repartition(4)))
    assert {i: r["component_id"] for i, r in got.items()} == want


def test_corpus_drops_near_copies_from_a_similarity_of_four_fifths(spark):
    # One changed word of 55 leaves 46 of 56 runs of five words in common: 0.82.
    words = prose(11, 55, 10**6).split()
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "changed", *words[21:]])), (3, prose(12, 55, 10**6))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id int, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_contamination_marks_every_benchmark_window(spark, docs):
    items = [("a", prose(2, 30)), ("b", "Three, short!"), ("c", None), ("d", " - "), (None, "漢字かな"), ("a", prose(4, 15).upper()), ("e", "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in enumerate(texts()):
        words, hit, found = split(text), set(), set()
        for name, item in items:
            item = split(item)
            n = min(10, len(item))
            windows = [item[k : k + n] for k in range(len(item) - n + 1)] if n else []
            at = [k for k in range(len(words)) if words[k : k + n] in windows]
            hit.update(k + j for k in at for j in range(n))
            found |= {name} if at and name else set()
        want[i] = (len(words), len(hit), sorted(found), len(hit) > 0)
    for block_bytes in (1 << 20, 60):
        got = known(find_contamination(docs, benchmark, block_bytes=block_bytes))
        assert {i: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for i, r in got.items()} == want
    near = known(find_contamination(docs, spark.createDataFrame([("x", "words three")], "item_id string, text string"), within=2))
    assert sorted(i for i, r in near.items() if r["near"]) == [9, 10]


def test_token_counts_and_files_hold_the_tokenizers_ids(spark, docs, scratch):
    definition = tokenizer_json()
    ids = [load(definition).encode(t or "", add_special_tokens=False).ids for t in texts()]
    counts = known(count_tokens(docs, definition, limit=100, chunk=2000, overlap=64))
    assert [(counts[i]["n_tokens"], counts[i]["over_limit"]) for i in range(len(ids))] == [(len(x), len(x) > 100) for x in ids]
    write_token_files(docs.where("doc_id is null or doc_id > 0"), f"{scratch}/tokens", definition, end_id=1, block_tokens=500)
    got, start = known(read_token_files(spark, f"{scratch}/tokens")), 0
    for i in range(1, len(ids)):
        want = [*ids[i], 1]
        assert (got[i]["start"], got[i]["ids"]) == (start, want)
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_chunks_join_to_the_encoding_of_the_whole():
    tokenizer = load(tokenizer_json())
    for text in (prose(1, 2000), "x" * 700 + " " + "ab, " * 500, "y" * 2500, " \n" * 900, ""):
        for chunk in (150, 1000):
            assert Chunks(tokenizer, chunk, 16).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_huffman_codes_are_bounded_and_reversible():
    draw = np.random.default_rng(3)
    ids = np.minimum(draw.zipf(1.3, 20_000), 900).astype(np.int64)
    symbols, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and (2.0**-lengths).sum() <= 1
    book = Codebook(symbols, lengths)
    for part in (ids, ids[:1], ids[:0], ids[:1025]):
        payload, offsets = book.pack(part, 1024)
        assert (book.unpack(payload, offsets, 1024, len(part)) == part).all()
    assert code_lengths(np.array([7]), 12).tolist() == [1]


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for found in (remove_repeats(none), near_duplicates(none), find_contamination(none, benchmark), count_tokens(none, tokenizer_json())):
        assert found.count() == 0
    write_token_files(none, f"{scratch}/none", tokenizer_json(), end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert not any(r["contaminated"] for r in known(find_contamination(documents(spark), benchmark)).values())
