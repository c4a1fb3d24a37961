"""Shards, mixes, vector search and classifiers on small made-up rows."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from rows import SCHEMA, documents, prose

from tidewater.llm.labelled import remainder
from tidewater.llm.mixing import mix_documents, mixed_documents
from tidewater.llm.quality import fit_quality, score_quality
from tidewater.llm.sharding import balanced_shards, cut_links
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.llm.vector_search import top_inner_products


def test_shards_are_even_and_keep_equal_rows_together(spark):
    # A third of the rows share one value; 100 groups have four rows each.
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 100}" if i % 3 == 1 else None) for i in range(1200)]
    found = balanced_shards(spark.createDataFrame(rows, "id int, link string").repartition(5), "id", ["link"], 7).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        homes[r.link].add(r.shard)
    assert len(found) == 1200 and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) and len(s) in (171, 172) for s in slots.values())
    assert len(homes["hot"]) <= 6 and sum(len(h) > 1 for g, h in homes.items() if g not in ("hot", None)) <= 20
    pairs = [(a.shard, b.shard) for a, b in combinations(found, 2) if a.link is not None and a.link == b.link]
    placed = spark.createDataFrame([(r.link, r.shard) for r in found], "link string, shard int")
    report = cut_links(placed, ["link"]).first()
    assert (report.pairs, report.cut) == (len(pairs), sum(a != b for a, b in pairs))
    few = balanced_shards(spark.createDataFrame(rows[:3], "id int, link string"), "id", ["link"], 7)
    assert sorted(r.slot for r in few.collect()) == [0, 0, 0]
    assert balanced_shards(spark.createDataFrame([], "id int, link string"), "id", ["link"], 7).count() == 0


def _targets(sizes, weights, total, passes):
    full = set()
    while True:
        left = total - sum(passes * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and weights[s] * left >= passes * sizes[s] * weight}
        if not over:
            return {s: passes * sizes[s] if s in full else weights[s] * left / weight for s in sizes}
        full |= over


def test_mix_meets_water_filling_targets(spark):
    docs = documents(spark, copies=6)
    found = mix_documents(docs).collect()
    sizes = Counter()
    for r in found:
        sizes[r.source] += r.size
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1)))
    want = _targets(sizes, weights, 1.5 * sum(sizes.values()), 2.0)
    for source, target in want.items():
        rows = [r for r in found if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= 1
    assert all(0 <= r.taken <= 2 * r.size and r.taken == r.repeats * r.size + r.part for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mix_documents(docs.repartition(7)).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= sum(r.repeats for r in found)
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    # Columns may be called like those of the mix.
    clashing = docs.withColumns({c: F.lit(c) for c in ("size", "target", "part", "taken", "source_size", "repeats")})
    again = mixed_documents(clashing)
    assert again.columns == clashing.columns and again.where("size != 'size' OR target != 'target'").isEmpty()
    assert again.select(docs.columns).exceptAll(mixed).isEmpty() and again.count() == mixed.count()


def test_search_finds_the_highest_inner_products(spark):
    draw = np.random.default_rng(5)
    vectors = {i: (draw.normal(size=16) * draw.choice([0.1, 1, 3])).astype("f4") for i in range(400)}
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 16), (1030, [float("inf")] * 16), (None, [1.0] * 16), rows[20]]
    table = spark.createDataFrame([*rows, *odd], "vec_id int, embedding array<float>")
    got = defaultdict(list)
    for r in top_inner_products(table, F.col("vec_id") % 10 == 0, k=5, block=64, query_block=16).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * v.astype("f8")).astype(int) for i, v in vectors.items()}
    want = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 400, 10)}
    assert got == want
    assert top_inner_products(table.where("vec_id = 0"), F.lit(True)).count() == 0


def test_classifiers_tell_held_out_documents_apart(spark):
    # Made-up insults in every fourth text, symbols after words in every fifth.
    rows, labels = [], []
    for i in range(900):
        words = prose(i, 60 + i % 90, 5000).split()
        if i % 4 == 0:
            words[5], words[40] = "nastyword", "horridperson"
        if i % 5 == 0:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id int, text string")
    labels = spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], "doc_id int, quality int, toxic int")
    held_out = remainder("doc_id", 4) == 2
    toxic = score_toxicity(docs, fit_toxicity(docs, labels, ~held_out)).where(held_out).collect()
    good = score_quality(docs, fit_quality(docs, labels, ~held_out)).where(held_out).collect()
    accuracy = lambda found, true: np.mean([(r.score >= 0.3) == true(r.doc_id) for r in found if r.doc_id < 900])
    assert accuracy(toxic, lambda i: i % 4 == 0) > 0.95 and accuracy(good, lambda i: i % 5 != 0) > 0.98
    none = labels.where("false")
    for model, score in ((fit_toxicity(docs, none, ~held_out), score_toxicity), (fit_quality(docs, none, ~held_out), score_quality)):
        assert all(0 <= r.score <= 1 for r in score(docs, model).collect())


def test_toxic_words_count_by_their_beginnings(spark):
    # Made-up insults: every fourth text has words that begin alike and never end alike.
    rows = []
    for i in range(900):
        words = prose(i, 60 + i % 90, 5000).split()
        if i % 4 == 0:
            words[5], words[25], words[40] = (f"{b}{prose(i + 1000 * k, 1, 10**7)}" for k, b in enumerate(("schimpf", "insulte", "schimpf")))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    held_out = remainder("doc_id", 4) == 2
    found = score_toxicity(docs, fit_toxicity(docs, docs.select("doc_id", "toxic"), ~held_out)).where(held_out).collect()
    assert np.mean([r.score >= 0.3 for r in found if r.toxic]) > 0.9 and np.mean([r.score >= 0.3 for r in found if not r.toxic]) < 0.05
