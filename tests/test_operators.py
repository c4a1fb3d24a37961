"""Generic operators on small rows built here."""

import math

from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.operators.dedupe import first_per_key
from tidewater.operators.joins import checked_join
from tidewater.operators.sampling import stratified_sample
from tidewater.operators.sequence import carry_forward, exclusive_running_sum, sequential_id


def test_first_per_key_prefers_smallest_then_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, None), (None, "y"), (None, "x")], "k int, v string"
    )
    got = sorted(first_per_key(df, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in got] == [(1, "a"), (None, "x")]


def test_first_per_key_does_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"v{(i * 13) % 29}", i % 3 or None) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v string, w int")
    one = sorted(tuple(r) for r in first_per_key(df.repartition(1), ["k"]).collect())
    many = sorted(tuple(r) for r in first_per_key(df.repartition(7), ["k"]).collect())
    assert one == many
    assert first_per_key(first_per_key(df, ["k"]), ["k"]).count() == 7


def test_sequential_id_is_dense_and_ordered(spark):
    rows = [(f"c{i % 37}", i % 5 if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b int").distinct()
    got = sequential_id(df.repartition(5), ["a", "b"], "id", partitions=4).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(got) + 1))
    ordered = sorted(got, key=lambda r: r.id)
    keys = [(r.a, r.b is None, r.b if r.b is not None else 0) for r in ordered]
    assert keys == sorted(keys)


def test_carry_forward_crosses_chunks(spark):
    rows = [(i, "x" if i == 3 else ("y" if i == 250 else None)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "pos bigint, v string")
    got = {r.pos: r.out for r in carry_forward(df, "pos", "v", "out", chunk_rows=100).collect()}
    assert got[1] is None and got[3] is None and got[4] == "x" and got[250] == "x" and got[251] == "y"
    assert got[399] == "y"


def test_exclusive_running_sum_per_group(spark):
    rows = [(i, "a" if i % 2 else "b", 1) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "pos bigint, g string, n int")
    got = {r.pos: r.before for r in exclusive_running_sum(df, "pos", "n", "before", ["g"], chunk_rows=64).collect()}
    assert got[1] == 0 and got[2] == 0 and got[3] == 1 and got[299] == 149 and got[300] == 149


def test_checked_join_salted_path_matches_broadcast(spark):
    large = spark.createDataFrame([(i, i % 3) for i in range(200)], "id int, k int")
    small = spark.createDataFrame([(0, "zero"), (1, "one"), (1, "uno")], "key int, name string")
    broadcast = sorted(tuple(r) for r in checked_join(large, small, [("k", "key")], small_fits=True).collect())
    salted = sorted(tuple(r) for r in checked_join(large, small, [("k", "key")], small_fits=False).collect())
    assert broadcast == salted and len(salted) == 67 + 2 * 67
    left = checked_join(large, small, [("k", "key")], how="left", small_fits=False)
    assert left.count() == 200 + 67


def test_stratified_sample_sizes_and_reproducibility(spark):
    rows = [(i, None if i % 50 == 0 else f"p{i % 4}") for i in range(4000)]
    df = spark.createDataFrame(rows, "id int, port string")
    sample = stratified_sample(df, ["port"], ["id"], 0.01, seed=3)
    got = sample.collect()
    counts = {}
    for r in got:
        counts[r.port] = counts.get(r.port, 0) + 1
    sizes = {r.port: r.n for r in df.groupBy("port").agg(F.count("*").alias("n")).collect()}
    assert counts == {p: math.ceil(0.01 * n) for p, n in sizes.items()}
    assert len({r.id for r in got}) == len(got)
    again = stratified_sample(df.repartition(3), ["port"], ["id"], 0.01, seed=3)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in got)


def test_connected_components_close_transitively(spark):
    links = spark.createDataFrame(
        [("d", "x"), ("c", "x"), ("c", "y"), ("b", "y"), ("e", None), ("f", "z"), ("a", "w")],
        "record string, ident string",
    )
    got = {r.record: r.component for r in connected_components(links).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "e": "e", "f": "f", "a": "a"}


def test_connected_components_follow_long_chains(spark):
    chain = spark.range(500).selectExpr("id as record", "explode(array(id, id + 1)) as ident")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_distinct_count_methods_agree_within_bound(spark):
    from tidewater.operators.approximate import approx_distinct

    rows = [(g, v) for g in ("a", "b", None) for v in range(3000 if g else 40)] * 2
    df = spark.createDataFrame(rows, "g string, v int")
    exact = {r.g: r.n for r in approx_distinct(df, ["g"], "v", "n", method="exact").collect()}
    sketch = {r.g: r.n for r in approx_distinct(df, ["g"], "v", "n", method="sketch").collect()}
    assert exact == {"a": 3000.0, "b": 3000.0, None: 40.0}
    assert set(sketch) == set(exact) and all(abs(sketch[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
