"""Onward travellers, features per state, rising words and stored records on rows made up for the tests."""

import datetime

from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans.news_terms import rising_news_terms
from tidewater.plans.spread import onward_travel_alerts, state_spread_features
from tidewater.plans.traveller_records import RECORDS, find_record, write_records
from tidewater.sources.lake import read_table


def day(n):
    return datetime.date(2016, 4, n) if n else None


def inputs(spark):
    """Port PA lies in AA, PB in BB, PX in no listed state. Only AA has residents."""
    rows = [(1, 2, "PA", "BB", 1), (2, 2, "PA", "AA", 2), (3, 9, "PB", "AA", 1), (4, None, "PA", "BB", 1), (5, 9, "PX", "BB", 3),
            (6, 10, "PA", "99", 1), (7, 10, "PA", None, 1)]
    arrival = [(i, 2016, 4, 1, 2, port, day(d), None, mode, state, "A", "1") for i, d, port, state, mode in rows]
    ports = [("PA", "A City", "AA"), ("PB", "B City", "BB"), ("PX", "X City", "XX")]
    states = [("AA", "STATE A"), ("BB", "STATE B"), ("99", "ALL OTHER")]
    cities = [("c", "State A", 30.0, 10, "AA", 5, 1)]
    news = [("b", "COVID b", 3), ("a", "on Covid", 3), ("z", "other", 4), ("u", "covid", None)]
    news = [(k, "s", title, "l", None, day(d), "x", "u") for k, title, d in news]
    tables = (schemas.ARRIVAL, schemas.PORT, schemas.STATE, schemas.DEMOGRAPHICS, schemas.NEWS)
    return [spark.createDataFrame(data, spec.schema) for data, spec in zip((arrival, ports, states, cities, news), tables)]


def test_only_travellers_to_another_state_are_alerted(spark):
    got = {r.imm_main_cic_id: (r.from_state, r.to_state_name, r.present, r.population, r.news_cord_uid) for r in onward_travel_alerts(*inputs(spark)).collect()}
    assert got == {1: ("AA", "STATE B", 1, None, None), 3: ("BB", "STATE A", 2, 10, "a")}


def test_every_state_has_a_row_for_every_arrival_day(spark):
    got = {(r.state_code, r.feature_date.day): tuple(r)[2:] for r in state_spread_features(*inputs(spark)).collect()}
    assert got == {
        ("AA", 2): (2, 1, 0, 1, 0, 0, 1, 0, 10, 0.1), ("BB", 2): (0, 1, 1, 0, 0, 0, 1, 0, None, None),
        ("AA", 9): (0, 1, 1, 0, 0, 1, 2, 2, 10, 0.2), ("BB", 9): (1, 1, 0, 0, 1, 1, 2, 2, None, None),
        ("AA", 10): (2, 0, 0, 0, 0, 1, 2, 0, 10, 0.2), ("BB", 10): (0, 0, 0, 0, 0, 1, 2, 0, None, None),
    }


def test_words_rise_against_the_month_before(spark):
    texts = [(1, "Old word"), (1, "old old"), (2, "old new"), (2, "new WORD word"), (2, "x"), (4, "x"), (4, None), (None, "x")]
    rows = [(str(i), "s", "t", "l", text, datetime.date(2020, m, 9) if m else None, "x", "u") for i, (m, text) in enumerate(texts)]
    got = [(r.month.month, r["rank"], r.word, r.articles, round(r.rise, 3)) for r in rising_news_terms(spark.createDataFrame(rows, schemas.NEWS.schema), 2).collect()]
    # In February 'old' and 'word' lose share; March has no articles, so April starts from 0.
    assert sorted(got) == [(1, 1, "old", 2, 1.0), (1, 2, "word", 1, 0.5), (2, 1, "new", 2, 0.667), (2, 2, "x", 1, 0.333), (4, 1, "x", 1, 1.0)]


def test_a_record_lies_in_one_file_and_reruns_replace_all(spark, scratch):
    rows = spark.range(2000).select(F.col("id").cast("int").alias("imm_main_cic_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in RECORDS.schema.fields[1:]])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_records(rows.repartition(5), scratch)
        write_records(rows.repartition(3), scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = read_table(spark, scratch, RECORDS)
    files = stored.groupBy(F.input_file_name()).agg(F.min("imm_main_cic_id").alias("low"), F.max("imm_main_cic_id").alias("high"), F.count("*").alias("n")).collect()
    assert stored.count() == 2000 and len(files) > 1 and all(r.high - r.low + 1 == r.n for r in files)
    assert [r.imm_main_cic_id for r in find_record(spark, scratch, 77).collect()] == [77] and find_record(spark, scratch, -1).count() == 0
