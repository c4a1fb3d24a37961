"""Lake writes, reads, the fact's fan-out, checks and an interrupted build."""

import dataclasses
import datetime
import os
import re

import pytest
from sqlcheck import normalized
from pyspark.sql import functions as F

from tidewater import jobs, schemas
from tidewater.plans.fact import notification_fact, notification_rows
from tidewater.plans.lake import (
    FACT_INPUTS, RawInputs, build_lake, digest_from_lake, fact_from_lake, recorded_counts, resume_build, verified_counts,
)
from tidewater.sources import raw
from tidewater.plans.incremental import load_month
from tidewater.plans.releases import upsert_news_table
from tidewater.sources.lake import (
    MAX_FOLDERS, POINTER, input_version, laid_out_for_write, manifest, read_partitions, read_table, table_path,
    write_table,
)


def _raw(spark, source):
    return RawInputs(
        raw.arrival_records(spark, source), raw.article_metadata(spark, source),
        raw.city_demographics(spark, source), raw.label_source_lines(spark, source),
    )


def test_null_partitions_and_empty_tables_read_back(spark, scratch):
    news = spark.createDataFrame(
        [("a", "s", "t", "l", None, None, "x", "u"), ("b", "s", "t", "l", "ab", datetime.date(2016, 4, 1), "x", "u")],
        schemas.NEWS.schema,
    )
    write_table(news, scratch, schemas.NEWS)
    back = read_table(spark, scratch, schemas.NEWS)
    assert back.columns == schemas.NEWS.columns
    assert sorted((r.news_cord_uid, r.news_publish_time) for r in back.collect()) == [
        ("a", None), ("b", datetime.date(2016, 4, 1))
    ]
    empty = spark.createDataFrame([], schemas.NOTIFICATION.schema)
    write_table(empty, scratch, schemas.NOTIFICATION)
    assert read_table(spark, scratch, schemas.NOTIFICATION).count() == 0


def test_fact_multiplies_arrivals_articles_and_demographic_rows(spark):
    d = datetime.date(2016, 4, 1)
    arrival = spark.createDataFrame(
        [(1, 2016, 4, 100, 2, "P1", d, None, 1, "S1", "A", "1"),
         (2, 2016, 4, 100, 2, "P1", d, None, 1, "S1", "A", "2"),
         (3, 2016, 5, 100, 2, "P1", d, None, 1, "S1", "A", "3")],
        schemas.ARRIVAL.schema,
    )
    traveller = spark.createDataFrame(
        [("1.0", 1980, "F", "B2"), ("2.0", 1990, "M", "B2"), ("3.0", 1990, "M", "B2")], schemas.TRAVELLER.schema
    )
    news = spark.createDataFrame(
        [(f"n{i}", "s", "t", "l", "a", d, "x", "u") for i in range(3)]
        + [("late", "s", "t", "l", "a", datetime.date(2016, 4, 3), "x", "u")],
        schemas.NEWS.schema,
    )
    demo = spark.createDataFrame(
        [("c1", "st", 30.0, 1, "S1", 30000, 1), ("c2", "st", 31.4, 1, "S1", 40000, 2),
         ("c3", "st", 31.5, 1, "S1", 40000, 3), ("c4", "st", 30.0, 1, "S1", 29999, 4)],
        schemas.DEMOGRAPHICS.schema,
    )
    port = spark.createDataFrame([("P1", "CITY", "S1")], schemas.PORT.schema)
    fact = notification_fact(arrival, traveller, news, demo, port)
    assert fact.count() == 2 * 3 * 2
    assert fact.columns == schemas.NOTIFICATION.columns


def test_resume_after_a_stop_equals_a_clean_build(spark, tiny, scratch):
    clean = os.path.join(scratch, "clean")
    stopped = os.path.join(scratch, "stopped")
    build_lake(spark, _raw(spark, tiny), clean)
    build_lake(spark, _raw(spark, tiny), stopped)
    # Simulate a stop: one table never published, one left mid-write.
    os.remove(os.path.join(table_path(stopped, schemas.NEWS), POINTER))
    news_dir = table_path(stopped, schemas.NEWS)
    partial = [d for d in os.listdir(news_dir) if d.startswith("v-")][0]
    os.remove(os.path.join(news_dir, partial, "_SUCCESS"))
    os.remove(os.path.join(table_path(stopped, schemas.PORT), POINTER))
    counts = {r.table_name: r.row_count for r in resume_build(spark, _raw(spark, tiny), stopped).collect()}
    expected = {r.table_name: r.row_count for r in build_lake(spark, _raw(spark, tiny), clean, resume=True).collect()}
    assert counts == expected
    for spec in schemas.ALL_TABLES:
        a = normalized(tuple(r) for r in read_table(spark, clean, spec).collect())
        b = normalized(tuple(r) for r in read_table(spark, stopped, spec).collect())
        assert a == b, spec.name


def test_rebuild_gives_identical_tables(spark, tiny):
    first = {r.table_name: r.row_count for r in jobs.build_star_lake(spark, tiny).collect()}
    second = {r.table_name: r.row_count for r in jobs.build_star_lake(spark, tiny).collect()}
    assert first == second


def test_salted_fallback_gives_the_same_fact(spark, tiny):
    from tidewater.plans.fact import notification_fact

    root = jobs.lake(spark, tiny)
    dims_ = [read_table(spark, root, s) for s in (schemas.ARRIVAL, schemas.TRAVELLER, schemas.NEWS, schemas.DEMOGRAPHICS, schemas.PORT)]
    broadcast = normalized(tuple(r) for r in notification_fact(*dims_).collect())
    spark.conf.set("spark.tidewater.broadcast.maxBytes", "1")
    try:
        salted = notification_fact(*dims_)
        assert normalized(tuple(r) for r in salted.collect()) == broadcast
    finally:
        spark.conf.unset("spark.tidewater.broadcast.maxBytes")


def test_fact_is_written_where_it_is_made(spark, tiny, scratch):
    """No exchange above the fan-out, several tasks for a day, and the same rows as without dealing."""
    root = jobs.lake(spark, tiny, *FACT_INPUTS)
    rows = fact_from_lake(spark, root, write_tasks=6)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan[plan.index("Join"):] and "Repartition" not in plan[:plan.index("Join")]
    write_table(rows, scratch, schemas.NOTIFICATION, laid_out=True)
    back = read_table(spark, scratch, schemas.NOTIFICATION)
    files = back.select("news_publish_time", F.input_file_name().alias("file")).distinct().groupBy("news_publish_time").agg(F.count("*").alias("n")).collect()
    assert files and sum(r.n for r in files) >= 6 and max(r.n for r in files) > 1
    assert normalized(tuple(r) for r in back.collect()) == normalized(tuple(r) for r in fact_from_lake(spark, root).collect())
    # With few rows to a task more tasks write, whatever number was asked for.
    inputs = [read_table(spark, root, s) for s in FACT_INPUTS]
    assert notification_rows(*inputs, write_tasks=1, rows_per_task=max(1, back.count() // 10)).rdd.getNumPartitions() >= 10


def test_rows_written_where_they_are_made_are_not_sorted(spark, scratch):
    d = datetime.date(2016, 4, 1)
    write_table(_articles(spark, _article("a", d), _article("b", None), _article("c", d)), scratch, schemas.NEWS, laid_out=True)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert read_table(spark, scratch, schemas.NEWS).count() == 3


def _small_lake(spark, root):
    """200 travellers of one day and port, with three articles and two demographic rows."""
    d = datetime.date(2016, 4, 2)
    rows = {
        schemas.ARRIVAL: [(i, 2016, 4, 100, 2, "P1", d, None, 1, "S1", "A", "1") for i in range(200)],
        schemas.TRAVELLER: [(f"{i}.0", 1980, "F", "B2") for i in range(200)],
        schemas.NEWS: [(k, "s", "t", "l", "ab", d, "x", "u") for k in "abc"],
        schemas.DEMOGRAPHICS: [("C", "State", 30.0, 1000, "S1", 40_000, i) for i in range(2)],
        schemas.PORT: [("P1", "C", "S1")],
    }
    for spec, values in rows.items():
        write_table(spark.createDataFrame(values, spec.schema), root, spec)


def test_digest_rows_come_from_many_tasks(spark, scratch):
    _small_lake(spark, scratch)
    per_task = [r["count"] for r in digest_from_lake(spark, scratch).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1200 and len(per_task) > 4 and max(per_task) < 600


def test_no_matching_arrivals_give_an_empty_fact(spark):
    empty = [spark.createDataFrame([], s.schema) for s in FACT_INPUTS]
    assert notification_rows(*empty, write_tasks=4).count() == 0


def test_lost_rows_of_a_written_table_are_noticed(spark, scratch):
    day = datetime.date(2016, 4, 1)
    write_table(_articles(spark, _article("a", None), _article("b", day), _article("c", day)), scratch, schemas.NEWS)
    assert recorded_counts(spark, scratch, [schemas.NEWS]) == {"news_article_data": 3}
    assert verified_counts(spark, scratch, [schemas.NEWS]).first().row_count == 3
    folder = manifest(spark, scratch, schemas.NEWS).folders[0].name
    path = f"{table_path(scratch, schemas.NEWS)}/{folder}/news_publish_time=2016-04-01"
    os.rename(path, f"{scratch}/lost")
    with pytest.raises(RuntimeError, match="3 written, 1 found"):
        verified_counts(spark, scratch, [schemas.NEWS])
    upsert_news_table(spark, scratch, _articles(spark, _article("d", day)))
    assert recorded_counts(spark, scratch, [schemas.NEWS]) == {"news_article_data": None}


def _article(key, day, title="t"):
    return (key, "s", title, "l", None, day, "x", "u")


def _articles(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.NEWS.schema)


def _stored_articles(df):
    return sorted((r.news_cord_uid, r.news_title, str(r.news_publish_time)) for r in df.collect())


def test_merges_keep_earlier_reads_and_unmentioned_rows(spark, scratch):
    first, second = datetime.date(2016, 4, 1), datetime.date(2016, 4, 2)
    write_table(
        _articles(spark, _article("a", None), _article("b", first), _article("c", second)), scratch, schemas.NEWS
    )
    before = read_table(spark, scratch, schemas.NEWS)
    # More merges than a table may have folders, so that it is also joined into one.
    for i in range(MAX_FOLDERS + 1):
        release = _articles(spark, _article("a", first, str(i)), _article("d", None, str(i)))
        merged = upsert_news_table(spark, scratch, release)
        assert _stored_articles(merged) == [
            ("a", str(i), "2016-04-01"), ("b", "t", "2016-04-01"), ("c", "t", "2016-04-02"), ("d", str(i), "None"),
        ]
        assert len(manifest(spark, scratch, schemas.NEWS).folders) <= MAX_FOLDERS
    undated = read_partitions(spark, scratch, schemas.NEWS, [None])
    assert _stored_articles(undated) == [("d", str(MAX_FOLDERS), "None")]
    assert _stored_articles(before) == [("a", "t", "None"), ("b", "t", "2016-04-01"), ("c", "t", "2016-04-02")]


def test_undated_articles_are_written_by_several_tasks(spark):
    undated = _articles(spark, *[_article(f"a{i}", None) for i in range(100)])
    dated = _articles(spark, *[_article(f"a{i}", datetime.date(2016, 4, 1)) for i in range(100)])
    tasks = [
        laid_out_for_write(df, schemas.NEWS).select(F.spark_partition_id()).distinct().count() for df in (undated, dated)
    ]
    assert tasks[0] > 1 and tasks[1] == 1


def test_a_merge_stopped_before_publishing_changes_nothing(spark, scratch, monkeypatch):
    from tidewater.sources import lake

    day = datetime.date(2016, 4, 1)
    write_table(_articles(spark, _article("a", day), _article("b", day)), scratch, schemas.NEWS)

    def stop(*_):
        raise KeyboardInterrupt

    release = _articles(spark, _article("a", None, "new"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(lake, "_publish", stop)
        upsert_news_table(spark, scratch, release)
    assert _stored_articles(read_table(spark, scratch, schemas.NEWS)) == [("a", "t", str(day)), ("b", "t", str(day))]
    assert _stored_articles(upsert_news_table(spark, scratch, release)) == [("a", "new", "None"), ("b", "t", str(day))]


def test_months_load_on_their_own_and_can_become_empty(spark, tiny, scratch):
    arrivals = raw.arrival_records(spark, tiny)
    april = load_month(spark, scratch, arrivals, 2016, 4).count()
    may = load_month(spark, scratch, arrivals, 2016, 5).count()
    assert april and may
    assert read_table(spark, scratch, schemas.ARRIVAL).count() == april + may
    assert load_month(spark, scratch, arrivals.where("i94mon != 4"), 2016, 4).count() == 0
    assert read_table(spark, scratch, schemas.ARRIVAL).count() == may


def test_tables_are_rebuilt_when_their_input_files_change(spark, tiny, scratch):
    articles = os.path.join(scratch, "articles")
    given = raw.article_metadata(spark, tiny)
    given.limit(50).write.parquet(articles)

    def inputs():
        return dataclasses.replace(_raw(spark, tiny), articles=spark.read.schema(given.schema).parquet(articles))

    def versions():
        build_lake(spark, inputs(), root, resume=True, tables=[schemas.NEWS, schemas.STATE], report=False)
        return [manifest(spark, root, spec).folders for spec in (schemas.NEWS, schemas.STATE)]

    root = os.path.join(scratch, "lake")
    first = versions()
    assert versions() == first
    given.limit(10).write.mode("append").parquet(articles)
    changed = versions()
    assert changed[0] != first[0] and changed[1] == first[1]
    assert input_version(spark.range(3)) is None
