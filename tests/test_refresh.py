"""A lake kept up to date by merges against lakes built anew."""

import dataclasses

import pytest
from sqlcheck import normalized

from tidewater import jobs, schemas
from tidewater.plans.lake import build_lake, lake_freshness, write_fact
from tidewater.plans.releases import upsert_news_table
from tidewater.plans.dimensions import news_dimension
from tidewater.sources import raw
from tidewater.sources.lake import read_table


def tables(spark, root):
    return {spec.name: {tuple(r[k] for k in spec.key): r for r in read_table(spark, root, spec).collect()} for spec in schemas.ALL_TABLES}


def first_lake(spark, source, root):
    """A lake as it stood before May's files and the later release; returns these."""
    given = jobs.raw_inputs(spark, source)
    build_lake(spark, dataclasses.replace(given, arrivals=given.arrivals.where("i94mon < 5")), root, report=False)
    return given.arrivals.where("i94mon >= 5"), raw.article_updates(spark, source)


def expected_lake(spark, source, root):
    build_lake(spark, jobs.raw_inputs(spark, source), root, report=False)
    upsert_news_table(spark, root, news_dimension(raw.article_updates(spark, source)))
    write_fact(spark, root)
    return tables(spark, root)


def same(a, b):
    return all(normalized(a[name].values()) == normalized(b[name].values()) for name in a)


def test_reports_keep_merged_articles(spark, tiny, scratch):
    given = jobs.raw_inputs(spark, tiny)
    keep = lambda: build_lake(spark, given, scratch, resume=True, tables=[schemas.NEWS, schemas.STATE], report=False)
    keep()
    first = {r.table_name: r for r in lake_freshness(spark, scratch).collect()}
    assert first["news_article_data"].source_folder == tiny and first["imm_visa"][1:] == (None, None, None)
    merged = upsert_news_table(spark, scratch, news_dimension(raw.article_updates(spark, tiny))).count()
    keep()
    assert read_table(spark, scratch, schemas.NEWS).count() == merged
    now = {r.table_name: r for r in lake_freshness(spark, scratch).collect()}
    assert {name for name in now if now[name] != first[name]} == {"news_article_data"}
    assert now["news_article_data"].published_at > first["news_article_data"].published_at
