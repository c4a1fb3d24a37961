"""Latest news and visitors present on rows made up for the tests."""

import datetime

from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans.visitors import broadcast_latest_news, travellers_present_by_state


def day(n):
    return datetime.date(2016, 4, n) if n else None


def arrivals(spark, *rows):
    """(record number, arrival day, departure day, state)"""
    full = [(i, 2016, 4, 1, 2, "P", day(a), day(d), 1, state, "A", "1") for i, a, d, state in rows]
    return spark.createDataFrame(full, schemas.ARRIVAL.schema)


def test_latest_news_takes_ties_by_id_and_skips_days_before_the_first_article(spark):
    articles = [("b", 3), ("a", 3), ("c", 3), ("old", 2), ("next", 5), ("undated", None)]
    news = spark.createDataFrame([(k, "s", None, "l", None, day(d), "x", "u") for k, d in articles], schemas.NEWS.schema)
    came = arrivals(spark, (1, 1, None, "S"), (2, 2, None, "S"), (3, 4, None, "S"), (4, 4, None, "S"), (5, 5, None, "S"), (6, None, None, "S"))

    def sent(n):
        found = {}
        for r in broadcast_latest_news(came, news, n).orderBy("imm_main_cic_id", "rank").collect():
            found.setdefault(r.imm_main_cic_id, []).append((r.rank, r.news_cord_uid))
        return {i: [k for _, k in rows] for i, rows in found.items() if [rank for rank, _ in rows] == list(range(1, len(rows) + 1))}

    assert sent(2) == {2: ["old"], 3: ["a", "b"], 4: ["a", "b"], 5: ["next", "a"]}
    assert sent(9) == {2: ["old"], 3: ["a", "b", "c", "old"], 4: ["a", "b", "c", "old"], 5: ["next", "a", "b", "c", "old"]}


def test_each_article_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        read.add(1)
        return key

    articles = [(k, "s", None, "l", None, day(d), "x", "u") for k, d in [("a", 1), ("b", 2), ("c", 2)]]
    news = spark.createDataFrame(articles, schemas.NEWS.schema).withColumn("news_cord_uid", counted("news_cord_uid"))
    assert broadcast_latest_news(arrivals(spark, (1, 2, None, "S")), news).count() == 3
    assert read.value == 3


def test_visitors_stay_until_their_departure_day_ends(spark):
    came = arrivals(
        spark, (1, 1, 2, "A"), (2, 1, None, "A"), (3, 4, 4, "B"), (4, 5, 3, "B"), (5, None, 9, "B"), (6, 2, 7, None), (7, 9, None, "C")
    )
    got = {(r.presence_date.day, r.imm_address): tuple(r)[2:] for r in travellers_present_by_state(came).collect()}
    # Arrival days are 1, 2, 4, 5 and 9. A has no arrivals after the first; B's fourth departs before arriving.
    assert got == {
        (1, "A"): (2, 2, 1), (2, "A"): (2, 0, 1), (4, "A"): (1, 0, 1), (5, "A"): (1, 0, 1), (9, "A"): (1, 0, 1),
        (4, "B"): (1, 1, 0), (2, None): (1, 1, 0), (4, None): (1, 0, 0), (5, None): (1, 0, 0), (9, "C"): (1, 1, 1),
    }
