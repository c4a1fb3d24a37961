"""What arriving travellers are sent, and how many visitors are present."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import checked_join
from tidewater.plans.dimensions import ARRIVAL_DIMENSION_SQL, NEWS_DIMENSION_SQL
from tidewater.session import checkpoint_dir

_ARTICLE = ["news_cord_uid", "news_publish_time", "news_title", "news_url"]


def latest_news_by_day(days: DataFrame, news: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest articles published up to each of ``days`` (column ``day``, distinct).

    ``rank`` is 1 for the latest; among equal dates the smallest id comes first. Only the
    first ``n`` articles of a publication day can be among the latest of any day, so the
    numbering below sees ``n`` rows for each calendar day, however many articles there are.
    """
    newest = Window.partitionBy("news_publish_time").orderBy("news_cord_uid")
    dated = news.where(F.col("news_publish_time").isNotNull()).select(*_ARTICLE)
    first = dated.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= n)
    oldest_first = Window.orderBy(F.col("news_publish_time").asc(), F.col("_place").desc())
    # Used several times; kept so that the news table, with its folder for each day, is read once.
    checkpoint_dir(news.sparkSession)
    numbered = first.withColumn("_number", F.row_number().over(oldest_first)).drop("_place").checkpoint()

    # The number of the last article up to each day, carried forward over the calendar.
    published = numbered.groupBy(F.col("news_publish_time").alias("day")).agg(F.max("_number").alias("_last"))
    calendar = days.select("day", F.lit(True).alias("_asked")).unionByName(published, allowMissingColumns=True)
    so_far = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = calendar.withColumn("_last", F.max("_last").over(so_far)).where("_asked AND _last IS NOT NULL")
    wanted = asked.select("day", "_last", F.explode(F.sequence(F.greatest(F.lit(1), F.col("_last") - n + 1), "_last")).alias("_number"))
    return wanted.join(numbered, "_number").select("day", (F.col("_last") - F.col("_number") + 1).alias("rank"), *_ARTICLE)


def broadcast_latest_news(arrival: DataFrame, news: DataFrame, n: int = 5) -> DataFrame:
    """For every arrival with a date, the ``n`` latest articles published up to that day.

    The articles are sought once for each day and then dealt to that day's travellers.
    Undated articles never count. Arrivals before the first article give no row.
    """
    dated = arrival.where(F.col("imm_arrival_date").isNotNull()).select("imm_main_cic_id", "imm_arrival_date")
    latest = latest_news_by_day(dated.select(F.col("imm_arrival_date").alias("day")).distinct(), news, n)
    sent = checked_join(dated, latest, [("imm_arrival_date", "day")])
    return sent.select("imm_main_cic_id", "imm_arrival_date", "rank", *_ARTICLE)


def travellers_present_by_state(arrival: DataFrame) -> DataFrame:
    """Travellers in the country on each arrival day, per state of address as stored.

    Both the arrival and the departure day count; without a departure a traveller stays.
    Arrivals without a date, or with an earlier departure, are never present. ``arrived``
    counts those who came that day, ``no_departure`` those without a departure.

    A traveller adds one on the arrival day and takes one away after the departure. These are
    summed per state and date first, so what is left has a row for each state and date only.
    """
    days = arrival.where(F.col("imm_arrival_date").isNotNull()).select(F.col("imm_arrival_date").alias("presence_date")).distinct()
    stays = arrival.where(F.col("imm_departure_date").isNull() | (F.col("imm_departure_date") >= F.col("imm_arrival_date")))
    stays = stays.where(F.col("imm_arrival_date").isNotNull())
    one, none = F.lit(1), F.lit(0)
    event = lambda day, change, arrived, staying: F.struct(day.alias("day"), change.alias("change"), arrived.alias("arrived"), staying.alias("staying"))
    came = event(F.col("imm_arrival_date"), one, one, F.col("imm_departure_date").isNull().cast("int"))
    left = event(F.date_add("imm_departure_date", 1), -one, none, none)
    changes = (
        stays.select("imm_address", F.inline(F.array(came, left)))
        .where(F.col("day").isNotNull())
        .groupBy("imm_address", "day")
        .agg(*(F.sum(c).alias(c) for c in ("change", "arrived", "staying")))
    )
    dates = Window.partitionBy("imm_address").orderBy("day")
    so_far = changes.select(
        "imm_address", "day", "arrived",
        F.sum("change").over(dates).alias("present"),
        F.sum("staying").over(dates).alias("no_departure"),
        F.lead("day").over(dates).alias("until"),
    )
    # Numbers hold until the state's next change; the last ones until the last arrival day.
    last = days.agg(F.max("presence_date").alias("last"))
    spans = so_far.where("present > 0").join(F.broadcast(last), F.col("day") <= F.col("last"))
    end = F.least(F.coalesce(F.date_sub("until", 1), "last"), "last")
    each = spans.select("*", F.explode(F.sequence("day", end)).alias("presence_date"))
    arrived = F.when(F.col("presence_date") == F.col("day"), F.col("arrived")).otherwise(0)
    return each.join(days, "presence_date", "left_semi").select(
        "presence_date", "imm_address", "present", arrived.alias("arrived"), "no_departure"
    )


# Reference SQL (DuckDB) over the raw tables as views.

BROADCAST_LATEST_NEWS_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}), n AS ({NEWS_DIMENSION_SQL}),
d AS (SELECT DISTINCT imm_arrival_date AS day FROM a WHERE imm_arrival_date IS NOT NULL),
r AS (
  SELECT d.day, CAST(row_number() OVER (PARTITION BY d.day ORDER BY n.news_publish_time DESC, n.news_cord_uid) AS INTEGER) AS rank,
         n.news_cord_uid, n.news_publish_time, n.news_title, n.news_url
  FROM d JOIN n ON n.news_publish_time <= d.day
  QUALIFY rank <= 5)
SELECT a.imm_main_cic_id, a.imm_arrival_date, r.rank, r.news_cord_uid, r.news_publish_time, r.news_title, r.news_url
FROM a JOIN r ON r.day = a.imm_arrival_date
"""

TRAVELLERS_PRESENT_BY_STATE_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
d AS (SELECT DISTINCT imm_arrival_date AS presence_date FROM a WHERE imm_arrival_date IS NOT NULL)
SELECT d.presence_date, a.imm_address, count(*) AS present,
       count(*) FILTER (a.imm_arrival_date = d.presence_date) AS arrived,
       count(*) FILTER (a.imm_departure_date IS NULL) AS no_departure
FROM d JOIN a ON a.imm_arrival_date <= d.presence_date
  AND (a.imm_departure_date IS NULL OR a.imm_departure_date >= d.presence_date)
GROUP BY ALL
"""
