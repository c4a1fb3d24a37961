"""The notification fact and the queries that share its join tree.

One fact row is "this traveller, an article published on their arrival day, and one
qualifying demographic row of their port's state". The row count multiplies arrivals,
same-day articles and qualifying demographic rows, so the plan is shaped to keep that
fan-out cheap:

* every filter runs before any join, on both sides of each equi-join;
* the arrival side is first reduced by broadcast semi-joins against the (small)
  qualifying ports and article days, so only arrivals that can produce rows reach the
  one shuffle join, arrival x traveller on the record number;
* the two fan-out joins (port -> demographic rows, day -> articles) are broadcast
  after a size check, so the multiplied rows are produced where the arrival rows
  already are and are never shuffled; beyond the bound they fall back to salted
  shuffle joins, since a day or a port can hold a large share of all arrivals;
* for a write, the arrivals are dealt to the writing tasks before the fan-out, by the rows
  that each day will produce, so the multiplied rows are written where they are made.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans.dimensions import (
    ARRIVAL_DIMENSION_SQL,
    DEMOGRAPHICS_DIMENSION_SQL,
    NEWS_DIMENSION_SQL,
    PORT_DIMENSION_SQL,
    TRAVELLER_DIMENSION_SQL,
)
from tidewater.operators.joins import checked_join, fits_broadcast
from tidewater.session import checkpoint_dir


@dataclass(frozen=True)
class FactFilter:
    """Conditions of the fact's join tree. Defaults are those of the notification fact."""

    year: int | None = None
    month: int | None = 4
    date_from: datetime.date = datetime.date(2016, 4, 1)
    date_to: datetime.date = datetime.date(2016, 4, 2)
    min_count: int = 30_000
    # Median ages whose rounded value lies in [30, 31]: 29.5 <= age < 31.5.
    age_from: float = 29.5
    age_below: float = 31.5
    require_title_and_abstract: bool = False


DIGEST_FILTER = FactFilter(
    year=2016,
    month=None,
    date_from=datetime.date(2016, 4, 1),
    date_to=datetime.date(2016, 5, 1),
    age_from=29.5,
    age_below=60.5,
    require_title_and_abstract=True,
)

DIGEST_COLUMNS = [
    "imm_main_cic_id", "imm_per_cic_id", "news_cord_uid", "cidemo_id",
    "value_of_imm_destination_city", "news_title", "news_abstract", "news_publish_time",
    "news_authors",
]


def _traveller_key(arrival_key: str = "imm_main_cic_id"):
    """The arrival's int record number in the traveller key's text form ('6' -> '6.0')."""
    return F.concat(F.col(arrival_key).cast("string"), F.lit(".0"))


def arrivals_with_travellers(arrival: DataFrame, traveller: DataFrame) -> DataFrame:
    """Arrival x traveller on the record number, 1:1, the one shuffle join of the tree."""
    keyed = arrival.withColumn("_per_key", _traveller_key())
    return keyed.join(traveller, keyed["_per_key"] == traveller["imm_per_cic_id"], "inner").drop("_per_key")


def qualifying_port_rows(
    demographics: DataFrame, port: DataFrame, flt: FactFilter = FactFilter()
) -> DataFrame:
    """Port rows joined with the demographic rows of the port's state that pass the filter."""
    demo = demographics.where(
        (F.col("cidemo_count") >= F.lit(flt.min_count))
        & (F.col("cidemo_median_age") >= F.lit(flt.age_from))
        & (F.col("cidemo_median_age") < F.lit(flt.age_below))
    )
    ports = port.where(F.col("value_of_alias_imm_destination_city").isNotNull())
    return checked_join(
        ports, demo, [("value_of_alias_imm_destination_city", "cidemo_state_code")]
    )


def window_arrivals(arrival: DataFrame, flt: FactFilter = FactFilter()) -> DataFrame:
    rows = arrival.where(
        F.col("imm_arrival_date").between(F.lit(flt.date_from), F.lit(flt.date_to))
        & F.col("imm_port").isNotNull()
    )
    if flt.month is not None:
        rows = rows.where(F.col("imm_month") == F.lit(flt.month))
    if flt.year is not None:
        rows = rows.where(F.col("imm_year") == F.lit(flt.year))
    return rows


def window_articles(news: DataFrame, flt: FactFilter = FactFilter()) -> DataFrame:
    rows = news.where(F.col("news_publish_time").between(F.lit(flt.date_from), F.lit(flt.date_to)))
    if flt.require_title_and_abstract:
        rows = rows.where(F.col("news_title").isNotNull() & F.col("news_abstract").isNotNull())
    return rows


def _dealt_to_writers(
    arrivals: DataFrame, candidates: DataFrame, articles: DataFrame, places: DataFrame, tasks: int, rows_per_task: int
) -> DataFrame:
    """``arrivals`` dealt to tasks by the rows they will produce, each task with arrivals of one day.

    A day gets tasks in proportion to arrivals x articles x demographic rows, counted on the
    filtered arrival rows (``candidates``) before anything is multiplied: ``tasks`` in all,
    or more where these would get over ``rows_per_task`` rows each.
    """
    per_day = articles.groupBy(F.col("news_publish_time").alias("imm_arrival_date")).agg(F.count("*").alias("_articles"))
    per_port = places.groupBy(F.col("code_of_imm_destination_city").alias("imm_port")).agg(F.count("*").alias("_places"))
    counted = candidates.groupBy("imm_arrival_date", "imm_port").agg(F.count("*").alias("_arrivals"))
    output = F.sum(F.col("_arrivals") * F.col("_articles") * F.col("_places"))
    # One row for each day of the window at most.
    days = counted.join(per_day, "imm_arrival_date").join(per_port, "imm_port").groupBy("imm_arrival_date").agg(output).collect()
    total = sum(rows for _, rows in days)
    writers = max(tasks, math.ceil(total / rows_per_task))
    task, first = F.lit(0), 0
    for day, rows in sorted(days):
        share = math.ceil(writers * rows / total)
        dealt = F.pmod(F.xxhash64("imm_main_cic_id"), F.lit(share)).cast("int") + first
        task, first = F.when(F.col("imm_arrival_date") == F.lit(day), dealt).otherwise(task), first + share
    return arrivals.repartitionById(max(1, first), task)


def notification_rows(
    arrival: DataFrame,
    traveller: DataFrame,
    news: DataFrame,
    demographics: DataFrame,
    port: DataFrame,
    flt: FactFilter = FactFilter(),
    write_tasks: int | None = None,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """All 34 columns of every qualifying (arrival, traveller, article, demographic, port).

    With ``write_tasks`` the rows come from at least that many tasks of about equal size, and
    at most about ``rows_per_task`` rows each, ready to be written without another shuffle.
    """
    a = window_arrivals(arrival, flt)
    articles = window_articles(news, flt)
    places = qualifying_port_rows(demographics, port, flt)
    articles_fit = fits_broadcast(articles)
    places_fit = fits_broadcast(places)

    # Cheap broadcast semi-joins drop arrivals that cannot produce a row before the
    # shuffle: the article days are at most the days of the window, and the ports are
    # broadcast only when the port rows passed the size check.
    days = articles.select(F.col("news_publish_time").alias("_day")).distinct()
    a = a.join(F.broadcast(days), a["imm_arrival_date"] == days["_day"], "left_semi")
    if places_fit:
        ports = places.select(F.col("code_of_imm_destination_city").alias("_port")).distinct()
        a = a.join(F.broadcast(ports), a["imm_port"] == ports["_port"], "left_semi")

    ap = arrivals_with_travellers(a, traveller)
    # A salted join, which replaces a broadcast that is too big, spreads its rows itself.
    if write_tasks and places_fit and articles_fit:
        ap = _dealt_to_writers(ap, a, articles, places, write_tasks, rows_per_task)
    with_places = checked_join(
        ap, places, [("imm_port", "code_of_imm_destination_city")], small_fits=places_fit
    )
    full = checked_join(
        with_places, articles, [("imm_arrival_date", "news_publish_time")], small_fits=articles_fit
    )
    return full.select(*schemas.NOTIFICATION.columns)


def fact_fanout(
    arrival: DataFrame,
    traveller: DataFrame,
    news: DataFrame,
    demographics: DataFrame,
    port: DataFrame,
    flt: FactFilter = FactFilter(),
) -> DataFrame:
    """How many fact rows each (arrival day, port) will produce, without producing them.

    Per (day, port): qualifying arrivals (with a traveller row), articles of that day
    and qualifying demographic rows of the port's state; ``fact_rows`` is their
    product, so the sum over all rows is the size of the fact. Every side is counted
    before anything is multiplied, so this stays cheap when the fact would be huge.
    """
    a = window_arrivals(arrival, flt)
    arrivals = (
        arrivals_with_travellers(a, traveller)
        .groupBy(F.col("imm_arrival_date").alias("arrival_date"), F.col("imm_port").alias("port"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    articles = window_articles(news, flt).groupBy(F.col("news_publish_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("articles")
    )
    places = qualifying_port_rows(demographics, port, flt).groupBy(
        F.col("code_of_imm_destination_city").alias("_port")
    ).agg(F.count(F.lit(1)).alias("demographic_rows"))
    # Both count tables hold one row per day or per port: small, and joined to counts.
    joined = checked_join(arrivals, articles, [("arrival_date", "_day")])
    joined = checked_join(joined, places, [("port", "_port")])
    return joined.select(
        "arrival_date", "port", "arrivals", "articles", "demographic_rows",
        (F.col("arrivals") * F.col("articles") * F.col("demographic_rows")).alias("fact_rows"),
    )


def notification_fact(
    arrival: DataFrame,
    traveller: DataFrame,
    news: DataFrame,
    demographics: DataFrame,
    port: DataFrame,
) -> DataFrame:
    """The notification fact: April travellers, articles of their arrival day within
    2016-04-01..2016-04-02, and the demographic rows of their port's state with
    count >= 30,000 and a median age that rounds to 30 or 31."""
    return notification_rows(arrival, traveller, news, demographics, port, FactFilter())


def arrival_news_preview(
    arrival: DataFrame, traveller: DataFrame, news: DataFrame, n: int = 5, year: int = 2016
) -> DataFrame:
    """``n`` arrivals of ``year`` with their traveller and an article of their arrival day.

    A few arrivals on days that have articles are picked first, so that travellers and
    articles are joined to those alone. Only when too few of them have a traveller are all
    arrivals of such days joined; fewer than ``n`` rows then mean that no more exist.
    """
    columns = schemas.ARRIVAL.columns + schemas.TRAVELLER.columns + schemas.NEWS.columns
    days = news.select(F.col("news_publish_time").alias("imm_arrival_date")).distinct()
    candidates = arrival.where(F.col("imm_year") == year).join(days, "imm_arrival_date", "left_semi")

    def shown(arrivals: DataFrame) -> DataFrame:
        known = arrivals_with_travellers(arrivals, traveller)
        return known.join(news, F.col("imm_arrival_date") == F.col("news_publish_time")).select(*columns).limit(n)

    # Kept as found: another run of the limits could pick other rows.
    checkpoint_dir(arrival.sparkSession)
    few = shown(candidates.limit(20 * n)).checkpoint()
    return few if few.count() == n else shown(candidates)


# Reference SQL (DuckDB) over the raw tables as views.
# The notification fact from the dimensions above.
NOTIFICATION_FACT_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
     p AS ({TRAVELLER_DIMENSION_SQL}),
     n AS ({NEWS_DIMENSION_SQL}),
     c AS ({DEMOGRAPHICS_DIMENSION_SQL}),
     d AS ({PORT_DIMENSION_SQL})
SELECT a.*, p.*, n.*, c.*, d.*
FROM a
JOIN p ON p.imm_per_cic_id = CAST(a.imm_main_cic_id AS VARCHAR) || '.0'
JOIN n ON n.news_publish_time = a.imm_arrival_date
JOIN d ON d.code_of_imm_destination_city = a.imm_port
JOIN c ON c.cidemo_state_code = d.value_of_alias_imm_destination_city
WHERE a.imm_month = 4
  AND n.news_publish_time BETWEEN DATE '2016-04-01' AND DATE '2016-04-02'
  AND c.cidemo_count >= 30000
  AND c.cidemo_median_age >= 29.5 AND c.cidemo_median_age < 31.5
"""

NOTIFICATION_DIGEST_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
     p AS ({TRAVELLER_DIMENSION_SQL}),
     n AS ({NEWS_DIMENSION_SQL}),
     c AS ({DEMOGRAPHICS_DIMENSION_SQL}),
     d AS ({PORT_DIMENSION_SQL})
SELECT a.imm_main_cic_id, p.imm_per_cic_id, n.news_cord_uid, c.cidemo_id,
       d.value_of_imm_destination_city, n.news_title, n.news_abstract, n.news_publish_time,
       n.news_authors
FROM a
JOIN p ON p.imm_per_cic_id = CAST(a.imm_main_cic_id AS VARCHAR) || '.0'
JOIN n ON n.news_publish_time = a.imm_arrival_date
JOIN d ON d.code_of_imm_destination_city = a.imm_port
JOIN c ON c.cidemo_state_code = d.value_of_alias_imm_destination_city
WHERE a.imm_year = 2016
  AND n.news_publish_time BETWEEN DATE '2016-04-01' AND DATE '2016-05-01'
  AND n.news_title IS NOT NULL AND n.news_abstract IS NOT NULL
  AND c.cidemo_count >= 30000
  AND c.cidemo_median_age >= 29.5 AND c.cidemo_median_age < 60.5
"""

FACT_FANOUT_SQL = f"""
WITH a AS ({ARRIVAL_DIMENSION_SQL}),
     p AS ({TRAVELLER_DIMENSION_SQL}),
     n AS ({NEWS_DIMENSION_SQL}),
     c AS ({DEMOGRAPHICS_DIMENSION_SQL}),
     d AS ({PORT_DIMENSION_SQL}),
arr AS (
  SELECT a.imm_arrival_date AS arrival_date, a.imm_port AS port, count(*) AS arrivals
  FROM a JOIN p ON p.imm_per_cic_id = CAST(a.imm_main_cic_id AS VARCHAR) || '.0'
  WHERE a.imm_month = 4 AND a.imm_arrival_date BETWEEN DATE '2016-04-01' AND DATE '2016-04-02'
  GROUP BY ALL),
art AS (
  SELECT news_publish_time AS day, count(*) AS articles FROM n
  WHERE news_publish_time BETWEEN DATE '2016-04-01' AND DATE '2016-04-02' GROUP BY ALL),
pl AS (
  SELECT d.code_of_imm_destination_city AS port, count(*) AS demographic_rows
  FROM d JOIN c ON c.cidemo_state_code = d.value_of_alias_imm_destination_city
  WHERE c.cidemo_count >= 30000 AND c.cidemo_median_age >= 29.5 AND c.cidemo_median_age < 31.5
  GROUP BY ALL)
SELECT arr.arrival_date, arr.port, arr.arrivals, art.articles, pl.demographic_rows,
       arr.arrivals * art.articles * pl.demographic_rows AS fact_rows
FROM arr JOIN art ON art.day = arr.arrival_date JOIN pl ON pl.port = arr.port
"""
