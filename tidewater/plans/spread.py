"""What helps to foresee how a pandemic spreads: onward travellers to alert, and features per state and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import checked_join
from tidewater.plans.arrival_reports import STATE_DEMOGRAPHIC_SUMMARY_SQL, state_demographic_summary
from tidewater.plans.dimensions import ARRIVAL_DIMENSION_SQL, NEWS_DIMENSION_SQL, PORT_DIMENSION_SQL, STATE_DIMENSION_SQL
from tidewater.plans.visitors import TRAVELLERS_PRESENT_BY_STATE_SQL, latest_news_by_day, travellers_present_by_state
from tidewater.session import checkpoint_dir

#: The code that the label file gives to addresses in no state.
NO_STATE = "99"


def _states(state: DataFrame, demographics: DataFrame) -> DataFrame:
    """The real states: state_code, state_name and population (NULL where no city is known)."""
    people = state_demographic_summary(demographics).select("cidemo_state_code", "population")
    named = state.where(F.col("code_of_imm_address") != NO_STATE).select(
        F.col("code_of_imm_address").alias("state_code"), F.col("value_of_imm_address").alias("state_name")
    )
    return named.join(people, F.col("state_code") == F.col("cidemo_state_code"), "left").drop("cidemo_state_code")


def _ports(port: DataFrame, states: DataFrame) -> DataFrame:
    """Port codes whose alias is a state: port_code and port_state."""
    aliases = port.select(
        F.col("code_of_imm_destination_city").alias("port_code"), F.col("value_of_alias_imm_destination_city").alias("port_state")
    )
    return aliases.join(states.select(F.col("state_code").alias("port_state")), "port_state", "left_semi")


def _covid_news(news: DataFrame) -> DataFrame:
    return news.where(F.lower("news_title").contains("covid") & F.col("news_publish_time").isNotNull())


def onward_travel_alerts(
    arrival: DataFrame, port: DataFrame, state: DataFrame, demographics: DataFrame, news: DataFrame
) -> DataFrame:
    """An alert for every traveller whose address lies in another state than the port of entry.

    It tells the people present in that state on the arrival day, its residents, and the
    latest article up to that day with 'covid' in its title (ties: the smallest id), which
    is NULL before the first one. Arrivals without a date, and codes that are no state,
    give no alert.

    Presence and news are found once for each day, and then dealt to the day's travellers.
    """
    checkpoint_dir(arrival.sparkSession)
    states = _states(state, demographics).checkpoint()
    dated = arrival.where(F.col("imm_arrival_date").isNotNull()).select(
        "imm_main_cic_id", "imm_arrival_date", "imm_port", F.col("imm_address").alias("to_state")
    )
    landed = checked_join(dated, _ports(port, states), [("imm_port", "port_code")]).where("port_state != to_state")
    onward = checked_join(landed, states, [("to_state", "state_code")])

    present = travellers_present_by_state(arrival).select(
        F.col("presence_date").alias("_day"), F.col("imm_address").alias("_state"), "present"
    )
    present = present.join(states.select(F.col("state_code").alias("_state")), "_state", "left_semi").checkpoint()
    counted = checked_join(onward, present, [("imm_arrival_date", "_day"), ("to_state", "_state")], how="left")

    days = arrival.select(F.col("imm_arrival_date").alias("day")).where("day IS NOT NULL").distinct()
    latest = latest_news_by_day(days, _covid_news(news), 1).drop("rank").checkpoint()
    return checked_join(counted, latest, [("imm_arrival_date", "day")], how="left").select(
        "imm_main_cic_id", "imm_arrival_date", F.col("port_state").alias("from_state"), "to_state",
        F.col("state_name").alias("to_state_name"), F.coalesce("present", F.lit(0)).cast("bigint").alias("present"), "population",
        "news_cord_uid", "news_publish_time", "news_title", "news_url",
    )


def state_spread_features(
    arrival: DataFrame, port: DataFrame, state: DataFrame, demographics: DataFrame, news: DataFrame, days_back: int = 7
) -> DataFrame:
    """One row for each state and arrival day, to train a model of the pandemic's spread on.

    landed: arrivals at the state's ports. headed: arrivals with an address there, of whom
    ``by_air``, ``by_sea`` and ``by_land``. headed_before: those of the ``days_back`` days before.
    present: visitors in the state. covid_articles: articles of the ``days_back`` days up
    to this one with 'covid' in their title, the same for all states. population:
    residents, NULL if unknown. visitor_share: present / population.

    All counts are reduced to one row per state and day before they meet, and add up with
    rows of zeros in a single aggregation.
    """
    checkpoint_dir(arrival.sparkSession)
    states = _states(state, demographics).checkpoint()
    day = F.col("imm_arrival_date").alias("feature_date")
    dated = arrival.where(F.col("imm_arrival_date").isNotNull())

    by_port = dated.groupBy("imm_port", day).agg(F.count("*").alias("landed"))
    landed = checked_join(by_port, _ports(port, states), [("imm_port", "port_code")]).select(
        F.col("port_state").alias("state_code"), "feature_date", "landed"
    )
    modes = [F.count_if(F.col("imm_model") == code).alias(name) for code, name in ((1, "by_air"), (2, "by_sea"), (3, "by_land"))]
    headed = dated.groupBy(F.col("imm_address").alias("state_code"), day).agg(F.count("*").alias("headed"), *modes)
    present = travellers_present_by_state(arrival).select(
        F.col("imm_address").alias("state_code"), F.col("presence_date").alias("feature_date"), "present"
    )
    # The few state codes travel as one list, which every arrival day then unfolds.
    codes = states.agg(F.collect_list("state_code").alias("_codes"))
    days = dated.groupBy(day).agg(F.lit(0).alias("landed"))
    zeros = days.join(F.broadcast(codes), F.size("_codes") > 0).select(F.explode("_codes").alias("state_code"), "feature_date", "landed")

    measures = ["landed", "headed", "by_air", "by_sea", "by_land", "present"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [zeros, landed, headed, present])
    totals = rows.groupBy("state_code", "feature_date").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
    earlier = Window.partitionBy("state_code").orderBy(F.unix_date("feature_date")).rangeBetween(-days_back, -1)
    totals = totals.withColumn("headed_before", F.coalesce(F.sum("headed").over(earlier), F.lit(0)))

    # An article counts on its day and on the days after it; one row for each calendar day is left.
    published = _covid_news(news).groupBy("news_publish_time").agg(F.count("*").alias("_n"))
    reach = F.sequence("news_publish_time", F.date_add("news_publish_time", days_back - 1))
    recent = published.select(F.explode(reach).alias("feature_date"), "_n").groupBy("feature_date").agg(F.sum("_n").alias("covid_articles"))

    return totals.join(states, "state_code").join(recent, "feature_date", "left").select(
        "state_code", "feature_date", "landed", "headed", "by_air", "by_sea", "by_land", "headed_before", "present",
        F.coalesce("covid_articles", F.lit(0)).cast("bigint").alias("covid_articles"), "population",
        F.when(F.col("population") != 0, F.col("present") / F.col("population")).alias("visitor_share"),
    )


# Reference SQL (DuckDB) over the raw tables as views.

_INPUTS = f"""
a AS ({ARRIVAL_DIMENSION_SQL}), p AS ({PORT_DIMENSION_SQL}), v AS ({TRAVELLERS_PRESENT_BY_STATE_SQL}),
d AS ({STATE_DEMOGRAPHIC_SUMMARY_SQL}),
s AS (SELECT * FROM ({STATE_DIMENSION_SQL}) WHERE code_of_imm_address <> '99'),
c AS (SELECT * FROM ({NEWS_DIMENSION_SQL}) WHERE contains(lower(news_title), 'covid') AND news_publish_time IS NOT NULL)
"""

ONWARD_TRAVEL_ALERTS_SQL = f"""
WITH {_INPUTS},
l AS (
  SELECT day, c.* FROM (SELECT DISTINCT imm_arrival_date AS day FROM a) JOIN c ON c.news_publish_time <= day
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY news_publish_time DESC, news_cord_uid) = 1)
SELECT a.imm_main_cic_id, a.imm_arrival_date, p.value_of_alias_imm_destination_city AS from_state, a.imm_address AS to_state,
       s.value_of_imm_address AS to_state_name, coalesce(v.present, 0) AS present, d.population,
       l.news_cord_uid, l.news_publish_time, l.news_title, l.news_url
FROM a JOIN p ON p.code_of_imm_destination_city = a.imm_port
JOIN s ON s.code_of_imm_address = a.imm_address
JOIN s f ON f.code_of_imm_address = p.value_of_alias_imm_destination_city
LEFT JOIN v ON v.presence_date = a.imm_arrival_date AND v.imm_address = a.imm_address
LEFT JOIN d ON d.cidemo_state_code = a.imm_address
LEFT JOIN l ON l.day = a.imm_arrival_date
WHERE a.imm_arrival_date IS NOT NULL AND a.imm_address <> p.value_of_alias_imm_destination_city
"""

STATE_SPREAD_FEATURES_SQL = f"""
WITH {_INPUTS},
g AS (SELECT s.code_of_imm_address AS state_code, t.day AS feature_date
      FROM s, (SELECT DISTINCT imm_arrival_date AS day FROM a WHERE imm_arrival_date IS NOT NULL) t),
landed AS (SELECT p.value_of_alias_imm_destination_city AS st, a.imm_arrival_date AS day, count(*) AS n
           FROM a JOIN p ON p.code_of_imm_destination_city = a.imm_port GROUP BY ALL),
headed AS (SELECT imm_address AS st, imm_arrival_date AS day, count(*) AS n, count(*) FILTER (imm_model = 1) AS air,
                  count(*) FILTER (imm_model = 2) AS sea, count(*) FILTER (imm_model = 3) AS land FROM a GROUP BY ALL)
SELECT g.state_code, g.feature_date, coalesce(l.n, 0) AS landed, coalesce(h.n, 0) AS headed, coalesce(h.air, 0) AS by_air,
       coalesce(h.sea, 0) AS by_sea, coalesce(h.land, 0) AS by_land,
       CAST(coalesce((SELECT sum(b.n) FROM headed b WHERE b.st = g.state_code AND b.day < g.feature_date
                      AND b.day >= g.feature_date - 7), 0) AS BIGINT) AS headed_before,
       coalesce(v.present, 0) AS present,
       (SELECT count(*) FROM c WHERE c.news_publish_time <= g.feature_date AND c.news_publish_time > g.feature_date - 7) AS covid_articles,
       d.population, CASE WHEN d.population <> 0 THEN coalesce(v.present, 0) / d.population END AS visitor_share
FROM g LEFT JOIN landed l ON l.st = g.state_code AND l.day = g.feature_date
LEFT JOIN headed h ON h.st = g.state_code AND h.day = g.feature_date
LEFT JOIN v ON v.imm_address = g.state_code AND v.presence_date = g.feature_date
LEFT JOIN d ON d.cidemo_state_code = g.state_code
"""
