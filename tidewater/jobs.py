"""Ready-to-run jobs. Each takes a Spark session and the folder holding the raw tables
(``<source_dir>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write the lake put it under :func:`tidewater.session.lake_root`: the
``spark.tidewater.lakeRoot`` setting when present, else a folder in the shared checkpoint
folder that is specific to ``source_dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import sas_day_to_date
from tidewater.operators import approximate as approx
from tidewater.operators.sampling import stratified_sample
from tidewater.plans import arrival_reports as ar
from tidewater.plans import dimensions as dims
from tidewater.plans import fact as fact_plans
from tidewater.plans import fact_reports as fr
from tidewater.plans import lake as lake_plans
from tidewater.plans import load_audit as audit
from tidewater.plans import news_reports as nr
from tidewater.plans import quality
from tidewater.plans import raw_checks as rc
from tidewater.plans import news_terms, releases, spread, traveller_records as records, visitors
from tidewater.plans.article_groups import article_identity_groups as _identity_groups
from tidewater.plans.incremental import load_month
from tidewater.plans.lake import FACT_INPUTS, RawInputs, build_lake, digest_from_lake, resume_build, write_fact
from tidewater.session import lake_root
from tidewater.sources import raw
from tidewater.sources.labels import label_entries, label_split_pieces
from tidewater.sources.lake import read_table, write_table
from tidewater.sources.views import register_views


def raw_inputs(spark: SparkSession, source_dir: str) -> RawInputs:
    return RawInputs(
        arrivals=raw.arrival_records(spark, source_dir),
        articles=raw.article_metadata(spark, source_dir),
        demographics=raw.city_demographics(spark, source_dir),
        label_lines=raw.label_source_lines(spark, source_dir),
        folder=source_dir,
    )


# Computed straight from the raw tables (nothing written).

def news_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.news_dimension(raw.article_metadata(spark, source_dir))


def entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_entries(raw.label_source_lines(spark, source_dir))


# The stored lake: analyses read its tables. Tables that are missing, or were built from
# files that have changed since, are built first.

def lake(spark: SparkSession, source_dir: str, *tables: schemas.TableSpec) -> str:
    """The lake root for ``source_dir``, with ``tables`` (default: all) present and up to date."""
    root = lake_root(spark, source_dir)
    build_lake(
        spark, raw_inputs(spark, source_dir), root, resume=True, tables=tables or schemas.ALL_TABLES, report=False
    )
    return root


def stored(spark: SparkSession, source_dir: str, spec: schemas.TableSpec) -> DataFrame:
    return read_table(spark, lake(spark, source_dir, spec), spec)


# Loads: build one table, write it to the lake, return it as read back.

def _load(spark: SparkSession, source_dir: str, spec: schemas.TableSpec) -> DataFrame:
    root = lake_root(spark, source_dir)
    build_lake(spark, raw_inputs(spark, source_dir), root, tables=[spec], report=False)
    return read_table(spark, root, spec)


def load_traveller_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.TRAVELLER)


def load_arrival_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.ARRIVAL)


def load_news_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.NEWS)


def load_demographics_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.DEMOGRAPHICS)


def load_country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.COUNTRY)


def load_port_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.PORT)


def load_travel_mode_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.TRAVEL_MODE)


def load_state_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.STATE)


def load_visa_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, schemas.VISA)


# The lake.

def build_star_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all ten tables; one row per table with its row count as read back."""
    return build_lake(spark, raw_inputs(spark, source_dir), lake_root(spark, source_dir))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lake's dimensions and account for every raw row; raises if a table doesn't add up."""
    given, root = raw_inputs(spark, source_dir), lake_root(spark, source_dir)
    build_lake(spark, given, root, tables=schemas.DIMENSIONS, report=False)
    return audit.load_audit(spark, given, root)


def resume_star_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish whatever an interrupted build left undone under the lake root."""
    return resume_build(spark, raw_inputs(spark, source_dir), lake_root(spark, source_dir))


def build_notification_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from the stored dimensions (building any that are missing) and
    write it; return it as read back."""
    root = lake(spark, source_dir, *FACT_INPUTS)
    write_fact(spark, root, source_dir)
    return read_table(spark, root, schemas.NOTIFICATION)


def build_notification_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column digest over the stored dimensions."""
    return digest_from_lake(spark, lake(spark, source_dir, *FACT_INPUTS))


def fact_fanout_by_port_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows each (arrival day, port) will produce, from the stored dimensions."""
    root = lake(spark, source_dir, *FACT_INPUTS)
    return fact_plans.fact_fanout(
        read_table(spark, root, schemas.ARRIVAL),
        read_table(spark, root, schemas.TRAVELLER),
        read_table(spark, root, schemas.NEWS),
        read_table(spark, root, schemas.DEMOGRAPHICS),
        read_table(spark, root, schemas.PORT),
    )


def arrival_news_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five arrivals of 2016 with an article of their arrival day, from the lake's views."""
    tables = [schemas.ARRIVAL, schemas.TRAVELLER, schemas.NEWS]
    register_views(spark, lake(spark, source_dir, *tables), tables)
    names = ("immigration_main_information", "df_immigration_personal", "news_article_data")
    return fact_plans.arrival_news_preview(*map(spark.table, names))


def label_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return entries(spark, source_dir)


def label_split_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_split_pieces(entries(spark, source_dir))


# Reports over the arrival, traveller and demographics dimensions.

def arrivals_per_day_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_per_day_port(stored(spark, source_dir, schemas.ARRIVAL))


def arrivals_by_visa_and_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_by_visa_and_mode(
        stored(spark, source_dir, schemas.ARRIVAL),
        stored(spark, source_dir, schemas.VISA),
        stored(spark, source_dir, schemas.TRAVEL_MODE),
    )


def arrivals_by_citizenship(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_by_citizenship(stored(spark, source_dir, schemas.ARRIVAL), entries(spark, source_dir))


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.stay_length_by_visa(stored(spark, source_dir, schemas.ARRIVAL))


def open_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.open_stays(stored(spark, source_dir, schemas.ARRIVAL))


def arrivals_by_destination_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_by_destination_state(
        stored(spark, source_dir, schemas.ARRIVAL), stored(spark, source_dir, schemas.STATE)
    )


def traveller_age_gender_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.traveller_age_gender_mix(stored(spark, source_dir, schemas.TRAVELLER))


def busiest_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.busiest_flights(stored(spark, source_dir, schemas.ARRIVAL))


def monthly_port_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.monthly_port_change(stored(spark, source_dir, schemas.ARRIVAL))


def rolling_week_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.rolling_week_arrivals(stored(spark, source_dir, schemas.ARRIVAL))


def port_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.port_rank_by_month(stored(spark, source_dir, schemas.ARRIVAL))


def port_state_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.port_state_mismatch(
        stored(spark, source_dir, schemas.ARRIVAL), stored(spark, source_dir, schemas.PORT)
    )


def unknown_port_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.unknown_port_codes(
        stored(spark, source_dir, schemas.ARRIVAL), stored(spark, source_dir, schemas.PORT), entries(spark, source_dir)
    )


def state_demographic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.state_demographic_summary(stored(spark, source_dir, schemas.DEMOGRAPHICS))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.preview_rows(stored(spark, source_dir, schemas.ARRIVAL), n=20)


def approx_stay_quantiles_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    stays = ar.completed_stays(stored(spark, source_dir, schemas.ARRIVAL))
    q = approx.approx_quantiles(stays, ["imm_visa"], "stay_days", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("imm_visa", F.col("n").alias("stays"), "p50", "p90", "p99")


def approx_top_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.frequent_values(stored(spark, source_dir, schemas.ARRIVAL), "imm_airline", 0.01)


def stratified_arrival_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_sample(
        stored(spark, source_dir, schemas.ARRIVAL), ["imm_port"], ["imm_main_cic_id"], 0.01, seed=7)


def travellers_present_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors.travellers_present_by_state(stored(spark, source_dir, schemas.ARRIVAL))


def broadcast_latest_news(spark: SparkSession, source_dir: str) -> DataFrame:
    root = lake(spark, source_dir, schemas.ARRIVAL, schemas.NEWS)
    return visitors.broadcast_latest_news(read_table(spark, root, schemas.ARRIVAL), read_table(spark, root, schemas.NEWS))


def _spread_inputs(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    tables = (schemas.ARRIVAL, schemas.PORT, schemas.STATE, schemas.DEMOGRAPHICS, schemas.NEWS)
    root = lake(spark, source_dir, *tables)
    return [read_table(spark, root, spec) for spec in tables]


def onward_travel_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread.onward_travel_alerts(*_spread_inputs(spark, source_dir))


def state_spread_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread.state_spread_features(*_spread_inputs(spark, source_dir))


def traveller_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one readable record per traveller, apart from the lake; return them as read back."""
    tables = (schemas.ARRIVAL, schemas.TRAVELLER, schemas.PORT, schemas.TRAVEL_MODE, schemas.STATE, schemas.VISA)
    root = lake(spark, source_dir, *tables)
    arrival, traveller, *names = (read_table(spark, root, spec) for spec in tables)
    target = lake_root(spark, source_dir, "records")
    records.write_records(records.traveller_records(arrival, traveller, entries(spark, source_dir), *names), target)
    return read_table(spark, target, records.RECORDS)


# Reports over the news dimension and the raw article metadata.

def rising_news_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return news_terms.rising_news_terms(stored(spark, source_dir, schemas.NEWS))


def news_abstract_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return news_terms.news_abstract_terms(stored(spark, source_dir, schemas.NEWS))


def news_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return nr.news_training_labels(stored(spark, source_dir, schemas.NEWS))


def latest_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    return nr.latest_articles(stored(spark, source_dir, schemas.NEWS))


def articles_per_day_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return nr.articles_per_day_source(stored(spark, source_dir, schemas.NEWS))


def covid_title_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return nr.covid_title_share_by_month(stored(spark, source_dir, schemas.NEWS))


def articles_missing_fields_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return nr.articles_missing_fields_by_year(raw.article_metadata(spark, source_dir))


def article_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _identity_groups(raw.article_metadata(spark, source_dir))


def news_release_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.release_diff(
        news_dimension(spark, source_dir), dims.news_dimension(raw.article_updates(spark, source_dir))
    )


def upsert_news_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first release into the lake's news table, then merge the later one in place."""
    root = lake_root(spark, source_dir, "release")
    write_table(news_dimension(spark, source_dir), root, schemas.NEWS)
    update = dims.news_dimension(raw.article_updates(spark, source_dir))
    return releases.upsert_news_table(spark, root, update)


# Checks on the raw tables.

def arrival_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return rc.duplicate_key_rows(raw.arrival_records(spark, source_dir), "cicid")


def article_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return rc.duplicate_key_rows(raw.article_metadata(spark, source_dir), "cord_uid")


def distinct_port_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return rc.distinct_values(raw.arrival_records(spark, source_dir), "i94port")


def late_filed_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rc.late_filed_arrivals(raw.arrival_records(spark, source_dir))


def approx_distinct_travellers_port_day(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = raw.arrival_records(spark, source_dir).select(
        sas_day_to_date("arrdate").alias("arrival_date"), "i94port", "cicid"
    ).where(F.col("arrival_date").isNotNull())
    # Every task sees most of the (day, port) grid, so the exact count is the cheaper plan.
    return approx.approx_distinct(rows, ["arrival_date", "i94port"], "cicid", "travellers", method="exact")


def _write_quarantine(spark: SparkSession, source_dir: str, name: str, bad: DataFrame) -> DataFrame:
    path = f"{lake_root(spark, source_dir)}/quarantine/{name}/{uuid.uuid4().hex}"
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def quarantine_bad_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    codes = dims.block_entries(entries(spark, source_dir), dims.PORT_BLOCK)
    bad, _good = rc.quarantine_arrivals(raw.arrival_records(spark, source_dir), codes)
    return _write_quarantine(spark, source_dir, "arrival_records", bad)


def quarantine_bad_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    bad, _good = rc.quarantine_articles(raw.article_metadata(spark, source_dir))
    return _write_quarantine(spark, source_dir, "article_metadata", bad)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    codes = dims.block_entries(entries(spark, source_dir), dims.PORT_BLOCK)
    return rc.quarantine_summary(raw.arrival_records(spark, source_dir), codes, raw.article_metadata(spark, source_dir))


# Reports over the fact.

def travel_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = (schemas.NOTIFICATION, schemas.STATE, schemas.TRAVEL_MODE)
    root = lake(spark, source_dir, *tables)
    return fr.travel_spread(*(read_table(spark, root, spec) for spec in tables))


def traveller_article_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return fr.traveller_article_exposure(stored(spark, source_dir, schemas.NOTIFICATION))


def notifications_per_port_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return fr.notifications_per_port_day(stored(spark, source_dir, schemas.NOTIFICATION))


# The built lake: checks and descriptions.

def check_lake_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the nine dimensions as they are stored; nothing is built or mended first.

    If a check fails, :class:`quality.QualityCheckFailed` is raised with the whole report.
    """
    root = lake_root(spark, source_dir)
    return quality.require_passed(quality.check_lake(spark, root, raw_inputs(spark, source_dir)))


def profile_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_lake(spark, lake(spark, source_dir))


def lake_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.lake_inventory(spark, lake(spark, source_dir))


def lake_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which version of each lake table is in use, since when and from where."""
    return lake_plans.lake_freshness(spark, lake(spark, source_dir))


def fact_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.referential_integrity(spark, lake(spark, source_dir))


def load_arrival_month(spark: SparkSession, source_dir: str, year: int = 2016, month: int = 4) -> DataFrame:
    """Rebuild one (year, month) partition of the arrival table from that month's rows."""
    return load_month(spark, lake_root(spark, source_dir, "monthly"), raw.arrival_records(spark, source_dir), year, month)
