"""Applying a later article-metadata release to the news table.

Both releases are first built into one row per cord_uid the way the news load builds
them. The merge keeps every article of the new release and the old articles it does not
mention; in the lake only the publication-day partitions that gain or lose an article
are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans.dimensions import NEWS_DIMENSION_SQL
from tidewater.sources.lake import read_table
from tidewater.sources.merge import merge_by_key

NEWS_COLUMNS = schemas.NEWS.columns


def release_diff(current: DataFrame, release: DataFrame) -> DataFrame:
    """Articles of ``release`` that are new or changed, with the changed columns in order."""
    o = current.select(*[F.col(c).alias(f"_old_{c}") for c in NEWS_COLUMNS])
    joined = release.join(o, release["news_cord_uid"] == o["_old_news_cord_uid"], "left")
    is_new = F.col("_old_news_cord_uid").isNull()
    changed = F.filter(
        F.array(*[
            F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in NEWS_COLUMNS[1:]
        ]),
        lambda x: x.isNotNull(),
    )
    return (
        joined.select(
            "news_cord_uid",
            F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
            F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        )
        .where((F.col("change") == "new") | (F.size("changed_columns") > 0))
    )


def upsert_news_table(spark: SparkSession, root: str, release: DataFrame) -> DataFrame:
    """Merge ``release`` (news rows) into the stored news table in place.

    Only publication-day partitions that receive a release row or lose a revised
    article are written anew. Applying the same release again leaves the table
    unchanged. Returns the table as read back.
    """
    merge_by_key(spark, root, schemas.NEWS, release, ["news_cord_uid"])
    return read_table(spark, root, schemas.NEWS)


# Reference SQL (DuckDB) over the raw tables as views.

_UPDATES_DIMENSION_SQL = NEWS_DIMENSION_SQL.replace("FROM article_metadata", "FROM article_updates")

UPSERT_NEWS_RELEASE_SQL = f"""
WITH o AS ({NEWS_DIMENSION_SQL}), u AS ({_UPDATES_DIMENSION_SQL})
SELECT * FROM u
UNION ALL
SELECT * FROM o WHERE news_cord_uid NOT IN (SELECT news_cord_uid FROM u)
"""

NEWS_RELEASE_DIFF_SQL = f"""
WITH o AS ({NEWS_DIMENSION_SQL}), u AS ({_UPDATES_DIMENSION_SQL}),
j AS (
  SELECT u.news_cord_uid, o.news_cord_uid IS NULL AS is_new,
         list_filter([
           CASE WHEN u.news_source IS DISTINCT FROM o.news_source THEN 'news_source' END,
           CASE WHEN u.news_title IS DISTINCT FROM o.news_title THEN 'news_title' END,
           CASE WHEN u.news_licence IS DISTINCT FROM o.news_licence THEN 'news_licence' END,
           CASE WHEN u.news_abstract IS DISTINCT FROM o.news_abstract THEN 'news_abstract' END,
           CASE WHEN u.news_publish_time IS DISTINCT FROM o.news_publish_time THEN 'news_publish_time' END,
           CASE WHEN u.news_authors IS DISTINCT FROM o.news_authors THEN 'news_authors' END,
           CASE WHEN u.news_url IS DISTINCT FROM o.news_url THEN 'news_url' END], lambda x: x IS NOT NULL) AS cols
  FROM u LEFT JOIN o ON u.news_cord_uid = o.news_cord_uid)
SELECT news_cord_uid, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM j WHERE is_new OR len(cols) > 0
"""
