"""Reports over the news dimension and the raw article metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_blank, parse_iso_date
from tidewater.plans.dimensions import NEWS_DIMENSION_SQL

def _rows():
    """count(*) as a column."""
    return F.count(F.lit(1))

# Labels for model training: the default rule set, in the order it is applied.
COVID_NULL_LABEL = "Covid_News_Abstract_Null"
COVID_LABEL = "Covid_News_Abstract"


@dataclass(frozen=True)
class LabelRules:
    """How an article is labelled: a regular expression searched in the title, and
    whether a title match and a missing abstract must both hold (else either does)."""

    title_pattern: str = "covid"
    ignore_case: bool = False
    require_both: bool = False


# The rules the training labels are built with: a case-sensitive 'covid' in the title
# or a missing abstract.
DEFAULT_LABEL_RULES = LabelRules()
# A stricter alternative: 'covid' in any case in the title and a missing abstract.
STRICT_LABEL_RULES = LabelRules(ignore_case=True, require_both=True)


def news_training_labels(news: DataFrame, rules: LabelRules = DEFAULT_LABEL_RULES) -> DataFrame:
    """Dated articles with ``label_covid_for_ml``, newest first (ties by cord_uid).

    With the default rules the label is 'Covid_News_Abstract_Null' when the title
    contains lower-case 'covid' (case-sensitive) or the abstract is missing, else
    'Covid_News_Abstract'.
    """
    pattern = ("(?i)" if rules.ignore_case else "") + rules.title_pattern
    title_hit = F.coalesce(F.col("news_title").rlike(pattern), F.lit(False))
    missing = F.col("news_abstract").isNull()
    hit = (title_hit & missing) if rules.require_both else (title_hit | missing)
    label = F.when(hit, F.lit(COVID_NULL_LABEL)).otherwise(F.lit(COVID_LABEL))
    return (
        news.where(F.col("news_publish_time").isNotNull())
        .withColumn("label_covid_for_ml", label)
        .orderBy(F.col("news_publish_time").desc(), F.col("news_cord_uid").asc())
    )


def latest_articles(news: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently published articles (ties by cord_uid), a distributed top-k."""
    return (
        news.where(F.col("news_publish_time").isNotNull())
        .orderBy(F.col("news_publish_time").desc(), F.col("news_cord_uid").asc())
        .limit(n)
    )


def articles_per_day_source(news: DataFrame) -> DataFrame:
    """Articles per (publication day, source as stored)."""
    return (
        news.where(F.col("news_publish_time").isNotNull())
        .groupBy("news_publish_time", "news_source")
        .agg(_rows().alias("articles"))
    )


def covid_title_share_by_month(news: DataFrame) -> DataFrame:
    """Per publication month: articles, those whose title mentions covid in any case, share."""
    hit = F.coalesce(F.lower(F.col("news_title")).contains("covid"), F.lit(False))
    return (
        news.where(F.col("news_publish_time").isNotNull())
        .groupBy(F.trunc("news_publish_time", "month").alias("month"))
        .agg(_rows().alias("articles"), F.count_if(hit).alias("covid_titles"))
        .withColumn("covid_share", F.col("covid_titles") / F.col("articles"))
    )


def articles_missing_fields_by_year(articles: DataFrame) -> DataFrame:
    """Per publication year of the raw rows: rows lacking title, abstract, DOI or a usable date."""
    head = F.substring("publish_time", 1, 4)
    year = F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
    return articles.groupBy(year.alias("year")).agg(
        _rows().alias("records"),
        F.count_if(is_blank("title")).alias("no_title"),
        F.count_if(is_blank("abstract")).alias("no_abstract"),
        F.count_if(is_blank("doi")).alias("no_doi"),
        F.count_if(parse_iso_date("publish_time").isNull()).alias("no_date"),
    )


# Reference SQL (DuckDB) over the raw tables as views.

NEWS_TRAINING_LABELS_SQL = f"""
WITH n AS ({NEWS_DIMENSION_SQL})
SELECT *, CASE WHEN contains(news_title, 'covid') IS TRUE OR news_abstract IS NULL
               THEN 'Covid_News_Abstract_Null' ELSE 'Covid_News_Abstract' END AS label_covid_for_ml
FROM n WHERE news_publish_time IS NOT NULL
ORDER BY news_publish_time DESC, news_cord_uid
"""

LATEST_ARTICLES_SQL = f"""
WITH n AS ({NEWS_DIMENSION_SQL})
SELECT * FROM n WHERE news_publish_time IS NOT NULL
ORDER BY news_publish_time DESC, news_cord_uid LIMIT 20
"""

ARTICLES_PER_DAY_SOURCE_SQL = f"""
WITH n AS ({NEWS_DIMENSION_SQL})
SELECT news_publish_time, news_source, count(*) AS articles
FROM n WHERE news_publish_time IS NOT NULL GROUP BY ALL
"""

COVID_TITLE_SHARE_BY_MONTH_SQL = f"""
WITH n AS ({NEWS_DIMENSION_SQL})
SELECT CAST(date_trunc('month', news_publish_time) AS DATE) AS month, count(*) AS articles,
       count(*) FILTER (WHERE contains(lower(news_title), 'covid')) AS covid_titles,
       (count(*) FILTER (WHERE contains(lower(news_title), 'covid')))::DOUBLE / count(*) AS covid_share
FROM n WHERE news_publish_time IS NOT NULL GROUP BY 1
"""

ARTICLES_MISSING_FIELDS_BY_YEAR_SQL = """
SELECT CASE WHEN regexp_full_match(substr(publish_time, 1, 4), '[0-9]{4}')
            THEN CAST(substr(publish_time, 1, 4) AS INTEGER) END AS year,
       count(*) AS records,
       count(*) FILTER (WHERE title IS NULL OR regexp_full_match(title, '\\s*')) AS no_title,
       count(*) FILTER (WHERE abstract IS NULL OR regexp_full_match(abstract, '\\s*')) AS no_abstract,
       count(*) FILTER (WHERE doi IS NULL OR regexp_full_match(doi, '\\s*')) AS no_doi,
       count(*) FILTER (WHERE NOT regexp_full_match(coalesce(publish_time, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        OR TRY_CAST(publish_time AS DATE) IS NULL) AS no_date
FROM article_metadata GROUP BY 1
"""
