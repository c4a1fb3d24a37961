"""Words of article abstracts, counted for training and for watching the news."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import checked_join
from tidewater.plans.dimensions import NEWS_DIMENSION_SQL
from tidewater.plans.news_reports import NEWS_TRAINING_LABELS_SQL, news_training_labels

#: Longest runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _words() -> Column:
    """The words of the lower-cased abstract, in order."""
    return F.regexp_extract_all(F.lower("news_abstract"), F.lit(WORD), F.lit(0))


def abstract_words(news: DataFrame, *columns: str) -> DataFrame:
    """One row per word occurrence in the lower-cased abstracts, with ``columns`` of the article."""
    return news.select(*columns, F.explode(_words()).alias("word"))


def news_abstract_terms(news: DataFrame) -> DataFrame:
    """The distinct words of every labelled article's abstract.

    ``occurrences`` counts a word in its abstract, ``articles`` the abstracts that hold it.
    Every article has a word once at most by then, and the counts of words join it by
    broadcast or salted, so a word that nearly all abstracts use is spread over many tasks.
    """
    labelled = news_training_labels(news).where(F.col("news_abstract").isNotNull())
    per_article = abstract_words(labelled, "news_cord_uid", "label_covid_for_ml").groupBy(
        "news_cord_uid", "label_covid_for_ml", "word"
    ).agg(F.count("*").alias("occurrences"))
    everywhere = per_article.groupBy(F.col("word").alias("_word")).agg(F.count("*").alias("articles"))
    return checked_join(per_article, everywhere, [("word", "_word")]).drop("_word")


def rising_news_terms(news: DataFrame, n: int = 20) -> DataFrame:
    """Per publication month the ``n`` words whose share of articles rose most since the month before.

    ``articles`` counts the month's abstracts that hold the word, ``share`` divides them by
    all its abstracts, and ``rise`` is what the share gained; it was 0 in a month without
    abstracts. Only gains count, compared as exact fractions, ties by word. Articles
    without a date or an abstract take no part.
    """
    month = F.trunc("news_publish_time", "month").alias("month")
    dated = news.where(F.col("news_publish_time").isNotNull() & F.col("news_abstract").isNotNull())
    # One row for each calendar month, so it may be broadcast.
    all_articles = dated.groupBy(month).agg(F.count("*").alias("_all"))
    earlier = all_articles.select(F.add_months("month", 1).alias("month"), F.col("_all").alias("_all_before"))
    months = all_articles.join(F.broadcast(earlier), "month", "left")

    found = dated.select(month, F.explode(F.array_distinct(_words())).alias("word")).groupBy("month", "word").agg(
        F.count("*").alias("articles")
    )
    last = F.lag(F.struct("month", "articles")).over(Window.partitionBy("word").orderBy("month"))
    before = F.when(F.col("_last.month") == F.add_months("month", -1), F.col("_last.articles"))
    counted = (
        found.withColumn("_last", last).withColumn("_before", F.coalesce(before, F.lit(0)))
        .join(F.broadcast(months), "month").withColumn("_all_before", F.coalesce("_all_before", F.lit(1)))
    )
    # Within a month all shares have the same two denominators, so the cross products order the gains.
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    gain = exact("articles") * exact("_all_before") - exact("_before") * exact("_all")
    gained = counted.withColumn("_gain", gain).where("_gain > 0")
    largest = Window.partitionBy("month").orderBy(F.desc("_gain"), "word")
    share = F.col("articles") / F.col("_all")
    return gained.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= n).select(
        "month", "rank", "word", "articles", share.alias("share"), (share - F.col("_before") / F.col("_all_before")).alias("rise")
    )


# Reference SQL (DuckDB) over the raw tables as views.

NEWS_ABSTRACT_TERMS_SQL = f"""
WITH n AS ({NEWS_TRAINING_LABELS_SQL}),
w AS (
  SELECT news_cord_uid, label_covid_for_ml, unnest(regexp_extract_all(lower(news_abstract), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word
  FROM n WHERE news_abstract IS NOT NULL),
c AS (SELECT news_cord_uid, label_covid_for_ml, word, count(*) AS occurrences FROM w GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY word) AS articles FROM c
"""

RISING_NEWS_TERMS_SQL = f"""
WITH n AS (
  SELECT CAST(date_trunc('month', news_publish_time) AS DATE) AS month, news_cord_uid, news_abstract
  FROM ({NEWS_DIMENSION_SQL}) WHERE news_publish_time IS NOT NULL AND news_abstract IS NOT NULL),
m AS (SELECT month, count(*) AS total FROM n GROUP BY month),
w AS (
  SELECT month, word, count(*) AS articles FROM (
    SELECT month, unnest(list_distinct(regexp_extract_all(lower(news_abstract), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word FROM n)
  GROUP BY ALL),
g AS (
  SELECT w.month, w.word, w.articles, m.total, coalesce(b.articles, 0) AS articles_before, coalesce(p.total, 1) AS total_before
  FROM w JOIN m USING (month)
  LEFT JOIN m p ON p.month + INTERVAL 1 MONTH = w.month
  LEFT JOIN w b ON b.month + INTERVAL 1 MONTH = w.month AND b.word = w.word)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY articles * total_before - articles_before * total DESC, word) AS INTEGER) AS rank,
       word, articles, articles / total AS share, articles / total - articles_before / total_before AS rise
FROM g WHERE articles * total_before > articles_before * total
QUALIFY rank <= 20
"""
