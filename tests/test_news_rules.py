"""Label rules of the training labels, on small made-up articles."""

import datetime

from tidewater import schemas
from tidewater.plans.news_reports import STRICT_LABEL_RULES, news_training_labels


def _news(spark):
    d = datetime.date(2016, 4, 1)
    rows = [
        ("a", "s", "about covid", "l", "text", d, "x", "u"),
        ("b", "s", "other", "l", None, d, "x", "u"),
        ("c", "s", "COVID cases", "l", "text", d, "x", "u"),
        ("d", "s", None, "l", "text", datetime.date(2016, 4, 2), "x", "u"),
        ("e", "s", "Covid-19", "l", None, d, "x", "u"),
        ("f", "s", "undated covid", "l", None, None, "x", "u"),
    ]
    return spark.createDataFrame(rows, schemas.NEWS.schema)


def test_default_rules(spark):
    got = [(r.news_cord_uid, r.label_covid_for_ml) for r in news_training_labels(_news(spark)).collect()]
    assert got == [
        ("d", "Covid_News_Abstract"),
        ("a", "Covid_News_Abstract_Null"),
        ("b", "Covid_News_Abstract_Null"),
        ("c", "Covid_News_Abstract"),
        ("e", "Covid_News_Abstract_Null"),
    ]


def test_strict_rules(spark):
    got = {r.news_cord_uid: r.label_covid_for_ml for r in news_training_labels(_news(spark), STRICT_LABEL_RULES).collect()}
    assert got == {
        "a": "Covid_News_Abstract", "b": "Covid_News_Abstract", "c": "Covid_News_Abstract",
        "d": "Covid_News_Abstract", "e": "Covid_News_Abstract_Null",
    }
