"""Small documents, made up for the tests, with the odd rows that real corpora have."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, class string, shard string"


def prose(seed, words, vocabulary=300):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def texts():
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    return [
        base,
        " ".join(near),
        base,
        "It says: " + prose(2, 80) + " " + base[:400],
        prose(3, 80),
        None,
        "",
        "  \n\t ",
        "one",
        "Three short Words",
        "three SHORT words",
        prose(4, 3000),
        "é ü \x85 x\x1fy 漢字かな " + prose(5, 60),
        prose(6, 40) + " " + prose(2, 80),
        "same " * 300,
        "same " * 300,
    ]


def documents(spark, copies=1):
    """The texts with ids from 0, one of them NULL, plus a repeated row and clashing columns."""
    rows = [(i, t, None, ["b", "a", None][i % 3], None, "x", "y", "z") for i, t in enumerate(texts() * copies)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id " + prose(7, 60), "en", "a", 3, None, None, None)], SCHEMA).repartition(3)


def known(df):
    """Rows by doc_id, without that of the document that has none."""
    return {r["doc_id"]: r.asDict() for r in df.collect() if r["doc_id"] is not None}
