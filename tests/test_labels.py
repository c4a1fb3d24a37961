"""Parsing of the code-label file, on a small file written here (made up for the test)."""

from pyspark.sql import functions as F

from tidewater.plans import dimensions as dims
from tidewater.sources.labels import LABEL_ENTRIES_SQL, label_entries, label_split_pieces

from sqlcheck import normalized

# A made-up code-label file with the awkward bits of the real one: comments that name
# blocks and hold ';' and '=', tabs, carriage returns, a blank line, doubled apostrophes,
# a ';' inside a quoted label, a label without a comma and one with several.
TEXT = [
    "/* i94cntyl is described below; it ends with ; and a = b */",
    "  value i94cntyl",
    "\t101 =  'ALPHA, REGION ONE'\r",
    "   102 =  'BETA'",
    "",
    "   103 = 'GAMMA, X, Y'  ;",
    "/* a comment",
    "   value fake",
    "   1 = 'not an entry' */",
    "value $i94prtl",
    "\t'AAA'\t=\t'CITY ONE, ST   '\r",
    "\t'BBB' = 'O''HARA, IL'",
    "\t'CCC' = 'Unassigned port (CCC)'",
    "\t'DDD' = 'BIG, TERMINAL, TX #FIELD'",
    "\t'EEE' = 'SEMI;COLON, NY'",
    "\t'AAA' = 'AARDVARK, ZZ'",
    ";",
    "value i94model 1 = 'Air' 2 = 'Sea' ;",
]

# A made-up file whose statements spread over lines in every way the text allows.
SPREAD_TEXT = [
    "value",
    "  i94model",
    "  1 = 'Air'  2 =",
    "  'Sea' /* it's open",
    "  3 = 'Not an entry' ; */ 9",
    "  = 'Not /* a comment'",
    "; value $i94prtl 'AAA' = 'TWO",
    "LINES; ONE LABEL' 'BBB'='B */ C'; value open 1 = 'never closed'",
]


def _lines(spark):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(TEXT)], "line_no bigint, line string")


def test_entries(spark):
    got = sorted(tuple(r) for r in label_entries(_lines(spark)).collect())
    assert got == sorted([
        ("i94cntyl", 1, "101", "ALPHA, REGION ONE"),
        ("i94cntyl", 2, "102", "BETA"),
        ("i94cntyl", 3, "103", "GAMMA, X, Y"),
        ("$i94prtl", 1, "AAA", "CITY ONE, ST"),
        ("$i94prtl", 2, "BBB", "OHARA, IL"),
        ("$i94prtl", 3, "CCC", "Unassigned port (CCC)"),
        ("$i94prtl", 4, "DDD", "BIG, TERMINAL, TX #FIELD"),
        ("$i94prtl", 5, "EEE", "SEMI;COLON, NY"),
        ("$i94prtl", 6, "AAA", "AARDVARK, ZZ"),
        ("i94model", 1, "1", "Air"),
        ("i94model", 2, "2", "Sea"),
    ])


def test_entries_match_whole_text_sql(spark, scratch):
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE label_source_lines (line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO label_source_lines VALUES (?, ?)", [(i + 1, t) for i, t in enumerate(TEXT)])
    expected = con.execute(LABEL_ENTRIES_SQL).fetchall()
    got = [tuple(r) for r in label_entries(_lines(spark)).collect()]
    assert normalized(got) == normalized(expected)


def _spread_lines(spark, first_line=1):
    return spark.createDataFrame(
        [(i + first_line, t) for i, t in enumerate(SPREAD_TEXT)], "line_no bigint, line string"
    )


def test_statements_over_several_lines(spark):
    expected = sorted([
        ("i94model", 1, "1", "Air"),
        ("i94model", 2, "2", "Sea"),
        ("i94model", 3, "9", "Not /* a comment"),
        ("$i94prtl", 1, "AAA", "TWO\nLINES; ONE LABEL"),
        ("$i94prtl", 2, "BBB", "B */ C"),
    ])
    # Line numbers from 996 on put the text across the border of two scan blocks.
    for first_line in (1, 993, 996):
        got = sorted(tuple(r) for r in label_entries(_spread_lines(spark, first_line)).collect())
        assert got == expected


def test_no_lines_give_no_entries(spark):
    assert label_entries(_lines(spark).where("false")).count() == 0


def test_split_pieces(spark):
    got = sorted(tuple(r) for r in label_split_pieces(label_entries(_lines(spark))).collect())
    assert ("i94cntyl", 3, "103", "GAMMA", 2, "X") in got
    assert ("i94cntyl", 3, "103", "GAMMA", 3, "Y") in got
    assert ("$i94prtl", 4, "DDD", "BIG", 3, "TX #FIELD") in got
    assert not [r for r in got if r[2] in ("102", "CCC")]


def test_label_dimensions(spark):
    e = label_entries(_lines(spark))
    port = {r[0]: (r[1], r[2]) for r in dims.port_dimension(e).collect()}
    assert port == {
        "AAA": ("AARDVARK", "ZZ"), "BBB": ("OHARA", "IL"), "DDD": ("BIG", "TX #FIELD"), "EEE": ("SEMI;COLON", "NY"),
    }
    country = {r[0]: r[1] for r in dims.country_dimension(e).collect()}
    assert country == {101: "REGION ONE", 103: "Y"}
    modes = {r[0]: r[1] for r in dims.travel_mode_dimension(e).collect()}
    assert modes == {1.0: "Air", 2.0: "Sea"}


def test_missing_block_is_an_error(spark):
    e = label_entries(_lines(spark)).where(F.col("block") != "i94addrl")
    try:
        dims.state_dimension(e)
    except ValueError as err:
        assert "i94addrl" in str(err)
    else:
        raise AssertionError("a missing block must raise")
