"""The code-label description file: SAS ``value`` statements of code = 'label' entries.

The file arrives as rows of (line_no, line) and is read as the one text that its lines
make, without putting that text into one task:

1. A line may start in plain code, inside a quoted text or inside a ``/* ... */``
   comment. Each line is a small table "state at its start -> state at its end"; these
   tables are chained over blocks of lines, which gives the state every line starts in.
2. Comments are cut out and each line is split at ``;`` outside quotes. The number of
   earlier ``;`` numbers the statements.
3. The pieces of a statement are joined with newlines and parsed together, so a block
   name, a code and its label may stand on different lines.

Apostrophes are deleted (a doubled apostrophe disappears) and both sides are trimmed. A
statement without its closing ``;`` is no block. Blocks of the same name count on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import exclusive_running_sum

# States at the start of a line, and what to put before the line to read it from there.
_PLAIN, _QUOTED, _COMMENT = 0, 1, 2
_OPENERS = ("", "'", "/*")
# A quoted text, a comment (either may be left open at the line's end), ';' or other code.
_TOKEN = r"'[^']*(?:'|\z)|/\*.*?(?:\*/|\z)|;|[^'/;]+|/"
# value NAME, the name as written (a leading $ marks a character format), and the rest.
_VALUE_STATEMENT = r"(?is)^[^']*?\bvalue\s+(\$?[A-Za-z_][A-Za-z0-9_]*)(.*)$"
# One entry: a quoted or bare code, '=', a quoted label; '' inside quotes is an apostrophe.
_ENTRY = r"('[^']*(?:''[^']*)*'|[^\s'=;]+)\s*=\s*('[^']*(?:''[^']*)*')"

# Lines per block of the state scan.
_BLOCK_LINES = 1_000


def _clean_text(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, "'", ""))


def _end_state(text: Column) -> Column:
    """The state after ``text``, read from plain code."""
    last = F.try_element_at(F.regexp_extract_all(text, F.lit(_TOKEN), 0), F.lit(-1))
    open_quote = last.startswith("'") & ((F.length(last) == 1) | ~last.endswith("'"))
    open_comment = last.startswith("/*") & ((F.length(last) < 4) | ~last.endswith("*/"))
    return F.when(open_quote, _QUOTED).when(open_comment, _COMMENT).otherwise(_PLAIN)


def _with_start_state(lines: DataFrame) -> DataFrame:
    """(line_no, text, state): each line without tabs and carriage returns, and the state it starts in."""
    text = F.regexp_replace(F.coalesce("line", F.lit("")), r"[\t\r]", "")
    marked = lines.select(F.col("line_no").cast("bigint").alias("line_no"), text.alias("text")).withColumn(
        "ends", F.array(*[_end_state(F.concat(F.lit(opener), "text")) for opener in _OPENERS])
    )
    blocks = marked.groupBy(F.floor(F.col("line_no") / _BLOCK_LINES).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text", "ends"))).alias("lines")
    )
    through_block = F.aggregate(
        "lines",
        F.array(F.lit(_PLAIN), F.lit(_QUOTED), F.lit(_COMMENT)),
        lambda states, line: F.transform(states, lambda state: line["ends"][state]),
    )
    # One row of three numbers per block of lines.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", through_block.alias("ends")).select(
        "block",
        F.aggregate(F.collect_list("ends").over(earlier), F.lit(_PLAIN), lambda state, ends: ends[state]).alias("start"),
    )
    states = F.aggregate(
        "lines",
        F.array("start"),
        lambda seen, line: F.concat(seen, F.array(line["ends"][F.element_at(seen, -1)])),
    )
    return (
        blocks.join(starts, "block")
        .withColumn("states", states)
        .select(F.posexplode("lines").alias("i", "line"), "states")
        .select("line.line_no", "line.text", F.col("states")[F.col("i")].alias("state"))
    )


def _statements(lines: DataFrame) -> DataFrame:
    """(statement, code): the text of each statement that a ``;`` closes, without comments."""
    opener = F.element_at(F.array(*map(F.lit, _OPENERS)), F.col("state") + 1)
    tokens = F.regexp_extract_all(F.concat(opener, "text"), F.lit(_TOKEN), 0)
    # A line holds no newline of its own, so newlines can mark where its statements end.
    code = F.array_join(
        F.transform(tokens, lambda t: F.when(t == ";", "\n").when(t.startswith("/*"), " ").otherwise(t)), ""
    )
    own_code = F.when(F.col("state") == _QUOTED, F.substring(code, 2, 1 << 30)).otherwise(code)
    pieces = _with_start_state(lines).select("line_no", F.split(own_code, "\n").alias("pieces"))
    numbered = exclusive_running_sum(
        pieces.withColumn("closed", F.size("pieces") - 1), "line_no", "closed", "before"
    )
    return (
        numbered.select("line_no", "before", "closed", F.posexplode("pieces").alias("i", "piece"))
        .groupBy((F.col("before") + F.col("i")).alias("statement"))
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "piece"))).alias("parts"),
            F.max(F.col("i") < F.col("closed")).alias("complete"),
        )
        .where("complete")
        .select("statement", F.array_join("parts.piece", "\n").alias("code"))
    )


def label_entries(lines: DataFrame) -> DataFrame:
    """Every entry of every block: (block, position, code, label), cleaned.

    ``block`` is the name as written after ``value``; ``position`` is 1-based within
    the block. Labels keep inner spaces and commas.
    """
    body = F.regexp_extract("code", _VALUE_STATEMENT, 2)
    blocks = (
        _statements(lines)
        .where(F.col("code").rlike(_VALUE_STATEMENT))
        .select(
            "statement",
            F.regexp_extract("code", _VALUE_STATEMENT, 1).alias("block"),
            F.arrays_zip(
                F.regexp_extract_all(body, F.lit(_ENTRY), 1).alias("code"),
                F.regexp_extract_all(body, F.lit(_ENTRY), 2).alias("label"),
            ).alias("entries"),
        )
        .withColumn("n", F.size("entries"))
    )
    numbered = exclusive_running_sum(blocks, "statement", "n", "before", ["block"])
    return numbered.select("block", "before", F.posexplode("entries").alias("i", "entry")).select(
        "block",
        (F.col("before") + F.col("i") + 1).cast("int").alias("position"),
        _clean_text(F.col("entry.code")).alias("code"),
        _clean_text(F.col("entry.label")).alias("label"),
    )


def label_split_pieces(entries: DataFrame) -> DataFrame:
    """For each entry whose label holds ', ': one row per piece after the first.

    Columns: block, position, code, head (first piece), piece_no (2 for the second
    piece, ...) and piece, pieces trimmed.
    """
    split = entries.where(F.col("label").contains(", ")).withColumn(
        "_pieces", F.split(F.col("label"), ", ")
    )
    return split.select(
        "block",
        "position",
        "code",
        F.trim(F.col("_pieces")[0]).alias("head"),
        F.posexplode(F.slice(F.col("_pieces"), 2, 1 << 30)).alias("_p", "_piece"),
    ).select(
        "block",
        "position",
        "code",
        "head",
        (F.col("_p") + F.lit(2)).cast("int").alias("piece_no"),
        F.trim(F.col("_piece")).alias("piece"),
    )


def block_entries(entries: DataFrame, block: str, require: bool = True) -> DataFrame:
    """Entries of one block; with ``require``, a block that is absent raises ValueError."""
    rows = entries.where(F.col("block") == F.lit(block))
    if require and rows.limit(1).count() == 0:
        raise ValueError(f"the code-label file has no value block named {block!r}")
    return rows


# Reference SQL (DuckDB) over the label_source_lines view: the same entries, parsed
# from the whole text at once. Tests compare label_entries with it.
# Every entry of every value block of the code-label file, parsed from the whole text.
LABEL_ENTRIES_SQL = """
WITH doc AS (
  SELECT regexp_replace(
           regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '[\\t\\r]', '', 'g'),
           '(''[^'']*'')|/\\*(?:.|\\n)*?\\*/', '\\1', 'g') AS body
  FROM label_source_lines
),
blocks AS (
  SELECT unnest(regexp_extract_all(body, '(?i)\\bvalue\\s+(\\$?[A-Za-z_][A-Za-z0-9_]*)((?:''(?:[^'']|'''')*''|[^'';])*);', 1)) AS block,
         unnest(regexp_extract_all(body, '(?i)\\bvalue\\s+(\\$?[A-Za-z_][A-Za-z0-9_]*)((?:''(?:[^'']|'''')*''|[^'';])*);', 2)) AS block_body
  FROM doc
),
pairs AS (
  SELECT block,
         regexp_extract_all(block_body, '(''(?:[^'']|'''')*''|[^\\s''=;]+)\\s*=\\s*(''(?:[^'']|'''')*'')', 1) AS codes,
         regexp_extract_all(block_body, '(''(?:[^'']|'''')*''|[^\\s''=;]+)\\s*=\\s*(''(?:[^'']|'''')*'')', 2) AS labels
  FROM blocks
)
SELECT block,
       CAST(i AS INTEGER) AS position,
       trim(replace(codes[i], '''', '')) AS code,
       trim(replace(labels[i], '''', '')) AS label
FROM pairs, range(1, len(codes) + 1) r(i)
"""
