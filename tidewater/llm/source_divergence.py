"""How the wording of a language's sources differs: each against the others and the whole."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import slices, utf8

#: Letters A-Z become lower case and every other ASCII byte but a-z a space; all other bytes stay.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

#: Shares are whole numbers of this many parts.
_PARTS = 1000**3

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _pieces(text: bytes, size: int = 4 << 20) -> Iterator[bytes]:
    """A blanked text in pieces of about ``size`` bytes, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _count_terms(docs: DataFrame, limit: int) -> DataFrame:
    """Partial counts of each source's terms and of the documents that hold them.

    A task keeps up to about ``limit`` terms before it passes its counts on. Every source
    found also gives a row whose term is empty.
    """

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, holders) in found.items():
            n = len(counts)
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * n), pa.array([source] * n), terms, pa.array(counts.values(), pa.int64()), pa.array(map(holders.__getitem__, counts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        for batch in slices(batches):
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
                counts, holders = found[lang, source]
                terms: Counter[bytes] = Counter()
                for piece in _pieces(text.translate(_LETTERS)):
                    terms.update(piece.split())
                counts.update(terms)
                holders.update(terms.keys())
            if sum(len(counts) for counts, _ in found.values()) > limit:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*columns).mapInArrow(count, _COUNTS)


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(_PARTS * (counts + 1) / total), exact up to 9 * 10^15 words.

    Long division in steps of 1000 keeps every product within 64 bits.
    """
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + whole
    return share + 1


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of divergences between every two sources over the terms of a batch.

    Rows hold a language's terms with equal counts in every source (``found``), how many
    terms these are, and all sources of the language with their words.
    """
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.filter(pc.equal(langs.indices, code))
            everywhere = part["sources"][0].as_py()
            names = [s["source"] for s in everywhere]
            total = np.array([s["n"] for s in everywhere], np.int64) + part["kept"][0].as_py()
            found = part["found"].flatten()
            row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["found"]).to_numpy())
            column = pc.index_in(found.field("source"), pa.array(names)).to_numpy()
            counts = np.zeros((part.num_rows, len(names)), np.int64)
            counts[row, column] = found.field("n").to_numpy()
            shares, weights = _shares(counts, total), part["terms"].to_numpy()
            for at, name in enumerate(names):
                gaps = shares[:, at : at + 1] - shares
                sums = weights @ (gaps * gaps // shares)
                others = [i for i in range(len(names)) if i != at]
                n = len(others)
                columns = [[lang] * n, [name] * n, [names[i] for i in others], sums[others]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, limit: int = 300_000) -> DataFrame:
    """How far each source's wording is from the other sources and the whole of its language.

    Terms are runs of letters A-Z, in lower case, and non-ASCII characters. A language keeps
    the terms that ``least_docs`` of its documents hold. A source gives each kept term the
    share ``p = 1 + floor(10^9 * (count + 1) / (words + terms))`` and is held against shares
    ``q`` by ``(p - q)^2 / q``, rounded down. Columns: lang, source, part, item, value, rank.

    * part ``pair``: ``item`` is each other source of the language, ``value`` the sum over all
      kept terms;
    * part ``term``: ``item`` is a term that the source uses more than the language as a
      whole; the ``top`` highest values.

    Ranks start at 1 with the highest value; ties go by ``item``. A NULL text, lang or source
    counts as an empty one, and repeated rows count each. A source without terms takes part
    with counts of 0. A language without kept terms has values of 0. Other columns are ignored.
    """
    # One shuffle serves both groupings. A frequent term has one row for each task and source.
    partial = _count_terms(docs, limit).repartition("lang", "term")
    by_source = partial.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("found"), F.sum("docs").alias("docs")
    )
    # The empty term stays: it names all sources.
    kept = stored(terms.where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs"), "source-terms")
    words = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    size = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept"))
    # One row for each language. Its sources fit, as the result has a row for every two of them.
    langs = words.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"), F.sum("n").alias("words"))
    langs = stored(langs.join(size, "lang"), "source-sizes")
    kept = kept.where(F.col("term") != "")

    alike = kept.groupBy("lang", "found").agg(F.count("*").alias("terms")).join(langs, "lang")
    sums = alike.select("lang", "found", "terms", "sources", "kept").mapInArrow(_compare_sources, "lang string, source string, item string, value bigint")
    both = langs.select("lang", F.explode("sources.source").alias("source"), "sources")
    both = both.select("lang", "source", F.explode("sources.source").alias("item"), F.lit(0).cast("bigint").alias("value")).where("source != item")
    pairs = both.unionByName(sums).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    share = lambda n, words: F.expr(f"1 + CAST({_PARTS} AS DECIMAL(10)) * CAST({n} + 1 AS DECIMAL(19)) div ({words} + kept)")
    used = kept.select("lang", "term", F.aggregate("found.n", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("all"), F.inline("found"))
    used = used.join(words.withColumnRenamed("n", "source_words"), ["lang", "source"]).join(langs.select("lang", "words", "kept"), "lang")
    used = used.where("n > 0").withColumns({"p": share("n", "source_words"), "q": share("`all`", "words")}).where("p > q")
    over = used.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", over).where(F.col("rank") <= top))
