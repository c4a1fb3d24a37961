"""From raw documents to token files: the stages of a training corpus, one after another.

Each stage takes the documents that its predecessor kept. Its result is written as Parquet
and read back before the next stage starts, so that a failed stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.contamination import find_contamination
from tidewater.llm.mixing import mixed_documents
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.quality import fit_quality, score_quality
from tidewater.llm.tables import new_folder, read_table, stored
from tidewater.llm.token_files import read_token_files, write_token_files
from tidewater.llm.tokens import tokenizer_json


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is of good quality with a probability below 0.3."""
    model = fit_quality(docs, read_table(spark, source_dir, "labels"), F.lit(True))
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= 0.3).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group linked at a similarity of 0.8, that with the smallest doc_id."""
    return docs.join(near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_contamination(docs, read_table(spark, source_dir, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token ids of all documents and return what the files hold for each."""
    path = new_folder(spark, "corpus")
    write_token_files(docs, path, tokenizer_json(), end_id=1)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
