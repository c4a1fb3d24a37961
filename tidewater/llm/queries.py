"""Ready-to-run queries over the corpus tables, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.alignment import align_tokens, weigh_links
from tidewater.llm.contamination import find_contamination
from tidewater.llm.labelled import remainder
from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.pieces import decode_pieces, encode_pieces, piece_model
from tidewater.llm.quality import fit_quality, score_quality
from tidewater.llm.repeated_spans import remove_repeats
from tidewater.llm.sharding import balanced_shards
from tidewater.llm.source_divergence import source_divergence
from tidewater.llm.tables import new_folder, read_table
from tidewater.llm.token_counts import count_tokens
from tidewater.llm.token_files import read_token_files, write_token_files
from tidewater.llm.tokens import tokenizer_json
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.llm.vector_search import top_inner_products


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, documents of equal text together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text", F.octet_length("text")).alias("text_hash"),
    )
    return balanced_shards(docs, "doc_id", ["text_hash"], shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1, repeating."""
    return mix_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part"
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(read_table(spark, source_dir, "documents"), tokenizer_json())


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as Huffman-coded token ids, each ended by id 1, and read back."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_json(), end_id=1)
    return read_token_files(spark, path, with_ids=False)


def remove_repeated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_repeats(read_table(spark, source_dir, "documents")).drop("kept")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of every document that stand in a passage of ten benchmark words, and in ``near``
    the items whose words all stand within 50 words of each other's rarest one, reworded or not."""
    docs, benchmark = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(docs, benchmark, within=50)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked at a shingle similarity of 0.85, each with its group's first document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_inner_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = remainder("doc_id", 4) == 2
    model = fit_toxicity(docs, labels, ~held_out)
    return _predictions(score_toxicity(docs.select("doc_id", "text"), model), held_out)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = remainder("doc_id", 5) == 0
    model = fit_quality(docs, labels, ~held_out)
    return _predictions(score_quality(docs.select("doc_id", "text"), model), held_out)


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, side by side."""
    docs = read_table(spark, source_dir, "documents")
    aligned = align_tokens(docs, tokenizer_json(name="byte_bpe_50k.json"), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    weighed = weigh_links(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("bigint").alias("n_groups"), digest, "links"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_wording(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source's words differ from the other sources and the whole of its language."""
    return source_divergence(read_table(spark, source_dir, "documents"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text decoded from them."""
    model = piece_model()
    decoded = decode_pieces(encode_pieces(read_table(spark, source_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
