"""Token files are written and read in small batches, whatever the session's own setting."""

import threading
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tidewater.llm import tables, token_files
from tidewater.llm.tokens import tokenizer_json
from tidewater.session import set_for_now

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def bounds(spark, monkeypatch):
    """The batch bound at each stored result."""
    seen = []

    def stored(df, *rest):
        seen.append(spark.conf.get(BATCH_BYTES))
        return tables.stored(df, *rest)

    monkeypatch.setattr(token_files, "stored", stored)
    return seen


def test_token_files_are_written_and_digested_in_small_batches(spark, scratch, bounds):
    before = spark.conf.get(BATCH_BYTES)
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_json(), end_id=1)
    assert bounds == ["4m"]
    found = token_files.read_token_files(spark, f"{scratch}/tokens", with_ids=False)
    assert bounds == ["4m", "4m"] and spark.conf.get(BATCH_BYTES) == before
    assert {r.doc_id: r.start for r in found.collect()} == {1: 0, 2: found.where("doc_id = 1").first().n_tokens}


def test_a_large_task_keeps_its_blocks_in_small_row_groups(spark, scratch, monkeypatch):
    """A reader holds a row group at once, so its size must not grow with the task."""
    files = []

    def stored(df, *rest):
        kept = tables.stored(df, *rest)
        files.extend(urlparse(f).path for f in kept.inputFiles())
        return kept

    monkeypatch.setattr(token_files, "stored", stored)
    # 16 blocks of 2 MB, all from one task.
    docs = spark.range(16).selectExpr("id AS doc_id", "repeat(concat(char(97 + id), ' '), 1 << 20) AS text")
    with set_for_now(spark, "spark.sql.shuffle.partitions", 1, threading.Lock()):
        token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_json(), end_id=1)
    groups = [f.metadata.row_group(i) for f in map(pq.ParquetFile, files) for i in range(f.metadata.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 16
    assert max(g.total_byte_size for g in groups) < 16 << 20
