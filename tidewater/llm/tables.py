"""Reading the corpus tables and keeping intermediate results between jobs."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import scratch_dir, set_for_now

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_batch_lock = threading.Lock()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``source_dir``, one Parquet file or folder of files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


#: Options for writing rows of megabytes as Parquet. A reader takes up to a whole row group into
#: memory at once, and by default a group's size is first looked at after 100 rows, whatever they hold.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def stored(df: DataFrame, purpose: str, compression: str = "snappy", options: dict | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later jobs read the stored rows: the plan behind them ends here, and a lost executor
    costs a read and no recomputation. Every call writes a new folder. ``options`` are those
    of the Parquet writer.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.options(**options or {}).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{scratch_dir(spark, 'llm')}/{purpose}-{uuid.uuid4().hex}"


def small_batches(spark: SparkSession):
    """Hand rows to Python in batches of about 4 MB while the jobs inside run.

    Each running task holds a batch several times, in the JVM and in its Python worker. With
    Spark's own bound of 64 MB that memory grows with the size of a task.
    """
    return set_for_now(spark, _BATCH_BYTES, "4m", _batch_lock)
