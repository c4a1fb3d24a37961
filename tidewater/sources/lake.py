"""Reading and writing lake tables.

A table lives at ``<root>/<area>/<name>``. Every write goes to a new version folder there,
as Parquet partitioned as the table's spec says. A small manifest (``_CURRENT``) names the
folders that make up the table, and replacing it in one atomic rename is what publishes a
write. No published file is ever changed, so a stop at any point leaves the last published
table whole, and a DataFrame opened before a write stays readable after it.

Replacing some partitions writes only those: the manifest keeps the older folders and
lists which of their partitions no longer count. After ``MAX_FOLDERS`` such writes the
changes since the table's last full write are joined into one folder; the rest of the table
stays as it is. Folders that a table no longer uses stay on disk; remove them, by age, once
no job can still be reading them.

A full write counts its rows as they pass and keeps the count in the manifest, so that a
reader can tell whether it finds all of them.

Reads always use the declared schema and put partition columns back at their declared
positions, so NULL-valued partitions and empty tables read back correctly.
"""

from __future__ import annotations

import datetime
import json
import threading
import uuid
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import TableSpec
from tidewater.session import set_for_now, shuffle_partitions

POINTER = "_CURRENT"
# Version folders a table may consist of before a write joins all but the first.
MAX_FOLDERS = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes to at once where rows are not sorted by partition first.
OPEN_PARTITIONS = 4
_writers_lock = threading.Lock()
# Multiplied rows repeat their texts. Parquet then stores each text once and numbers for the rows, but
# gives that up if the texts exceed 1 MB or hardly repeat within a column's first page of 1 MB.
_REPEATED_TEXTS = {
    "parquet.dictionary.page.size": 32 << 20, "parquet.page.size": 32 << 20, "parquet.page.row.count.limit": 200_000,
}


def _bounded_listing(spark: SparkSession):
    """Cap the partition-listing job at the cluster's parallelism while a table is opened.

    Opening a table partitioned by day lists one folder per day; by default Spark runs
    one listing task per folder, which for thousands of small folders costs more than
    the listing itself.
    """
    return set_for_now(spark, _LISTING_PARALLELISM, max(1, spark.sparkContext.defaultParallelism), _listing_lock)


def _unsorted_write(spark: SparkSession):
    """Let a task write to a few partitions at once instead of sorting its rows by partition first.

    A task of more partitions than that sorts the rows that are left.
    """
    return set_for_now(spark, _OPEN_WRITERS, OPEN_PARTITIONS, _writers_lock)


@dataclass
class Folder:
    """A version folder of a table and its partitions (see :func:`partition_key`) that later ones replaced."""

    name: str
    replaced: list[str] = field(default_factory=list)


@dataclass
class Manifest:
    """What a published table consists of, oldest folder first, and what it was built from.

    ``source`` is the version of its inputs, ``source_folder`` where the last write's inputs
    lie, and ``merged`` tells that changes were merged in since it was built. ``rows`` is the
    number of rows counted while the table was written, None where later writes replaced some.
    """

    folders: list[Folder]
    source: str | None = None
    source_folder: str | None = None
    merged: bool = False
    rows: int | None = None


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def table_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.area}/{spec.name}"


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None when it does not exist."""
    fs, p, jvm = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line).strip()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a file beside ``path``, then rename it over ``path`` in one step."""
    fs, target, jvm = _jvm_fs(spark, path)
    hadoop = jvm.org.apache.hadoop.fs
    written = hadoop.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(written, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    overwrite = getattr(hadoop, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = overwrite
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(written), fs.makeQualified(target), options)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def manifest(spark: SparkSession, root: str, spec: TableSpec) -> Manifest | None:
    """What the published table consists of, or None when it has no complete version."""
    base = table_path(root, spec)
    text = read_text(spark, f"{base}/{POINTER}")
    if not text:
        return None
    stored = json.loads(text)
    found = Manifest(**{**stored, "folders": [Folder(**f) for f in stored["folders"]]})
    complete = all(_exists(spark, f"{base}/{f.name}/_SUCCESS") for f in found.folders)
    return found if complete else None


def publication(spark: SparkSession, root: str, spec: TableSpec) -> tuple[str, datetime.datetime, str | None] | None:
    """The stored version that readers get now, when it was published, and its source folder.

    Every write adds a version folder, so the newest one's name stands for the version.
    """
    table = manifest(spark, root, spec)
    if table is None:
        return None
    fs, pointer, _ = _jvm_fs(spark, f"{table_path(root, spec)}/{POINTER}")
    published = datetime.datetime.fromtimestamp(fs.getFileStatus(pointer).getModificationTime() / 1000, datetime.timezone.utc)
    return table.folders[-1].name, published, table.source_folder


def _publish(spark: SparkSession, root: str, spec: TableSpec, table: Manifest) -> None:
    write_text(spark, f"{table_path(root, spec)}/{POINTER}", json.dumps(asdict(table)))


def input_version(df: DataFrame) -> str | None:
    """A digest of the files that ``df`` reads: their paths, sizes and times.

    It changes when a file is added, removed or rewritten. A DataFrame that reads no
    files has none. Spark lists the files; their contents are not read.
    """
    files = [unquote(f) for f in df.inputFiles()]
    if not files:
        return None
    listed = df.sparkSession.read.format("binaryFile").load(files)
    digest = listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{digest[0]} files, {digest[1] & (1 << 64) - 1:016x}"


def _partition_text(value) -> str:
    if value is None:
        return _NULL_PARTITION
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def partition_key(spec: TableSpec) -> Column:
    """The partition a row belongs to, as text: its partition values joined by '/'.

    It reads partition columns only, so a filter on it skips whole folders.
    """
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit(_NULL_PARTITION)) for c in spec.partition_by])


def laid_out_for_write(df: DataFrame, spec: TableSpec, write_tasks: int | None = None) -> DataFrame:
    """``df``'s rows arranged for a partitioned write of ``spec``.

    Rows are rebalanced on the partition columns: adaptive execution sizes the writer
    tasks by data volume and splits a partition value that holds much of the data over
    several tasks. With ``write_tasks`` they are dealt evenly to as many tasks instead.

    Tables with many small partitions (one per day) are hashed on the partition columns over
    ``write_tasks``, or else ``spark.sql.shuffle.partitions``, writers, so each value's
    rows are written by one task and the values spread over all writers. Only rows without
    a value, which may be a large share, are dealt to all writers by their key.
    """
    data = df.select(*spec.columns)
    if spec.many_partitions:
        writers = write_tasks or shuffle_partitions(df.sparkSession)
        no_value = F.when(F.coalesce(*spec.partition_by).isNull(), F.pmod(F.xxhash64(*spec.key), F.lit(writers)))
        return data.repartition(writers, *spec.partition_by, no_value)
    if write_tasks:
        return data.repartition(write_tasks)
    return data.hint("rebalance", *spec.partition_by) if spec.partition_by else data


def _write_parquet(
    df: DataFrame,
    path: str,
    spec: TableSpec,
    max_records_per_file: int | None = None,
    write_tasks: int | None = None,
    laid_out: bool = False,
) -> int:
    """Write ``df`` to the new folder ``path``, laid out and partitioned as ``spec`` says; return its rows.

    With ``laid_out`` rows are written by the tasks that make them, without a shuffle or a sort,
    and as rows that repeat the same values many times.
    """
    # Task output is moved into place at task commit (committer v2): safe here because
    # the folder is published only after the whole job has succeeded.
    data = df.select(*spec.columns) if laid_out else laid_out_for_write(df, spec, write_tasks)
    # Counted in the writing tasks, where Spark takes each partition's metrics once, retries or not.
    written = Observation()
    writer = data.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if laid_out:
        writer = writer.options(**_REPEATED_TEXTS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    with _unsorted_write(df.sparkSession) if laid_out else nullcontext():
        writer.parquet(path)
    return written.get["rows"]


def write_plain_table(
    df: DataFrame, root: str, spec: TableSpec, write_tasks: int | None = None, laid_out: bool = False
) -> str:
    """Write ``df`` as one plain Parquet folder that any reader opens by its path; return the path.

    ``laid_out``: as for :func:`write_table`.

    The folder is completed under a hidden name beside its place and then renamed. A former
    table at that path is kept under a hidden name too. A stop between the two renames leaves
    the path empty until the next write; no reader ever finds a part of a table there.
    """
    spark = df.sparkSession
    path, version = table_path(root, spec), uuid.uuid4().hex
    hidden = lambda state: f"{root.rstrip('/')}/{spec.area}/_{state}-{spec.name}-{version}"
    fs, target, jvm = _jvm_fs(spark, path)
    place = jvm.org.apache.hadoop.fs.Path
    written = place(hidden("new"))
    _write_parquet(df, hidden("new"), spec, write_tasks=write_tasks, laid_out=laid_out)
    if all(entry.getPath().getName().startswith("_") for entry in fs.listStatus(written)):
        # Without a partition there is no file to tell the columns, so one empty file does.
        spark.createDataFrame([], spec.schema).coalesce(1).write.mode("append").parquet(hidden("new"))
    moves = [(target, place(hidden("former")))] if fs.exists(target) else []
    for source, to in [*moves, (written, target)]:
        if not fs.rename(source, to):
            raise OSError(f"{source} could not be renamed to {to}")
    return path


def _write_folder(df: DataFrame, root: str, spec: TableSpec, **options) -> tuple[Folder, int]:
    """Write ``df`` to a new version folder of the table, not yet published; also return its rows."""
    folder = Folder(f"v-{uuid.uuid4().hex}")
    return folder, _write_parquet(df, f"{table_path(root, spec)}/{folder.name}", spec, **options)


def write_table(
    df: DataFrame,
    root: str,
    spec: TableSpec,
    max_records_per_file: int | None = None,
    write_tasks: int | None = None,
    source: str | None = None,
    source_folder: str | None = None,
    laid_out: bool = False,
) -> None:
    """Replace table ``spec`` under ``root`` with ``df``.

    Rows are laid out by :func:`laid_out_for_write`, or spread evenly over
    ``write_tasks`` tasks. With ``laid_out`` they are written by the tasks that make them:
    for rows that the plan has already spread well. ``source`` and ``source_folder`` describe the inputs and are
    kept in the manifest.
    """
    folder, rows = _write_folder(
        df, root, spec, max_records_per_file=max_records_per_file, write_tasks=write_tasks, laid_out=laid_out
    )
    _publish(df.sparkSession, root, spec, Manifest([folder], source, source_folder, rows=rows))


def replace_partitions(
    df: DataFrame,
    root: str,
    spec: TableSpec,
    partitions: Iterable[str],
    source: str | None = None,
    source_folder: str | None = None,
    laid_out: bool = False,
) -> None:
    """Replace the named ``partitions`` (:func:`partition_key` texts) of a table with ``df``.

    All rows of ``df`` must belong to them; one that gets no rows is empty afterwards.
    Other partitions are neither read nor written, but for every ``MAX_FOLDERS``-th call,
    which also joins those that earlier calls have replaced. The table is created when
    missing, and counts as merged from then on. ``source`` and ``source_folder``, where
    given, take the place of those stored. ``laid_out``: as for :func:`write_table`.
    """
    spark = df.sparkSession
    partitions = sorted(set(partitions))
    data = df.select(*spec.columns)
    table = manifest(spark, root, spec) or Manifest([])
    older = [Folder(f.name, sorted({*f.replaced, *partitions})) for f in table.folders]
    if len(older) >= MAX_FOLDERS:
        changed = [_open(spark, root, spec, f, [f"{table_path(root, spec)}/{f.name}"]) for f in older[1:]]
        data, older = reduce(DataFrame.unionByName, changed, data), older[:1]
    folder, rows = _write_folder(data, root, spec, laid_out=laid_out)
    _publish(spark, root, spec, Manifest(
        [*older, folder], source or table.source, source_folder or table.source_folder, True, None if older else rows
    ))


def _require(spark: SparkSession, root: str, spec: TableSpec) -> Manifest:
    table = manifest(spark, root, spec)
    if table is None:
        raise FileNotFoundError(f"table {spec.area}/{spec.name} has no complete version under {root}")
    return table


def _open(spark: SparkSession, root: str, spec: TableSpec, folder: Folder, paths: list[str]) -> DataFrame:
    """The rows of ``paths`` in one version folder that still count, columns in declared order."""
    reader = spark.read.schema(spec.schema).option("basePath", f"{table_path(root, spec)}/{folder.name}")
    with _bounded_listing(spark):
        df = reader.parquet(*paths).select(*spec.columns)
    return df.where(~partition_key(spec).isin(folder.replaced)) if folder.replaced else df


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read a published table with its declared schema, columns in declared order."""
    base = table_path(root, spec)
    folders = _require(spark, root, spec).folders
    return reduce(DataFrame.unionByName, [_open(spark, root, spec, f, [f"{base}/{f.name}"]) for f in folders])


def read_partitions(spark: SparkSession, root: str, spec: TableSpec, values: list) -> DataFrame:
    """Read only the partitions of a table partitioned by one column whose value is in ``values``.

    Opening the partition folders by path skips listing the whole table, which for a
    table partitioned by day means not walking years of folders to read two days.
    Values without a folder are skipped.
    """
    if len(spec.partition_by) != 1:
        raise ValueError(f"{spec.name} is not partitioned by exactly one column")
    parts = []
    for folder in _require(spark, root, spec).folders:
        data = f"{table_path(root, spec)}/{folder.name}"
        paths = [f"{data}/{spec.partition_by[0]}={_partition_text(v)}" for v in values]
        present = [p for p in paths if _exists(spark, p)]
        if present:
            parts.append(_open(spark, root, spec, folder, present))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], spec.schema)


def table_exists(spark: SparkSession, root: str, spec: TableSpec) -> bool:
    return manifest(spark, root, spec) is not None
