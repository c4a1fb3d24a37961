"""Build, resume and describe the star-schema lake.

The build writes the nine dimensions, reads them back and builds the fact from the
stored tables, so the fact's keys are exactly those of the stored dimensions and its
inputs benefit from partition pruning (month, publication day). Each table records the
version of the files, or for the fact of the stored dimensions, that it was built from.
A dimension that changes were merged into is kept up to date by merges: only a build
without ``resume`` replaces it.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans import dimensions as dims
from tidewater.plans.fact import DIGEST_COLUMNS, DIGEST_FILTER, FactFilter, notification_rows
from tidewater.sources.labels import label_entries
from tidewater.sources.lake import input_version, manifest, publication, read_partitions, read_table, write_table
from tidewater.session import shuffle_partitions

# Dimensions the fact reads.
FACT_INPUTS = (schemas.ARRIVAL, schemas.TRAVELLER, schemas.NEWS, schemas.DEMOGRAPHICS, schemas.PORT)

ROW_COUNT_SCHEMA = schemas.struct_of("table_name string, row_count bigint")

# Dimension writes in flight at once (all nine by default).
DIMENSION_WRITERS = 9


@dataclass(frozen=True)
class RawInputs:
    """The four raw inputs of a lake build, and the folder they come from, if any."""

    arrivals: DataFrame
    articles: DataFrame
    demographics: DataFrame
    label_lines: DataFrame
    folder: str | None = None


@dataclass(frozen=True)
class _Load:
    """How a dimension is built, and the raw table it is built from (None: built in)."""

    spec: schemas.TableSpec
    raw: DataFrame | None
    build: Callable[[], DataFrame]


def dimension_loads(spark: SparkSession, raw: RawInputs, entries: DataFrame) -> list[_Load]:
    return [
        _Load(schemas.TRAVELLER, raw.arrivals, lambda: dims.traveller_dimension(raw.arrivals)),
        _Load(schemas.ARRIVAL, raw.arrivals, lambda: dims.arrival_dimension(raw.arrivals)),
        _Load(schemas.NEWS, raw.articles, lambda: dims.news_dimension(raw.articles)),
        _Load(schemas.DEMOGRAPHICS, raw.demographics, lambda: dims.demographics_dimension(raw.demographics)),
        _Load(schemas.COUNTRY, raw.label_lines, lambda: dims.country_dimension(entries)),
        _Load(schemas.PORT, raw.label_lines, lambda: dims.port_dimension(entries)),
        _Load(schemas.TRAVEL_MODE, raw.label_lines, lambda: dims.travel_mode_dimension(entries)),
        _Load(schemas.STATE, raw.label_lines, lambda: dims.state_dimension(entries)),
        _Load(schemas.VISA, None, lambda: dims.visa_dimension(spark)),
    ]


def fact_days(flt: FactFilter = FactFilter()) -> list[datetime.date]:
    """The days whose articles the fact reads."""
    return [flt.date_from + datetime.timedelta(days=i) for i in range((flt.date_to - flt.date_from).days + 1)]


def fact_from_lake(
    spark: SparkSession, root: str, flt: FactFilter = FactFilter(), write_tasks: int | None = None
) -> DataFrame:
    """The notification fact computed from the dimensions as stored under ``root``.

    ``write_tasks``: as for :func:`~tidewater.plans.fact.notification_rows`.

    Only the publication-day partitions of the fact's window are opened in the news
    table; the month filter prunes the arrival table's partitions.
    """
    return notification_rows(
        read_table(spark, root, schemas.ARRIVAL),
        read_table(spark, root, schemas.TRAVELLER),
        read_partitions(spark, root, schemas.NEWS, fact_days(flt)),
        read_table(spark, root, schemas.DEMOGRAPHICS),
        read_table(spark, root, schemas.PORT),
        flt,
        write_tasks,
    )


def digest_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """The nine-column digest of the dimensions under ``root``, its rows spread evenly over tasks."""
    return fact_from_lake(spark, root, DIGEST_FILTER, shuffle_partitions(spark)).select(*DIGEST_COLUMNS)


def row_counts(spark: SparkSession, root: str, specs=schemas.ALL_TABLES) -> DataFrame:
    """(table_name, row_count) of each table as read back, in one job."""
    parts = [
        read_table(spark, root, spec).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), "row_count")
        for spec in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def recorded_counts(spark: SparkSession, root: str, specs=schemas.ALL_TABLES) -> dict[str, int | None]:
    """Rows of each table as counted while it was written; no table is opened.

    None for a table that is missing or that changes were merged into since its last full write.
    """
    tables = {spec.name: manifest(spark, root, spec) for spec in specs}
    return {name: table and table.rows for name, table in tables.items()}


def verified_counts(spark: SparkSession, root: str, specs=schemas.ALL_TABLES) -> DataFrame:
    """:func:`row_counts`; raises when a table gives back another number of rows than were written."""
    written = recorded_counts(spark, root, specs)
    found = [tuple(row) for row in row_counts(spark, root, specs).collect()]
    wrong = [f"{name}: {written[name]} written, {n} found" for name, n in found if written[name] not in (None, n)]
    if wrong:
        raise RuntimeError(f"tables under {root} don't hold the rows written to them: {'; '.join(wrong)}")
    return spark.createDataFrame(found, ROW_COUNT_SCHEMA)


def _is_current(spark: SparkSession, root: str, spec: schemas.TableSpec, source: str | None) -> bool:
    """Whether the table is complete and was built from ``source``.

    A dimension with merged changes is current whatever its first files are now, as a new
    build would lose the changes.
    """
    table = manifest(spark, root, spec)
    merged = table is not None and table.merged and spec is not schemas.NOTIFICATION
    return merged or (table is not None and source is not None and table.source == source)


def fact_source(spark: SparkSession, root: str) -> str:
    """The stored versions of the dimensions that the fact reads."""
    tables = [manifest(spark, root, spec) for spec in FACT_INPUTS]
    return " ".join(folder.name for table in tables for folder in table.folders)


def fact_is_current(spark: SparkSession, root: str) -> bool:
    """Whether the stored fact was built from the dimensions as they are stored now."""
    return _is_current(spark, root, schemas.NOTIFICATION, fact_source(spark, root))


def write_fact(spark: SparkSession, root: str, folder: str | None = None) -> None:
    """Build the notification fact from the stored dimensions and write it."""
    source = fact_source(spark, root)
    rows = fact_from_lake(spark, root, write_tasks=shuffle_partitions(spark))
    write_table(rows, root, schemas.NOTIFICATION, source=source, source_folder=folder, laid_out=True)


def lake_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per lake table the stored version in use, when it was published and from which source
    folder; NULL for a table never published."""
    rows = [(spec.name, *(publication(spark, root, spec) or (None, None, None))) for spec in schemas.ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, version string, published_at timestamp, source_folder string")


def build_lake(
    spark: SparkSession,
    raw: RawInputs,
    root: str,
    resume: bool = False,
    tables: Sequence[schemas.TableSpec] = schemas.ALL_TABLES,
    report: bool = True,
) -> DataFrame | None:
    """Write ``tables`` under ``root``, by default all ten; return their row counts as read back,
    which are compared with the rows counted during the writes.

    The fact brings the dimensions it reads with it. With ``resume``, complete tables
    that were built from the same files are kept, and the fact is kept if the dimensions
    it was built from are still the stored ones; all others are built. Every table is
    published only once complete, so a stop at any point leaves either the previous
    version or none, never a partial table. Without ``report`` nothing is read back and
    None is returned.
    """
    with_fact = schemas.NOTIFICATION in tables
    wanted = {spec.name for spec in [*tables, *(FACT_INPUTS if with_fact else ())]}
    # Parsed on first use and shared by the four label tables.
    entries = label_entries(raw.label_lines)
    loads = [load for load in dimension_loads(spark, raw, entries) if load.spec.name in wanted]
    read = {id(load.raw): load.raw for load in loads if load.raw is not None}
    versions = {id(None): "built in", **{key: input_version(df) for key, df in read.items()}}
    todo = [
        load for load in loads
        if not (resume and _is_current(spark, root, load.spec, versions[id(load.raw)]))
    ]
    if todo:
        entries.cache()
        try:
            # The dimensions are independent: their writes run as concurrent Spark jobs, the
            # large tables submitted first, so the small ones fill the cores left idle.
            with ThreadPoolExecutor(max_workers=min(DIMENSION_WRITERS, len(todo))) as pool:
                writes = [
                    pool.submit(lambda x=load: write_table(
                        x.build(), root, x.spec, source=versions[id(x.raw)], source_folder=raw.folder))
                    for load in todo
                ]
                for write in writes:
                    write.result()
        finally:
            entries.unpersist()
    if with_fact and not (resume and fact_is_current(spark, root)):
        write_fact(spark, root, raw.folder)
    return verified_counts(spark, root, tables) if report else None


def resume_build(spark: SparkSession, raw: RawInputs, root: str) -> DataFrame:
    """Finish an interrupted build so the lake equals a clean build's; returns row counts."""
    return build_lake(spark, raw, root, resume=True)
