"""Reading a folder of SAS data files (``.sas7bdat``) as one DataFrame.

A Python data source: the driver lists the folder and makes one input partition per
file, and each executor task decodes its file in chunks with pandas' SAS reader and
hands Spark Arrow record batches. Files are therefore read in parallel, never through
one task, and no file passes through the driver. Paths go through pyarrow's file
systems, so local, HDFS and object-store folders work alike.

Values come back as the files hold them: numbers as double (a SAS missing value reads
as NULL, never NaN; day offsets are not converted to dates), text as string with
trailing blanks removed and blank text as NULL. The schema is declared, not inferred;
columns are matched to the files' variable names without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "sas7bdat"
CHUNK_ROWS = 50_000


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def arrow_filesystem(path: str):
    """(pyarrow file system, path within it) for a local path or a URI such as
    ``file:/x``, ``hdfs://nn/x`` or ``s3://bucket/x``."""
    import pyarrow.fs as pafs
    from urllib.parse import urlparse

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), urlparse(path).path
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


class SasFileReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.folder = options["path"]
        self.encoding = options.get("encoding", "infer")

    def partitions(self) -> list[InputPartition]:
        import pyarrow.fs as pafs

        fs, base = arrow_filesystem(self.folder)
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        files = sorted(i.path for i in infos if i.type == pafs.FileType.File and i.path.lower().endswith(".sas7bdat"))
        local = isinstance(fs, pafs.LocalFileSystem)
        return [_FilePartition(f if local else f"{fs.type_name}://{f}") for f in files]

    def read(self, partition: _FilePartition) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pandas.io.sas.sas7bdat import SAS7BDATReader

        fs, path = arrow_filesystem(partition.path)
        arrow_types = {T.DoubleType: pa.float64(), T.StringType: pa.string()}
        with fs.open_input_file(path) as handle:
            reader = SAS7BDATReader(
                handle, convert_dates=False, blank_missing=True, chunksize=CHUNK_ROWS, encoding=self.encoding
            )
            try:
                by_lower = {str(c).lower(): c for c in reader.column_names}
                for chunk in reader:
                    arrays = []
                    for field in self.schema.fields:
                        source = by_lower.get(field.name.lower())
                        kind = arrow_types[type(field.dataType)]
                        if source is None:
                            arrays.append(pa.nulls(len(chunk), kind))
                            continue
                        values = chunk[source]
                        if kind == pa.float64():
                            data = values.to_numpy(dtype=np.float64, na_value=np.nan)
                            arrays.append(pa.array(data, type=kind, mask=np.isnan(data)))
                        else:
                            arrays.append(pa.array(values.astype(object).where(values.notna(), None), type=kind))
                    yield pa.RecordBatch.from_arrays(arrays, names=self.schema.fieldNames())
            finally:
                reader.close()


class SasDataSource(DataSource):
    """``spark.read.format("sas7bdat").schema(s).load(folder)``: every SAS data file under the folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> T.StructType:
        raise ValueError("declare the schema: spark.read.format('sas7bdat').schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SasFileReader(schema, self.options)


def read_sas_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every SAS data file under ``folder`` as one DataFrame with the declared ``schema``.

    Only double and string columns are supported, the two types SAS data files hold.
    """
    for f in schema.fields:
        if not isinstance(f.dataType, (T.DoubleType, T.StringType)):
            raise ValueError(f"column {f.name}: SAS data files hold only double and string values")
    spark.dataSource.register(SasDataSource)
    return spark.read.format(FORMAT).schema(schema).load(folder)
