"""Rows that repeat long texts, as the notification fact does, store each text about once."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.sources.lake import table_path, write_table


def test_the_fact_keeps_each_abstract_once_however_many_rows_repeat_it(spark, scratch):
    # 3,000 made-up abstracts of 1 KB on one day, for each of ten travellers.
    article = F.col("id") % 3000
    abstract = F.concat(*[F.sha2(F.concat_ws("-", article, F.lit(i)), 256) for i in range(16)])
    given = {"imm_main_cic_id": F.floor(F.col("id") / 3000), "news_abstract": abstract, "news_publish_time": F.lit("2016-04-01")}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.NOTIFICATION.schema]
    write_table(spark.range(0, 30_000, 1, 1).select(*columns), scratch, schemas.NOTIFICATION, laid_out=True)
    (file,) = glob.glob(f"{table_path(scratch, schemas.NOTIFICATION)}/v-*/*/*.parquet")
    found = pq.ParquetFile(file).metadata
    assert found.num_rows == 30_000
    sizes = {c.path_in_schema: c.total_uncompressed_size for g in range(found.num_row_groups) for c in map(found.row_group(g).column, range(found.num_columns))}
    assert sizes["news_abstract"] < 4 << 20
