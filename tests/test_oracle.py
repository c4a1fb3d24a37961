"""Each query against its reference SQL, run in DuckDB over the same Parquet files."""

import pytest
from sqlcheck import assert_same_rows

from tidewater import jobs
from tidewater.plans import dimensions as dims
from tidewater.plans import load_audit, spread, traveller_records


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_stored_record_tables_match_reference_sql(spark, data_dir, source):
    from tidewater import schemas
    from tidewater.sources.lake import read_table

    folder = f"{data_dir}/{source}"
    root = jobs.lake(spark, folder)
    assert_same_rows(read_table(spark, root, schemas.ARRIVAL), folder, dims.ARRIVAL_DIMENSION_SQL)
    assert_same_rows(read_table(spark, root, schemas.TRAVELLER), folder, dims.TRAVELLER_DIMENSION_SQL)
