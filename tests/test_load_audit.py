"""The load audit notices rows that a stored table lost."""

import json

import pytest

from tidewater import jobs, schemas
from tidewater.plans.lake import build_lake
from tidewater.plans.load_audit import COUNTS, LoadAuditFailed, load_audit
from tidewater.sources.lake import read_table, read_text, table_path, write_table


def test_a_lost_row_fails_the_audit_with_the_whole_report(spark, tiny, scratch):
    raw = jobs.raw_inputs(spark, tiny)
    build_lake(spark, raw, scratch, tables=schemas.DIMENSIONS, report=False)
    states = read_table(spark, scratch, schemas.STATE)
    write_table(states.where(states.code_of_imm_address != "99"), scratch, schemas.STATE)
    with pytest.raises(LoadAuditFailed, match="imm_address") as failure:
        load_audit(spark, raw, scratch)
    found = {r.table_name: r for r in failure.value.report.collect()}
    lost = {name: r.rows_read - r.unusable - r.exact_copies - r.superseded - r.row_count for name, r in found.items()}
    assert len(found) == 8 and {name: n for name, n in lost.items() if n} == {schemas.STATE.name: 1}
    kept = json.loads(read_text(spark, f"{table_path(scratch, schemas.NEWS)}/{COUNTS}"))
    assert kept == found[schemas.NEWS.name].asDict()
