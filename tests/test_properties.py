"""Jobs without a fixed output, checked against brute-force computations over the same tables."""

import math
from collections import Counter, defaultdict

import pandas as pd

from sqlcheck import duckdb_rows, normalized
from tidewater import jobs, schemas
from tidewater.plans import dimensions as dims
from tidewater.sources.lake import read_table


def _pdf(source, sql):
    cols, rows = duckdb_rows(source, sql)
    return pd.DataFrame(rows, columns=cols)


def test_approx_distinct_within_five_percent(spark, sf):
    got = {(r.arrival_date, r.i94port): r.travellers for r in jobs.approx_distinct_travellers_port_day(spark, sf).collect()}
    exact = _pdf(sf, """
        SELECT DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS d, i94port, count(DISTINCT cicid) AS n
        FROM arrival_records WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) GROUP BY ALL""")
    want = {(r.d.date() if hasattr(r.d, "date") else r.d, r.i94port if isinstance(r.i94port, str) else None): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_stay_quantiles_rank_error(spark, sf):
    got = {r.imm_visa: r for r in jobs.approx_stay_quantiles_by_visa(spark, sf).collect()}
    stays = _pdf(sf, f"""WITH a AS ({dims.ARRIVAL_DIMENSION_SQL})
        SELECT imm_visa, imm_departure_date - imm_arrival_date AS s FROM a
        WHERE imm_departure_date >= imm_arrival_date""")
    for visa, group in stays.groupby(stays.imm_visa.fillna(-1)):
        values = sorted(group.s.tolist())
        n = len(values)
        row = got[None if visa == -1 else int(visa)]
        assert row.stays == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            not_greater = sum(1 for x in values if x <= v)
            assert abs(not_greater - q * n) <= max(1, 0.01 * n) + values.count(v)


def test_top_airlines_shares(spark, sf):
    got = {r.imm_airline: r.share for r in jobs.approx_top_airlines(spark, sf).collect()}
    exact = _pdf(sf, f"""WITH a AS ({dims.ARRIVAL_DIMENSION_SQL})
        SELECT imm_airline, count(*) / sum(count(*)) OVER () AS share FROM a
        WHERE imm_airline IS NOT NULL GROUP BY imm_airline""")
    for r in exact.itertuples():
        if r.share >= 0.011:
            assert abs(got[r.imm_airline] - r.share) <= 0.001
        if r.share < 0.009:
            assert r.imm_airline not in got


def test_stratified_sample(spark, sf):
    sample = jobs.stratified_arrival_sample(spark, sf).collect()
    table = read_table(spark, jobs.lake(spark, sf), schemas.ARRIVAL)
    sizes = Counter(r.imm_port for r in table.select("imm_port").collect())
    drawn = Counter(r.imm_port for r in sample)
    assert drawn == Counter({p: math.ceil(0.01 * n) for p, n in sizes.items()})
    assert len({r.imm_main_cic_id for r in sample}) == len(sample)
    rows = {tuple(r) for r in table.collect()}
    assert all(tuple(r) in rows for r in sample)
    again = jobs.stratified_arrival_sample(spark, sf).collect()
    assert sorted(r.imm_main_cic_id for r in again) == sorted(r.imm_main_cic_id for r in sample)


def test_identity_groups_against_union_find(spark, sf):
    got = {r.cord_uid: (r.group_id, r.group_size) for r in jobs.article_identity_groups(spark, sf).collect()}
    articles = _pdf(sf, "SELECT cord_uid, doi, pmcid, sha FROM article_metadata")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = defaultdict(list)
    for r in articles.itertuples():
        find(r.cord_uid)
        idents = [("doi", r.doi), ("pmc", r.pmcid)] + [("sha", p.strip()) for p in (r.sha or "").split(";")]
        for kind, value in idents:
            if value:
                by_ident[(kind, value)].append(r.cord_uid)
    for members in by_ident.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for uid in parent:
        groups[find(uid)].add(uid)
    want = {}
    for members in groups.values():
        for uid in members:
            want[uid] = (min(members), len(members))
    assert got == want


def test_label_split_candidates(spark, sf):
    pieces = jobs.label_split_candidates(spark, sf).collect()
    entries = {(r.block, r.position): r.label for r in jobs.label_catalog(spark, sf).collect()}
    want = []
    for (block, position), label in entries.items():
        if ", " in label:
            parts = label.split(", ")
            want += [(block, position, parts[0].strip(), i + 2, p.strip()) for i, p in enumerate(parts[1:])]
    assert sorted((r.block, r.position, r.head, r.piece_no, r.piece) for r in pieces) == sorted(want)


def test_previews_are_qualifying_rows(spark, sf):
    root = jobs.lake(spark, sf)
    rows = jobs.preview_rows(spark, sf).collect()
    table = {tuple(r) for r in read_table(spark, root, schemas.ARRIVAL).collect()}
    assert len(rows) == 20 and len(set(map(tuple, rows))) == 20 and all(tuple(r) in table for r in rows)
    preview = jobs.arrival_news_preview(spark, sf).collect()
    assert len(preview) == 5 and len({(r.imm_main_cic_id, r.news_cord_uid) for r in preview}) == 5
    for r in preview:
        assert r.imm_year == 2016 and r.imm_arrival_date == r.news_publish_time
        assert r.imm_per_cic_id == f"{r.imm_main_cic_id}.0"


def test_lake_descriptions(spark, sf):
    profile = jobs.profile_lake(spark, sf).collect()
    assert len(profile) == sum(len(s.columns) for s in schemas.ALL_TABLES)
    by = {(r.table_name, r.column_name): r for r in profile}
    assert by[("immigration_main_information", "imm_year")].ordinal == 2
    assert by[("us_cities_demographics_data", "cidemo_median_age")].data_type == "float"
    assert by[("us_cities_demographics_data", "cidemo_id")].data_type == "bigint"
    inventory = jobs.lake_inventory(spark, sf).collect()
    assert len(inventory) == 10
    integrity = jobs.fact_referential_integrity(spark, sf).collect()
    assert len(integrity) == 5 and all(r.passed for r in integrity)
    report = jobs.check_lake_quality(spark, sf).collect()
    assert len(report) == 36 and all(r.passed for r in report)


def test_monthly_load_replaces_only_its_month(spark, sf):
    april = jobs.load_arrival_month(spark, sf, 2016, 4)
    got = normalized(tuple(r) for r in april.collect())
    want_cols, want_rows = duckdb_rows(sf, f"""WITH m AS ({dims.ARRIVAL_DIMENSION_SQL.replace('FROM arrival_records', 'FROM arrival_records WHERE i94yr = 2016 AND i94mon = 4')})
        SELECT * FROM m WHERE imm_year = 2016 AND imm_month = 4""")
    assert got == normalized(want_rows)
    again = jobs.load_arrival_month(spark, sf, 2016, 4)
    assert normalized(tuple(r) for r in again.collect()) == got


def test_fact_fanout_sums_to_the_fact(spark, sf):
    fanout = jobs.fact_fanout_by_port_day(spark, sf)
    total = sum(r.fact_rows for r in fanout.collect())
    assert total == read_table(spark, jobs.lake(spark, sf), schemas.NOTIFICATION).count()
