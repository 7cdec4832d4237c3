"""Physical-plan properties and the accuracy of the approximate jobs."""

from __future__ import annotations

import math

import duckdb

from blotter.operators.counts import count_by
from blotter.operators.quality import status_counts
from blotter.operators.spatial import assign_neighborhood
from blotter.plans.common import typed_complaints_of
from blotter.plans.restaurants import approx_new_restaurants_by_borough_year
from blotter.plans.trends import DAILY_COUNTS_SQL, approx_daily_count_quantiles
from blotter.sources import tables
from tests.conftest import data_dir, duck


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_count_reports_stay_in_the_jvm_and_combine_before_the_shuffle(spark):
    from blotter.plans.reports import level_counts
    plan = formatted_plan(level_counts(spark, data_dir("sf0.001"), ["borough", "year"], True))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 2
    assert "StringContains(law_cat_cd,FELONY)" in plan and "IsNotNull(rpt_dt)" in plan
    assert "ReadSchema: struct<rpt_dt:string,law_cat_cd:string,boro_nm:string>" in plan


def test_quality_profile_scans_once(spark):
    plan = plan_text(status_counts(tables.complaints(spark, data_dir("sf0.001"))))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


def test_neighborhood_join_is_an_equi_join(spark):
    folder = data_dir("sf0.001")
    pts = typed_complaints_of(spark, folder).where("x IS NOT NULL AND y IS NOT NULL").select("x", "y")
    plan = plan_text(assign_neighborhood(pts, tables.nta_vertices(spark, folder)))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_approximate_quantiles_stay_within_the_rank_bound(spark):
    folder = data_dir("odd")
    con = duck(folder)
    daily = con.execute(f"SELECT year(date), n FROM ({DAILY_COUNTS_SQL})").fetchall()
    by_year = {}
    for y, n in daily:
        by_year.setdefault(y, []).append(n)
    got = {r.year: r for r in approx_daily_count_quantiles(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        N = len(values)
        row = got[year]
        assert row.days == N
        for q, v in [(0.5, row.q50), (0.9, row.q90), (0.99, row.q99)]:
            target = math.ceil(q * N)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (year, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * N + 1e-9, (year, q, v)


def test_approximate_distinct_restaurants_within_five_percent(spark):
    folder = data_dir("odd")
    exact = duckdb.connect().execute(
        "SELECT boro, year(try_strptime(inspection_date, '%m/%d/%Y')) AS y, count(DISTINCT camis) "
        f"FROM read_parquet('{folder}/inspections.parquet') WHERE inspection_type IN "
        "('Pre-permit (Operational) / Initial Inspection', "
        "'Pre-permit (Non-operational) / Initial Inspection') "
        "AND regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
        "AND try_strptime(inspection_date, '%m/%d/%Y') IS NOT NULL GROUP BY 1, 2").fetchall()
    got = {(r.borough, r.year): r.n_est
           for r in approx_new_restaurants_by_borough_year(spark, folder).collect()}
    assert len(got) == len(exact)
    for boro, y, n in exact:
        assert abs(got[(boro, y)] - n) <= 0.05 * n


def test_sizing_grows_with_the_input():
    from blotter.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, 8)
    large = sizing_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000
    assert int(sizing_conf(10 * 1024 ** 4, 8000)["spark.sql.shuffle.partitions"]) == 40_960


def test_all_reports_come_from_one_scan(spark):
    from blotter.operators.counts import count_reports_one_pass
    plan = plan_text(count_reports_one_pass(typed_complaints_of(spark, data_dir("sf0.001"))))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan
    assert "EvalPython" not in plan


def test_scans_are_dealt_out_only_where_the_session_says_so(spark):
    from blotter.sources.tables import spread
    name, table = "spark.blotter.scanPartitions", spark.range(10).coalesce(1)
    assert "RoundRobinPartitioning" not in plan_text(spread(table))
    spark.conf.set(name, "6")
    try:
        assert "RoundRobinPartitioning(6)" in plan_text(spread(table))
    finally:
        spark.conf.unset(name)
