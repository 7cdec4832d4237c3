"""Exports and reports that are saved as text and read back."""

from __future__ import annotations

import pytest

from blotter.plans import exchange, trends
from blotter.sources.count_files import read_daily_count_lines
from blotter.sources.sinks import write_export
from blotter.sources.tables import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, inspections, read_export, weather_days
from tests.conftest import assert_same_rows, data_dir, duck


def test_fields_survive_an_export(spark, tmp_path):
    # made-up texts with everything that delimited files stumble over
    texts = ["two\nlines", "a\r\nb", "ends in \\", 'say "no"', '"', "a,b", " padded ", " ", "é ñ", "#1", "\n", None, "\\n", "N/A"]
    rows = [tuple([str(i), text, *[None] * 20, text]) for i, text in enumerate(texts)]
    write_export(spark.createDataFrame(rows, COMPLAINT_SCHEMA), str(tmp_path / "complaints.csv"), records_per_file=3)
    back = read_export(spark, str(tmp_path / "complaints.csv"), COMPLAINT_SCHEMA).collect()
    assert sorted(map(tuple, back), key=lambda r: int(r[0])) == rows


def test_exports_give_the_typed_tables(spark, tmp_path):
    folder = data_dir("odd")
    # made-up complaint with a line break in its description
    fields = {"cmplnt_num": "9", "pd_desc": 'LARCENY,\n"GRAND" \\ ', "rpt_dt": "1/2/2014", "x_coord_cd": "1000000"}
    row = spark.createDataFrame([tuple(fields.get(c) for c in COMPLAINT_COLUMNS)] * 2, COMPLAINT_SCHEMA)
    for name, table in (("complaints", row), ("inspections", inspections(spark, folder)), ("weather_days", weather_days(spark, folder))):
        write_export(table, str(tmp_path / f"{name}.csv"))
    complaints, visits, weather = exchange.ingest_exports(spark, str(tmp_path))
    got = complaints.collect()
    assert len(got) == 2 and got[0].offense_detail == fields["pd_desc"] and got[0].x == 1e6 and got[0].offense == ""
    from blotter.plans.restaurants import INSPECTIONS_TYPED_SQL
    from blotter.plans.weather import WEATHER_TYPED_SQL
    assert_same_rows(visits, duck(folder), INSPECTIONS_TYPED_SQL)
    assert_same_rows(weather, duck(folder), WEATHER_TYPED_SQL)


def test_damaged_records_are_errors(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="FAILFAST|[Mm]alformed"):
        read_export(spark, str(tmp_path / "x.csv"), "a string, b string").collect()


def days(rows):
    return [(r["date"], r["n"]) for r in rows]


def test_trend_report_equals_its_sql(spark):
    report = {r.year: r for r in trends.saved_daily_trend_report(spark, data_dir("odd")).collect()}
    want = duck(data_dir("odd")).execute(trends.SAVED_DAILY_TREND_REPORT_SQL).fetchall()
    assert len(want) == len(report) and any(r[4] or r[5] for r in want) and any(not r[4] and not r[5] for r in want)
    for year, n, mean, sd, low, high in want:
        got = report[year]
        assert got.days == n and got.mean == pytest.approx(mean) and got.sd == pytest.approx(sd)
        assert (days(got.low_days), days(got.high_days)) == (days(low), days(high))
    some = trends.saved_daily_trend_report(spark, data_dir("odd"), 2010, 2012).collect()
    assert {r.year: r for r in some} == {y: report[y] for y in (2010, 2011, 2012)}


def test_trend_report_of_saved_lines(spark, tmp_path):
    # made-up series: a year of ones with one busy day, and a year with a single day
    lines = [f"('01/{d:02d}/2013', 1)" for d in range(1, 29)] + ["('03/01/2013', 40)", "", "('05/05/2014', 3)"]
    (tmp_path / "part-0").write_text("\n".join(lines))
    report = {r.year: r for r in trends.trend_report(read_daily_count_lines(spark, str(tmp_path))).collect()}
    assert [r["n"] for r in report[2013].high_days] == [40] and report[2013].low_days == []
    assert (report[2014].days, report[2014].sd, report[2014].high_days) == (1, 0.0, [])
    (tmp_path / "part-1").write_text("('02/30/2013', 5)")
    with pytest.raises(Exception, match="unreadable date"):
        trends.trend_report(read_daily_count_lines(spark, str(tmp_path))).collect()
