"""Text formats round trips, first-row choices and version merges."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from blotter.operators import dedupe
from blotter.operators.dedupe import first_rows, latest_versions, repeated_keys
from blotter.sources.count_files import read_count_lines, split_last, write_count_lines
from blotter.sources.sinks import write_partitioned
from blotter.sources.slices import repair_slice_lines
from blotter.sources.store import merge_into
from blotter.sources.tables import COMPLAINT_SCHEMA


def scratch():
    return tempfile.mkdtemp(prefix="blotter-test-")


def test_count_lines_round_trip(spark):
    counts = spark.createDataFrame(
        [("FELONY", "BRONX", 2010, 5), ("FELONY", "", 2011, 1), ("VIOLATION", "O'NEIL", 2012, 7),
         ("VIOLATION", "A_B", 2013, 2)], "level string, borough string, year int, n long")
    path = os.path.join(scratch(), "counts")
    write_count_lines(counts, path, ["borough", "year"], folder_by="level")
    texts = spark.read.text(path).collect()
    assert any(t.value == "(\"O'NEIL_2012\", 7)" for t in texts)
    assert any(t.value == "('_2011', 1)" for t in texts)
    back = read_count_lines(spark, path)
    borough, year = split_last(F.col("key"))
    got = {tuple(r) for r in back.select("level", borough, year.cast("int"), "n").collect()}
    assert got == {tuple(r) for r in counts.collect()}


def test_count_lines_reader_skips_blank_lines(spark):
    folder = scratch()
    with open(os.path.join(folder, "part-0"), "w") as fh:
        fh.write("('A_2010', 3)\n\n   \n(\"B'S_2011\", 4)\n")
    got = {(r.key, r.n) for r in read_count_lines(spark, folder).collect()}
    assert got == {("A_2010", 3), ("B'S_2011", 4)}


def test_slice_repair_keeps_commas_in_offense_and_drops_short_lines(spark):
    # made-up lines, some of them cut off
    whole = [
        ("2012", "1001", "WAGERING/IDLING (DICE, CARDS", "BROOKLYN", "VIOLATION", "75", "15", "25", "40.6", "-73.9", "(40.6, -73.9)"),
        ("2013", "1002", "ASSAULT 3,", "BROOKLYN", "MISDEMEANOR", "1", "", "", "", "", ""),
        ("2013", "1003", "", "QUEENS", "FELONY", "9", "3", "4", "40.1", "-73.8", "(40.1, -73.8)"),
        ("2013", "1004", 'SO CALLED "THEFT", ETC', "QUEENS", "FELONY", "9", "", "", "", "", ""),
    ]
    cut = ["2014,1005,ROBBERY,BROOKLYN", "2014,1006,ROBBERY,BROOKLYN,FELONY,", "2014,1007,A, B, C,BRONX,FELONY,4,1,2,40.1,-73.8",
           "2014,1008,ROBBERY,BRONX,FELONY,4,1,2,40.1,-73.8,(40.1, -7", "2014,1009,ROBBERY,BRONX,FELONY,4,,,", "", None]
    lines = spark.createDataFrame([(",".join(r),) for r in whole] + [(c,) for c in cut], "line string")
    assert [tuple(r) for r in repair_slice_lines(lines).collect()] == whole


def test_first_rows(spark):
    d = datetime.date
    rows = [("1", "QUEENS", d(2012, 1, 1)), ("1", "BRONX", d(2012, 1, 1)), ("1", "BRONX", None),
            ("2", "BRONX", d(2013, 5, 1)), ("2", "QUEENS", d(2011, 5, 1)), ("3", "X", None),
            ("3", "A", None)]
    df = spark.createDataFrame(rows, "camis string, borough string, date date")
    got = {tuple(r) for r in first_rows(df, "camis", "date", "borough").collect()}
    assert got == {("1", "BRONX", d(2012, 1, 1)), ("2", "QUEENS", d(2011, 5, 1)), ("3", "A", None)}


def complaint(num, rpt, detail, **other):
    row = {c.name: None for c in COMPLAINT_SCHEMA}
    row.update(cmplnt_num=num, rpt_dt=rpt, pd_desc=detail, **other)
    return tuple(row[c.name] for c in COMPLAINT_SCHEMA)


def test_latest_versions_merge_in_any_order_and_batches(spark):
    # made-up complaint rows: one revised later, one exact repeat, one tie
    rows = [complaint("1", "1/5/2010", "OLD"), complaint("1", "2/5/2010", "NEW"),
            complaint("1", "bad", "UNREADABLE"), complaint("2", "3/3/2011", "A"),
            complaint("2", "3/3/2011", "A"), complaint("3", "4/4/2012", "B"),
            complaint("3", "4/4/2012", "C")]
    whole = {tuple(r) for r in latest_versions(spark.createDataFrame(rows, COMPLAINT_SCHEMA)).collect()}
    assert {(r[0], r[9]) for r in whole} == {("1", "NEW"), ("2", "A"), ("3", "C")}
    for compact_after in (1, 2, 8):
        store = os.path.join(scratch(), "store")
        for batch in (rows[4:], rows[:2], rows[2:4], rows[:3], rows[6:]):
            current = merge_into(spark, store, spark.createDataFrame(batch, COMPLAINT_SCHEMA),
                                 latest_versions, compact_after=compact_after)
        assert {tuple(r) for r in current.collect()} == whole


def test_only_repeated_numbers_are_ranked(spark, monkeypatch):
    """Ranking sorts whole rows, so a complaint with a single row must not take part."""
    rows = [complaint(str(n), f"1/{n}/2010", "ONCE") for n in range(1, 20)] + [
        complaint("20", "1/5/2010", "OLD"), complaint("20", "2/5/2010", "NEW"), complaint(None, "1/1/2010", "A"), complaint(None, "1/2/2010", "B")]
    ranked = spark.sparkContext.accumulator(0)

    def counted(text):
        ranked.add(1)
        return text

    monkeypatch.setattr(dedupe, "mdy_date", lambda c: F.to_date(F.udf(counted)(c), "M/d/yyyy"))
    latest = latest_versions(spark.createDataFrame(rows, COMPLAINT_SCHEMA)).collect()
    assert {(r.cmplnt_num, r.pd_desc) for r in latest} == {(str(n), "ONCE") for n in range(1, 20)} | {("20", "NEW"), (None, "B")}
    assert len(latest) == 21 and ranked.value == 4


def test_repeated_keys_count_versions(spark):
    rows = [complaint("1", "1/5/2010", "A"), complaint("1", "1/5/2010", "A"),
            complaint("1", "1/5/2010", None), complaint("2", "1/1/2011", "B")]
    got = {tuple(r) for r in repeated_keys(spark.createDataFrame(rows, COMPLAINT_SCHEMA)).collect()}
    assert got == {("1", 3, 2)}


def test_compound_and_daily_count_lines(spark):
    from blotter.sources.count_files import read_daily_count_lines
    folder = scratch()
    with open(os.path.join(folder, "part-0"), "w") as fh:
        fh.write("(('BRONX', '2012'), 4)\n((\"O'NEIL\", '2013'), 2)\n('01/02/2013', 7)\n")
    got = {(r.key, tuple(r.parts), r.n) for r in read_count_lines(spark, folder).collect()}
    assert got == {("BRONX_2012", ("BRONX", "2012"), 4), ("O'NEIL_2013", ("O'NEIL", "2013"), 2),
                   ("01/02/2013", ("01/02/2013",), 7)}
    with pytest.raises(Exception, match="unreadable date: BRONX_2012"):
        read_daily_count_lines(spark, folder).collect()
    days = scratch()
    with open(os.path.join(days, "part-0"), "w") as fh:
        fh.write("('01/02/2013', 7)\n\n")
    daily = read_daily_count_lines(spark, days).collect()
    assert [(r.date, r.n) for r in daily] == [(datetime.date(2013, 1, 2), 7)]


def test_csv_counts_keep_blank_keys(spark):
    from blotter.sources.sinks import write_sorted_csv
    counts = spark.createDataFrame([(" ", 2), ("", 3), ("INSIDE", 5)], "location string, n long")
    path = os.path.join(scratch(), "csv")
    write_sorted_csv(counts, path, ["location"])
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).schema("location string, n long").csv(path)
    got = {(r.location if r.location is not None else "", r.n) for r in back.collect()}
    assert got == {(" ", 2), ("", 3), ("INSIDE", 5)}


def test_area_price_csv_reader(spark):
    from blotter.sources.tables import read_area_prices
    folder = scratch()
    with open(os.path.join(folder, "prices.csv"), "w") as fh:
        fh.write('area,year,avg_price,n\npark slope,2010, 694500.50 ,12\n"hill, ""upper""", 2011,5,3\n')
    got = [tuple(r) for r in read_area_prices(spark, folder).orderBy("year").collect()]
    assert [(a, y, float(p), n) for a, y, p, n in got] == [("park slope", 2010, 694500.5, 12), ('hill, "upper"', 2011, 5, 3)]
    for damaged in ("bedford,2011,x,3", "bedford,2011,,3", "bedford,2011,7"):
        with open(os.path.join(folder, "prices.csv"), "w") as fh:
            fh.write(f"area,year,avg_price,n\n{damaged}\n")
        with pytest.raises(Exception, match="unreadable avg_price|FAILFAST|[Mm]alformed"):
            read_area_prices(spark, folder).collect()


def test_calendar_and_year_filters(spark):
    from blotter.operators.counts import filter_years, with_calendar
    df = spark.createDataFrame([(datetime.date(2012, 3, 1),), (datetime.date(2014, 12, 31),)],
                               "d date")
    cal = with_calendar(df, "d").collect()
    assert [(r.year, r.month, r.day_of_year) for r in cal] == [(2012, 3, 61), (2014, 12, 365)]
    assert filter_years(df, "d", 2013).count() == 1
    assert filter_years(with_calendar(df, "d"), "year", None, 2012).count() == 1


def test_a_key_holding_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    from blotter.operators.quality import status_counts
    # made-up rows: number "hot" is a third of the table, with 400 distinct versions
    base = spark.range(1200).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        .alias("cmplnt_num"),
        F.concat(F.lit("1/"), (F.col("id") % 28 + 1).cast("string"), F.lit("/2012")).alias("rpt_dt"),
        F.concat(F.lit("DETAIL "), F.col("id").cast("string")).alias("pd_desc"))
    rows = base.select(*[F.col(c.name) if c.name in base.columns else F.lit(None).cast("string")
                         .alias(c.name) for c in COMPLAINT_SCHEMA]).repartition(7)
    repeats = {tuple(r) for r in repeated_keys(rows).collect()}
    assert repeats == {("hot", 400, 400)}
    latest = latest_versions(rows).where(F.col("cmplnt_num") == "hot").first()
    # the latest day is 1/28/2012; among those rows the greatest detail text wins
    hot_ids = [i for i in range(0, 1200, 3) if i % 28 + 1 == 28]
    assert latest.rpt_dt == "1/28/2012"
    assert latest.pd_desc == max(f"DETAIL {i}" for i in hot_ids)
    counts = {(r.column_name, r.status): r.n for r in status_counts(rows).collect()}
    assert counts[("rpt_dt", "VALID")] == 1200


def test_narrow_writes_keep_a_file_open_per_folder(spark, tmp_path, monkeypatch):
    """Without the setting, every task sorts its rows by folder before it writes them."""
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: seen.append(int(spark.conf.get(name))) or write(self, *a, **k))
    before = spark.conf.get(name)
    rows = spark.range(200).selectExpr("id", "id % 22 AS folder")
    saved = write_partitioned(rows, str(tmp_path / "out"), {"folder": F.col("folder")}, rebalance=False)
    assert seen[0] >= 22 and spark.conf.get(name) == before
    assert sorted(map(tuple, saved.collect())) == [(i, i % 22) for i in range(200)]
