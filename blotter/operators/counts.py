"""Count reports: complaints per offense level and chosen dimensions.

All three levels are counted in one scan by grouping on the level itself.
The aggregate is a partial (map-side) count followed by a final merge, so a
hot key such as one precinct holding a tenth of all rows is pre-reduced in
every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from blotter.functions.calendar import day_part, hour_of, offense_level, season


def count_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def with_level(typed: DataFrame) -> DataFrame:
    """Replace the raw level text with its offense level; rows with none are dropped."""
    return typed.withColumn("level", offense_level("level")).where(F.col("level").isNotNull())


# Dimensions of the typed complaint layer that reports group by.
def dimension(name: str) -> Column:
    table = {
        "year": lambda: F.year("report_date"),
        "month": lambda: F.month("report_date"),
        "season": lambda: season("report_date"),
        "hour": lambda: hour_of("from_time"),
        "day_part": lambda: day_part("from_time"),
        "borough": lambda: F.col("borough"),
        "offense": lambda: F.col("offense"),
        "offense_detail": lambda: F.col("offense_detail"),
        "location": lambda: F.col("location"),
        "premises": lambda: F.col("premises"),
        "precinct": lambda: F.col("precinct"),
    }
    return table[name]().alias(name)


def count_by(typed: DataFrame, dims: list[str], dated: bool) -> DataFrame:
    """Complaints per level and ``dims``.

    ``dated`` keeps only rows with a readable report date; otherwise undated
    rows stay and date-derived dimensions are NULL for them.
    """
    leveled = with_level(typed)
    if dated:
        leveled = leveled.where(F.col("report_date").isNotNull())
    projected = leveled.select("level", *[dimension(d) for d in dims])
    return count_rows(projected, ["level", *dims])


def with_calendar(df: DataFrame, column: str) -> DataFrame:
    """Add the year, month and day of year (1-based) of a date column."""
    d = F.col(column)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day_of_year": F.dayofyear(d)})


def filter_years(df: DataFrame, column: str, first: int | None = None,
                 last: int | None = None) -> DataFrame:
    """Keep rows whose date (or integer year) column falls in ``first``..``last``."""
    c = F.col(column)
    year = c if dict(df.dtypes)[column] in ("int", "bigint", "smallint") else F.year(c)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (year >= first)
    if last is not None:
        cond = cond & (year <= last)
    return df.where(cond)


# Dimensions written with two digits in a report key.
TWO_DIGIT_DIMENSIONS = ("month", "hour")


def with_report_key(counts: DataFrame, dims: list[str], out: str = "key") -> DataFrame:
    """Add the ``_``-joined label of the key columns (``BRONX_2012``, ``03_2012``).

    Month and hour have two digits and a missing part is empty text (``_2006``),
    so sorting on the label gives the order of count reports saved as text lines.
    """
    parts = []
    for d in dims:
        text = F.col(d).cast("string")
        if d in TWO_DIGIT_DIMENSIONS:
            text = F.lpad(text, 2, "0")
        parts.append(F.coalesce(text, F.lit("")))
    return counts.withColumn(out, F.concat_ws("_", *parts))


# The complaint count reports: name -> (dimensions after the level, dated rows only).
REPORTS = {
    "count_by_year": (["year"], True),
    "count_by_month": (["month"], False),
    "count_by_month_year": (["month", "year"], True),
    "count_by_season": (["season"], False),
    "count_by_season_year": (["season", "year"], False),
    "count_by_hour": (["hour"], False),
    "count_by_day_part": (["day_part"], False),
    "count_by_borough": (["borough"], True),
    "count_by_borough_year": (["borough", "year"], True),
    "count_by_offense": (["offense"], True),
    "count_by_year_offense": (["year", "offense"], True),
    "count_by_offense_detail": (["offense", "offense_detail"], True),
    "count_by_location": (["location"], False),
    "count_by_location_premises": (["location", "premises"], False),
    "count_by_season_location": (["season", "location"], False),
    "count_by_year_offense_borough": (["year", "offense", "borough"], True),
}

# Every dimension the reports use, in the column order of the combined table.
REPORT_DIMENSIONS = ["year", "month", "season", "hour", "day_part", "borough", "offense",
                     "offense_detail", "location", "premises"]


def _grouping_id(dims: list[str]) -> int:
    """``grouping_id()`` of a set over (level, *REPORT_DIMENSIONS): a set bit marks a column
    left out, the level being the most significant bit."""
    columns = ["level", *REPORT_DIMENSIONS]
    gid = 0
    for c in columns:
        gid = gid * 2 + (0 if c == "level" or c in dims else 1)
    return gid


def count_reports_one_pass(typed: DataFrame, reports: dict | None = None) -> DataFrame:
    """Every count report from a single scan, as one long table.

    The reports become grouping sets of one aggregate: each row is expanded
    once per set in the map-side step and counted there, so the table is read
    once and only partial counts are shuffled.  Rows without a readable
    report date count in ``n_all`` but not in ``n_dated``; a report that
    leaves undated rows out takes ``n_dated`` and drops groups without any.
    Output: ``report``, ``level``, one column per dimension (NULL where the
    report does not use it) and ``n``.
    """
    reports = reports or REPORTS
    leveled = with_level(typed)
    projected = leveled.select("level", *[dimension(d) for d in REPORT_DIMENSIONS],
                               F.col("report_date").isNotNull().alias("_dated"))
    distinct_sets = {tuple(dims) for dims, _ in reports.values()}
    sets = [[F.col("level"), *[F.col(d) for d in dims]] for dims in sorted(distinct_sets)]
    agg = (projected.groupingSets(sets, "level", *REPORT_DIMENSIONS)
           .agg(F.count(F.lit(1)).alias("n_all"), F.count_if("_dated").alias("n_dated"),
                F.grouping_id().alias("_gid")))
    picked = agg.select("level", *REPORT_DIMENSIONS, _pick_reports(reports))
    rows = picked.select("level", *REPORT_DIMENSIONS, F.inline("_picked"))
    return rows.where(F.col("n") > 0).select("report", "level", *REPORT_DIMENSIONS, "n")


def _pick_reports(reports: dict):
    """For each aggregated row, the (report, n) pairs of the reports its set serves."""
    entries = []
    for name, (dims, dated) in reports.items():
        entries.append(F.when(F.col("_gid") == _grouping_id(dims), F.struct(
            F.lit(name).alias("report"), F.col("n_dated" if dated else "n_all").alias("n"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("_picked")


def report_from(long: DataFrame, name: str, reports: dict | None = None) -> DataFrame:
    """One report's rows, in its own columns, from the combined table."""
    dims, _ = (reports or REPORTS)[name]
    return long.where(F.col("report") == name).select("level", *dims, "n")
