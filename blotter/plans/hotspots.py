"""Where complaints cluster on the map, and which offenses rise or fall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.operators.counts import count_rows, filter_years, with_level, with_report_key
from blotter.plans.common import COMPLAINTS_CTE, decimal_sql, report_complaints
from blotter.plans.reports import COUNT_BY_YEAR_OFFENSE_BOROUGH_SQL, count_by_year_offense_borough
from blotter.session import new_output_dir
from blotter.sources.sinks import write_table

CELL_FEET = 2640


def hotspot_scores(cells: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of (level, cell_x, cell_y, n) cells among the cells of their level.

    Every cell adds its count to itself and its eight neighbours, so the
    neighbourhood sums are one aggregate and no cell is joined with others.
    The score is null where a level has one cell, equal counts, or a
    neighbourhood that holds all its cells.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    given = cells.withColumn("step", F.explode(steps)).select(
        "level", (F.col("cell_x") + F.col("step.i")).alias("cell_x"), (F.col("cell_y") + F.col("step.j")).alias("cell_y"),
        "n", F.when((F.col("step.i") == 0) & (F.col("step.j") == 0), F.col("n")).alias("own"))
    around = given.groupBy("level", "cell_x", "cell_y").agg(
        F.sum("n").alias("t"), F.count("*").alias("w"), F.max("own").alias("n")).where("n IS NOT NULL")
    levels = cells.groupBy("level").agg(
        F.count("*").alias("cells"), F.avg("n").alias("m"), F.stddev_pop("n").alias("s"),
        (F.min("n") < F.max("n")).alias("varied"))
    free = F.col("cells").cast("double") * F.col("w") - F.col("w") * F.col("w")
    spread = F.col("s") * F.sqrt(F.try_divide(free, F.col("cells") - 1))
    score = F.try_divide(F.col("t") - F.col("m") * F.col("w"), spread)
    return around.join(levels, "level").select(
        "level", "cell_x", "cell_y", "n", F.when(F.col("varied") & (F.col("w") < F.col("cells")), score).alias("z"))


def crime_hotspots(spark: SparkSession, data_dir: str, size: float = CELL_FEET) -> DataFrame:
    """Hot and cold map cells of ``size`` feet, per offense level."""
    rows = with_level(report_complaints(spark, data_dir, False, located=True)).where(
        "level IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    cells = rows.select("level", F.floor(F.col("x") / size).alias("cell_x"), F.floor(F.col("y") / size).alias("cell_y"))
    counts = write_table(count_rows(cells, ["level", "cell_x", "cell_y"]), new_output_dir(spark, "map_cells"))
    return hotspot_scores(counts)


def offense_yearly_change(spark: SparkSession, data_dir: str, first_year: int = 2006,
                          last_year: int = 2015) -> DataFrame:
    """Yearly counts per level, offense and borough beside the year before; years without rows count 0.

    Saved as one report per level, sorted by its key.
    """
    counts = filter_years(count_by_year_offense_borough(spark, data_dir), "year", first_year, last_year)
    # At most one entry per year of the range.
    by_year = counts.groupBy("level", "offense", "borough").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("known"))
    rows = by_year.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    number = lambda year: F.coalesce(F.try_element_at("known", year), F.lit(0))
    full = with_report_key(rows, ["year", "offense", "borough"], "report_key").withColumns({
        "n": number(F.col("year")),
        "previous": F.when(F.col("year") > first_year, number(F.col("year") - 1))})
    change = F.col("n") - F.col("previous")
    out = full.select("level", "offense", "borough", "year", "report_key", "n", "previous", change.alias("change"),
                      F.try_divide(change.cast("double"), F.col("previous")).alias("growth"))
    path = new_output_dir(spark, "offense_yearly_change")
    out.orderBy("level", "report_key").write.partitionBy("level").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


# DuckDB statements of the results.
CRIME_HOTSPOTS_SQL = (
    f"WITH {COMPLAINTS_CTE}, p AS (SELECT lvl AS level, {decimal_sql('x_coord_cd')} AS x, "
    f"{decimal_sql('y_coord_cd')} AS y FROM c WHERE lvl IS NOT NULL), "
    f"k AS (SELECT level, floor(x / {CELL_FEET})::BIGINT AS cell_x, floor(y / {CELL_FEET})::BIGINT AS cell_y, "
    "count(*) AS n FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL), "
    "g AS (SELECT level, count(*) AS nn, avg(n) AS m, stddev_pop(n) AS s, min(n) < max(n) AS varied FROM k GROUP BY 1), "
    "a AS (SELECT k.level, k.cell_x, k.cell_y, k.n, count(*) AS w, sum(o.n) AS t FROM k JOIN k o "
    "ON o.level = k.level AND abs(o.cell_x - k.cell_x) <= 1 AND abs(o.cell_y - k.cell_y) <= 1 GROUP BY ALL) "
    "SELECT level, cell_x, cell_y, n, CASE WHEN varied AND w < nn "
    "THEN (t - m * w) / (s * sqrt((nn * w - w * w) / (nn - 1))) END AS z FROM a JOIN g USING (level)")
OFFENSE_YEARLY_CHANGE_SQL = (
    f"WITH r AS (SELECT * FROM ({COUNT_BY_YEAR_OFFENSE_BOROUGH_SQL}) WHERE year BETWEEN 2006 AND 2015), "
    "grid AS (SELECT * FROM (SELECT DISTINCT level, offense, borough FROM r) CROSS JOIN "
    "(SELECT y::INTEGER AS year FROM range(2006, 2016) t(y))), "
    "n AS (SELECT grid.*, coalesce(r.n, 0) AS n FROM grid LEFT JOIN r USING (level, offense, borough, year)), "
    "p AS (SELECT *, lag(n) OVER (PARTITION BY level, offense, borough ORDER BY year) AS previous FROM n) "
    "SELECT level, offense, borough, year, year || '_' || offense || '_' || borough AS report_key, n, previous, "
    "n - previous AS change, (n - previous) / nullif(previous, 0) AS growth FROM p")
