"""Do burglaries draw further ones?  Pairs close in space and time against chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.functions.calendar import event_date
from blotter.functions.parsing import plain_decimal
from blotter.operators.dedupe import latest_versions
from blotter.plans.common import EVENT_DATE_SQL, decimal_sql
from blotter.plans.quality import CURRENT_COMPLAINTS_SQL
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_table

FEET = [400, 800, 1200]        # upper limits of the distance bands
DAYS = [7, 14, 28]             # upper limits of the gap bands


def _band(value: Column, limits: list[int]) -> Column:
    """The smallest limit that ``value`` does not exceed, else NULL."""
    return F.coalesce(*[F.when(value <= limit, limit) for limit in limits])


def near_repeats(events: DataFrame, feet: list[int] = FEET, days: list[int] = DAYS) -> DataFrame:
    """Per year, distance band and gap band of (date, x, y) events: pairs, and pairs expected by chance.

    Events at one place and day are counted first.  Pairs at any distance follow
    from daily counts alone; only places in the same or adjacent map cells are compared.
    """
    places = events.groupBy(F.year("date").alias("year"), "date", "x", "y").agg(F.count("*").alias("n"))
    twice = F.expr("n * (n - 1) div 2")

    side = float(feet[-1])
    cell = {"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)}
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    one = places.withColumns(cell).alias("a")
    other = (places.withColumns(cell).withColumn("step", F.explode(steps))
             .withColumns({"cx": F.col("cx") + F.col("step.i"), "cy": F.col("cy") + F.col("step.j")}).alias("b"))
    apart = F.sqrt(F.pow(F.col("a.x") - F.col("b.x"), 2) + F.pow(F.col("a.y") - F.col("b.y"), 2))
    ordered = F.struct("a.date", "a.x", "a.y") < F.struct("b.date", "b.x", "b.y")
    pairs = one.join(other, (F.col("a.year") == F.col("b.year")) & (F.col("a.cx") == F.col("b.cx"))
                     & (F.col("a.cy") == F.col("b.cy")) & ordered & (apart <= side)).select(
        "a.year", _band(apart, feet).alias("max_feet"), _band(F.datediff("b.date", "a.date"), days).alias("max_days"),
        (F.col("a.n") * F.col("b.n")).alias("pairs"))
    same = places.where("n > 1").select("year", F.lit(feet[0]).alias("max_feet"), F.lit(days[0]).alias("max_days"), twice.alias("pairs"))
    near = pairs.unionByName(same).groupBy("year", "max_feet").agg(
        F.sum("pairs").alias("in_distance"), *[F.sum(F.when(F.col("max_days") == d, F.col("pairs"))).alias(f"within_{d}") for d in days])

    daily = places.groupBy("year", "date").agg(F.sum("n").alias("n"))
    later = daily.withColumn("gap", F.explode(F.sequence(F.lit(1), F.lit(days[-1])))).select(
        "year", F.date_add("date", F.col("gap")).alias("date"), "gap", F.col("n").alias("before"))
    gaps = (later.join(daily, ["year", "date"]).select("year", "gap", (F.col("before") * F.col("n")).alias("pairs"))
            .unionByName(daily.select("year", F.lit(0).alias("gap"), twice.alias("pairs")))
            .groupBy("year", _band(F.col("gap"), days).alias("max_days")).agg(F.sum("pairs").alias("in_gap")))

    years = daily.groupBy("year").agg(F.sum("n").alias("n")).where("n > 1").select("year", twice.alias("all_pairs"))
    by_gap = F.array(*[F.struct(F.lit(d).alias("max_days"), F.col(f"within_{d}").alias("pairs")) for d in days])
    rows = (years.withColumn("max_feet", F.explode(F.lit(feet))).join(near, ["year", "max_feet"], "left")
            .select("year", "max_feet", "all_pairs", "in_distance", F.inline(by_gap)).join(gaps, ["year", "max_days"], "left"))
    expected = (F.coalesce("in_distance", F.lit(0)).cast("double") * F.coalesce("in_gap", F.lit(0)) / F.col("all_pairs"))
    return rows.select("year", "max_feet", "max_days", F.coalesce("pairs", F.lit(0)).alias("pairs"), expected.alias("expected")).withColumn(
        "ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected")))


def near_repeat_burglaries(spark: SparkSession, data_dir: str, offense: str = "BURGLARY") -> DataFrame:
    """Near repeats among the current complaints of one offense."""
    current = latest_versions(tables.spread(tables.complaints(spark, data_dir))).where(F.col("ofns_desc") == offense)
    events = current.select(event_date("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt").alias("date"),
                            plain_decimal("x_coord_cd").alias("x"), plain_decimal("y_coord_cd").alias("y"))
    located = events.where("date IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    # Saved, because the complaints would be reduced to current ones again for every count.
    return near_repeats(write_table(located, new_output_dir(spark, "near_repeat_events")))


NEAR_REPEAT_BURGLARIES_SQL = (
    f"WITH cur AS ({CURRENT_COMPLAINTS_SQL}), e AS (SELECT cmplnt_num AS id, {EVENT_DATE_SQL} AS d, {decimal_sql('x_coord_cd')} AS x, "
    f"{decimal_sql('y_coord_cd')} AS y FROM cur WHERE ofns_desc = 'BURGLARY'), "
    "p AS (SELECT CAST(year(a.d) AS INTEGER) AS year, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS feet, abs(date_diff('day', a.d, b.d)) AS days "
    "FROM e a JOIN e b ON year(a.d) = year(b.d) AND a.id < b.id WHERE a.x + a.y + b.x + b.y IS NOT NULL), "
    "g AS (SELECT * FROM (VALUES (-1, 400), (400, 800), (800, 1200)) f(f0, f1), (VALUES (-1, 7), (7, 14), (14, 28)) t(t0, t1)), "
    "c AS (SELECT year, f1, t1, count(*) FILTER (feet > f0 AND feet <= f1 AND days > t0 AND days <= t1) AS pairs, "
    "count(*) FILTER (feet > f0 AND feet <= f1) * count(*) FILTER (days > t0 AND days <= t1) / count(*) AS expected FROM p, g GROUP BY ALL) "
    "SELECT year, f1, t1, pairs, expected, CASE WHEN expected > 0 THEN pairs / expected END FROM c")
