"""Neighborhood polygons, tagging complaints with them, and counts by neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.calendar import LEVELS
from blotter.operators.counts import count_rows, with_level
from blotter.operators.reshape import pivot_levels
from blotter.functions.parsing import integer, plain_decimal, text_key
from blotter.operators.series import daily_counts, spikes
from blotter.operators.spatial import assign_neighborhood, nearest_polygon
from blotter.operators.spatial import polygon_bounds as bounds_of
from blotter.operators.spatial import polygon_layer as layer_of
from blotter.plans.common import COMPLAINTS_CTE, decimal_sql, integer_sql, report_complaints
from blotter.plans.exchange import slice_line_repair
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_for_maps, write_partitioned, write_sorted, write_table
from blotter.sources.slices import SLICE_FIELDS, SLICE_LINES_SQL

# Felony offenses that make up the burglary-type total of a sales area.
BURGLARY_TYPE_OFFENSES = ["BURGLARY", "ROBBERY", "GRAND LARCENY", "GRAND LARCENY OF MOTOR VEHICLE"]

# Borough whose complaints the slice job extracts by default.
DEFAULT_SLICE_BOROUGH = "BROOKLYN"


def polygon_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_of(tables.nta_vertices(spark, data_dir))


def polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounds_of(tables.nta_vertices(spark, data_dir))


def located_complaints(typed: DataFrame) -> DataFrame:
    """Dated complaints of a known level with readable coordinates."""
    rows = with_level(typed).where(
        F.col("report_date").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    return rows.select(F.col("complaint_id").alias("cmplnt_num"), "level",
                       F.year("report_date").alias("year"), "offense", "borough", "x", "y")


def tagged_complaints(spark: SparkSession, data_dir: str, level: str | None = None) -> DataFrame:
    """Located complaints (of one level, if given) with their neighborhood."""
    typed = report_complaints(spark, data_dir, True, level=level, located=True)
    return assign_neighborhood(located_complaints(typed), tables.nta_vertices(spark, data_dir))


def neighborhood_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each located complaint with its neighborhood and save by level and year."""
    return write_partitioned(tagged_complaints(spark, data_dir),
                             new_output_dir(spark, "neighborhood_tagging"),
                             {"level": F.col("level"), "year": F.col("year")})


def map_window_complaints(spark: SparkSession, data_dir: str, x_min: float = 980_000, x_max: float = 1_000_000,
                          y_min: float = 180_000, y_max: float = 200_000) -> DataFrame:
    """Save the tagged complaints for maps and fetch those of one rectangle, borders included."""
    saved = write_for_maps(tagged_complaints(spark, data_dir), new_output_dir(spark, "map_complaints"))
    return saved.where(F.col("x").between(x_min, x_max) & F.col("y").between(y_min, y_max))


def count_by_year_offense_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_rows(tagged_complaints(spark, data_dir),
                        ["level", "year", "offense", "neighborhood"])
    return write_sorted(counts, new_output_dir(spark, "count_by_year_offense_neighborhood"),
                        ["level", "year", "offense", "neighborhood"])


def area_totals(tagged: DataFrame, members: DataFrame,
                offenses=BURGLARY_TYPE_OFFENSES) -> DataFrame:
    """Burglary-type felonies per sales area and year, through the area's polygons."""
    chosen = tagged.where((F.col("level") == "FELONY") & F.col("offense").isin(*offenses))
    # The key is the neighborhood with NULL read as empty text (no polygon
    # name is empty): a non-NULL key lets the optimizer drop the not-null
    # filter it would otherwise infer, which would run the containment test
    # a second time.
    keyed = chosen.withColumn("_key", F.coalesce(F.col("neighborhood"), F.lit("")))
    mapped = keyed.join(members.withColumnRenamed("nta_name", "_key"), "_key")
    return count_rows(mapped.select("area", "year"), ["area", "year"])


def area_burglary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_totals(tagged_complaints(spark, data_dir, "FELONY"),
                       tables.area_members(spark, data_dir))


def neighborhood_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood and year, the three levels' counts side by side."""
    counts = count_rows(tagged_complaints(spark, data_dir), ["neighborhood", "year", "level"])
    return pivot_levels(counts, ["neighborhood", "year"])


def slice_rows(typed: DataFrame, borough: str = DEFAULT_SLICE_BOROUGH) -> DataFrame:
    rows = with_level(typed).where((F.col("borough") == borough)
                                   & F.col("report_date").isNotNull())
    return rows.select("level", F.year("report_date").alias("year"),
                       F.col("complaint_id").alias("cmplnt_num"), "offense", "borough", "x", "y")


def borough_slice(spark: SparkSession, data_dir: str,
                  borough: str = DEFAULT_SLICE_BOROUGH) -> DataFrame:
    """One borough's complaints, saved in one folder per level and report year."""
    typed = report_complaints(spark, data_dir, True, borough=borough)
    return write_partitioned(slice_rows(typed, borough),
                             new_output_dir(spark, "borough_slice"),
                             {"level": F.col("level"), "year": F.col("year")})


def slice_neighborhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag repaired slice lines with their neighborhood, save them, and count offenses from the saved lines."""
    lines = slice_line_repair(spark, data_dir).withColumns({"_x": plain_decimal("x"), "_y": plain_decimal("y")})
    tagged = assign_neighborhood(lines.where("_x IS NOT NULL AND _y IS NOT NULL"),
                                 tables.nta_vertices(spark, data_dir), "_x", "_y")
    saved = write_partitioned(tagged.select(*SLICE_FIELDS, "neighborhood"), new_output_dir(spark, "tagged_slices"),
                              {"slice_level": F.col("level"), "slice_year": F.col("year")})
    return count_rows(saved.withColumn("year", integer("year")), ["level", "year", "offense", "neighborhood"])


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaints with readable coordinates ``x`` and ``y``, whatever their level and dates."""
    raw = tables.complaints(spark, data_dir).where("x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL")
    return tables.spread(raw).withColumns({"x": plain_decimal("x_coord_cd"), "y": plain_decimal("y_coord_cd")}).where(
        "x IS NOT NULL AND y IS NOT NULL")


def borough_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded borough against the borough whose polygon holds the complaint's coordinates.

    The rows are saved in one folder per verdict; ``agrees=false`` lists the
    complaints to correct.
    """
    vertices = tables.nta_vertices(spark, data_dir)
    rows = _points(spark, data_dir).select("cmplnt_num", text_key("boro_nm").alias("recorded"), "x", "y")
    located = assign_neighborhood(rows, vertices.withColumn("nta_name", F.upper("boro_name")), out="located")
    known = (F.trim("recorded") != "") & F.col("located").isNotNull()
    checked = located.withColumn("agrees", F.when(known, F.upper(F.trim("recorded")) == F.col("located")))
    saved = write_partitioned(checked, new_output_dir(spark, "borough_location_check"),
                              {"agrees": F.col("agrees")})
    return saved.groupBy("recorded", "located", "agrees").agg(F.count("*").alias("n")).select(
        "recorded", "located", "agrees", "n")


def neighborhood_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual days of each neighborhood polygon, against that polygon's own year."""
    vertices = tables.nta_vertices(spark, data_dir)
    dates = ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]
    tagged = assign_neighborhood(_points(spark, data_dir).select(*dates, "x", "y"),
                                 vertices.withColumn("nta_name", F.col("polygon_id").cast("string")), out="polygon")
    rows = tagged.select(*dates, F.col("polygon").cast("bigint").alias("polygon_id")).where("polygon_id IS NOT NULL")
    names = vertices.groupBy("polygon_id").agg(F.min("nta_name").alias("neighborhood"))
    found = spikes(daily_counts(rows, ["polygon_id"]), 3, ["polygon_id"])
    return found.join(names, "polygon_id").select("polygon_id", "neighborhood", "date", "n", "mean", "sd", "kind")


def stray_complaint_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighborhood of every complaint that lies in none, and how far it is.

    Each place is looked up once, however many complaints name it.
    """
    strays = write_table(tagged_complaints(spark, data_dir).where("neighborhood IS NULL").select("cmplnt_num", "x", "y"),
                         new_output_dir(spark, "stray_complaints"))
    places = nearest_polygon(strays.select("x", "y").distinct(), tables.nta_vertices(spark, data_dir))
    return strays.join(places, ["x", "y"]).select("cmplnt_num", "x", "y", "polygon_id", "neighborhood", "distance")


# DuckDB statements of the results: containment by a set-based crossing count over all
# edges whose vertical extent holds the point, independent of any grid.
_POINTS = (
    f"{COMPLAINTS_CTE}, pts AS (SELECT cmplnt_num, lvl AS level, CAST(year(rdate) AS INTEGER) AS year, "
    f"coalesce(ofns_desc, '') AS offense, coalesce(boro_nm, '') AS borough, "
    f"{decimal_sql('x_coord_cd')} AS x, {decimal_sql('y_coord_cd')} AS y FROM c "
    "WHERE lvl IS NOT NULL AND rdate IS NOT NULL), "
    "located AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL)")
INSIDE_SQL = (
    "e AS (SELECT * FROM (SELECT polygon_id, nta_name, part, ring, x AS x1, y AS y1, "
    "lead(x) OVER w AS x2, lead(y) OVER w AS y2 FROM nta_vertices "
    "WINDOW w AS (PARTITION BY polygon_id, part, ring ORDER BY seq)) WHERE x2 IS NOT NULL), "
    "p AS (SELECT DISTINCT x AS px, y AS py FROM located), "
    "r AS (SELECT px, py, polygon_id, nta_name, part, ring, "
    "sum(CASE WHEN (y1 > py) <> (y2 > py) AND "
    "(((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) > 0) = (y2 > y1) THEN 1 ELSE 0 END) % 2 = 1 "
    "AS odd, bool_or(((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) = 0 "
    "AND px BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touch "
    "FROM p JOIN e ON py BETWEEN least(y1, y2) AND greatest(y1, y2) "
    "GROUP BY px, py, polygon_id, nta_name, part, ring), "
    "inside AS (SELECT o.px, o.py, o.polygon_id, o.nta_name FROM r o WHERE o.ring = 0 AND o.odd "
    "AND NOT o.touch AND NOT EXISTS (SELECT 1 FROM r h WHERE h.px = o.px AND h.py = o.py "
    "AND h.polygon_id = o.polygon_id AND h.part = o.part AND h.ring > 0 AND (h.odd OR h.touch)))")
_TAGGED = (
    "best AS (SELECT px, py, arg_min(nta_name, polygon_id) AS neighborhood FROM inside "
    "GROUP BY px, py), "
    "tagged AS (SELECT l.cmplnt_num, l.level, l.year, l.offense, l.borough, l.x, l.y, "
    "b.neighborhood FROM located l LEFT JOIN best b ON l.x = b.px AND l.y = b.py)")
_CONTAINMENT = f"{INSIDE_SQL}, {_TAGGED}"

NEIGHBORHOOD_TAGGING_SQL = f"WITH {_POINTS}, {_CONTAINMENT} SELECT * FROM tagged"
COUNT_BY_YEAR_OFFENSE_NEIGHBORHOOD_SQL = (
    f"WITH {_POINTS}, {_CONTAINMENT} SELECT level, year, offense, neighborhood, count(*) AS n "
    "FROM tagged GROUP BY ALL")
_OFFENSES = ", ".join(f"'{o}'" for o in BURGLARY_TYPE_OFFENSES)
AREA_BURGLARY_TOTALS_SQL = (
    f"WITH {_POINTS}, {_CONTAINMENT} SELECT a.area, t.year, count(*) AS n FROM tagged t "
    f"JOIN area_members a ON a.nta_name = t.neighborhood WHERE t.level = 'FELONY' "
    f"AND t.offense IN ({_OFFENSES}) GROUP BY ALL")
NEIGHBORHOOD_LEVEL_PIVOT_SQL = (
    f"WITH {_POINTS}, {_CONTAINMENT} SELECT neighborhood, year, "
    + ", ".join(f"count(*) FILTER (WHERE level = '{lv}') AS {lv.lower()}" for lv in LEVELS)
    + " FROM tagged GROUP BY ALL")
BOROUGH_SLICE_SQL = (
    f"WITH {_POINTS} SELECT level, year, cmplnt_num, offense, borough, x, y FROM pts "
    f"WHERE borough = '{DEFAULT_SLICE_BOROUGH}'")
POLYGON_BOUNDS_SQL = ("SELECT polygon_id, any_value(nta_name) AS nta_name, min(x) AS min_x, "
                      "min(y) AS min_y, max(x) AS max_x, max(y) AS max_y FROM nta_vertices "
                      "GROUP BY polygon_id")

SLICE_NEIGHBORHOOD_COUNTS_SQL = (
    f"WITH slices AS ({SLICE_LINES_SQL}), located AS (SELECT cmplnt_num, level, {integer_sql('year')} AS year, "
    f"offense, borough, {decimal_sql('x')} AS x, {decimal_sql('y')} AS y FROM slices "
    f"WHERE {decimal_sql('x')} IS NOT NULL AND {decimal_sql('y')} IS NOT NULL), {_CONTAINMENT} "
    "SELECT level, year, offense, neighborhood, count(*) AS n FROM tagged GROUP BY ALL")

# Every complaint with coordinates, and the lowest polygon that holds it.
_POLYGON_OF_ROW = (
    f"WITH {COMPLAINTS_CTE}, located AS (SELECT * FROM (SELECT coalesce(boro_nm, '') AS recorded, edate, "
    f"{decimal_sql('x_coord_cd')} AS x, {decimal_sql('y_coord_cd')} AS y FROM c) WHERE x IS NOT NULL AND y IS NOT NULL), "
    f"{INSIDE_SQL}, lowest AS (SELECT px, py, min(polygon_id) AS polygon_id FROM inside GROUP BY px, py), "
    "names AS (SELECT polygon_id, min(nta_name) AS neighborhood, upper(min(boro_name)) AS located "
    "FROM nta_vertices GROUP BY polygon_id), "
    "placed AS (SELECT l.recorded, l.edate, n.* FROM located l LEFT JOIN lowest b ON l.x = b.px AND l.y = b.py "
    "LEFT JOIN names n ON n.polygon_id = b.polygon_id)")
BOROUGH_LOCATION_CHECK_SQL = (
    _POLYGON_OF_ROW + " SELECT recorded, located, CASE WHEN trim(recorded) <> '' AND located IS NOT NULL "
    "THEN upper(trim(recorded)) = located END AS agrees, count(*) AS n FROM placed GROUP BY ALL")
NEIGHBORHOOD_DAILY_SPIKES_SQL = (
    _POLYGON_OF_ROW + ", d AS (SELECT polygon_id, neighborhood, edate AS date, count(*) AS n FROM placed "
    "WHERE polygon_id IS NOT NULL AND edate IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT polygon_id AS p, year(date) AS y, count(*) AS nn, sum(n) AS s, sum(n * n) AS q, "
    "avg(n) AS mean, stddev_pop(n) AS sd FROM d GROUP BY 1, 2) "
    "SELECT polygon_id, neighborhood, date, n, mean, sd, CASE WHEN n * nn > s THEN 'high' ELSE 'low' END AS kind "
    "FROM d JOIN m ON polygon_id = p AND year(date) = y "
    "WHERE (nn * n - s)::HUGEINT * (nn * n - s) > 9 * (nn::HUGEINT * q - s::HUGEINT * s)")
MAP_WINDOW_COMPLAINTS_SQL = (
    f"SELECT * FROM ({NEIGHBORHOOD_TAGGING_SQL}) WHERE x BETWEEN 980000 AND 1000000 AND y BETWEEN 180000 AND 200000")
# Distance to every edge, without any grid.
STRAY_COMPLAINT_NEIGHBORHOODS_SQL = (
    f"WITH {_POINTS}, {_CONTAINMENT}, s AS (SELECT cmplnt_num, x, y FROM tagged WHERE neighborhood IS NULL), "
    "q AS (SELECT DISTINCT x, y FROM s), f AS (SELECT q.x, q.y, polygon_id, nta_name, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy, "
    "CASE WHEN x1 = x2 AND y1 = y2 THEN 0 ELSE greatest(0, least(1, ((q.x - x1) * (x2 - x1) + (q.y - y1) * (y2 - y1)) "
    "/ ((x2 - x1) ** 2 + (y2 - y1) ** 2))) END AS t FROM q, e), "
    "d AS (SELECT x, y, polygon_id, nta_name, min(sqrt((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2)) AS far FROM f GROUP BY ALL), "
    "m AS (SELECT *, min(far) OVER (PARTITION BY x, y) AS least FROM d), "
    "w AS (SELECT x, y, min(polygon_id) AS polygon_id, arg_min(nta_name, polygon_id) AS neighborhood, min(least) AS distance "
    "FROM m WHERE far <= least + 0.001 GROUP BY x, y) "
    "SELECT cmplnt_num, s.x, s.y, polygon_id, neighborhood, distance FROM s JOIN w ON s.x = w.x AND s.y = w.y")
