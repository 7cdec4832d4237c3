"""New restaurants per borough and year, and how crime counts move with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from blotter.operators.dedupe import first_rows
from blotter.operators.statistics import (
    COEFFICIENT_SCHEMA, DIAGNOSTIC_SCHEMA, FIT_SCHEMA, correlation_p_value, ols_coefficients,
    ols_diagnostics, ols_fit_summary, pearson, per_group,
)
from blotter.operators.typed import typed_inspections
from blotter.plans.common import COMPLAINTS_CTE, mdy_sql, t_test_p_sql
from blotter.plans.reports import level_counts
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_sorted, write_table

# Inspection types that mark a restaurant's first visit before opening.
PRE_PERMIT_TYPES = [
    "Pre-permit (Operational) / Initial Inspection",
    "Pre-permit (Non-operational) / Initial Inspection",
]

# Last year a restaurant count may come from, and the fewest openings a
# borough-year needs to enter the panel.
PANEL_LAST_YEAR = 2015
PANEL_MIN_RESTAURANTS = 2


def _typed(spark, data_dir) -> DataFrame:
    return typed_inspections(tables.inspections(spark, data_dir))


def inspections_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, borough, date and type of every inspection row, saved."""
    return write_table(_typed(spark, data_dir), new_output_dir(spark, "inspections_typed"))


def pre_permit(typed: DataFrame, types=PRE_PERMIT_TYPES) -> DataFrame:
    return typed.where(F.col("inspection_type").isin(*types))


def first_inspections(typed: DataFrame) -> DataFrame:
    """Per restaurant: its earliest pre-permit initial inspection (undated last, ties by borough)."""
    firsts = first_rows(pre_permit(typed), "camis", "inspection_date", "borough")
    return firsts.withColumnRenamed("inspection_date", "first_date")


def restaurant_first_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_inspections(_typed(spark, data_dir))


def new_restaurant_counts(typed: DataFrame) -> DataFrame:
    firsts = first_inspections(typed).where(F.col("first_date").isNotNull())
    return (firsts.groupBy("borough", F.year("first_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def new_restaurants_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants per borough of their first pre-permit inspection, dated or not."""
    counts = (first_inspections(_typed(spark, data_dir)).groupBy("borough")
              .agg(F.count(F.lit(1)).alias("n")))
    return write_sorted(counts, new_output_dir(spark, "new_restaurants_by_borough"), ["borough"])


def new_restaurants_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants per borough and year of their first pre-permit inspection."""
    counts = new_restaurant_counts(_typed(spark, data_dir))
    return write_sorted(counts, new_output_dir(spark, "new_restaurants_by_borough_year"),
                        ["borough", "year"])


def approx_new_restaurants_by_borough_year(spark: SparkSession, data_dir: str,
                                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct restaurants inspected pre-permit per borough and year.

    Each task keeps a fixed-size sketch per group, so the cost does not grow
    with the number of restaurants; ``rsd`` 0.01 keeps estimates well within 5%.
    """
    rows = pre_permit(_typed(spark, data_dir)).where(F.col("inspection_date").isNotNull())
    return (rows.groupBy("borough", F.year("inspection_date").alias("year"))
            .agg(F.approx_count_distinct("camis", rsd).cast("double").alias("n_est")))


def crime_restaurant_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough-year rows per level: crimes, new restaurants, and restaurants centered per level."""
    crimes = (level_counts(spark, data_dir, ["borough", "year"], True)
              .where(F.col("borough") != "")
              .withColumnRenamed("n", "crimes"))
    openings = (new_restaurant_counts(_typed(spark, data_dir))
                .where((F.col("n") >= PANEL_MIN_RESTAURANTS) & (F.col("year") <= PANEL_LAST_YEAR))
                .withColumnRenamed("n", "restaurants"))
    panel = crimes.join(openings, ["borough", "year"])
    mean = F.avg(F.col("restaurants").cast("double")).over(Window.partitionBy("level"))
    return panel.select("level", "borough", "year", "crimes", "restaurants",
                        (F.col("restaurants") - mean).alias("restaurants_centered"))


def restaurant_crime_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return crime_restaurant_panel(spark, data_dir)


def restaurant_crime_correlation_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level and borough: correlation over years of crimes with new restaurants."""
    panel = crime_restaurant_panel(spark, data_dir)
    stats = (panel.groupBy("level", "borough")
             .agg(F.count(F.lit(1)).alias("pairs"), pearson("crimes", "restaurants").alias("r")))
    return stats.select("level", "borough", "pairs", "r",
                        correlation_p_value("r", "pairs").alias("p_value"))


def restaurant_crime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level: OLS of crimes on borough and year indicators and centered restaurants."""
    return per_group(crime_restaurant_panel(spark, data_dir), "level", ols_coefficients,
                     COEFFICIENT_SCHEMA)


def restaurant_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_group(crime_restaurant_panel(spark, data_dir), "level", ols_fit_summary,
                     FIT_SCHEMA)


def restaurant_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_group(crime_restaurant_panel(spark, data_dir), "level", ols_diagnostics,
                     DIAGNOSTIC_SCHEMA)


# DuckDB statements of the results.
_TYPED_INSPECTIONS = (
    "SELECT camis, coalesce(boro, '') AS borough, " + mdy_sql("inspection_date")
    + " AS inspection_date, coalesce(inspection_type, '') AS inspection_type FROM inspections")
INSPECTIONS_TYPED_SQL = _TYPED_INSPECTIONS
_TYPES = ", ".join(f"'{t}'" for t in PRE_PERMIT_TYPES)
_FIRSTS = (
    f"firsts AS (SELECT camis, borough, inspection_date AS first_date FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date ASC NULLS LAST, "
    f"borough ASC) AS rn FROM ({_TYPED_INSPECTIONS}) WHERE inspection_type IN ({_TYPES})) "
    "WHERE rn = 1)")
RESTAURANT_FIRST_INSPECTION_SQL = f"WITH {_FIRSTS} SELECT camis, borough, first_date FROM firsts"
NEW_RESTAURANTS_BY_BOROUGH_SQL = (f"WITH {_FIRSTS} SELECT borough, count(*) AS n FROM firsts "
                                  "GROUP BY 1")
NEW_RESTAURANTS_BY_BOROUGH_YEAR_SQL = (
    f"WITH {_FIRSTS} SELECT borough, CAST(year(first_date) AS INTEGER) AS year, count(*) AS n "
    "FROM firsts WHERE first_date IS NOT NULL GROUP BY 1, 2")
RESTAURANT_CRIME_PANEL_SQL = (
    f"WITH {COMPLAINTS_CTE}, {_FIRSTS}, "
    "crimes AS (SELECT lvl AS level, coalesce(boro_nm, '') AS borough, "
    "CAST(year(rdate) AS INTEGER) AS year, count(*) AS crimes FROM c "
    "WHERE lvl IS NOT NULL AND rdate IS NOT NULL AND coalesce(boro_nm, '') <> '' GROUP BY 1, 2, 3), "
    "opens AS (SELECT borough, CAST(year(first_date) AS INTEGER) AS year, count(*) AS restaurants "
    "FROM firsts WHERE first_date IS NOT NULL GROUP BY 1, 2, year(first_date) "
    f"HAVING count(*) >= {PANEL_MIN_RESTAURANTS} AND CAST(year(first_date) AS INTEGER) "
    f"<= {PANEL_LAST_YEAR}), "
    "p AS (SELECT c.level, c.borough, c.year, c.crimes, o.restaurants FROM crimes c "
    "JOIN opens o ON c.borough = o.borough AND c.year = o.year "
    "WHERE c.year IN (SELECT year FROM opens)) "
    "SELECT level, borough, year, crimes, restaurants, "
    "restaurants - avg(restaurants) OVER (PARTITION BY level) AS restaurants_centered FROM p")
RESTAURANT_CRIME_CORRELATION_BY_BOROUGH_SQL = (
    f"WITH panel AS ({RESTAURANT_CRIME_PANEL_SQL}), s AS (SELECT level, borough, count(*) AS pairs, "
    "CASE WHEN count(*) < 2 OR var_pop(crimes) = 0 OR var_pop(restaurants) = 0 THEN NULL "
    "ELSE corr(crimes, restaurants) END AS r FROM panel GROUP BY 1, 2) "
    f"SELECT level, borough, pairs, r, {t_test_p_sql('r', 'pairs')} AS p_value FROM s")
