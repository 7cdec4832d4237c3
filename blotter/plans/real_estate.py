"""Property sale prices per sales area and their relation to burglary-type crime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.operators.statistics import correlation_p_value, pearson
from blotter.operators.typed import typed_sales
from blotter.plans.neighborhoods import area_totals, tagged_complaints
from blotter.plans.common import t_test_p_sql
from blotter.plans.neighborhoods import AREA_BURGLARY_TOTALS_SQL
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_export, write_table

# Sales below this amount are transfers between parties, not market sales.
MIN_SALE_PRICE = 100


def sales_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales with clean prices, areas and dates, saved."""
    return write_table(typed_sales(tables.property_sales(spark, data_dir)),
                       new_output_dir(spark, "sales_typed"))


def yearly_prices(sales: DataFrame, min_price=MIN_SALE_PRICE) -> DataFrame:
    """Mean sale price (rounded half up to cents) and sales per area and year.

    The mean is taken in whole cents with integer arithmetic, so the rounding
    is exact and no intermediate rounding can tip a half-cent.
    """
    kept = sales.where(F.col("sale_date").isNotNull() & F.col("sale_price").isNotNull()
                       & (F.col("sale_price") >= min_price))
    cents = (F.col("sale_price") * 100).cast("decimal(38,0)")
    agg = (kept.groupBy("area", F.year("sale_date").alias("year"))
           .agg(F.sum(cents).alias("cents"), F.count(F.lit(1)).alias("n_sales")))
    avg_cents = F.expr("(2 * cents + n_sales) div (2 * n_sales)")
    return agg.select("area", "year", (avg_cents.cast("decimal(20,0)") / 100)
                      .cast("decimal(18,2)").alias("avg_price"), "n_sales")


def area_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_prices(typed_sales(tables.property_sales(spark, data_dir)))


def area_price_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales area: correlation over years of mean sale price with burglary-type felonies."""
    prices = area_yearly_prices(spark, data_dir)
    crime = area_totals(tagged_complaints(spark, data_dir, "FELONY"),
                        tables.area_members(spark, data_dir))
    paired = prices.join(crime, ["area", "year"])
    stats = (paired.groupBy("area")
             .agg(F.count(F.lit(1)).alias("pairs"),
                  pearson(F.col("avg_price").cast("double"), "n").alias("r")))
    return stats.select("area", "pairs", "r", correlation_p_value("r", "pairs").alias("p_value"))


def price_report(pairs: DataFrame) -> DataFrame:
    """``pairs`` (area, year, avg_price, n) with each area's correlation between price and count in all its rows."""
    by_area = pairs.groupBy("area").agg(pearson(F.col("avg_price").cast("double"), "n").alias("r"))
    return pairs.join(by_area, "area").select("area", "year", "avg_price", "n", "r")


def saved_price_burglary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save yearly area prices beside burglary-type felonies as CSV, and report them from that file alone."""
    crime = area_totals(tagged_complaints(spark, data_dir, "FELONY"), tables.area_members(spark, data_dir))
    pairs = area_yearly_prices(spark, data_dir).join(crime, ["area", "year"]).select(
        F.col("area").alias("hood"), "year", F.col("avg_price").alias("avg price"), F.col("n").alias("count_felony"))
    path = new_output_dir(spark, "price_burglary_file")
    write_export(pairs, path)
    return price_report(tables.read_area_prices(spark, path))


# DuckDB statements of the results.
_NUM = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
_PRICE = "trim(replace(replace(sale_price, '$', ''), ',', ''))"
_SQFT = "trim(replace(gross_square_feet, ',', ''))"
_DATE = "trim(sale_date)"
SALES_TYPED_SQL = (
    "SELECT CASE WHEN regexp_matches(trim(borough), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(borough) AS INTEGER) END AS borough_code, "
    "lower(trim(neighborhood)) AS area, "
    + ", ".join(f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}) AS INTEGER) END AS {c}"
                for c in ("block", "lot", "year_built"))
    + f", CASE WHEN regexp_matches({_PRICE}, {_NUM}) THEN TRY_CAST({_PRICE} AS DECIMAL(18,2)) END AS sale_price, "
    f"CASE WHEN regexp_matches({_SQFT}, '^[+-]?[0-9]+$') THEN TRY_CAST({_SQFT} AS BIGINT) END AS gross_square_feet, "
    f"CASE WHEN regexp_matches({_DATE}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN try_strptime({_DATE}, '%m/%d/%Y')::DATE "
    f"WHEN regexp_matches({_DATE}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({_DATE}, '%Y-%m-%d')::DATE END AS sale_date "
    "FROM property_sales")
AREA_YEARLY_PRICES_SQL = (
    "SELECT area, CAST(year(sale_date) AS INTEGER) AS year, "
    "CAST(((2 * sum(CAST(sale_price * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) / 100 "
    "AS avg_price, count(*) AS n_sales "
    f"FROM ({SALES_TYPED_SQL}) WHERE sale_date IS NOT NULL AND sale_price IS NOT NULL "
    f"AND sale_price >= {MIN_SALE_PRICE} GROUP BY 1, 2")
AREA_PRICE_CRIME_CORRELATION_SQL = (
    f"WITH prices AS ({AREA_YEARLY_PRICES_SQL}), crime AS ({AREA_BURGLARY_TOTALS_SQL}), "
    "p AS (SELECT prices.area, CAST(avg_price AS DOUBLE) AS x, CAST(n AS DOUBLE) AS y "
    "FROM prices JOIN crime ON prices.area = crime.area AND prices.year = crime.year), "
    "s AS (SELECT area, count(*) AS pairs, CASE WHEN count(*) < 2 OR var_pop(x) = 0 "
    "OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS r FROM p GROUP BY area) "
    f"SELECT area, pairs, r, {t_test_p_sql('r', 'pairs')} AS p_value FROM s")
SAVED_PRICE_BURGLARY_REPORT_SQL = (
    f"WITH p AS (SELECT area, year, avg_price, n FROM ({AREA_YEARLY_PRICES_SQL}) JOIN ({AREA_BURGLARY_TOTALS_SQL}) "
    "USING (area, year)), r AS (SELECT area, CASE WHEN count(*) > 1 AND var_pop(avg_price) > 0 AND var_pop(n) > 0 "
    "THEN corr(avg_price, n) END AS r FROM p GROUP BY 1) SELECT p.*, r FROM p JOIN r USING (area)")
