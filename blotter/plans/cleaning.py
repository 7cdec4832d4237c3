"""One clean row per complaint, with everything unusable set aside."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.quality import VALID, complaint_rules, with_parts
from blotter.operators.dedupe import latest_versions
from blotter.operators.spatial import assign_neighborhood
from blotter.operators.typed import normalize_complaints
from blotter.plans.common import decimal_sql, integer_sql, mdy_sql
from blotter.plans.neighborhoods import INSIDE_SQL
from blotter.plans.quality import CURRENT_COMPLAINTS_SQL, STATUS_SQL
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_table


def valid_texts(raw: DataFrame) -> DataFrame:
    """Raw complaints in which every text that fails its quality rule is NULL."""
    return with_parts(raw).select(
        "cmplnt_num", *[F.when(r.status() == VALID, F.col(r.column)).alias(r.column) for r in complaint_rules()])


def typed_valid(checked: DataFrame) -> DataFrame:
    """Typed complaints from ``valid_texts``; what was removed stays NULL."""
    typed = normalize_complaints(checked)
    texts = [name for name, kind in typed.dtypes if kind == "string" and name != "complaint_id"]
    # A valid text is never empty, so empty text stands for a value that was removed.
    return typed.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def fill_boroughs(complaints: DataFrame, vertices: DataFrame) -> DataFrame:
    """Missing boroughs from the polygon that holds the complaint; ``borough_filled`` tells where."""
    located = assign_neighborhood(complaints, vertices.withColumn("nta_name", F.upper("boro_name")), out="_located")
    return located.withColumns({
        "borough": F.coalesce("borough", "_located"),
        "borough_filled": F.col("borough").isNull() & F.col("_located").isNotNull()}).drop("_located")


def cleaned_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean current complaints and, apart from them, the unusable ones with raw values and reason.

    A complaint without a valid report date or level is unusable.  The folder
    holds ``current`` (latest versions), ``valid`` (their valid texts), ``cleaned`` and ``quarantine``.
    The valid texts are saved because each is read several times below, and would be checked anew each time.
    """
    folder = new_output_dir(spark, "cleaned_complaints")
    current = write_table(latest_versions(tables.spread(tables.complaints(spark, data_dir))), os.path.join(folder, "current"))
    clean = typed_valid(write_table(valid_texts(current), os.path.join(folder, "valid")))
    reason = F.concat_ws(", ", F.when(F.col("report_date").isNull(), "no valid report date"),
                         F.when(F.col("level").isNull(), "no valid level"))
    unusable = clean.select(F.col("complaint_id").alias("cmplnt_num"), reason.alias("reason")).where("reason != ''")
    write_table(current.join(unusable, "cmplnt_num"), os.path.join(folder, "quarantine"))
    usable = clean.where("report_date IS NOT NULL AND level IS NOT NULL")
    return write_table(fill_boroughs(usable, tables.nta_vertices(spark, data_dir)), os.path.join(folder, "cleaned"))


_SQL_TYPES = {
    "cmplnt_fr_dt": mdy_sql, "cmplnt_to_dt": mdy_sql, "rpt_dt": mdy_sql, "ky_cd": integer_sql, "pd_cd": integer_sql,
    "addr_pct_cd": integer_sql, "x_coord_cd": decimal_sql, "y_coord_cd": decimal_sql, "latitude": decimal_sql, "longitude": decimal_sql}
CLEANED_COMPLAINTS_SQL = (
    f"WITH cur AS ({CURRENT_COMPLAINTS_SQL}), ok AS (SELECT cmplnt_num, "
    + ", ".join(f"CASE WHEN ({status}) = 'VALID' THEN {_SQL_TYPES.get(c, str)(c)} END AS v_{c}" for c, status in STATUS_SQL.items())
    + " FROM cur), located AS (SELECT v_x_coord_cd AS x, v_y_coord_cd AS y FROM ok WHERE x IS NOT NULL AND y IS NOT NULL), "
    + INSIDE_SQL + ", best AS (SELECT px, py, min(polygon_id) AS polygon_id FROM inside GROUP BY ALL), "
    "b AS (SELECT DISTINCT px, py, upper(boro_name) AS boro FROM best JOIN nta_vertices USING (polygon_id)) "
    "SELECT cmplnt_num, " + ", ".join("coalesce(v_boro_nm, boro)" if c == "boro_nm" else f"v_{c}" for c in STATUS_SQL)
    + ", v_boro_nm IS NULL AND boro IS NOT NULL FROM ok LEFT JOIN b ON v_x_coord_cd = px AND v_y_coord_cd = py "
    "WHERE v_rpt_dt IS NOT NULL AND v_law_cat_cd IS NOT NULL")
