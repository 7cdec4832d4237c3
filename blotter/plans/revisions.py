"""Borough-year counts kept right while complaints are revised.

Complaints arrive in batches that hold new, late, repeated and revised rows.
Two tables are kept below one folder.  ``complaints`` stores the current version of every
complaint in layers; each layer holds only the rows that a batch changed, and beside
each of them the group in which the replaced version was counted.  ``counts`` follows from these
changes: a new version adds one to its group and takes one from the old.

A layer counts as written once its files are complete, and its number is part of the
name of the counts that include it.  So a run that stopped between the two writes is
completed by the next one, and a batch that is loaded twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from blotter.functions.calendar import offense_level
from blotter.functions.parsing import mdy_date, text_key
from blotter.operators.dedupe import latest_versions, repeated_keys
from blotter.plans.common import LEVEL_SQL, mdy_sql
from blotter.plans.quality import CURRENT_COMPLAINTS_SQL
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_table
from blotter.sources.store import complete_layers, live_layers, write_layer
from blotter.sources.tables import COMPLAINT_COLUMNS
from blotter.streaming.store import newest, newest_path

GROUP = "struct<level:string,borough:string,year:int>"
COUNTS = "level string, borough string, year int, n bigint"
KEY = "cmplnt_num"


def counted_group() -> Column:
    """The group in which a raw complaint row counts; NULL for rows without level or report date."""
    level, year = offense_level("law_cat_cd"), F.year(mdy_date("rpt_dt"))
    return F.when(level.isNotNull() & year.isNotNull(), F.struct(
        level.alias("level"), text_key("boro_nm").alias("borough"), year.alias("year"))).cast(GROUP)


def _version() -> Column:
    """Orders the versions of one complaint as ``latest_versions`` does."""
    return F.struct(mdy_date("rpt_dt").alias("reported"), *[c for c in COMPLAINT_COLUMNS if c != KEY])


def stored_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """All versions in the live layers."""
    layers = live_layers(spark, f"{store}/complaints")
    if not layers:
        return None
    return spark.read.parquet(*[f"{store}/complaints/layer={n}" for n in layers]).select(*COMPLAINT_COLUMNS)


def changes(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of ``batch`` that are newer than all versions in ``stored``, with the group ``was`` that each leaves.

    Only complaints on both sides are compared.  Their numbers are found first
    and saved, so that the others are neither shuffled nor sorted.
    """
    new, first = latest_versions(batch), F.lit(None).cast(GROUP).alias("was")
    if stored is None:
        return new.select("*", first)
    known = write_table(stored.select(KEY).join(batch.select(KEY), KEY, "left_semi").distinct(),
                        new_output_dir(batch.sparkSession, "known_numbers"))
    old = latest_versions(stored.join(known, KEY, "left_semi")).select(KEY, _version().alias("old"), counted_group().alias("was"))
    again = new.join(known, KEY, "left_semi").withColumn("new", _version()).join(old, KEY)
    return new.join(known, KEY, "left_anti").select("*", first).unionByName(
        again.where("new > old").select(*new.columns, "was"))


def bring_up_to_date(spark: SparkSession, store: str) -> DataFrame:
    """Apply the layers that the newest counts do not include yet, and return the counts."""
    done = newest_path(spark, f"{store}/counts")
    included = int(done.rsplit("/", 1)[1].split("-")[1]) if done else -1
    counts = newest(spark, f"{store}/counts", COUNTS)
    layers = [n for n, _ in complete_layers(spark, f"{store}/complaints") if n > included]
    if not layers:
        return counts
    changed = spark.read.parquet(*[f"{store}/complaints/layer={n}" for n in layers]).where("change")
    steps = changed.select(F.explode(F.array(
        F.struct(counted_group().alias("at"), F.lit(1).alias("n")),
        F.struct(F.col("was").alias("at"), F.lit(-1).alias("n")))).alias("step")).where("step.at IS NOT NULL")
    total = (steps.select("step.at.*", "step.n").unionByName(counts)
             .groupBy("level", "borough", "year").agg(F.sum("n").alias("n")).where("n > 0"))
    total.write.parquet(f"{store}/counts/layers-{layers[-1]:012d}-{uuid.uuid4().hex}")
    return newest(spark, f"{store}/counts", COUNTS)


def refresh_counts(batch: DataFrame, store: str, compact_after: int = 8) -> DataFrame:
    """Add a batch of raw complaints to the tables at ``store``; return complaints per level, borough and year."""
    spark = batch.sparkSession
    root = f"{store}/complaints"
    first = not live_layers(spark, root)
    changed = changes(batch, stored_rows(spark, store))
    write_layer(spark, root, changed.withColumn("change", F.lit(True)), base=first)
    if len(live_layers(spark, root)) > compact_after:
        whole = latest_versions(stored_rows(spark, store)).withColumns({"was": F.lit(None).cast(GROUP), "change": F.lit(False)})
        write_layer(spark, root, whole, base=True)
    return bring_up_to_date(spark, store)


# DuckDB statement of the result: a recount of the current complaints.
CURRENT_COUNTS_SQL = (
    f"SELECT {LEVEL_SQL} AS level, coalesce(boro_nm, '') AS borough, CAST(year({mdy_sql('rpt_dt')}) AS INTEGER) AS year, "
    f"count(*) AS n FROM ({CURRENT_COMPLAINTS_SQL}) WHERE {LEVEL_SQL} IS NOT NULL AND {mdy_sql('rpt_dt')} IS NOT NULL "
    "GROUP BY ALL")


def changes_between_versions(raw: DataFrame, key: str = KEY) -> DataFrame:
    """One row per value that differs between a version of a complaint and the version before.

    Versions are distinct rows in the order of ``latest_versions``.  Numbers
    with a single version are set aside by their hashes first, so only revised complaints are sorted.
    """
    columns = [c for c in raw.columns if c != key]
    revised = repeated_keys(raw, key).where("n_versions > 1").select(key)
    versions = raw.join(revised, key, "left_semi").distinct()
    order = Window.partitionBy(key).orderBy(mdy_date("rpt_dt"), *columns)
    row = F.struct(*columns)
    beside = versions.select(key, F.row_number().over(order).alias("version"), row.alias("new"), F.lag(row).over(order).alias("old"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value"))
                      for c in columns])
    changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return beside.where("version > 1").select(key, "version", F.inline(changed))


def complaint_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a revision changed, with the text before and after."""
    return changes_between_versions(tables.spread(tables.complaints(spark, data_dir)))


_VERSION_ORDER = f"{mdy_sql('rpt_dt')} NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in COMPLAINT_COLUMNS[1:])
COMPLAINT_REVISIONS_SQL = (
    f"WITH v AS (SELECT *, CAST(row_number() OVER (PARTITION BY cmplnt_num ORDER BY {_VERSION_ORDER}) AS INTEGER) AS version "
    "FROM (SELECT DISTINCT * FROM complaints)) "
    + " UNION ALL ".join(f"SELECT n.cmplnt_num, n.version, '{c}' AS column_name, o.{c} AS old_value, n.{c} AS new_value "
                         f"FROM v n JOIN v o ON o.cmplnt_num = n.cmplnt_num AND o.version = n.version - 1 WHERE o.{c} IS DISTINCT FROM n.{c}"
                         for c in COMPLAINT_COLUMNS[1:]))
