"""The incremental jobs.

Every job takes the landing folder of raw extract files, a checkpoint folder
for progress and state, and a store folder for published results, and returns
the current result read from the store.  ``files_per_batch`` bounds how much
new input one batch takes on; without it, a batch takes all that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.parsing import mdy_date, text_key
from blotter.functions.quality import STATUSES, complaint_rules, with_parts
from blotter.operators.series import daily_counts, spikes
from blotter.operators.spatial import assign_neighborhood
from blotter.operators.typed import normalize_complaints, typed_inspections
from blotter.plans.neighborhoods import located_complaints
from blotter.plans.restaurants import pre_permit
from blotter.sources.tables import COMPLAINT_SCHEMA, INSPECTION_SCHEMA
from blotter.streaming.store import newest, publisher, run_to_end


def _arriving(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def complaint_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    return _arriving(spark, landing, COMPLAINT_SCHEMA, files_per_batch)


def inspection_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    return _arriving(spark, landing, INSPECTION_SCHEMA, files_per_batch)


def _run(result: DataFrame, checkpoint: str, store: str, schema: str, shape=None) -> DataFrame:
    """Bring ``result`` up to date with all files that have arrived, and return it."""
    query = (result.writeStream.outputMode("complete").foreachBatch(publisher(store, shape))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return newest(result.sparkSession, store, schema)


def yearly_level_totals_stream(spark: SparkSession, landing: str, checkpoint: str, store: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Complaints per report year and raw level text, kept current as files arrive."""
    rows = complaint_stream(spark, landing, files_per_batch)
    dated = rows.select(F.year(mdy_date("rpt_dt")).alias("year"),
                        text_key("law_cat_cd").alias("level")).where(F.col("year").isNotNull())
    return _run(dated.groupBy("year", "level").agg(F.count(F.lit(1)).alias("n")),
                checkpoint, store, "year int, level string, n bigint")


def daily_counts_stream(spark: SparkSession, landing: str, checkpoint: str, store: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Complaints per event date, kept current; late rows update their old date."""
    return _run(daily_counts(complaint_stream(spark, landing, files_per_batch)), checkpoint, store, "date date, n bigint")


def daily_spikes_stream(spark: SparkSession, landing: str, checkpoint: str, store: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Unusual days, kept current; a day is withdrawn once later rows make it usual.

    Every arriving row can move the mean of its year.  So what is kept are the complaints per
    date, counted in each task before anything is shuffled; which days are
    unusual follows anew from these few thousand numbers.
    """
    return spikes(daily_counts_stream(spark, landing, checkpoint, store, files_per_batch))


def quality_profile_stream(spark: SparkSession, landing: str, checkpoint: str, store: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Status counts of the 22 checked columns, republished after every batch.

    The running state is a single row of 66 counts (one per column and
    status), whatever the number of complaints.
    """
    rules = complaint_rules()
    rows = complaint_stream(spark, landing, files_per_batch)
    statuses = with_parts(rows).select(*[r.status().alias(f"s{i}") for i, r in enumerate(rules)])
    sums = statuses.agg(*[F.count_if(F.col(f"s{i}") == s).alias(f"n{i}_{s}")
                          for i in range(len(rules)) for s in STATUSES])

    def to_long(batch: DataFrame) -> DataFrame:
        long = F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.lit(s).alias("status"),
                                  F.col(f"n{i}_{s}").alias("n"))
                         for i, r in enumerate(rules) for s in STATUSES])
        return batch.select(F.inline(long)).where(F.col("n") > 0)

    return _run(sums, checkpoint, store, "column_name string, status string, n bigint", to_long)


def neighborhood_tagging_stream(spark: SparkSession, landing: str, vertices: DataFrame,
                                checkpoint: str, store: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Tag arriving complaints with their neighborhood and append them to a store.

    The file sink records committed files in its own log, so a replayed batch
    is not appended twice; the store is partitioned by level and year.
    """
    rows = complaint_stream(spark, landing, files_per_batch)
    tagged = assign_neighborhood(located_complaints(normalize_complaints(rows)), vertices)
    query = (tagged.writeStream.format("parquet").outputMode("append")
             .partitionBy("level", "year")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(store))
    run_to_end(query)
    return spark.read.schema(tagged.schema).parquet(store).select(*tagged.columns)


def new_restaurants_stream(spark: SparkSession, landing: str, checkpoint: str, store: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """New restaurants per borough and year of first pre-permit inspection, kept current.

    The state holds the first visit of every restaurant (undated ones last,
    then the smallest borough), so an earlier inspection that arrives late
    moves its restaurant to another borough or year.
    """
    rows = pre_permit(typed_inspections(inspection_stream(spark, landing, files_per_batch)))
    visit = F.struct(F.col("inspection_date").isNull().alias("undated"), "inspection_date", "borough")
    first = rows.groupBy("camis").agg(F.min(visit).alias("first"))

    def counts(visits: DataFrame) -> DataFrame:
        dated = visits.where(~F.col("first.undated"))
        return dated.groupBy(F.col("first.borough").alias("borough"), F.year("first.inspection_date").alias("year")).agg(
            F.count("*").alias("n"))

    return _run(first, checkpoint, store, "borough string, year int, n bigint", counts)
