"""Running disaster totals as records stream in.

Records are de-duplicated by record id in the stream's state (no watermark:
an entry made years after the event still counts, and a repeated record
counts once), then summed per (iso, disaster_type, year).  The aggregate is
emitted in complete mode; its size is bounded by codes x types x years, not
by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.versions import has_source, next_version, read_latest, write_version

RECORD_SCHEMA = (
    "dis_no string, year int, disaster_group string, disaster_subgroup string, disaster_type string, "
    "disaster_subtype string, event_name string, country string, iso string, continent string, location string, "
    "start_year int, start_month int, start_day int, total_deaths double, no_injured double, no_affected double, "
    "no_homeless double, total_affected double, total_damage_kusd double, entry_date timestamp_ntz, "
    "last_update timestamp_ntz"
)
TOTALS_SCHEMA = (
    "iso string, disaster_type string, year int, total_affected double, events bigint, last_entry timestamp_ntz"
)


def running_totals(records: DataFrame) -> DataFrame:
    """Totals per (iso, disaster_type, year) over distinct records with a code."""
    rows = records.select("dis_no", "iso", "disaster_type", "year", "total_affected", "entry_date")
    rows = rows.dropDuplicates(["dis_no"]).where(F.col("iso").isNotNull())
    return rows.groupBy("iso", "disaster_type", "year").agg(
        F.sum(F.coalesce("total_affected", F.lit(0.0))).alias("total_affected"),
        F.count(F.lit(1)).alias("events"),
        F.max("entry_date").alias("last_entry"),
    )


def run_totals_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream landed record files from ``source`` into versioned totals at ``table``."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_totals(reader.parquet(source))

    def save(batch: DataFrame, batch_id: int) -> None:
        # Numbered after the table and not by batch, which starts at 0 again with a new checkpoint folder.
        session, source = batch.sparkSession, f"{checkpoint}#{batch_id}"
        if not has_source(session, table, source):
            write_version(session, batch, table, next_version(session, table), source=source)

    writer = totals.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def totals_table(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, TOTALS_SCHEMA)
