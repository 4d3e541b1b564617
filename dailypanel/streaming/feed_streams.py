"""Structured Streaming jobs over the feed.

* :func:`start_raw_ingest` keeps in-scope rows and writes them with the
  CSV file sink, whose commit log makes the zone exactly-once across
  restarts (a batch read of the zone reads committed files only).
* :func:`start_clean_stream` merges every micro-batch into the stored clean
  table and, when asked, refreshes the changed monthly rows and emits
  alerts for months that first reach the alert threshold. A micro-batch
  stopped at any step is replayed in full: the merge completes what was left
  half-way (see :mod:`dailypanel.plans.incremental`), and months and alerts
  follow from all months the batch touches; no row is dropped for
  lateness, since a revision of any old day simply merges into its month.

Both take the caller's streaming DataFrame and a checkpoint folder on
shared storage; progress and the micro-batch log live there, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import ALERT_MIN_CASES, FEED_COLUMNS, FEED_SCHEMA, KEY
from ..operators import peaks
from ..plans import incremental
from ..sources.feed import ingest_by_prefix, region_codes
from ..sources.storage import CSV_WRITE

ALERT_COLUMNS = ("location_key", "country_name", "year", "month", "cases", "deaths")


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select(*FEED_COLUMNS)


def start_raw_ingest(stream: DataFrame, countries: DataFrame, zone: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append in-scope feed rows, unchanged, to the CSV raw zone ``zone``.

    The scope test is a stream-static semi join with the list of in-region
    codes, which the planner broadcasts from its measured size, so each
    micro-batch is filtered map-side.
    """
    raw = ingest_by_prefix(stream, countries)
    writer = (
        raw.writeStream.format("csv")
        .options(**CSV_WRITE)
        .option("path", zone)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _alert_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def emit_alerts(spark: SparkSession, monthly_table: str, alerts: str, batch_id: int,
                changed: DataFrame, min_cases: int = ALERT_MIN_CASES) -> None:
    """Append alerts for country-months that reach ``min_cases`` for the
    first time. Only the given months are examined; months alerted by an
    earlier batch are not alerted again. The alerts of a batch replace any
    left by an earlier attempt of the same batch."""
    monthly = incremental.read_monthly_table(spark, monthly_table)
    qualifying = monthly.join(changed, on=list(incremental.MONTH_GROUP), how="left_semi").where(
        F.col("cases") >= min_cases
    )
    log = _alert_log(spark, alerts)
    if log is not None:
        earlier = log.where(F.col("batch") != batch_id).select(*incremental.MONTH_GROUP)
        qualifying = qualifying.join(earlier, on=list(incremental.MONTH_GROUP), how="left_anti")
    out = qualifying.select(*ALERT_COLUMNS).withColumn("alerted_at", F.current_timestamp())
    out.write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch_id}"))


def start_clean_stream(stream: DataFrame, countries: DataFrame, root: str, checkpoint: str,
                       monthly: bool = False, alerts: bool = False,
                       min_cases: int = ALERT_MIN_CASES,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain ``root/clean`` (and ``root/monthly``, ``root/alerts``) from
    the stream, one merge per micro-batch.

    Rows of other keys are dropped in the stream's own plan: what a merge does
    with its micro-batch can't reach back into the scan.
    """
    spark = stream.sparkSession
    clean_table = os.path.join(root, "clean")
    monthly_table = os.path.join(root, "monthly")
    staging = os.path.join(root, "_staging")
    alert_path = os.path.join(root, "alerts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_clean_batch(spark, batch, countries, clean_table, staging)
        touched = incremental.touched_groups(spark, staging)
        if monthly or alerts:
            incremental.refresh_monthly(spark, clean_table, monthly_table, staging, touched)
        if alerts:
            emit_alerts(spark, monthly_table, alert_path, batch_id, touched, min_cases)

    codes = region_codes(countries).select(F.col("country_code").alias(KEY))
    writer = stream.join(codes, KEY, "left_semi").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame | None:
    """Every alert emitted so far, with the micro-batch that raised it."""
    return _alert_log(spark, os.path.join(root, "alerts"))


def final_alert_months(spark: SparkSession, root: str, min_cases: int = ALERT_MIN_CASES) -> DataFrame:
    """Months that qualify on the current monthly table: alerts still valid
    after every revision received so far."""
    return peaks.alert_months(
        incremental.read_monthly_table(spark, os.path.join(root, "monthly")), min_cases
    )
