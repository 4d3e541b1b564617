"""Alerts for locations that stop reporting, from the feed as a stream.

What is known of a location is its stretches of reports: first and last day,
with no silence of ``least_days`` inside. A new report can only lengthen,
join or add a stretch, so reports may come late, twice and in any order, and
a location keeps one row per silence however long it reports. A location can
fall silent through others' reports, as these move the last day on; every
micro-batch therefore looks at all stretches, which event-time timers, with
their watermark dropping late reports, could not do.

The stretches lie in two folders that take turns. A micro-batch reads the one
written before it and replaces the other, so one that was stopped half-way
can be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DATE, KEY
from ..functions import valid_date
from ..operators.reporting import FIRST_DAY, LAST_DAY
from ..sources.feed import ingest_by_prefix
from .feed_streams import _alert_log

SILENT_DAYS = 28


def report_days(feed: DataFrame, countries: DataFrame, locations: DataFrame,
                first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """The days on which listed in-scope locations reported, as stretches of
    one day."""
    reports = ingest_by_prefix(feed, countries).select(KEY, valid_date(DATE).alias("first_report"))
    # The period is tested on the aggregate, so that each row's day is parsed once.
    days = reports.groupBy(KEY, "first_report").agg(F.max("first_report").alias("last_report")).where(
        F.col("last_report").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    return days.join(locations.select(KEY).distinct(), KEY, "left_semi")


def join_stretches(stretches: DataFrame, least_days: int = SILENT_DAYS) -> DataFrame:
    """Stretches of the same location with fewer than ``least_days`` silent days
    between them, as one."""
    in_order = Window.partitionBy(KEY).orderBy("first_report", "last_report")
    before = F.max("last_report").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.datediff("first_report", before) - 1
    opened = stretches.withColumn("_opens", F.when(silent < least_days, 0).otherwise(1))
    number = F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return opened.withColumn("_stretch", number).groupBy(KEY, "_stretch").agg(
        F.min("first_report").alias("first_report"), F.max("last_report").alias("last_report")
    ).drop("_stretch")


def silences(stretches: DataFrame, least_days: int = SILENT_DAYS) -> DataFrame:
    """The silences between joined stretches, and those that last until the
    last day on which any location reported (``next_report`` NULL)."""
    last_day = F.lit(stretches.agg(F.max("last_report")).first()[0]).cast("date")
    following = F.lead("first_report").over(Window.partitionBy(KEY).orderBy("first_report"))
    ends = stretches.select(KEY, "last_report", following.alias("next_report"))
    until = F.coalesce(F.date_sub("next_report", 1), last_day)
    return ends.select(KEY, "last_report", "next_report", F.datediff(until, "last_report").alias("silent_days")).where(
        F.col("silent_days") >= least_days
    )


def _stretch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, "stretches", f"turn={batch_id % 2}")


def start_silence_alerts(stream: DataFrame, countries: DataFrame, locations: DataFrame, root: str, checkpoint: str,
                         least_days: int = SILENT_DAYS, available_now: bool = True) -> StreamingQuery:
    """Keep the stretches of reports under ``root`` and append an alert when a
    location has been silent for ``least_days``.

    A silence is known by its location and the last report before it, and is
    alerted once: not again when it grows or ends, and not after a restart from
    the same ``checkpoint``. ``root`` belongs to one checkpoint.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        known = report_days(batch, countries, locations)
        if batch_id:
            known = known.unionByName(spark.read.parquet(_stretch_folder(root, batch_id - 1)).drop("batch"))
        folder = _stretch_folder(root, batch_id)
        join_stretches(known, least_days).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(folder)
        new = silences(spark.read.parquet(folder).drop("batch"), least_days)
        log = _alert_log(spark, os.path.join(root, "alerts"))
        if log is not None:
            new = new.join(log.where(F.col("batch") != batch_id).select(KEY, "last_report"), [KEY, "last_report"], "left_anti")
        new.withColumn("alerted_at", F.current_timestamp()).write.mode("overwrite").parquet(
            os.path.join(root, "alerts", f"batch={batch_id}")
        )

    # Chosen here, as a micro-batch is scanned with all columns of the stream.
    writer = stream.select(KEY, DATE).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_silences(spark: SparkSession, root: str, least_days: int = SILENT_DAYS) -> DataFrame:
    """The silences after every report received so far; those that late reports
    have filled are gone."""
    stored = spark.read.parquet(os.path.join(root, "stretches"))
    newest = stored.agg(F.max("batch")).first()[0]
    return silences(stored.where(F.col("batch") == newest).select(KEY, "first_report", "last_report"), least_days)
