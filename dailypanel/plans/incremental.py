"""Incremental maintenance: merge delivered feed batches into the stored
clean table and refresh only the monthly rows they change.

The clean table is stored partitioned by ``year`` and ``month``. A merge
reads only the partitions the batch touches (the semi join on the
partition columns lets Spark prune the others), computes their new
content, stages it, and replaces just those partitions with a dynamic
partition overwrite; files of untouched partitions are left as they were.
Each table has one staging folder that every merge replaces, so staging
holds one batch's touched partitions, not a copy per batch.

A merge may stop at any step and be run again. The staged partitions are
marked as pending until they are in place, and the next merge puts pending
ones in place first, so a stop in the middle of a replacement loses no row.
The monthly refresh covers every month the batch touches, whether or not this
attempt changed it, so a repeated batch also finishes what the first attempt
left out.

The chosen row of a day and key is the maximum of an ordered struct of the
reported measures, an associative and idempotent choice, so merging batches
in any order, or one batch twice, gives the table a single pass over all
rows would give. The stored table keeps that struct (``reported``, NULLs
as reported) next to the zero-filled clean columns, because later rows
must be compared with the reported values, not the filled ones.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CLEAN_COLUMNS, DATE, FEED_SCHEMA, KEY, MEASURES, MONTHLY_COLUMNS
from ..functions import best_row
from ..operators import growth, peaks, ranking, risk, rollups
from ..operators.cleaning import add_calendar, drop_null_keys, parse_dates, scope_keys

PARTITIONS = ("year", "month")
MONTH_GROUP = (KEY, "year", "month")

REPORTED_TYPE = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
MERGED_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(KEY, T.StringType()),
        *[T.StructField(m, T.LongType()) for m in MEASURES],
        T.StructField("country_name", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("reported", REPORTED_TYPE),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("quarter", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in
          ("cases", "deaths", "recovered", "tested", "cum_cases", "cum_deaths", "days")],
        T.StructField("cfr_pct", T.DoubleType()),
        T.StructField("avg_daily_cases", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(getattr(err, "getCondition", lambda: "")() or err):
            raise
        return spark.createDataFrame([], schema)


def _replace_partitions(df: DataFrame, path: str) -> None:
    """Replace the ``year``/``month`` partitions present in ``df`` at
    ``path``; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def _set_pending(spark: SparkSession, staging: str, name: str, pending: bool) -> None:
    state = spark.createDataFrame([(pending,)], "pending boolean").coalesce(1)
    state.write.mode("overwrite").parquet(f"{staging}_state/{name}")


def _put_in_place(spark: SparkSession, staging: str, name: str, table: str) -> None:
    """Replace the partitions of ``table`` that ``staging/name`` holds."""
    staged = spark.read.parquet(os.path.join(staging, name))
    _replace_partitions(staged.drop("_changed", "_touched"), table)
    _set_pending(spark, staging, name, False)


def _finish_pending(spark: SparkSession, staging: str, name: str, table: str) -> None:
    """Complete the replacement that an earlier merge left half-way. Without
    a mark (none yet, or stopped while writing it) the table is whole."""
    state = _read_or_empty(spark, f"{staging}_state/{name}", T.StructType([T.StructField("pending", T.BooleanType())]))
    if state.where("pending").take(1):
        _put_in_place(spark, staging, name, table)


def _replace_staged(spark: SparkSession, df: DataFrame, staging: str, name: str, table: str) -> None:
    df.write.mode("overwrite").parquet(os.path.join(staging, name))
    _set_pending(spark, staging, name, True)
    _put_in_place(spark, staging, name, table)


def batch_best_rows(batch: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (date, country key) of a batch: the best reported row, as the
    clean table's rule chooses it, with calendar columns. An aggregate with
    a map-side partial step, so re-sent keys ship one row per task."""
    scoped = drop_null_keys(parse_dates(scope_keys(batch.select(*FEED_SCHEMA.fieldNames()), countries)))
    best = scoped.groupBy(DATE, KEY, "country_name").agg(best_row(MEASURES).alias("reported"))
    return add_calendar(best)


def _store_incoming(spark: SparkSession, best: DataFrame, staging: str) -> DataFrame:
    """The batch's best rows, stored. The merge uses them twice, and they are
    few beside the batch, which is thus read once."""
    path = f"{staging}_incoming"
    best.write.mode("overwrite").parquet(path)
    return spark.read.schema(best.schema).parquet(path)


def _filled(reported: str = "reported") -> list:
    return [F.coalesce(F.col(f"{reported}.{m}"), F.lit(0)).alias(m) for m in MEASURES]


def merge_clean_batch(spark: SparkSession, batch: DataFrame, countries: DataFrame,
                      table: str, staging: str) -> DataFrame:
    """Merge one delivered batch into the clean table at ``table``.

    Returns the (location_key, year, month) groups whose chosen row changed,
    read from the staged merge result, for the monthly refresh. The staging
    folder ``staging/clean`` is replaced by every merge, so staging never
    grows with the number of batches; the returned groups are valid until
    the next merge into the same staging folder.
    """
    _finish_pending(spark, staging, "clean", table)
    incoming = _store_incoming(spark, batch_best_rows(batch, countries), staging)
    stored = _read_or_empty(spark, table, MERGED_SCHEMA)
    parts = incoming.select(*PARTITIONS).distinct()
    old = stored.join(parts, on=list(PARTITIONS), how="left_semi").select(
        DATE, KEY, *PARTITIONS, F.col("country_name").alias("_old_name"),
        F.col("reported").alias("_old"),
    )
    new = incoming.select(DATE, KEY, *PARTITIONS, F.col("country_name").alias("_new_name"),
                          F.col("reported").alias("_new"))
    joined = old.join(new, on=[DATE, KEY, *PARTITIONS], how="full")
    chosen = F.greatest(F.col("_old"), F.col("_new"))
    changed = F.col("_old").isNull() | ~chosen.eqNullSafe(F.col("_old"))
    merged = joined.select(
        DATE, KEY, *PARTITIONS,
        F.coalesce(F.col("_new_name"), F.col("_old_name")).alias("country_name"),
        chosen.alias("reported"),
        changed.alias("_changed"),
        F.col("_new").isNotNull().alias("_touched"),
    )
    rows = merged.select(
        DATE, KEY, *_filled(), "country_name",
        F.concat(F.lit("Q"), F.quarter(DATE).cast("string")).alias("quarter"),
        "reported", *PARTITIONS, "_changed", "_touched",
    )
    _replace_staged(spark, rows, staging, "clean", table)
    return spark.read.parquet(os.path.join(staging, "clean")).where("_changed").select(*MONTH_GROUP).distinct()


def touched_groups(spark: SparkSession, staging: str) -> DataFrame:
    """The (location_key, year, month) groups that the last merged batch has
    rows for: what the monthly refresh and the alerts must look at."""
    return spark.read.parquet(os.path.join(staging, "clean")).where("_touched").select(*MONTH_GROUP).distinct()


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged clean table with the clean table's columns."""
    return _read_or_empty(spark, table, MERGED_SCHEMA).select(*CLEAN_COLUMNS)


def refresh_monthly(spark: SparkSession, clean_table: str, monthly_table: str,
                    staging: str, changed: DataFrame) -> None:
    """Recompute the monthly rows of the ``changed`` groups and replace only
    the month partitions holding them; rows of other keys in those months
    are carried over unchanged."""
    _finish_pending(spark, staging, "monthly", monthly_table)
    clean = read_clean_table(spark, clean_table)
    rows = clean.join(changed, on=list(MONTH_GROUP), how="left_semi")
    recomputed = rollups.monthly_rollup(rows)
    stored = _read_or_empty(spark, monthly_table, MONTHLY_SCHEMA)
    parts = changed.select(*PARTITIONS).distinct()
    kept = stored.join(parts, on=list(PARTITIONS), how="left_semi").join(
        changed, on=list(MONTH_GROUP), how="left_anti"
    )
    cols = [f.name for f in MONTHLY_SCHEMA.fields]
    updated = kept.select(*cols).unionByName(recomputed.select(*cols))
    _replace_staged(spark, updated, staging, "monthly", monthly_table)


def read_monthly_table(spark: SparkSession, monthly_table: str) -> DataFrame:
    return _read_or_empty(spark, monthly_table, MONTHLY_SCHEMA).select(*MONTHLY_COLUMNS)


def refresh_marts(spark: SparkSession, monthly_table: str, root: str) -> dict[str, str]:
    """Rebuild the risk, growth, ranking and peak marts from the monthly
    table; each is one row per country-month at most and fully replaced."""
    monthly = read_monthly_table(spark, monthly_table)
    marts = {
        "risk": risk.risk_mart(monthly),
        "growth": growth.growth_mart(monthly),
        "ranking": ranking.rank_countries(monthly),
        "peak": peaks.peak_month(monthly),
    }
    paths = {}
    for name, df in marts.items():
        paths[name] = os.path.join(root, f"mart_{name}")
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def merge_and_refresh(spark: SparkSession, batch: DataFrame, countries: DataFrame,
                      root: str, marts: bool = True) -> DataFrame:
    """One incremental step: merge the batch, refresh the changed months
    and (optionally) the marts. Returns the changed groups."""
    clean_table = os.path.join(root, "clean")
    monthly_table = os.path.join(root, "monthly")
    staging = os.path.join(root, "_staging")
    changed = merge_clean_batch(spark, batch, countries, clean_table, staging)
    refresh_monthly(spark, clean_table, monthly_table, staging, touched_groups(spark, staging))
    if marts:
        refresh_marts(spark, monthly_table, root)
    return changed
