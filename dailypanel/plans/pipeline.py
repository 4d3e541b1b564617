"""The whole refresh in one session: feed -> raw zone -> clean table ->
rollups -> marts -> CSV exports -> storage audit.

Each stage reads what the previous stage stored, so the lineage of every
job is one stage long: a lost executor recomputes one stage from stored
files, never the chain back to the feed. Stages overwrite their outputs,
so a rerun leaves the same tables and never appends twice.

Run it from the command line::

    python -m dailypanel.plans.pipeline --data DIR --root URI
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import (
    CLEAN_TABLE,
    DATE,
    EXPORT_SUFFIX,
    GROWTH_TABLE,
    KEY,
    MONTHLY_TABLE,
    PEAK_TABLE,
    QUARTERLY_TABLE,
    RANKING_TABLE,
    RAW_ZONE,
    RISK_TABLE,
    STORED_TABLES,
    TOP_RANKED_EXPORT,
    YEARLY_MART_TABLE,
    YEARLY_TABLE,
)
from ..functions import valid_date
from ..operators import cleaning, growth, peaks, quality, ranking, risk, rollups
from ..session import build_session
from ..sources import storage
from ..sources.feed import Sources, ingest_by_prefix, load_sources


@dataclass(frozen=True)
class Stage:
    """How one stored table follows from another, and its reports."""

    source: str
    build: Callable[[DataFrame], DataFrame]
    reports: dict[str, Callable[[DataFrame], DataFrame]]


STAGES = {
    MONTHLY_TABLE: Stage(CLEAN_TABLE, rollups.monthly_rollup, {"monthly_series": rollups.monthly_series}),
    QUARTERLY_TABLE: Stage(CLEAN_TABLE, rollups.quarterly_rollup, {
        "quarterly_series": rollups.quarterly_series,
        "region_by_quarter": rollups.region_by_quarter,
        "top_quarters": rollups.top_quarters,
    }),
    YEARLY_TABLE: Stage(CLEAN_TABLE, rollups.yearly_rollup, {
        "yearly_series": rollups.yearly_series,
        "region_by_year": rollups.region_by_year,
        "country_totals": rollups.country_totals,
    }),
    RISK_TABLE: Stage(MONTHLY_TABLE, risk.risk_mart, {
        "spread_distribution": risk.spread_distribution,
        "fatality_distribution": risk.fatality_distribution,
        "severe_months": risk.severe_months,
        "fatality_stats": risk.fatality_stats,
        "worst_month": risk.worst_month,
    }),
    GROWTH_TABLE: Stage(MONTHLY_TABLE, growth.growth_mart, {
        "trend_distribution": growth.trend_distribution,
        "top_surges": growth.top_surges,
        "growth_stats": growth.growth_stats,
        "growth_series": growth.growth_series,
    }),
    RANKING_TABLE: Stage(MONTHLY_TABLE, ranking.rank_countries, {
        "top_ranked_in_year": ranking.top_ranked_in_year,
        "months_ranked_first": ranking.months_ranked_first,
        "months_in_top": ranking.months_in_top,
        "month_leaderboard": ranking.month_leaderboard,
    }),
    YEARLY_MART_TABLE: Stage(YEARLY_TABLE, lambda yearly: yearly, {
        "yearly_summary": rollups.yearly_summary,
        "yearly_leader": rollups.yearly_leader,
        "yearly_series": rollups.yearly_series,
    }),
    PEAK_TABLE: Stage(MONTHLY_TABLE, peaks.peak_month, {"peak_comparison": peaks.peak_comparison}),
}
MARTS = (RISK_TABLE, GROWTH_TABLE, RANKING_TABLE, YEARLY_MART_TABLE, PEAK_TABLE)


@dataclass(frozen=True)
class StoredTable:
    """A table as stored, the rows written and its reports by name (lazy)."""

    table: DataFrame
    rows: int
    reports: dict[str, DataFrame]


def ingest_raw(src: Sources, root: str) -> int:
    """Store the in-scope feed rows as the raw zone; returns rows written."""
    return storage.write_raw_zone(ingest_by_prefix(src.feed, src.countries), os.path.join(root, RAW_ZONE))


def store_clean(spark: SparkSession, src: Sources, root: str) -> StoredTable:
    """Replace the stored clean table, built from the feed itself, which prunes
    columns and splits files where the CSV zone can't. Its reports are the
    cleaning funnel and the check for NULLs that are left."""
    rows = storage.write_table(cleaning.clean_feed(src.feed, src.countries), root, CLEAN_TABLE)
    clean = storage.read_table(spark, root, CLEAN_TABLE)
    raw = ingest_by_prefix(src.feed, src.countries)
    return StoredTable(clean, rows, {
        "cleaning_funnel": quality.cleaning_funnel(raw), "check_not_null": quality.check_not_null(clean),
    })


def store_stage(source: DataFrame, root: str, name: str) -> StoredTable:
    """Build the table ``name`` from its source table and replace it."""
    stage = STAGES[name]
    rows = storage.write_table(stage.build(source), root, name)
    table = storage.read_table(source.sparkSession, root, name)
    return StoredTable(table, rows, {report: build(table) for report, build in stage.reports.items()})


def export_top_ranked(ranked: DataFrame, root: str) -> int:
    """Export the top three countries of every month as one headered CSV part."""
    return storage.export_csv(ranking.top_ranked(ranked), os.path.join(root, TOP_RANKED_EXPORT), single_part=True)


def from_feed(src: Sources, name: str) -> DataFrame:
    """A stored table's rows as one lazy plan over the feed."""
    if name == CLEAN_TABLE:
        return cleaning.clean_feed(src.feed, src.countries)
    return STAGES[name].build(from_feed(src, STAGES[name].source))


def deliver(src: Sources, root: str, name: str) -> StoredTable:
    """Bring one table up to date by itself: build it from the feed, store it
    and, if it is a mart, export it as CSV (of the ranking, the top three)."""
    stored = store_stage(from_feed(src, STAGES[name].source), root, name)
    if name == RANKING_TABLE:
        export_top_ranked(stored.table, root)
    elif name in MARTS:
        storage.export_csv(stored.table, os.path.join(root, name + EXPORT_SUFFIX), single_part=True)
    return stored


def store_tables(spark: SparkSession, src: Sources, root: str) -> dict[str, StoredTable]:
    """Build and store the nine tables, each from the stored one before it."""
    done = {CLEAN_TABLE: store_clean(spark, src, root)}
    # Tables of one level depend only on the stored level before them, so
    # each level's writes are submitted together.
    for level in ((MONTHLY_TABLE, QUARTERLY_TABLE, YEARLY_TABLE), MARTS):
        done.update(storage.run_concurrently({
            name: lambda name=name: store_stage(done[STAGES[name].source].table, root, name) for name in level
        }))
    return done


@dataclass(frozen=True)
class RefreshResult:
    raw_rows: int
    raw_preview: DataFrame
    tables: dict[str, StoredTable]
    manifest: DataFrame
    audit: DataFrame


TABLE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def refresh(spark: SparkSession, src: Sources, root: str) -> RefreshResult:
    """Run every stage in dependency order and return what each wrote."""
    raw_rows = ingest_raw(src, root)
    raw_preview = quality.preview(storage.read_raw_zone(spark, os.path.join(root, RAW_ZONE)))
    tables = store_tables(spark, src, root)
    manifest = storage.export_all(spark, root, STORED_TABLES)
    export_top_ranked(tables[RANKING_TABLE].table, root)
    audit = storage.audit_storage(spark, root, STORED_TABLES)
    return RefreshResult(raw_rows, raw_preview, tables, manifest, audit)


def table_counts(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """``table_name, row_count`` of the nine stored tables."""
    rows = [(name, result.tables[name].rows) for name in STORED_TABLES]
    return spark.createDataFrame(rows, TABLE_COUNTS_SCHEMA)


def stage_counts(src: Sources) -> DataFrame:
    """Row counts of raw zone, clean table, monthly and yearly tables and
    peak mart, from one scan of two feed columns.

    A clean row is a country's distinct valid day, so the other tables have a
    row per distinct month, year and key of these days. Rows of other levels
    and invalid days fall into one group that only adds to the raw count.
    """
    day = F.when(cleaning.level_condition(KEY, "country"), valid_date(DATE))
    days = (
        ingest_by_prefix(src.feed, src.countries)
        .groupBy(F.when(day.isNotNull(), F.col(KEY)).alias("key"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counts = {
        "raw": F.coalesce(F.sum("rows"), F.lit(0)),
        "clean": F.count("day"),
        "monthly": F.count_distinct("key", F.trunc("day", "month")),
        "yearly": F.count_distinct("key", F.year("day")),
        "peak": F.count_distinct("key"),
    }
    one = days.agg(*[n.alias(stage) for stage, n in counts.items()])
    return one.unpivot([], list(counts), "stage", "row_count")


def append_raw_batch(batch: DataFrame, countries: DataFrame, zone: str, batch_id: str) -> int:
    """Filter one delivered feed batch as the raw zone is filtered and store
    it in ``zone`` under its batch id; returns rows written. A retried
    batch replaces its own folder, so it is stored once."""
    return storage.append_csv(ingest_by_prefix(batch, countries), zone, batch_id)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh every stored table from the feed.")
    parser.add_argument("--data", required=True, help="folder with epidemiology/countries/locations Parquet")
    parser.add_argument("--feed-csv", help="folder of headered CSV files to take the feed from instead")
    parser.add_argument("--root", required=True, help="storage root URI for zones and tables")
    args = parser.parse_args(argv)
    spark = build_session("dailypanel-refresh")
    result = refresh(spark, load_sources(spark, args.data, args.feed_csv), args.root)
    result.raw_preview.show(truncate=False)
    for report in result.tables[CLEAN_TABLE].reports.values():
        report.show(truncate=False)
    table_counts(spark, result).show(truncate=False)
    result.audit.show(50, truncate=False)


if __name__ == "__main__":
    main()
