"""Runnable jobs: each takes a session and the folder holding the input
tables (``epidemiology``, ``countries``, ``locations`` as Parquet) and
returns the job's result as a DataFrame.

Read-only jobs build one lazy plan from the input scans, so Catalyst prunes
columns and pushes filters into the scans; jobs that store data say so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..config import (
    CLEAN_TABLE,
    GROWTH_TABLE,
    MONTHLY_TABLE,
    PEAK_TABLE,
    QUARTERLY_TABLE,
    RANKING_TABLE,
    RAW_ZONE,
    RISK_TABLE,
    YEARLY_MART_TABLE,
    YEARLY_TABLE,
)
from ..operators import (
    cleaning,
    clustering,
    consistency,
    cube,
    fatality_lag as lags,
    forecasting,
    growth,
    overlaps,
    peaks,
    quality,
    ranking,
    reconciled,
    repair,
    reporting,
    risk,
    rollups,
    series,
    trend_breaks as breaks,
    validation,
)
from ..sources import storage
from ..sources.feed import Sources, ingest_by_prefix, load_sources
from . import pipeline

VALIDATED_FEED = "validated_feed"
UNKNOWN_LOCATIONS = "unknown_locations"
MISSPELT_KEYS = "misspelt_keys"


def _raw(src: Sources) -> DataFrame:
    return ingest_by_prefix(src.feed, src.countries)


def _clean(src: Sources) -> DataFrame:
    return cleaning.clean_feed(src.feed, src.countries)


def _monthly(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, MONTHLY_TABLE)


def _quarterly(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, QUARTERLY_TABLE)


def _yearly(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, YEARLY_TABLE)


def _risk(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, RISK_TABLE)


def _growth(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, GROWTH_TABLE)


def _ranking(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, RANKING_TABLE)


def _peak(src: Sources) -> DataFrame:
    return pipeline.from_feed(src, PEAK_TABLE)


def _deliver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Store one table (and export it, if it is a mart) and return it as stored."""
    return pipeline.deliver(load_sources(spark, data_dir), storage.storage_root(spark, data_dir, name), name).table


# Profiling of the raw zone.

def feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_overview(_raw(load_sources(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_raw(load_sources(spark, data_dir)))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shape(_raw(load_sources(spark, data_dir)))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview(_clean(load_sources(spark, data_dir)))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_columns(_raw(load_sources(spark, data_dir)))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(_raw(load_sources(spark, data_dir)))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_countries(_raw(load_sources(spark, data_dir)))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.level_counts(_raw(load_sources(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(quality.country_rows(_raw(load_sources(spark, data_dir))))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_count(quality.country_rows(_raw(load_sources(spark, data_dir))))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(quality.country_rows(_raw(load_sources(spark, data_dir))))


def raw_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_country_totals(quality.country_rows(_raw(load_sources(spark, data_dir))))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_funnel(_raw(load_sources(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_clean(load_sources(spark, data_dir)))


# Clean table and rollups.

def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table and return it as stored."""
    root = storage.storage_root(spark, data_dir, CLEAN_TABLE)
    return pipeline.store_clean(spark, load_sources(spark, data_dir), root).table


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, MONTHLY_TABLE)


def quarterly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, QUARTERLY_TABLE)


def yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, YEARLY_TABLE)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.weekly_rollup(_clean(load_sources(spark, data_dir)))


def region_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.region_by_quarter(_quarterly(load_sources(spark, data_dir)))


def region_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.region_by_year(_yearly(load_sources(spark, data_dir)))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.country_totals(_yearly(load_sources(spark, data_dir)))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.monthly_series(_monthly(load_sources(spark, data_dir)))


def quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.quarterly_series(_quarterly(load_sources(spark, data_dir)))


def yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.yearly_series(_yearly(load_sources(spark, data_dir)))


def incidence_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rates per 100,000 inhabitants, from the feed and the population table."""
    population = spark.read.parquet(f"{data_dir}/population.parquet")
    return rollups.incidence_per_100k(_monthly(load_sources(spark, data_dir)), population)


def top_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_quarters(_quarterly(load_sources(spark, data_dir)))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.yearly_summary(_yearly(load_sources(spark, data_dir)))


def yearly_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.yearly_leader(_yearly(load_sources(spark, data_dir)))


def yearly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, YEARLY_MART_TABLE)


# Marts and their reports.

def risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, RISK_TABLE)


def spread_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.spread_distribution(_risk(load_sources(spark, data_dir)))


def fatality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.fatality_distribution(_risk(load_sources(spark, data_dir)))


def severe_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.severe_months(_risk(load_sources(spark, data_dir)))


def fatality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.fatality_stats(_risk(load_sources(spark, data_dir)))


def worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.worst_month(_risk(load_sources(spark, data_dir)))


def growth_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, GROWTH_TABLE)


def trend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.trend_distribution(_growth(load_sources(spark, data_dir)))


def top_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.top_surges(_growth(load_sources(spark, data_dir)))


def growth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_stats(_growth(load_sources(spark, data_dir)))


def growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_series(_growth(load_sources(spark, data_dir)))


def weekly_growth_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.weekly_growth_mart(rollups.weekly_rollup(_clean(load_sources(spark, data_dir))))


def ranking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, RANKING_TABLE)


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_ranked(_ranking(load_sources(spark, data_dir)))


def top_ranked_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_ranked_in_year(_ranking(load_sources(spark, data_dir)))


def months_ranked_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.months_ranked_first(_ranking(load_sources(spark, data_dir)))


def months_in_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.months_in_top(_ranking(load_sources(spark, data_dir)))


def month_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.month_leaderboard(_ranking(load_sources(spark, data_dir)))


def peak_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliver(spark, data_dir, PEAK_TABLE)


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return peaks.top_months(_monthly(load_sources(spark, data_dir)))


def alert_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return peaks.alert_months(_monthly(load_sources(spark, data_dir)))


def peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return peaks.peak_comparison(_peak(load_sources(spark, data_dir)))


def active_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return peaks.active_month_stats(_monthly(load_sources(spark, data_dir)))


# Jobs that store data. They write under the storage root derived from the
# session's shared checkpoint folder and the input folder.

def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the in-scope feed rows as the raw CSV zone (replacing it) and
    return the zone as read back with the declared schema."""
    root = storage.storage_root(spark, data_dir, "raw_ingest")
    pipeline.ingest_raw(load_sources(spark, data_dir), root)
    return storage.read_raw_zone(spark, os.path.join(root, RAW_ZONE))


def export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw zone and the nine tables, export them as CSV and return
    the export manifest."""
    root = storage.storage_root(spark, data_dir, "export_all")
    src = load_sources(spark, data_dir)
    pipeline.ingest_raw(src, root)
    pipeline.store_tables(spark, src, root)
    return storage.export_all(spark, root)


def audit_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh and return the read-back audit of its 19 datasets."""
    root = storage.storage_root(spark, data_dir, "audit_storage")
    return pipeline.refresh(spark, load_sources(spark, data_dir), root).audit


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage and return the row counts of the nine stored tables."""
    root = storage.storage_root(spark, data_dir, "full_refresh")
    return pipeline.table_counts(spark, pipeline.refresh(spark, load_sources(spark, data_dir), root))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.stage_counts(load_sources(spark, data_dir))


# Feed validation and skew diagnostics over the whole feed.

def _validate(spark: SparkSession, data_dir: str, job: str) -> tuple[dict[str, int], DataFrame]:
    """Classify every feed row and store the valid rows and the quarantine in
    the job's storage root; returns the rows per reason and what was stored."""
    src, root = load_sources(spark, data_dir), storage.storage_root(spark, data_dir, job)
    storage.write_table(validation.orphan_locations(src.feed, src.countries, src.locations), root, UNKNOWN_LOCATIONS)
    unknown = storage.read_table(spark, root, UNKNOWN_LOCATIONS)
    path = os.path.join(root, VALIDATED_FEED)
    counts = validation.store_classified(validation.classify_feed(src.feed, src.countries, unknown), path)
    return counts, validation.read_classified(spark, path)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the feed; rows per reason."""
    counts, _ = _validate(spark, data_dir, "feed_validation")
    return spark.createDataFrame(list(counts.items()), "reason string, rows bigint")


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the feed; the quarantined rows with their reason."""
    return validation.quarantine(_validate(spark, data_dir, "quarantined_rows")[1])


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return validation.orphan_locations(src.feed, src.countries, src.locations)


def orphan_location_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return repair.orphan_location_matches(src.feed, src.locations)


def rejected_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the misspelt keys; the rejected rows that can be repaired."""
    src = load_sources(spark, data_dir)
    root = storage.storage_root(spark, data_dir, "rejected_row_repair")
    storage.write_table(repair.misspelt_keys(src.feed, src.countries, src.locations), root, MISSPELT_KEYS)
    misspelt = storage.read_table(spark, root, MISSPELT_KEYS)
    return repair.rejected_row_repair(src.feed, src.countries, src.locations, misspelt)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.hot_keys(load_sources(spark, data_dir).feed)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return validation.approx_distinct_locations(src.feed, src.countries)


# Sub-national rollups and consistency checks.

def province_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return consistency.province_monthly_rollup(src.feed, src.countries)


def case_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return cube.case_cube(consistency.province_monthly_rollup(src.feed, src.countries), src.locations)


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return ranking.rank_provinces(consistency.province_monthly_rollup(src.feed, src.countries))


def district_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return consistency.district_monthly_rollup(src.feed, src.countries)


def reconciled_district_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return reconciled.reconciled_district_cases(src.feed, src.countries, src.locations)


def location_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return consistency.reconcile_levels(src.feed, src.countries)


def rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return consistency.rollup_consistency(_monthly(src), _quarterly(src), _yearly(src))


def cumulative_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.cumulative_consistency(_clean(load_sources(spark, data_dir)))


# How countries report.

def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.reporting_delay_profile(_clean(load_sources(spark, data_dir)))


def gap_free_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.gap_free_daily_series(_clean(load_sources(spark, data_dir)))


def test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return reporting.test_positivity(src.feed, src.countries)


def epidemic_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return reporting.epidemic_arrival(src.feed, src.countries, src.locations)


# Daily-series analytics.

def rolling_week_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_week_cases(_clean(load_sources(spark, data_dir)))


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_case_quantiles(_clean(load_sources(spark, data_dir)))


def monotone_cumulative_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monotone_cumulative_repair(_clean(load_sources(spark, data_dir)))


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.anomaly_days(_clean(load_sources(spark, data_dir)))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.epidemic_waves(_clean(load_sources(spark, data_dir)))


def overlapping_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    population = spark.read.parquet(f"{data_dir}/population.parquet")
    return overlaps.overlapping_waves(gap_free_daily_series(spark, data_dir), population)


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.reproduction_number(_clean(load_sources(spark, data_dir)))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.case_forecast(_clean(load_sources(spark, data_dir)))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return breaks.trend_breaks(src.feed, src.countries, src.locations)


def fatality_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return lags.fatality_lag(_clean(load_sources(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_backtest(_clean(load_sources(spark, data_dir)))


def country_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return clustering.country_curve_clusters(_monthly(load_sources(spark, data_dir)))
