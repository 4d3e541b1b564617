"""Every job that has a plain-SQL statement returns the same rows as DuckDB
running that statement over the same input tables."""

from __future__ import annotations

import pytest

from dailypanel.operators import (
    cleaning,
    consistency,
    cube,
    fatality_lag,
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
    validation,
)
from dailypanel.plans import jobs
from dailypanel.sources import feed

from .compare import compare_frames
from .conftest import duck_for

PAIRS = {
    "feed_overview": (jobs.feed_overview, quality.FEED_OVERVIEW_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "table_shape": (jobs.table_shape, quality.TABLE_SHAPE_SQL),
    "preview": (jobs.preview, quality.PREVIEW_SQL),
    "describe_columns": (jobs.describe_columns, quality.DESCRIBE_COLUMNS_SQL),
    "date_range": (jobs.date_range, quality.DATE_RANGE_SQL),
    "distinct_countries": (jobs.distinct_countries, quality.DISTINCT_COUNTRIES_SQL),
    "level_counts": (jobs.level_counts, quality.LEVEL_COUNTS_SQL),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "duplicate_count": (jobs.duplicate_count, quality.DUPLICATE_COUNT_SQL),
    "duplicate_keys": (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "raw_country_totals": (jobs.raw_country_totals, quality.RAW_COUNTRY_TOTALS_SQL),
    "cleaning_funnel": (jobs.cleaning_funnel, quality.CLEANING_FUNNEL_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "clean_feed": (jobs.clean_feed, cleaning.CLEAN_FEED_SQL),
    "monthly_rollup": (jobs.monthly_rollup, rollups.MONTHLY_ROLLUP_SQL),
    "quarterly_rollup": (jobs.quarterly_rollup, rollups.QUARTERLY_ROLLUP_SQL),
    "yearly_rollup": (jobs.yearly_rollup, rollups.YEARLY_ROLLUP_SQL),
    "yearly_mart": (jobs.yearly_mart, rollups.YEARLY_ROLLUP_SQL),
    "incidence_per_100k": (jobs.incidence_per_100k, rollups.INCIDENCE_PER_100K_SQL),
    "region_by_quarter": (jobs.region_by_quarter, rollups.REGION_BY_QUARTER_SQL),
    "region_by_year": (jobs.region_by_year, rollups.REGION_BY_YEAR_SQL),
    "country_totals": (jobs.country_totals, rollups.COUNTRY_TOTALS_SQL),
    "monthly_series": (jobs.monthly_series, rollups.MONTHLY_SERIES_SQL),
    "quarterly_series": (jobs.quarterly_series, rollups.QUARTERLY_SERIES_SQL),
    "yearly_series": (jobs.yearly_series, rollups.YEARLY_SERIES_SQL),
    "top_quarters": (jobs.top_quarters, rollups.TOP_QUARTERS_SQL),
    "yearly_summary": (jobs.yearly_summary, rollups.YEARLY_SUMMARY_SQL),
    "yearly_leader": (jobs.yearly_leader, rollups.YEARLY_LEADER_SQL),
    "risk_mart": (jobs.risk_mart, risk.RISK_MART_SQL),
    "spread_distribution": (jobs.spread_distribution, risk.SPREAD_DISTRIBUTION_SQL),
    "fatality_distribution": (jobs.fatality_distribution, risk.FATALITY_DISTRIBUTION_SQL),
    "severe_months": (jobs.severe_months, risk.SEVERE_MONTHS_SQL),
    "fatality_stats": (jobs.fatality_stats, risk.FATALITY_STATS_SQL),
    "worst_month": (jobs.worst_month, risk.WORST_MONTH_SQL),
    "growth_mart": (jobs.growth_mart, growth.GROWTH_MART_SQL),
    "trend_distribution": (jobs.trend_distribution, growth.TREND_DISTRIBUTION_SQL),
    "top_surges": (jobs.top_surges, growth.TOP_SURGES_SQL),
    "growth_stats": (jobs.growth_stats, growth.GROWTH_STATS_SQL),
    "growth_series": (jobs.growth_series, growth.GROWTH_SERIES_SQL),
    "ranking_mart": (jobs.ranking_mart, ranking.RANKING_MART_SQL),
    "top_ranked": (jobs.top_ranked, ranking.TOP_RANKED_SQL),
    "top_ranked_in_year": (jobs.top_ranked_in_year, ranking.TOP_RANKED_IN_YEAR_SQL),
    "months_ranked_first": (jobs.months_ranked_first, ranking.MONTHS_RANKED_FIRST_SQL),
    "months_in_top": (jobs.months_in_top, ranking.MONTHS_IN_TOP_SQL),
    "month_leaderboard": (jobs.month_leaderboard, ranking.MONTH_LEADERBOARD_SQL),
    "peak_mart": (jobs.peak_mart, peaks.PEAK_MART_SQL),
    "top_months": (jobs.top_months, peaks.TOP_MONTHS_SQL),
    "alert_months": (jobs.alert_months, peaks.ALERT_MONTHS_SQL),
    "peak_comparison": (jobs.peak_comparison, peaks.PEAK_COMPARISON_SQL),
    "active_month_stats": (jobs.active_month_stats, peaks.ACTIVE_MONTH_STATS_SQL),
    "raw_ingest": (jobs.raw_ingest, feed.RAW_ZONE_SQL),
    "feed_validation": (jobs.feed_validation, validation.FEED_VALIDATION_SQL),
    "quarantined_rows": (jobs.quarantined_rows, validation.QUARANTINED_ROWS_SQL),
    "reporting_delay_profile": (jobs.reporting_delay_profile, reporting.REPORTING_DELAY_PROFILE_SQL),
    "gap_free_daily_series": (jobs.gap_free_daily_series, reporting.GAP_FREE_DAILY_SERIES_SQL),
    "test_positivity": (jobs.test_positivity, reporting.TEST_POSITIVITY_SQL),
    "epidemic_arrival": (jobs.epidemic_arrival, reporting.EPIDEMIC_ARRIVAL_SQL),
    "weekly_rollup": (jobs.weekly_rollup, rollups.WEEKLY_ROLLUP_SQL),
    "weekly_growth_mart": (jobs.weekly_growth_mart, growth.WEEKLY_GROWTH_MART_SQL),
    "province_ranking": (jobs.province_ranking, ranking.PROVINCE_RANKING_SQL),
    "orphan_locations": (jobs.orphan_locations, validation.ORPHAN_LOCATIONS_SQL),
    "orphan_location_matches": (jobs.orphan_location_matches, repair.ORPHAN_LOCATION_MATCHES_SQL),
    "rejected_row_repair": (jobs.rejected_row_repair, repair.REJECTED_ROW_REPAIR_SQL),
    "fatality_lag": (jobs.fatality_lag, fatality_lag.FATALITY_LAG_SQL),
    "case_cube": (jobs.case_cube, cube.CASE_CUBE_SQL),
    "reconciled_district_cases": (jobs.reconciled_district_cases, reconciled.RECONCILED_DISTRICT_CASES_SQL),
    "overlapping_waves": (jobs.overlapping_waves, overlaps.OVERLAPPING_WAVES_SQL),
    "hot_keys": (jobs.hot_keys, validation.HOT_KEYS_SQL),
    "province_monthly_rollup": (jobs.province_monthly_rollup, consistency.PROVINCE_MONTHLY_ROLLUP_SQL),
    "district_monthly_rollup": (jobs.district_monthly_rollup, consistency.DISTRICT_MONTHLY_ROLLUP_SQL),
    "location_reconciliation": (jobs.location_reconciliation, consistency.LOCATION_RECONCILIATION_SQL),
    "cumulative_consistency": (jobs.cumulative_consistency, consistency.CUMULATIVE_CONSISTENCY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    from .conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_statement(spark, folder, name):
    path, con = folder
    job, sql = PAIRS[name]
    df = job(spark, path)
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(sql).description]
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    problems = compare_frames(got, want, df.columns)
    assert not problems, "\n".join(problems)
