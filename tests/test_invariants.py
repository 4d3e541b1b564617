"""Properties that tie the tables together and must hold on any input:
period totals agree, cleaning is idempotent, tier counts add up, the peak
and worst month agree, repartitioning changes nothing, and the ordered
reports come back in their documented order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dailypanel.config import CLEAN_COLUMNS
from dailypanel.operators import cleaning, consistency, growth, peaks, quality, ranking, risk, rollups
from dailypanel.sources.feed import load_sources

from .builders import country_frame, feed_frame
from .compare import compare_frames
from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark):
    return load_sources(spark, os.path.join(data_root(), request.param))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_period_totals_agree(src):
    clean = cleaning.clean_feed(src.feed, src.countries)
    check = consistency.rollup_consistency(
        rollups.monthly_rollup(clean), rollups.quarterly_rollup(clean), rollups.yearly_rollup(clean)
    )
    assert check.count() > 0
    assert check.where(~F.col("consistent")).count() == 0


def test_cleaning_is_idempotent(spark):
    feed = feed_frame(spark)
    countries = country_frame(spark)
    once = cleaning.clean_feed(feed, countries)
    again_input = once.select(F.col("date").cast("string").alias("date"), *[
        c for c in feed.columns if c != "date"
    ])
    twice = cleaning.clean_feed(again_input, countries)
    assert not compare_frames(_rows(twice), _rows(once), list(CLEAN_COLUMNS))
    keys = once.groupBy("date", "location_key").count()
    assert keys.where(F.col("count") > 1).count() == 0
    for c in once.columns:
        assert once.where(F.col(c).isNull()).count() == 0


def test_tier_counts_add_up(src):
    monthly = rollups.monthly_rollup(cleaning.clean_feed(src.feed, src.countries))
    marts = risk.risk_mart(monthly)
    n = monthly.count()
    assert sum(r.months for r in risk.spread_distribution(marts).collect()) == n
    assert sum(r.months for r in risk.fatality_distribution(marts).collect()) == n
    assert sum(r.months for r in growth.trend_distribution(growth.growth_mart(monthly)).collect()) == n


def test_peak_and_worst_month_agree(src):
    monthly = rollups.monthly_rollup(cleaning.clean_feed(src.feed, src.countries))
    peak = {(r.country_name, r.year, r.month) for r in peaks.peak_month(monthly).collect()}
    worst = {(r.country_name, r.year, r.month) for r in risk.worst_month(risk.risk_mart(monthly)).collect()}
    assert peak == worst
    assert len(peak) == monthly.select("location_key").distinct().count()


def test_repartitioning_changes_nothing(src):
    base = cleaning.clean_feed(src.feed, src.countries)
    shuffled = cleaning.clean_feed(src.feed.repartition(13), src.countries)
    for build in (rollups.monthly_rollup, lambda c: ranking.rank_countries(rollups.monthly_rollup(c)),
                  lambda c: peaks.peak_month(rollups.monthly_rollup(c))):
        a, b = build(base), build(shuffled)
        assert not compare_frames(_rows(a), _rows(b), a.columns)


def _is_sorted(values, reverse=False):
    return all((x >= y) if reverse else (x <= y) for x, y in zip(values, values[1:]))


def test_report_orders(src):
    clean = cleaning.clean_feed(src.feed, src.countries)
    monthly = rollups.monthly_rollup(clean)
    yearly = rollups.yearly_rollup(clean)
    summary = rollups.yearly_summary(yearly).collect()
    assert _is_sorted([(r.year, -r.cases) for r in summary])
    severe = risk.severe_months(risk.risk_mart(monthly), 0).collect()
    assert _is_sorted([r.cases for r in severe], reverse=True)
    ranked = ranking.top_ranked(ranking.rank_countries(monthly)).collect()
    assert _is_sorted([(r.year, r.month, r.case_rank) for r in ranked])
    alerts = peaks.alert_months(monthly, 0).collect()
    assert _is_sorted([(r.country_name, r.year, r.month) for r in alerts])
    preview = quality.preview(clean).collect()
    assert len(preview) <= 10
    assert _is_sorted([(r.date, r.location_key) for r in preview])
