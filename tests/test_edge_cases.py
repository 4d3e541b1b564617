"""A small hand-written feed that pins boundaries, ties, gaps and NULLs,
with every expected value worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dailypanel.config import (
    COUNTRY_SCHEMA,
    FEED_SCHEMA,
    TREND_DEFAULT,
    TREND_FLAT,
    TREND_NO_BASELINE,
    TREND_RISING_BANDS,
)
from dailypanel.operators import cleaning, growth, peaks, quality, ranking, risk, rollups
from dailypanel.sources.feed import ingest_by_prefix

REGION = ["VN", "TH", "MY", "SG", "ID", "PH", "BN", "KH", "LA", "MM", "TL"]

# Made-up feed rows: (date, key, new_confirmed, new_deceased, cumulative_confirmed);
# the other five measures are NULL.
EDGE = [
    ("2020-12-30", "VN", 400, 4, 400),
    ("2020-12-31", "VN", 600, 6, 1000),
    ("2020-12-31", "VN", 600, 6, 1000),
    ("2021-01-15", "VN", 2000, 60, 3000),
    ("2021-02-01", "VN", None, None, None),
    ("2021-04-01", "VN", 500000, 2500, 503000),
    ("2021-05-01", "VN", 400010, 0, 903010),
    ("2021-05-02", "VN", -10, 0, 903000),
    ("2021-01-10", "ID", 2000, 0, 2000),
    ("2021-02-10", "ID", 2000, 0, 4000),
    ("2021-01-10", "TH", 2, 0, 2),
    ("2021-01-11", "TH", 3, 0, 5),
    ("2021-02-11", "TH", 6, 0, 11),
    ("2021-01-10", "TL", 5, 0, 5),
    ("2021-01-10", "LA", 0, 0, 0),
    ("2021-01-10", "VN_44", 7, 0, 7),
    ("2021-01-10", "VN_44_704", 3, 0, 3),
    (None, "VN", 9, 0, 9),
    ("2021-01-10", None, 9, 0, 9),
    ("2021-01-10", "US", 9, 0, 9),
    ("2021-01-10", "VNX", 9, 0, 9),
]

RISING = {"fast rise": TREND_RISING_BANDS[1][1], "slight rise": TREND_RISING_BANDS[2][1]}
TREND = {"no baseline": TREND_NO_BASELINE, "flat": TREND_FLAT, "sharp fall": TREND_DEFAULT, **RISING}

# key, year, month, cases, cum_cases, days, cfr_pct, avg_daily_cases, spread, fatality,
# prev_cases, growth_pct, trend, case_rank
MONTHLY = [
    ("ID", 2021, 1, 2000, 2000, 1, 0.0, 2000.0, 4, 4, None, None, "no baseline", 1),
    ("ID", 2021, 2, 2000, 4000, 1, 0.0, 2000.0, 4, 4, 2000, 0.0, "flat", 1),
    ("LA", 2021, 1, 0, 0, 1, 0.0, 0.0, 5, 4, None, None, "no baseline", 5),
    ("TH", 2021, 1, 5, 5, 2, 0.0, 3.0, 5, 4, None, None, "no baseline", 3),
    ("TH", 2021, 2, 6, 11, 1, 0.0, 6.0, 5, 4, 5, 20.0, "slight rise", 2),
    ("TL", 2021, 1, 5, 5, 1, 0.0, 5.0, 5, 4, None, None, "no baseline", 3),
    ("VN", 2020, 12, 1000, 1000, 2, 1.0, 500.0, 4, 2, None, None, "no baseline", 1),
    ("VN", 2021, 1, 2000, 3000, 1, 3.0, 2000.0, 4, 1, 1000, 100.0, "fast rise", 1),
    ("VN", 2021, 2, 0, 0, 1, 0.0, 0.0, 5, 4, 2000, -100.0, "sharp fall", 3),
    ("VN", 2021, 4, 500000, 503000, 1, 0.5, 500000.0, 1, 3, 0, None, "no baseline", 1),
    ("VN", 2021, 5, 400000, 903010, 2, 0.0, 200000.0, 2, 4, 500000, -20.0, "sharp fall", 1),
]


def _feed(spark, rows):
    full = [(d, k, n, dd, None, None, c, None, None, None) for d, k, n, dd, c in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


@pytest.fixture(scope="module")
def countries(spark):
    rows = [(c, f"name {c}", True) for c in REGION] + [("US", "name US", False)]
    return spark.createDataFrame(rows, COUNTRY_SCHEMA)


@pytest.fixture(scope="module")
def monthly(spark, countries):
    return rollups.monthly_rollup(cleaning.clean_feed(_feed(spark, EDGE), countries))


def test_scope_levels_and_funnel(spark, countries):
    raw = ingest_by_prefix(_feed(spark, EDGE), countries)
    assert raw.count() == 19
    lv = quality.level_counts(raw).first()
    assert (lv.country_rows, lv.province_rows, lv.district_rows, lv.total_rows) == (16, 1, 1, 19)
    funnel = quality.cleaning_funnel(raw).collect()
    assert [r.rows_left for r in funnel] == [19, 16, 15, 14, 14]
    assert funnel[-1].total_removed_pct == 26.3


def test_monthly_marts(monthly):
    risk_rows = {(r.location_key, r.year, r.month): r for r in risk.risk_mart(monthly).collect()}
    growth_rows = {(r.location_key, r.year, r.month): r for r in growth.growth_mart(monthly).collect()}
    rank_rows = {(r.location_key, r.year, r.month): r for r in ranking.rank_countries(monthly).collect()}
    assert set(risk_rows) == {m[:3] for m in MONTHLY}
    for (key, year, month, cases, cum, days, cfr, avg, spread, fatal, prev, g, trend, rank) in MONTHLY:
        r = risk_rows[(key, year, month)]
        assert (r.cases, r.cum_cases, r.days, r.cfr_pct, r.avg_daily_cases) == (cases, cum, days, cfr, avg)
        assert r.spread_tier.startswith(f"{spread}.") and r.fatality_tier.startswith(f"{fatal}.")
        gr = growth_rows[(key, year, month)]
        assert (gr.prev_cases, gr.growth_pct, gr.trend) == (prev, g, TREND[trend])
        assert rank_rows[(key, year, month)].case_rank == rank


def test_reports_on_edge_feed(monthly):
    ranked = ranking.rank_countries(monthly)
    jan = [r for r in ranking.top_ranked(ranked).collect() if (r.year, r.month) == (2021, 1)]
    assert len(jan) == 4
    peak = {r.country_name: (r.year, r.month) for r in peaks.peak_month(monthly).collect()}
    assert peak["name ID"] == (2021, 1)
    yearly = rollups.yearly_rollup(cleaning.clean_feed(monthly.sparkSession.createDataFrame([], FEED_SCHEMA),
                                                       monthly.sparkSession.createDataFrame([], COUNTRY_SCHEMA)))
    assert yearly.count() == 0
    active = {r.country_name for r in peaks.active_month_stats(monthly).collect()}
    assert "name LA" not in active
    stats = {r.country_name for r in growth.growth_stats(growth.growth_mart(monthly)).collect()}
    assert "name LA" not in stats and "name TL" not in stats


def test_deduplication_keeps_the_greatest_revision(spark, countries):
    rows = [("2021-03-03", "VN", 5, 0, 5), ("2021-03-03", "VN", 7, 0, 7), ("2021-03-03", "VN", None, 0, 7)]
    feed = _feed(spark, rows)
    clean = cleaning.clean_feed(feed, countries).collect()
    assert [r.new_confirmed for r in clean] == [7]
    raw = quality.country_rows(ingest_by_prefix(feed, countries))
    assert quality.duplicate_count(raw).first()[0] == 2
    assert quality.duplicate_keys(raw).count() == 1


def test_impossible_date_is_dropped(spark, countries):
    clean = cleaning.clean_feed(_feed(spark, [("2021-13-01", "VN", 1, 0, 1)]), countries)
    assert clean.count() == 0


def test_negative_month_then_recovery(spark):
    m = spark.createDataFrame(
        [("XX", "x", 2021, 1, "Q1", -10, 0, 0, 0, 0, 0, 1), ("XX", "x", 2021, 2, "Q1", 10, 0, 0, 0, 0, 0, 1)],
        "location_key string, country_name string, year int, month int, quarter string, cases long, "
        "deaths long, recovered long, tested long, cum_cases long, cum_deaths long, days long",
    ).withColumn("cfr_pct", F.lit(0.0)).withColumn("avg_daily_cases", F.lit(0.0))
    g = {r.month: r for r in growth.growth_mart(m).collect()}
    assert g[2].growth_pct == -200.0


def test_spread_tier_boundaries(spark):
    cases = [999, 9999, 10000, 99999, 100000, 499999]
    m = spark.createDataFrame([("XX", "x", 2021, i + 1, c, 0.0) for i, c in enumerate(cases)],
                              "location_key string, country_name string, year int, month int, cases long, "
                              "cfr_pct double")
    tiers = [r.spread_tier[0] for r in risk.add_spread_tier(m).orderBy("month").collect()]
    assert tiers == ["5", "4", "3", "3", "2", "2"]
