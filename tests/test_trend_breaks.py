"""Segments of weekly growth against a search of all splits."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from dailypanel.config import LOCATION_SCHEMA
from dailypanel.operators.consistency import reconcile_levels
from dailypanel.operators.trend_breaks import best_segments, line_errors, trend_breaks, weekly_cases

from .builders import country_frame, feed_frame


def distance(x, y):
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum()) if len(x) > 1 else 0.0


def all_splits(n: int, least: int):
    """Every way to cut ``n`` points into segments of at least ``least``."""
    yield [(0, n)]
    for last in range(least, n - least + 1):
        for head in all_splits(last, least):
            yield [*head, (last, n)]


@pytest.mark.parametrize("seed", range(6))
def test_segments_match_a_search_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    for n in (1, 3, 7, 8, 13, 18):
        x = 2600.0 + np.sort(rng.choice(3 * n, n, replace=False))  # with missing weeks
        y = np.abs(np.cumsum(rng.normal(0, 2, n)))
        cost = lambda parts: sum(distance(x[i:j], y[i:j]) + 4 for i, j in parts)
        found = best_segments(x, y)
        assert [i for i, _ in found] == [0, *(j for _, j in found[:-1])] and found[-1][1] == n
        assert cost(found) == pytest.approx(min(map(cost, all_splits(n, 4))), abs=1e-6)
        assert line_errors(x, y)[0, n] == pytest.approx(distance(x, y), abs=1e-6)


def location_frame(spark, keys):
    rows = [tuple(k if f.name == "location_key" else k[:2] if f.name == "country_code" else None for f in LOCATION_SCHEMA) for k in keys]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def test_growth_turns_where_the_series_does(spark):
    # Made-up reports: 12 weeks of doubling, then 12 of halving; a key with one week; one that isn't listed.
    monday = dt.date(2021, 1, 4)
    row = lambda day, key, cases: (day.isoformat(), key, cases, *[None] * 7)
    cases = [2 ** min(w, 24 - w) * 7 - 1 for w in range(1, 25)]
    rows = [row(monday + dt.timedelta(weeks=w, days=w % 7), "AA_01", n) for w, n in enumerate(cases)]
    rows += rows[:5] + [row(monday, "BB", -5), row(monday, "AA_02", 9), row(dt.date(1921, 1, 4), "BB", 5)]
    random.Random(1).shuffle(rows)
    found = trend_breaks(feed_frame(spark, rows), country_frame(spark), location_frame(spark, ["AA_01", "BB", "BB_07"]))
    got = {(r["location_key"], r["segment"]): r for r in found.collect()}
    assert sorted(got) == [("AA_01", 1), ("AA_01", 2), ("BB", 1)]
    up, down, single = (got[k] for k in sorted(got))
    assert (up["start_week"], down["end_week"]) == (monday, monday + dt.timedelta(weeks=23))
    assert up["weeks"] + down["weeks"] == 24 and up["weeks"] in (11, 12)
    assert up["weekly_growth_pct"] == pytest.approx(100, abs=5) and math.isclose(down["weekly_growth_pct"], -50, abs_tol=3)
    assert (single["weeks"], single["weekly_growth_pct"], single["end_week"]) == (1, None, monday)


def test_daily_cases_are_chosen_without_sorting_whole_rows(spark):
    rows = [(f"2021-01-0{d}", key, cases, *[None] * 7) for d, key, cases in [
        (4, "AA", None), (4, "AA", -3), (5, "AA", None), (6, "AA", 7), (6, "AA", 2), (4, "AA_01", 5), (4, "AA_01", 5)]]
    feed, countries = feed_frame(spark, rows), country_frame(spark)
    weekly = weekly_cases(feed, countries, location_frame(spark, ["AA", "AA_01"]))
    assert {(r["location_key"], r["cases"]) for r in weekly.collect()} == {("AA", 4), ("AA_01", 5)}
    months = reconcile_levels(feed, countries)
    assert [tuple(r) for r in months.collect()] == [("AA", 2021, 1, 4, 5, -1)]
    for found in (weekly, months):
        assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
