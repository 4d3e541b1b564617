"""Case forecasts and their backtest against plain versions, on made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from dailypanel.operators import forecasting as fc

from .builders import by_key, clean_frame, clean_rows, day

KEY, NAME, DATE, NEW, CUM = range(5)


def complete_weeks(rows: list[tuple]) -> dict[dt.date, int]:
    weeks: dict[dt.date, int] = {}
    for r in rows:
        start = r[DATE] - dt.timedelta(days=r[DATE].weekday())
        weeks[start] = weeks.get(start, 0) + r[NEW]
    return {w: n for w, n in weeks.items() if w + dt.timedelta(days=6) <= rows[-1][DATE]}


def plain_forecast(weeks: dict[dt.date, int], origin: dt.date) -> tuple[list[float], float, int]:
    """Forecasts of the weeks after ``origin``, weekly growth and weeks used."""
    ages = {w: (origin - w).days // 7 for w in weeks if 0 <= (origin - w).days < 7 * fc.MEMORY_WEEKS}
    age, y = np.array([*ages.values()], float), np.log1p([max(weeks[w], 0) for w in ages])
    slope = np.polyfit(-age, y, 1, w=0.5 ** (age / fc.GROWTH_HALF_LIFE_WEEKS / 2))[0] if len(y) > 1 else 0.0
    slope = min(max(slope, -fc.MOST_LOG_GROWTH), fc.MOST_LOG_GROWTH)
    level = np.average(y + slope * age, weights=0.5 ** (age / fc.LEVEL_HALF_LIFE_WEEKS))
    reach = np.cumsum(fc.DAMPING ** np.arange(1, 5))
    return [max(math.expm1(level + slope * r), 0.0) for r in reach], math.exp(slope), len(y)


def test_forecast_matches_a_plain_fit(spark):
    got = {(r.location_key, r.horizon): r for r in fc.case_forecast(clean_frame(spark)).collect()}
    want_keys = set()
    for key, rows in by_key(clean_rows()).items():
        weeks = complete_weeks(rows)
        if weeks:
            want_keys.add(key)
            values, growth, used = plain_forecast(weeks, max(weeks))
            for h, value in enumerate(values, 1):
                row = got[key, h]
                assert row.week_start == max(weeks) + dt.timedelta(days=7 * h)
                assert row.forecast_cases == pytest.approx(value, abs=0.51)
                assert row.weekly_growth == pytest.approx(growth, abs=1e-4) and row.fit_weeks == used
    assert {k for k, _ in got} == want_keys and "CC" not in want_keys


def wave(key: str, days: int, width: int = 60, peak: int = 100) -> list[tuple]:
    """A made-up wave with a rounded peak, day by day."""
    return [(key, key, day(n), round(5000 * math.exp(-(((n - peak) / width) ** 2) / 2)), 0) for n in range(days)]


def test_past_forecasts_use_no_later_data(spark):
    rows = wave("AA", 200) + wave("BB", 200, 80, 60)
    past = {(r.location_key, r.origin, r.horizon): r for r in fc.past_forecasts(clean_frame(spark, rows)).collect()}
    for last in (90, 104, 150):
        cut = [r for r in rows if r[DATE] <= day(last)]
        for r in fc.case_forecast(clean_frame(spark, cut)).collect():
            then = past[r.location_key, r.week_start - dt.timedelta(days=7 * r.horizon), r.horizon]
            assert then.forecast_cases == r.forecast_cases


def test_backtest_measures_misses_against_repeating_the_last_week(spark):
    rows = wave("AA", 200) + [("CC", "CC", day(n), 0, 0) for n in range(120)]
    rows += [("BB", "BB", day(n), round(900 * 1.1 ** (n / 7)), 0) for n in range(200)]  # steady growth
    got = {(r.location_key, r.horizon): r for r in fc.forecast_backtest(clean_frame(spark, rows)).collect()}
    for key, series in by_key(rows).items():
        weeks = complete_weeks(series)
        for h in range(1, 5):
            misses, repeats, total, n = 0.0, 0.0, 0, 0
            for origin in sorted(weeks)[11:]:
                actual = weeks.get(origin + dt.timedelta(days=7 * h))
                if actual is not None:
                    misses += abs(round(plain_forecast(weeks, origin)[0][h - 1]) - actual)
                    repeats += abs(weeks[origin] - actual)
                    total, n = total + actual, n + 1
            row = got[key, h]
            assert row.forecasts == n
            if total:
                assert row.error_pct == pytest.approx(misses / total * 100, abs=0.02)
                assert row.repeat_error_pct == pytest.approx(repeats / total * 100, abs=0.02)
                assert key != "BB" or row.error_pct < 0.8 * row.repeat_error_pct and row.better_pct == 100
            else:
                assert row.error_pct is None and row.repeat_error_pct is None
    assert len(got) == 12


def test_short_series_have_no_backtest(spark):
    assert fc.forecast_backtest(clean_frame(spark, wave("AA", 60))).collect() == []


def test_mistyped_year_does_not_move_the_forecast(spark):
    rows = [(k, k, day(n), 100 + n, 0) for k in ("AA", "BB", "CC") for n in range(90)]
    typo = [("AA", "AA", dt.date(2202, 6, 1), 5, 0)]
    forecast = lambda r: sorted(map(tuple, fc.case_forecast(clean_frame(spark, r)).collect()))
    assert forecast(rows + typo) == forecast(rows)
