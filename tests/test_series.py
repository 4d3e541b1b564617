"""Daily-series analytics checked against brute-force Python versions of
their definitions, on small made-up series with gaps, corrections, falling
running totals and a single-day key."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dailypanel.operators import series

from .builders import by_key, clean_frame, clean_rows, day, half_up

KEY, NAME, DATE, NEW, CUM = range(5)


def _window(rows, i, lower, upper):
    d = rows[i][DATE]
    return [r for r in rows if lower <= (r[DATE] - d).days <= upper]


def test_rolling_week_cases(spark):
    got = {(r.location_key, r.date): (r.cases_7d, r.days_7d, r.avg_7d)
           for r in series.rolling_week_cases(clean_frame(spark)).collect()}
    want = {}
    for key, rows in by_key(clean_rows()).items():
        for i, r in enumerate(rows):
            span = _window(rows, i, -6, 0)
            total = sum(x[NEW] for x in span)
            want[(key, r[DATE])] = (total, len(span), half_up(total / 7.0, 1))
    assert got == want


def test_approx_case_quantiles_exact_on_small_keys(spark):
    got = {r.location_key: (r.days, r.p50, r.p90)
           for r in series.approx_case_quantiles(clean_frame(spark)).collect()}
    want = {}
    for key, rows in by_key(clean_rows()).items():
        values = sorted(r[NEW] for r in rows)
        n = len(values)

        def at(p):
            return values[max(math.ceil(p * n), 1) - 1]

        want[key] = (n, at(0.5), at(0.9))
    assert got == want


def _isotonic_minmax(values):
    """Closed form of the non-decreasing least-squares fit: at i, the max
    over j <= i of the min over k >= i of the mean of values[j..k]."""
    n = len(values)
    out = []
    for i in range(n):
        best = -math.inf
        for j in range(i + 1):
            low = min(sum(values[j:k + 1]) / (k + 1 - j) for k in range(i, n))
            best = max(best, low)
        out.append(best)
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=12))
def test_isotonic_fit_matches_closed_form(values):
    got = series.isotonic_fit(values)
    want = _isotonic_minmax(values)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    assert all(a <= b + 1e-12 for a, b in zip(got, got[1:]))


def test_monotone_cumulative_repair(spark):
    got = {(r.location_key, r.date): (r.cumulative_confirmed, r.fitted)
           for r in series.monotone_cumulative_repair(clean_frame(spark)).collect()}
    assert len(got) == len(clean_rows())
    for key, rows in by_key(clean_rows()).items():
        cums = [r[CUM] for r in rows]
        fitted = _isotonic_minmax(cums) if len(cums) <= 60 else series.isotonic_fit(cums)
        for r, f in zip(rows, fitted):
            reported, value = got[(key, r[DATE])]
            assert reported == r[CUM]
            assert math.isclose(value, f, rel_tol=1e-12, abs_tol=1e-9)
    # The repaired series never decreases.
    for key, rows in by_key(clean_rows()).items():
        values = [got[(key, r[DATE])][1] for r in rows]
        assert all(a <= b for a, b in zip(values, values[1:]))


def test_anomaly_days(spark):
    got = sorted((r.location_key, r.date, r.baseline_reports, r.gap_days, r.reason)
                 for r in series.anomaly_days(clean_frame(spark)).collect())
    want = []
    for key, rows in by_key(clean_rows()).items():
        gaps = [None] + [(b[DATE] - a[DATE]).days for a, b in zip(rows, rows[1:])]
        rates = [r[NEW] / (g or 1) for r, g in zip(rows, gaps)]
        for i, r in enumerate(rows):
            span, n, cases = range(max(0, i - 14), i), min(i, 14), r[NEW]
            days = sum(gaps[k] or 1 for k in span)
            total = sum(rows[k][NEW] for k in span)
            mean_rate = sum(rates[k] for k in span) / max(n, 1)
            sd = math.sqrt(sum((rates[k] - mean_rate) ** 2 for k in span) / max(n, 1))
            if cases < 0:
                reason = "negative_cases"
            elif cases >= 100 and n >= 7 and rates[i] > max(total / days, 1.0) * 10 and rates[i] > total / days + sd * 5:
                reason = "backlog_spike"
            elif cases >= 100 and i and gaps[i] > 3 and gaps[i] > 2 * days / n and cases > 2 * total / n:
                reason = "after_gap"
            elif i and r[CUM] < rows[i - 1][CUM]:
                reason = "cumulative_drop"
            else:
                continue
            want.append((key, r[DATE], n, gaps[i], reason))
    assert got == sorted(want)
    assert {"negative_cases", "backlog_spike", "after_gap", "cumulative_drop"} <= {w[-1] for w in want}


def test_sparse_reports_are_routine_and_backlogs_are_not(spark):
    # Made-up series: 200 cases every 4 days, one catch-up after 20 days, one mistyped year.
    start = dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(4 * k), 200) for k in range(20)]
    rows += [(rows[-1][0] + dt.timedelta(20), 1000), (dt.date(2202, 7, 1), 200)]
    frame = spark.createDataFrame(
        [("AA", "A", d, n, 0) for d, n in rows],
        "location_key string, country_name string, date date, new_confirmed long, cumulative_confirmed long",
    )
    flagged = {r.date: r.reason for r in series.anomaly_days(frame).collect()}
    assert flagged == {rows[-2][0]: "after_gap", rows[-1][0]: "implausible_date"}


def _smoothed(rows):
    out = []
    for i, r in enumerate(rows):
        span = _window(rows, i, -6, 0)
        out.append(sum(max(x[NEW], 0) for x in span) / 7.0)
    return out


def test_epidemic_waves(spark):
    got = sorted(tuple(r) for r in series.epidemic_waves(clean_frame(spark)).collect())
    want = []
    for key, rows in by_key(clean_rows()).items():
        sm = _smoothed(rows)
        top = max(sm)
        if top <= 0:
            continue
        active = [(r, s) for r, s in zip(rows, sm) if s >= top * 0.1]
        waves, prev = [], None
        for r, s in active:
            if prev is None or (r[DATE] - prev).days >= 14:
                waves.append([])
            waves[-1].append((r, s))
            prev = r[DATE]
        number = 0
        for w in waves:
            start, end = w[0][0][DATE], w[-1][0][DATE]
            span = (end - start).days + 1
            number += 1
            peak_s = max(s for _, s in w)
            peak_d = min(r[DATE] for r, s in w if s == peak_s)
            cases = sum(max(r[NEW], 0) for r, _ in w)
            want.append((key, rows[0][NAME], number, start, peak_d, end,
                         half_up(peak_s, 1), cases, span, span < 14))
    want.sort()
    assert got == want
    assert sum(1 for w in want if w[0] == "BB" and not w[-1]) == 2


def test_reproduction_number(spark):
    weights = series.serial_weights()
    assert math.isclose(sum(weights), 1.0)
    got = {(r.location_key, r.date): r for r in series.reproduction_number(clean_frame(spark)).collect()}
    assert len(got) == len(clean_rows())
    for key, rows in by_key(clean_rows()).items():
        # A report's cases belong evenly to the days since the one before.
        incidence, before = {}, None
        for r in rows:
            covered = min((r[DATE] - before).days, 28) if before else 1
            for k in range(covered):
                incidence[r[DATE] - dt.timedelta(days=k)] = max(r[NEW], 0) / covered
            before = r[DATE]
        first, last = min(incidence), max(incidence)
        pressure = {}
        for n in range((last - first).days + 1):
            d = first + dt.timedelta(days=n)
            pressure[d] = sum(w * incidence.get(d - dt.timedelta(days=k), 0)
                              for k, w in enumerate(weights, start=1))
        for r in rows:
            d = r[DATE]
            span = [x for x in incidence if 0 <= (d - x).days <= 6]
            cases_w = sum(incidence[x] for x in span)
            press_w = sum(p for x, p in pressure.items() if 0 <= (d - x).days <= 6)
            row = got[(key, d)]
            assert row.new_confirmed == max(r[NEW], 0)
            assert math.isclose(row.cases_window, cases_w, abs_tol=1e-3)
            assert math.isclose(row.pressure_window, press_w, rel_tol=1e-9, abs_tol=1e-3)
            if press_w > 1e-12:
                shape, rate = 1.0 + cases_w, 0.2 + press_w
                r_eff, sd = shape / rate, math.sqrt(shape) / rate
                assert math.isclose(row.r_eff, r_eff, rel_tol=1e-6, abs_tol=1e-4)
                assert math.isclose(row.r_low, max(r_eff - 1.96 * sd, 0.0), rel_tol=1e-6, abs_tol=1e-4)
                assert math.isclose(row.r_high, r_eff + 1.96 * sd, rel_tol=1e-6, abs_tol=1e-4)
            elif press_w == 0:
                assert row.r_eff is None


def test_reproduction_number_of_steady_and_growing_curves(spark):
    # Made-up curves: a flat one (R near 1) and one doubling every week
    # (R above 1 by the renewal equation's Euler-Lotka relation).
    weights = series.serial_weights()
    growth = math.log(2) / 7
    rows = [("FL", "Flat", day(n), 1000, 1000 * (n + 1)) for n in range(60)]
    rows += [("UP", "Up", day(n), round(100 * math.exp(growth * n)), 0) for n in range(60)]
    got = {(r.location_key, r.date): r.r_eff for r in series.reproduction_number(clean_frame(spark, rows)).collect()}
    assert got[("FL", day(59))] == pytest.approx(1.0, abs=0.01)
    expected = 1 / sum(w * math.exp(-growth * k) for k, w in enumerate(weights, start=1))
    assert got[("UP", day(59))] == pytest.approx(expected, rel=0.02)


@pytest.mark.parametrize("every", [1, 2, 4, 7])
def test_reproduction_number_of_sparse_reports(spark, every):
    # A made-up flat epidemic of 100 cases a day, reported every few days.
    rows = [("FL", "Flat", day(n), 100 * every, 0) for n in range(0, 120, every)]
    got = series.reproduction_number(clean_frame(spark, rows)).orderBy("date").collect()
    assert all(r.r_eff == pytest.approx(1.0, abs=0.05) for r in got if r.date >= day(50))
