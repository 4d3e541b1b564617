"""Daily-series analytics over the clean country-by-day table.

Every operator here works per location key on the clean table, which holds
at most one row per key and day: a key's series is bounded by the length
of the calendar, not by how often the feed re-sends it. Windows partition
by key and order by day; frames are calendar ranges over the day number,
so skipped days add nothing rather than shifting the frame.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DATE, KEY
from ..functions.shipping import pickle_package_by_value
from .reporting import FIRST_DAY, LAST_DAY


def _day_number(col: str = DATE) -> Column:
    return F.unix_date(F.col(col))


def _by_key_days(lower: int, upper: int) -> Window:
    return Window.partitionBy(KEY).orderBy(_day_number()).rangeBetween(lower, upper)


def rolling_week_cases(clean: DataFrame) -> DataFrame:
    """Seven-calendar-day case totals, reported days in the span and the
    daily average (total / 7, half-up to 1 place) for every clean row."""
    w = _by_key_days(-6, 0)
    cases = F.sum("new_confirmed").over(w)
    days = F.count(F.lit(1)).over(w)
    return clean.select(
        KEY, DATE, cases.alias("cases_7d"), days.alias("days_7d")
    ).withColumn("avg_7d", F.round(F.col("cases_7d") / F.lit(7.0), 1))


def approx_case_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of daily new cases per key from a
    mergeable quantile sketch; the rank error is at most ``1/accuracy``
    of the key's rows. ``days`` is the exact row count."""
    q = F.percentile_approx("new_confirmed", [0.5, 0.9], accuracy)
    return clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("days"), q.alias("_q")).select(
        KEY, "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Monotone repair of running totals: isotonic least squares per key.

def isotonic_fit(values: Sequence[int]) -> list[float]:
    """Non-decreasing least-squares fit of ``values`` (pool adjacent
    violators). Blocks keep exact integer sums and counts and block means
    are compared by cross multiplication, so no rounding decides a merge."""
    sums: list[int] = []
    counts: list[int] = []
    for v in values:
        s, n = int(v), 1
        while sums and sums[-1] * n > s * counts[-1]:
            s += sums.pop()
            n += counts.pop()
        sums.append(s)
        counts.append(n)
    fitted: list[float] = []
    for s, n in zip(sums, counts):
        fitted.extend([s / n] * n)
    return fitted


REPAIR_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("cumulative_confirmed", T.LongType()),
        T.StructField("fitted", T.DoubleType()),
    ]
)


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(DATE, kind="mergesort")
    fitted = isotonic_fit(pdf["cumulative_confirmed"].tolist())
    return pd.DataFrame(
        {
            KEY: pdf[KEY].to_numpy(),
            DATE: pdf[DATE].to_numpy(),
            "cumulative_confirmed": pdf["cumulative_confirmed"].astype("int64").to_numpy(),
            "fitted": np.asarray(fitted, dtype="float64"),
        }
    )


def monotone_cumulative_repair(clean: DataFrame) -> DataFrame:
    """The closest never-decreasing running case total per key (least
    squares), next to the reported one.

    The fit depends on the whole ordered series, which no window frame
    expresses without comparing all pairs of days, so each key's series is
    handed to a pandas function as one Arrow batch. A group is one key's
    clean days, bounded by the calendar, not by the feed's size.
    """
    pickle_package_by_value()
    return clean.select(KEY, DATE, "cumulative_confirmed").groupBy(KEY).applyInPandas(
        _repair_group, REPAIR_SCHEMA
    )


# Anomalous days: backlog dumps, corrections and broken running totals.

ANOMALY_BASELINE_REPORTS = 14
ANOMALY_SPIKE_FACTOR = 10.0
ANOMALY_SPIKE_SIGMAS = 5.0
ANOMALY_GAP_FACTOR = 2.0
ANOMALY_MIN_CASES = 100


def anomaly_days(clean: DataFrame, baseline_reports: int = ANOMALY_BASELINE_REPORTS,
                 spike_factor: float = ANOMALY_SPIKE_FACTOR,
                 spike_sigmas: float = ANOMALY_SPIKE_SIGMAS,
                 gap_factor: float = ANOMALY_GAP_FACTOR,
                 min_cases: int = ANOMALY_MIN_CASES,
                 first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Clean country-days whose counts look like reporting artefacts.

    Many countries report every few days, so a report is judged by its cases
    per day since the one before, against the previous ``baseline_reports``
    reports of the same country. ``reason`` is the first of:

    * ``implausible_date``: outside ``first_day`` to ``last_day``, a mistyped
      year; such rows count in no baseline;
    * ``negative_cases``: new cases below zero (a correction);
    * ``backlog_spike``: at least ``min_cases`` new cases and, per day, more
      than ``spike_factor`` times the baseline's daily mean and more than
      ``spike_sigmas`` standard deviations above it, given 7 earlier reports;
    * ``after_gap``: at least ``min_cases`` new cases after three or more
      silent days, where both the gap and the cases exceed ``gap_factor``
      times what is usual for a report: a catch-up of skipped reports;
    * ``cumulative_drop``: the running total falls below the previous
      report's.

    Every clean row is classified; only flagged rows are returned, with the
    baseline they were judged against.
    """
    plausible = F.col(DATE).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    ordered = Window.partitionBy(KEY, "_plausible").orderBy(DATE)
    prior = ordered.rowsBetween(-baseline_reports, -1)
    cases = F.col("new_confirmed")
    reports = clean.withColumn("_plausible", plausible).select(
        KEY, "country_name", DATE, "new_confirmed", "cumulative_confirmed", "_plausible",
        F.lag("cumulative_confirmed").over(ordered).alias("_before"),
        F.datediff(DATE, F.lag(DATE).over(ordered)).alias("gap_days"),
    ).withColumn("_days", F.coalesce("gap_days", F.lit(1))).withColumn("_rate", cases / F.col("_days"))
    judged = reports.select(
        "*",
        (F.sum("new_confirmed").over(prior) / F.sum("_days").over(prior)).alias("baseline_mean"),
        F.stddev_pop("_rate").over(prior).alias("_sd"),
        F.count(F.lit(1)).over(prior).alias("baseline_reports"),
        F.avg("_days").over(prior).alias("usual_gap"),
        F.avg("new_confirmed").over(prior).alias("_usual_cases"),
    )
    rate, mean = F.col("_rate"), F.col("baseline_mean")
    spike = (
        (cases >= min_cases)
        & (F.col("baseline_reports") >= 7)
        & (rate > F.greatest(mean, F.lit(1.0)) * spike_factor)
        & (rate > mean + F.col("_sd") * spike_sigmas)
    )
    catch_up = (
        (cases >= min_cases)
        & (F.col("gap_days") > 3)
        & (F.col("gap_days") > F.col("usual_gap") * gap_factor)
        & (cases > F.col("_usual_cases") * gap_factor)
    )
    reason = (
        F.when(~F.col("_plausible"), F.lit("implausible_date"))
        .when(cases < 0, F.lit("negative_cases"))
        .when(spike, F.lit("backlog_spike"))
        .when(catch_up, F.lit("after_gap"))
        .when(F.col("cumulative_confirmed") < F.col("_before"), F.lit("cumulative_drop"))
    )
    return (
        judged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            KEY, "country_name", DATE, "new_confirmed", "cumulative_confirmed",
            F.round("baseline_mean", 1).alias("baseline_mean"), "baseline_reports",
            "gap_days", F.round("usual_gap", 1).alias("usual_gap"), "reason",
        )
    )


# Epidemic waves: runs of days where the smoothed curve stays high.

WAVE_THRESHOLD = 0.1
WAVE_MIN_GAP_DAYS = 14
WAVE_MIN_DAYS = 14


def smoothed_cases(clean: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily cases over ``days`` calendar days, negative
    corrections counted as 0; a missing day counts as 0 as well."""
    w = _by_key_days(-(days - 1), 0)
    positive = F.greatest(F.col("new_confirmed"), F.lit(0))
    return clean.select(
        KEY, "country_name", DATE, "new_confirmed",
        (F.sum(positive).over(w) / F.lit(float(days))).alias("smoothed"),
    )


def epidemic_waves(clean: DataFrame, threshold: float = WAVE_THRESHOLD,
                   min_gap_days: int = WAVE_MIN_GAP_DAYS,
                   min_days: int = WAVE_MIN_DAYS) -> DataFrame:
    """Waves of each key's 7-day smoothed case curve.

    A day is active when the smoothed value is at least ``threshold`` times
    the key's highest smoothed value. Active days closer than
    ``min_gap_days`` belong to the same wave; a wave spanning fewer than
    ``min_days`` days is marked ``brief``. Per wave: start, peak (first day
    of the highest smoothed value) and end date, the peak's smoothed value,
    the positive cases inside and the span in days, numbered in time order.
    """
    smooth = smoothed_cases(clean)
    whole = Window.partitionBy(KEY)
    ordered = Window.partitionBy(KEY).orderBy(DATE)
    active = smooth.withColumn("_top", F.max("smoothed").over(whole)).where(
        (F.col("_top") > 0) & (F.col("smoothed") >= F.col("_top") * threshold)
    )
    gap = F.datediff(F.col(DATE), F.lag(DATE).over(ordered))
    starts = active.withColumn(
        "_start", F.when(gap.isNull() | (gap >= min_gap_days), 1).otherwise(0)
    ).withColumn("_wave", F.sum("_start").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    peak = F.max_by(F.col(DATE), F.struct(F.col("smoothed"), -_day_number()))
    waves = starts.groupBy(KEY, "country_name", "_wave").agg(
        F.min(DATE).alias("start_date"),
        peak.alias("peak_date"),
        F.max(DATE).alias("end_date"),
        F.max("smoothed").alias("peak_smoothed"),
        F.sum(F.greatest(F.col("new_confirmed"), F.lit(0))).alias("wave_cases"),
    )
    span = F.datediff("end_date", "start_date") + 1
    kept = waves.withColumn("days", span)
    number = F.row_number().over(Window.partitionBy(KEY).orderBy("start_date"))
    return kept.select(
        KEY, "country_name", number.alias("wave"), "start_date", "peak_date", "end_date",
        F.round("peak_smoothed", 1).alias("peak_smoothed"), "wave_cases", "days",
        (F.col("days") < min_days).alias("brief"),
    )


# Effective reproduction number from daily incidence (renewal equation).

SERIAL_MEAN_DAYS = 4.7
SERIAL_SD_DAYS = 2.9
SERIAL_MAX_DAYS = 20
R_WINDOW_DAYS = 7
R_PRIOR_SHAPE = 1.0
R_PRIOR_SCALE = 5.0
#: A report covers the days since the one before, at most so many.
REPORT_MAX_DAYS = 28


def serial_weights(mean: float = SERIAL_MEAN_DAYS, sd: float = SERIAL_SD_DAYS,
                   max_days: int = SERIAL_MAX_DAYS) -> list[float]:
    """Discretised gamma serial-interval distribution over 1..max_days days
    (density at whole days, normalised to sum to 1)."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean
    k = np.arange(1, max_days + 1, dtype="float64")
    dens = k ** (shape - 1.0) * np.exp(-k / scale)
    return (dens / dens.sum()).tolist()


def reproduction_number(clean: DataFrame, window_days: int = R_WINDOW_DAYS,
                        weights: Sequence[float] | None = None,
                        prior_shape: float = R_PRIOR_SHAPE,
                        prior_scale: float = R_PRIOR_SCALE,
                        max_report_days: int = REPORT_MAX_DAYS) -> DataFrame:
    """Daily effective reproduction number per key, by the renewal equation.

    A country that reports every few days reports the cases of all days since
    its last report, so each report's cases are spread evenly over those days
    (``max_report_days`` at most, which then hold all of them); negative
    corrections count as 0. Infection pressure on day t is the sum over k of
    w_k * I_(t-k), with I the cases of a day and w the serial-interval
    weights. Over the last ``window_days`` calendar days, R is the posterior
    mean of a gamma prior (shape, scale):
    ``(shape + sum I) / (1 / scale + sum pressure)``; ``r_low``/``r_high``
    are a normal approximation of its 95% interval. R is NULL while the
    window holds no pressure. There is a row per reported day.

    Each covered day's cases go to itself and, weighted, to the next
    ``len(weights)`` days, a bounded fan-out per row, and are summed per key
    and day in one aggregate; days without a report are dropped last.
    """
    w = list(weights) if weights is not None else serial_weights()
    gap = F.datediff(DATE, F.lag(DATE).over(Window.partitionBy(KEY).orderBy(DATE)))
    reports = clean.select(
        KEY, "country_name", DATE, F.greatest(F.col("new_confirmed"), F.lit(0)).alias("_reported"),
        F.when(gap.isNull(), 1).otherwise(F.least(gap, F.lit(max_report_days))).alias("_days"),
    )
    covered = reports.select("*", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_back")).select(
        KEY, "country_name", F.date_sub(DATE, F.col("_back")).alias(DATE),
        F.when(F.col("_back") == 0, F.col("_reported")).alias("_reported"),
        (F.col("_reported") / F.col("_days")).alias("incidence"),
    )
    lags = F.explode(F.arrays_zip(
        F.sequence(F.lit(0), F.lit(len(w))).alias("lag"),
        F.array(F.lit(0.0), *[F.lit(float(x)) for x in w]).alias("weight"),
    )).alias("_lw")
    own = F.col("_lw.lag") == 0
    days = covered.select("*", lags).select(
        KEY, "country_name", F.date_add(F.col(DATE), F.col("_lw.lag")).alias(DATE),
        F.when(own, F.col("_reported")).alias("_reported"),
        F.when(own, F.col("incidence")).otherwise(0.0).alias("incidence"),
        (F.col("incidence") * F.col("_lw.weight")).alias("pressure"),
    ).groupBy(KEY, "country_name", DATE).agg(
        F.max("_reported").alias("_reported"), F.sum("incidence").alias("incidence"), F.sum("pressure").alias("pressure")
    )
    win = _by_key_days(-(window_days - 1), 0)
    framed = days.select(
        KEY, "country_name", DATE, "_reported",
        F.sum("incidence").over(win).alias("cases_window"), F.sum("pressure").over(win).alias("pressure_window"),
    ).where(F.col("_reported").isNotNull())
    shape = F.lit(prior_shape) + F.col("cases_window")
    rate = F.lit(1.0 / prior_scale) + F.col("pressure_window")
    r = F.when(F.col("pressure_window") > 0, shape / rate)
    sd = F.when(F.col("pressure_window") > 0, F.sqrt(shape) / rate)
    return framed.select(
        KEY, "country_name", DATE, F.col("_reported").alias("new_confirmed"),
        F.round("cases_window", 3).alias("cases_window"), F.round("pressure_window", 3).alias("pressure_window"),
        F.round(r, 4).alias("r_eff"),
        F.round(F.greatest(r - sd * 1.96, F.lit(0.0)), 4).alias("r_low"),
        F.round(r + sd * 1.96, 4).alias("r_high"),
    )
