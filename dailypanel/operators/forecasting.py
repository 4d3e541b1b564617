"""Weekly case forecasts, and how well they would have done in the past.

A forecast starts from a level and a weekly growth. Both come from the
logarithms of the weeks before, whose weights halve quickly with age; the level
is brought up to the last week by the growth. Growth is bounded and fades from
week to week, as neither a rise nor a fall goes on for long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DATE, KEY

#: Weeks after which a week's weight in the growth and in the level has halved.
GROWTH_HALF_LIFE_WEEKS = 1.0
LEVEL_HALF_LIFE_WEEKS = 0.55
#: Weeks that a forecast looks back on.
MEMORY_WEEKS = 26
#: Growth left after every week ahead, as a share of the week before.
DAMPING = 0.5
#: Largest logarithm of the growth in a week, up or down.
MOST_LOG_GROWTH = 0.25
#: Days of one country this long after most countries' last report are mistyped.
LATEST_REPORT_DAYS = 180
HORIZON_WEEKS = 4


def weekly_cases(clean: DataFrame) -> DataFrame:
    """Cases per key and ISO week (weeks start on Monday); only weeks that
    end on or before the key's last reported day count as complete."""
    last = Window.partitionBy(KEY)
    week = F.date_trunc("week", F.col(DATE)).cast("date")
    weeks = clean.groupBy(KEY, "country_name", week.alias("week_start")).agg(
        F.sum("new_confirmed").alias("cases"), F.max(DATE).alias("_last_in_week")
    )
    return weeks.withColumn("_key_last", F.max("_last_in_week").over(last)).where(
        F.date_add("week_start", 6) <= F.col("_key_last")
    ).select(KEY, "country_name", "week_start", "cases")


def plausible_days(clean: DataFrame, slack_days: int = LATEST_REPORT_DAYS) -> DataFrame:
    """Clean rows up to ``slack_days`` after the day that half of the keys'
    series have ended by: mistyped years far in the future end one series, not
    most. One date reaches the driver."""
    ends = clean.groupBy(KEY).agg(F.max(F.unix_date(DATE)).alias("end"))
    middle = ends.agg(F.percentile_approx("end", 0.5)).first()[0]
    return clean if middle is None else clean.where(F.unix_date(DATE) <= middle + slack_days)


def _fitted(points: DataFrame, horizon_weeks: int = 0) -> DataFrame:
    """Level and growth (both logarithms) per key and ``origin``, the last week
    known to the forecast. ``points`` pairs each origin with the ``cases`` of
    the weeks up to it and their ``age`` in weeks. Weeks of negative age come
    later: they take no part and are returned in order as ``later_cases``."""
    total = lambda expr: F.sum(F.when(F.col("age") >= 0, F.expr(expr)))
    later = F.array(*[F.max(F.when(F.col("age") == -h, F.col("cases"))) for h in range(1, horizon_weeks + 1)])
    sums = points.select(
        "*", F.log1p(F.greatest("cases", F.lit(0))).alias("y"), F.pow(F.lit(0.5), F.col("age") / GROWTH_HALF_LIFE_WEEKS).alias("w"),
        F.pow(F.lit(0.5), F.col("age") / LEVEL_HALF_LIFE_WEEKS).alias("v"),
    ).groupBy(KEY, "country_name", "origin").agg(
        total("w").alias("w"), total("w * -age").alias("wt"), total("w * y").alias("wy"), total("w * age * age").alias("wtt"),
        total("w * -age * y").alias("wty"), (total("v * y") / total("v")).alias("mean"), (total("v * age") / total("v")).alias("mean_age"),
        F.max(F.when(F.col("age") == 0, F.col("cases"))).alias("last_cases"), F.count_if(F.col("age") >= 0).alias("fit_weeks"),
        later.alias("later_cases"),
    )
    slope = F.when(F.col("fit_weeks") > 1, F.expr("(w * wty - wt * wy) / (w * wtt - wt * wt)")).otherwise(0.0)
    growth = F.greatest(F.least(slope, F.lit(MOST_LOG_GROWTH)), F.lit(-MOST_LOG_GROWTH))
    return sums.withColumn("growth", growth).select(
        KEY, "country_name", "origin", (F.col("mean") + F.col("growth") * F.col("mean_age")).alias("level"), "growth",
        "last_cases", "fit_weeks", "later_cases",
    )


def _ahead(fitted: DataFrame, horizon_weeks: int) -> DataFrame:
    """The weeks ahead of every origin with their forecast."""
    reach: Column = DAMPING * (1 - F.pow(F.lit(DAMPING), "horizon")) / (1 - DAMPING)
    value = F.greatest(F.expm1(F.col("level") + F.col("growth") * reach), F.lit(0.0))
    return fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks)))).withColumns(
        {"week_start": F.date_add("origin", F.col("horizon") * 7), "forecast_cases": F.round(value, 0)}
    )


def case_forecast(clean: DataFrame, horizon_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Weekly case forecast for the ``horizon_weeks`` weeks after each key's
    last complete week.

    ``weekly_growth`` is the factor from the last week to the next before it
    fades, ``fit_weeks`` the number of weeks used. Forecasts are never
    negative. Days with a mistyped future year take no part.
    """
    weeks = weekly_cases(plausible_days(clean)).withColumn("origin", F.max("week_start").over(Window.partitionBy(KEY)))
    age = (F.datediff("origin", "week_start") / 7).cast("int")
    fitted = _fitted(weeks.withColumn("age", age).where(F.col("age") < MEMORY_WEEKS))
    return _ahead(fitted, horizon_weeks).select(
        KEY, "country_name", "horizon", "week_start", "forecast_cases",
        F.round(F.exp("growth"), 4).alias("weekly_growth"), "fit_weeks",
    )


def past_forecasts(clean: DataFrame, horizon_weeks: int = HORIZON_WEEKS, least_weeks: int = 12) -> DataFrame:
    """The forecast that would have been made after every past week.

    A row per key, ``origin`` (the last week known then) and horizon, with the
    cases reported later (``actual_cases``) and those of the origin
    (``last_cases``). Only weeks up to the origin enter its forecast. Origins
    with fewer than ``least_weeks`` weeks to look back on are left out.

    Each week is handed to the origins that look back on it, a bounded
    number, so all forecasts come from one grouped aggregate.
    """
    weeks = weekly_cases(plausible_days(clean))
    points = weeks.withColumn("age", F.explode(F.sequence(F.lit(-horizon_weeks), F.lit(MEMORY_WEEKS - 1)))).withColumn(
        "origin", F.date_add("week_start", F.col("age") * 7)
    )
    # An origin without reports of its own has no last week to start from.
    fitted = _fitted(points, horizon_weeks).where(F.col("last_cases").isNotNull() & (F.col("fit_weeks") >= least_weeks))
    ahead = _ahead(fitted, horizon_weeks).withColumn("actual_cases", F.get("later_cases", F.col("horizon") - 1))
    return ahead.where("actual_cases IS NOT NULL").select(
        KEY, "country_name", "origin", "horizon", "week_start", "forecast_cases", "last_cases", "actual_cases"
    )


def forecast_backtest(clean: DataFrame, horizon_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """How far past forecasts were off, per key and horizon.

    ``error_pct`` is the sum of all misses as a share of the cases reported
    later, ``repeat_error_pct`` the same for a forecast that repeats the last
    known week. ``bias_pct`` is positive where forecasts were too high.
    ``better_pct`` is the share of forecasts that came closer than repeating.
    The shares of cases are NULL where no cases were reported.
    """
    f, last, actual = F.col("forecast_cases"), F.col("last_cases"), F.col("actual_cases")
    cases = F.sum(F.greatest(actual, F.lit(0)))
    share = lambda miss: F.when(cases > 0, F.round(F.sum(miss) / cases * 100, 2))
    return past_forecasts(clean, horizon_weeks).groupBy(KEY, "country_name", "horizon").agg(
        F.count("*").alias("forecasts"), share(F.abs(f - actual)).alias("error_pct"),
        share(F.abs(last - actual)).alias("repeat_error_pct"), share(f - actual).alias("bias_pct"),
        F.round(F.avg((F.abs(f - actual) < F.abs(last - actual)).cast("int")) * 100, 1).alias("better_pct"),
    )
