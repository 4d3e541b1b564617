"""Month-over-month growth of country case counts and its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    SERIES_KEYS,
    SURGE_ABOVE,
    SURGE_N,
    TREND_DEFAULT,
    TREND_FALLING_BANDS,
    TREND_FLAT,
    TREND_NO_BASELINE,
    TREND_RISING_BANDS,
)
from ..functions import exact_mean
from ..functions.sqltext import exact_mean as sql_exact_mean
from ..functions.sqltext import half_up, with_ctes
from .cleaning import CLEAN_CTES
from .rollups import MONTHLY_CTE, WEEKLY_CTE


def add_previous(monthly: DataFrame) -> DataFrame:
    """``prev_cases``: cases of the same location's previous monthly row in
    (year, month) order, across year ends and missing months; NULL first.

    The window partitions by location, so one task sorts one location's
    months, a bounded set whatever the feed size.
    """
    w = Window.partitionBy("location_key").orderBy("year", "month")
    return monthly.withColumn("prev_cases", F.lag("cases", 1).over(w))


def add_growth(df: DataFrame) -> DataFrame:
    """``growth_pct`` = (cases - prev) / prev * 100, 1 place, half-up; NULL
    when the previous value is NULL or 0. A negative base is kept."""
    prev = F.col("prev_cases")
    growth = F.when(
        prev.isNotNull() & (prev != 0),
        F.round((F.col("cases") - prev) / prev * 100, 1),
    )
    return df.withColumn("growth_pct", growth)


def add_trend(df: DataFrame) -> DataFrame:
    """Trend label of the rounded growth; bounds here are exclusive."""
    g = F.col("growth_pct")
    expr = F.when(g.isNull(), F.lit(TREND_NO_BASELINE))
    for bound, label in TREND_RISING_BANDS:
        expr = expr.when(g > bound, F.lit(label))
    expr = expr.when(g == 0, F.lit(TREND_FLAT))
    for bound, label in TREND_FALLING_BANDS:
        expr = expr.when(g > bound, F.lit(label))
    return df.withColumn("trend", expr.otherwise(F.lit(TREND_DEFAULT)))


def weekly_growth_mart(weekly: DataFrame) -> DataFrame:
    """Every weekly row with the previous weekly row's cases, week-over-week
    growth and the trend label, by the month-over-month rules. Weekly counts
    react faster to a turning wave than monthly ones."""
    w = Window.partitionBy("location_key").orderBy("week_start")
    return add_trend(add_growth(weekly.withColumn("prev_cases", F.lag("cases", 1).over(w))))


def growth_mart(monthly: DataFrame) -> DataFrame:
    """Every monthly row with previous cases, growth and trend."""
    return add_trend(add_growth(add_previous(monthly)))


def trend_distribution(growth: DataFrame) -> DataFrame:
    """Country-months per trend label, most frequent first."""
    return (
        growth.groupBy("trend")
        .agg(F.count(F.lit(1)).alias("months"))
        .orderBy(F.desc("months"), "trend")
    )


def top_surges(growth: DataFrame, above: float = SURGE_ABOVE, n: int = SURGE_N) -> DataFrame:
    """The ``n`` largest growths strictly above ``above``; ties go to the
    earlier month, then the smaller key."""
    return (
        growth.where(F.col("growth_pct") > above)
        .orderBy(F.desc("growth_pct"), "year", "month", "location_key")
        .limit(n)
        .select("country_name", "year", "month", "prev_cases", "cases", "growth_pct", "trend")
    )


def growth_stats(growth: DataFrame) -> DataFrame:
    """Per country, over months with a defined growth: mean (exact, 1 place),
    highest and lowest growth. Countries without any are absent."""
    return (
        growth.where(F.col("growth_pct").isNotNull())
        .groupBy("location_key", "country_name")
        .agg(
            exact_mean("growth_pct", 1).alias("avg_growth_pct"),
            F.max("growth_pct").alias("max_growth_pct"),
            F.min("growth_pct").alias("min_growth_pct"),
        )
        .orderBy(F.desc("max_growth_pct"), "location_key")
        .drop("location_key")
    )


def growth_series(growth: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The growth series of the given locations in time order."""
    return (
        growth.where(F.col("location_key").isin(list(keys)))
        .select("location_key", "year", "month", "prev_cases", "cases", "growth_pct", "trend")
        .orderBy("location_key", "year", "month")
    )


# Plain-SQL statements (DuckDB, over the input tables) of the growth mart and
# its reports; the tests compare each job with its statement.

def _sql_trend(g: str) -> str:
    parts = [f"WHEN {g} IS NULL THEN '{TREND_NO_BASELINE}'"]
    parts += [f"WHEN {g} > {bound} THEN '{label}'" for bound, label in TREND_RISING_BANDS]
    parts.append(f"WHEN {g} = 0 THEN '{TREND_FLAT}'")
    parts += [f"WHEN {g} > {bound} THEN '{label}'" for bound, label in TREND_FALLING_BANDS]
    return "CASE " + " ".join(parts) + f" ELSE '{TREND_DEFAULT}' END"


def _growth_ctes(source: str, order: str) -> str:
    return f"""previous AS (
  SELECT *, lag(cases) OVER (PARTITION BY location_key ORDER BY {order}) AS prev_cases
  FROM {source}
),
growth_values AS (
  SELECT *, CASE WHEN prev_cases IS NOT NULL AND prev_cases <> 0 THEN
              {half_up('CAST(cases - prev_cases AS DOUBLE) / CAST(prev_cases AS DOUBLE) * 100', 1)}
            END AS growth_pct
  FROM previous
),
growth AS (SELECT *, {_sql_trend('growth_pct')} AS trend FROM growth_values)"""


GROWTH_CTE = _growth_ctes("monthly", "year, month")
_GROWTH = (CLEAN_CTES, MONTHLY_CTE, GROWTH_CTE)

GROWTH_MART_SQL = with_ctes(*_GROWTH, "SELECT * FROM growth")
WEEKLY_GROWTH_MART_SQL = with_ctes(CLEAN_CTES, WEEKLY_CTE, _growth_ctes("weekly", "week_start"),
                                   "SELECT * FROM growth")
TREND_DISTRIBUTION_SQL = with_ctes(*_GROWTH, "SELECT trend, count(*) AS months FROM growth GROUP BY trend")
TOP_SURGES_SQL = with_ctes(*_GROWTH, f"""
SELECT country_name, year, month, prev_cases, cases, growth_pct, trend
FROM growth WHERE growth_pct > {SURGE_ABOVE}
ORDER BY growth_pct DESC, year, month, location_key LIMIT {SURGE_N}""")
GROWTH_STATS_SQL = with_ctes(*_GROWTH, f"""
SELECT country_name, {sql_exact_mean('growth_pct', 1)} AS avg_growth_pct,
       max(growth_pct) AS max_growth_pct, min(growth_pct) AS min_growth_pct
FROM growth WHERE growth_pct IS NOT NULL GROUP BY location_key, country_name""")
GROWTH_SERIES_SQL = with_ctes(*_GROWTH, """
SELECT location_key, year, month, prev_cases, cases, growth_pct, trend
FROM growth WHERE location_key IN ('VN', 'ID')""")
