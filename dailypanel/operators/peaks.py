"""Peak months per country and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ALERT_MIN_CASES, PEAK_COLUMNS, TOP_K
from ..functions import exact_avg, exact_mean
from ..functions.sqltext import exact_mean as sql_exact_mean
from ..functions.sqltext import with_ctes
from .cleaning import CLEAN_CTES
from .rollups import MONTHLY_CTE


def _by_cases():
    # Most cases first; among equal cases the earliest month wins.
    return Window.partitionBy("location_key").orderBy(F.desc("cases"), "year", "month")


def top_months(monthly: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each country's ``k`` months with the most cases, numbered ``peak_no``.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only ``k`` rows per location and task are exchanged.
    """
    return (
        monthly.withColumn("peak_no", F.row_number().over(_by_cases()))
        .where(F.col("peak_no") <= k)
        .select("country_name", "peak_no", "year", "month", "cases", "deaths", "cfr_pct")
        .orderBy("country_name", "peak_no")
    )


def peak_month(monthly: DataFrame) -> DataFrame:
    """Exactly one row per location: its month with the most cases."""
    return (
        monthly.withColumn("_pos", F.row_number().over(_by_cases()))
        .where(F.col("_pos") == 1)
        .select(*PEAK_COLUMNS)
    )


def alert_months(monthly: DataFrame, min_cases: int = ALERT_MIN_CASES) -> DataFrame:
    """Country-months with at least ``min_cases`` cases, by country and time."""
    return (
        monthly.where(F.col("cases") >= min_cases)
        .select("country_name", "year", "month", "cases", "deaths")
        .orderBy("country_name", "year", "month")
    )


def peak_comparison(peak: DataFrame) -> DataFrame:
    """Each peak with a readable unpadded ``year/month`` label."""
    return peak.select(
        "country_name",
        F.format_string("%d/%d", "year", "month").alias("peak_label"),
        "cases",
        "avg_daily_cases",
        "cfr_pct",
    ).orderBy(F.desc("cases"), "country_name")


def active_month_stats(monthly: DataFrame) -> DataFrame:
    """Per country, over months with positive cases: their number, the mean
    cases (0 places) and the mean rate (exact, 3 places)."""
    return (
        monthly.where(F.col("cases") > 0)
        .groupBy("location_key", "country_name")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.round(exact_avg("cases"), 0).alias("avg_cases"),
            exact_mean("cfr_pct", 3).alias("avg_cfr_pct"),
        )
        .orderBy(F.desc("months"), "location_key")
        .drop("location_key")
    )


# Plain-SQL statements (DuckDB, over the input tables) of the peak mart and
# the peak reports; the tests compare each job with its statement.

PEAK_CTE = """peak AS (
  SELECT country_name, year, month, cases, deaths, cfr_pct, avg_daily_cases FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY cases DESC, year, month) AS pos
    FROM monthly) WHERE pos = 1
)"""
_MONTHLY = (CLEAN_CTES, MONTHLY_CTE)

PEAK_MART_SQL = with_ctes(*_MONTHLY, PEAK_CTE, "SELECT * FROM peak")
TOP_MONTHS_SQL = with_ctes(*_MONTHLY, f"""
SELECT country_name, peak_no, year, month, cases, deaths, cfr_pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_key ORDER BY cases DESC, year, month)
                 AS INTEGER) AS peak_no
  FROM monthly) WHERE peak_no <= {TOP_K}""")
ALERT_MONTHS_SQL = with_ctes(*_MONTHLY, f"""
SELECT country_name, year, month, cases, deaths FROM monthly WHERE cases >= {ALERT_MIN_CASES}""")
PEAK_COMPARISON_SQL = with_ctes(*_MONTHLY, PEAK_CTE, """
SELECT country_name, CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) AS peak_label,
       cases, avg_daily_cases, cfr_pct FROM peak""")
ACTIVE_MONTH_STATS_SQL = with_ctes(*_MONTHLY, f"""
SELECT country_name, count(*) AS months,
       {sql_exact_mean('cases', 0)} AS avg_cases,
       {sql_exact_mean('cfr_pct', 3)} AS avg_cfr_pct
FROM monthly WHERE cases > 0 GROUP BY location_key, country_name""")
