"""Risk classification of country-months and its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    FATALITY_BANDS,
    FATALITY_DEFAULT,
    SEVERE_MIN_CASES,
    SPREAD_BANDS,
    SPREAD_DEFAULT,
)
from ..functions import band, exact_mean
from ..functions.sqltext import exact_mean as sql_exact_mean
from ..functions.sqltext import with_ctes
from .cleaning import CLEAN_CTES
from .rollups import MONTHLY_CTE


def add_spread_tier(monthly: DataFrame, bands: Sequence[tuple[float, str]] = SPREAD_BANDS,
                    default: str = SPREAD_DEFAULT) -> DataFrame:
    """``spread_tier`` from ``cases``: first band whose inclusive lower bound
    is reached; negative cases fall in the last band."""
    return monthly.withColumn("spread_tier", band("cases", bands, default))


def add_fatality_tier(monthly: DataFrame, bands: Sequence[tuple[float, str]] = FATALITY_BANDS,
                      default: str = FATALITY_DEFAULT) -> DataFrame:
    """``fatality_tier`` from the already rounded ``cfr_pct``."""
    return monthly.withColumn("fatality_tier", band("cfr_pct", bands, default))


def risk_mart(monthly: DataFrame) -> DataFrame:
    """Every monthly row with its spread and fatality tiers."""
    return add_fatality_tier(add_spread_tier(monthly))


def spread_distribution(risk: DataFrame) -> DataFrame:
    """Country-months per spread tier; empty tiers are absent."""
    return risk.groupBy("spread_tier").agg(F.count(F.lit(1)).alias("months")).orderBy("spread_tier")


def fatality_distribution(risk: DataFrame) -> DataFrame:
    """Country-months per fatality tier; empty tiers are absent."""
    return (
        risk.groupBy("fatality_tier").agg(F.count(F.lit(1)).alias("months")).orderBy("fatality_tier")
    )


def severe_months(risk: DataFrame, min_cases: int = SEVERE_MIN_CASES) -> DataFrame:
    """Country-months with at least ``min_cases`` cases, most cases first."""
    return (
        risk.where(F.col("cases") >= min_cases)
        .select("country_name", "year", "month", "cases", "deaths", "cfr_pct", "spread_tier")
        .orderBy(F.desc("cases"), "year", "month", "country_name")
    )


def fatality_stats(risk: DataFrame) -> DataFrame:
    """Per country: mean of the monthly rates (zero-case months count as 0.0),
    highest monthly rate, total cases and deaths."""
    return (
        risk.groupBy("location_key", "country_name")
        .agg(
            exact_mean("cfr_pct", 3).alias("avg_cfr_pct"),
            F.max("cfr_pct").alias("max_cfr_pct"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
        )
        .orderBy(F.desc("avg_cfr_pct"), "location_key")
        .drop("location_key")
    )


def worst_month(risk: DataFrame) -> DataFrame:
    """Each country's month with the most cases; ties go to the earliest."""
    w = Window.partitionBy("location_key").orderBy(F.desc("cases"), "year", "month")
    return (
        risk.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .select("country_name", "year", "month", "cases", "spread_tier")
    )


# Plain-SQL statements (DuckDB, over the input tables) of the risk mart and
# its reports; the tests compare each job with its statement.

def _sql_band(column: str, bands, default: str) -> str:
    cases = " ".join(f"WHEN {column} >= {bound} THEN '{label}'" for bound, label in bands)
    return f"CASE {cases} ELSE '{default}' END"


RISK_CTE = f"""risk AS (
  SELECT *, {_sql_band('cases', SPREAD_BANDS, SPREAD_DEFAULT)} AS spread_tier,
         {_sql_band('cfr_pct', FATALITY_BANDS, FATALITY_DEFAULT)} AS fatality_tier
  FROM monthly
)"""
_RISK = (CLEAN_CTES, MONTHLY_CTE, RISK_CTE)

RISK_MART_SQL = with_ctes(*_RISK, "SELECT * FROM risk")
SPREAD_DISTRIBUTION_SQL = with_ctes(
    *_RISK, "SELECT spread_tier, count(*) AS months FROM risk GROUP BY spread_tier")
FATALITY_DISTRIBUTION_SQL = with_ctes(
    *_RISK, "SELECT fatality_tier, count(*) AS months FROM risk GROUP BY fatality_tier")
SEVERE_MONTHS_SQL = with_ctes(*_RISK, f"""
SELECT country_name, year, month, cases, deaths, cfr_pct, spread_tier
FROM risk WHERE cases >= {SEVERE_MIN_CASES}""")
FATALITY_STATS_SQL = with_ctes(*_RISK, f"""
SELECT country_name, {sql_exact_mean('cfr_pct', 3)} AS avg_cfr_pct, max(cfr_pct) AS max_cfr_pct,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
FROM risk GROUP BY location_key, country_name""")
WORST_MONTH_SQL = with_ctes(*_RISK, """
SELECT country_name, year, month, cases, spread_tier FROM (
  SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY cases DESC, year, month) AS pos
  FROM risk) WHERE pos = 1""")
