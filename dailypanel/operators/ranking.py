"""Ranking of countries within each calendar month, and its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LEADERBOARD_MONTH, LEADERBOARD_YEAR, REPORT_YEARS, TOP_K
from ..functions import country_prefix
from ..functions.sqltext import with_ctes
from .cleaning import CLEAN_CTES, clean_sql_ctes
from .rollups import MONTHLY_CTE


def rank_countries(monthly: DataFrame) -> DataFrame:
    """``case_rank``: 1 plus the number of rows of the same month with more
    cases. Ties share a rank and leave a gap; there is no tie-breaker."""
    w = Window.partitionBy("year", "month").orderBy(F.desc("cases"))
    return monthly.withColumn("case_rank", F.rank().over(w))


def rank_provinces(province_monthly: DataFrame) -> DataFrame:
    """``case_rank`` of each province among the provinces of its country in
    the same month, by cases, with the rules of :func:`rank_countries`.

    The window partitions by country and month, so one task ranks one
    country's provinces of one month.
    """
    w = Window.partitionBy(country_prefix("location_key"), "year", "month").orderBy(F.desc("cases"))
    return province_monthly.withColumn("case_rank", F.rank().over(w))


def top_ranked(ranking: DataFrame, k: int = TOP_K) -> DataFrame:
    """All ranking rows with ``case_rank <= k``; ties can give more rows."""
    return ranking.where(F.col("case_rank") <= k).orderBy("year", "month", "case_rank", "location_key")


def top_ranked_in_year(ranking: DataFrame, years: Sequence[int] = REPORT_YEARS,
                       k: int = TOP_K) -> DataFrame:
    """The top ``k`` of every month of the given years."""
    return (
        ranking.where(F.col("year").isin(list(years)) & (F.col("case_rank") <= k))
        .select("year", "month", "case_rank", "country_name", "cases", "deaths", "cfr_pct")
        .orderBy("year", "month", "case_rank", "country_name")
    )


def months_ranked_first(ranking: DataFrame) -> DataFrame:
    """Months each country led; every tied leader is credited."""
    return (
        ranking.where(F.col("case_rank") == 1)
        .groupBy("location_key", "country_name")
        .agg(F.count(F.lit(1)).alias("months"))
        .orderBy(F.desc("months"), "location_key")
        .drop("location_key")
    )


def months_in_top(ranking: DataFrame, k: int = TOP_K) -> DataFrame:
    """Months each country spent in the top ``k``."""
    return (
        ranking.where(F.col("case_rank") <= k)
        .groupBy("location_key", "country_name")
        .agg(F.count(F.lit(1)).alias("months"))
        .orderBy(F.desc("months"), "location_key")
        .drop("location_key")
    )


def month_leaderboard(ranking: DataFrame, year: int = LEADERBOARD_YEAR,
                      month: int = LEADERBOARD_MONTH) -> DataFrame:
    """The full ranking of one month."""
    return (
        ranking.where((F.col("year") == year) & (F.col("month") == month))
        .select("case_rank", "country_name", "cases", "deaths", "cfr_pct")
        .orderBy("case_rank", "country_name")
    )


# Plain-SQL statements (DuckDB, over the input tables) of the ranking mart
# and its reports; the tests compare each job with its statement.

RANKING_CTE = """ranking AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY cases DESC) AS INTEGER) AS case_rank
  FROM monthly
)"""
_RANKING = (CLEAN_CTES, MONTHLY_CTE, RANKING_CTE)

RANKING_MART_SQL = with_ctes(*_RANKING, "SELECT * FROM ranking")
PROVINCE_RANKING_SQL = with_ctes(clean_sql_ctes("province"), MONTHLY_CTE, """
SELECT *, CAST(rank() OVER (PARTITION BY substr(location_key, 1, 2), year, month ORDER BY cases DESC)
              AS INTEGER) AS case_rank
FROM monthly""")
TOP_RANKED_SQL = with_ctes(*_RANKING, f"SELECT * FROM ranking WHERE case_rank <= {TOP_K}")
TOP_RANKED_IN_YEAR_SQL = with_ctes(*_RANKING, f"""
SELECT year, month, case_rank, country_name, cases, deaths, cfr_pct FROM ranking
WHERE year IN ({', '.join(str(y) for y in REPORT_YEARS)}) AND case_rank <= {TOP_K}""")
MONTHS_RANKED_FIRST_SQL = with_ctes(*_RANKING, """
SELECT country_name, count(*) AS months FROM ranking WHERE case_rank = 1
GROUP BY location_key, country_name""")
MONTHS_IN_TOP_SQL = with_ctes(*_RANKING, f"""
SELECT country_name, count(*) AS months FROM ranking WHERE case_rank <= {TOP_K}
GROUP BY location_key, country_name""")
MONTH_LEADERBOARD_SQL = with_ctes(*_RANKING, f"""
SELECT case_rank, country_name, cases, deaths, cfr_pct FROM ranking
WHERE year = {LEADERBOARD_YEAR} AND month = {LEADERBOARD_MONTH}""")
