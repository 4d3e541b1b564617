"""Period rollups of the clean table and the reports built on them.

The monthly, quarterly and yearly tables are grouped aggregations with a
map-side partial step, so the only rows that cross the network are one per
group per task. The reports read those small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    KEY,
    MONTHLY_COLUMNS,
    QUARTER_SERIES_KEY,
    QUARTERLY_COLUMNS,
    SERIES_KEYS,
    TOP_QUARTERS_N,
    YEAR_SERIES_KEYS,
    YEARLY_COLUMNS,
)
from ..functions import exact_mean, rate_pct, unguarded_rate_pct
from ..functions.sqltext import exact_mean as sql_exact_mean
from ..functions.sqltext import half_up, ratio_pct, with_ctes
from .cleaning import CLEAN_CTES


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """One row per location, year and month with clean rows: four sums,
    maxima of the two running totals, reported days, case fatality rate
    (percent, 3 places, 0.0 without positive cases) and mean daily cases."""
    agg = clean.groupBy("location_key", "country_name", "year", "month", "quarter").agg(
        F.sum("new_confirmed").alias("cases"),
        F.sum("new_deceased").alias("deaths"),
        F.sum("new_recovered").alias("recovered"),
        F.sum("new_tested").alias("tested"),
        F.max("cumulative_confirmed").alias("cum_cases"),
        F.max("cumulative_deceased").alias("cum_deaths"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        *MONTHLY_COLUMNS[:-2],
        rate_pct("deaths", "cases").alias("cfr_pct"),
        F.when(F.col("days") > 0, F.round(F.col("cases") / F.col("days"), 0))
        .otherwise(F.lit(0.0))
        .alias("avg_daily_cases"),
    )


def quarterly_rollup(clean: DataFrame) -> DataFrame:
    """One row per location, year and quarter: three sums, the running case
    maximum, reported days and the fatality rate."""
    agg = clean.groupBy("location_key", "country_name", "year", "quarter").agg(
        F.sum("new_confirmed").alias("cases"),
        F.sum("new_deceased").alias("deaths"),
        F.sum("new_recovered").alias("recovered"),
        F.max("cumulative_confirmed").alias("cum_cases"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(*QUARTERLY_COLUMNS[:-1], rate_pct("deaths", "cases").alias("cfr_pct"))


def yearly_rollup(clean: DataFrame) -> DataFrame:
    """One row per location and year: three sums, two running-total maxima
    and the fatality rate."""
    agg = clean.groupBy("location_key", "country_name", "year").agg(
        F.sum("new_confirmed").alias("cases"),
        F.sum("new_deceased").alias("deaths"),
        F.sum("new_recovered").alias("recovered"),
        F.max("cumulative_confirmed").alias("cum_cases"),
        F.max("cumulative_deceased").alias("cum_deaths"),
    )
    return agg.select(*YEARLY_COLUMNS[:-1], rate_pct("deaths", "cases").alias("cfr_pct"))


def weekly_rollup(clean: DataFrame) -> DataFrame:
    """One row per location and week (weeks start on Monday, ``week_start``
    is that Monday): three sums, the running case maximum, reported days,
    the fatality rate and mean daily cases over the reported days. A week
    spanning a year end is one row."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    agg = clean.groupBy("location_key", "country_name", week.alias("week_start")).agg(
        F.sum("new_confirmed").alias("cases"),
        F.sum("new_deceased").alias("deaths"),
        F.sum("new_recovered").alias("recovered"),
        F.max("cumulative_confirmed").alias("cum_cases"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        "location_key", "country_name", "week_start", "cases", "deaths", "recovered", "cum_cases", "days",
        rate_pct("deaths", "cases").alias("cfr_pct"),
        F.round(F.col("cases") / F.col("days"), 0).alias("avg_daily_cases"),
    )


def incidence_per_100k(monthly: DataFrame, population: DataFrame) -> DataFrame:
    """Monthly cases and deaths per 100,000 inhabitants, so that countries of
    different size compare. A month of a country without a positive population
    figure keeps its row with NULL rates."""
    inhabitants = population.groupBy(F.col("country_code").alias(KEY)).agg(F.max("population").alias("population"))
    rate = lambda count: F.when(F.col("population") > 0, F.col(count) / F.col("population") * 100000)
    return monthly.join(inhabitants, KEY, "left").select(
        KEY, "country_name", "year", "month", "cases", "deaths", "population",
        rate("cases").alias("cases_per_100k"), rate("deaths").alias("deaths_per_100k"),
    )


def region_by_quarter(quarterly: DataFrame) -> DataFrame:
    """Cases and deaths summed over countries per year and quarter."""
    return (
        quarterly.groupBy("year", "quarter")
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
        .orderBy("year", "quarter")
    )


def region_by_year(yearly: DataFrame) -> DataFrame:
    """Sums over countries per year and the unweighted mean of the countries'
    rounded fatality rates (not the pooled rate)."""
    return (
        yearly.groupBy("year")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            exact_mean("cfr_pct", 3).alias("avg_cfr_pct"),
        )
        .orderBy("year")
    )


def country_totals(yearly: DataFrame) -> DataFrame:
    """Whole-period totals per country; the rate is recomputed from the sums
    and is NULL, not 0.0, when the country has no cases."""
    return (
        yearly.groupBy("location_key", "country_name")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            F.max("cum_cases").alias("cum_cases"),
        )
        .select(
            "country_name", "cases", "deaths", "cum_cases",
            unguarded_rate_pct("deaths", "cases").alias("cfr_pct"),
        )
        .orderBy(F.desc("cases"), "country_name")
    )


def monthly_series(monthly: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Monthly cases, deaths, rate and daily mean of the given locations."""
    return (
        monthly.where(F.col("location_key").isin(list(keys)))
        .select("location_key", "year", "month", "cases", "deaths", "cfr_pct", "avg_daily_cases")
        .orderBy("location_key", "year", "month")
    )


def quarterly_series(quarterly: DataFrame, key: str = QUARTER_SERIES_KEY) -> DataFrame:
    """One location's quarterly cases, deaths and rate in time order."""
    return (
        quarterly.where(F.col("location_key") == key)
        .select("year", "quarter", "cases", "deaths", "cfr_pct")
        .orderBy("year", "quarter")
    )


def yearly_series(yearly: DataFrame, keys: Sequence[str] = YEAR_SERIES_KEYS) -> DataFrame:
    """Yearly cases, deaths and rate of the given locations, in one table."""
    return (
        yearly.where(F.col("location_key").isin(list(keys)))
        .select("location_key", "year", "cases", "deaths", "cfr_pct")
        .orderBy("location_key", "year")
    )


def top_quarters(quarterly: DataFrame, n: int = TOP_QUARTERS_N) -> DataFrame:
    """The ``n`` country-quarters with the most cases over all countries;
    ties go to the earlier quarter, then the smaller key."""
    return (
        quarterly.orderBy(F.desc("cases"), "year", "quarter", "location_key")
        .limit(n)
        .select("country_name", "year", "quarter", "cases", "deaths")
    )


def yearly_summary(yearly: DataFrame) -> DataFrame:
    """Every country-year, by year then cases descending."""
    return yearly.select(
        "year", "country_name", "cases", "deaths", "cfr_pct", "cum_cases"
    ).orderBy("year", F.desc("cases"))


def yearly_leader(yearly: DataFrame) -> DataFrame:
    """The country with the most cases each year; ties go to the smaller key."""
    w = Window.partitionBy("year").orderBy(F.desc("cases"), "location_key")
    return (
        yearly.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .select("year", "country_name", "cases", "cfr_pct")
        .orderBy("year")
    )


# Plain-SQL statements (DuckDB, over the input tables) of the rollups and
# their reports; the tests compare each job with its statement.

MONTHLY_CTE = f"""monthly AS (
  SELECT location_key, country_name, year, month, quarter,
         CAST(sum(new_confirmed) AS BIGINT) AS cases, CAST(sum(new_deceased) AS BIGINT) AS deaths,
         CAST(sum(new_recovered) AS BIGINT) AS recovered, CAST(sum(new_tested) AS BIGINT) AS tested,
         max(cumulative_confirmed) AS cum_cases, max(cumulative_deceased) AS cum_deaths,
         count(*) AS days,
         {ratio_pct('sum(new_deceased)', 'sum(new_confirmed)')} AS cfr_pct,
         {half_up('CAST(sum(new_confirmed) AS DOUBLE) / CAST(count(*) AS DOUBLE)', 0)} AS avg_daily_cases
  FROM clean GROUP BY location_key, country_name, year, month, quarter
)"""

QUARTERLY_CTE = f"""quarterly AS (
  SELECT location_key, country_name, year, quarter,
         CAST(sum(new_confirmed) AS BIGINT) AS cases, CAST(sum(new_deceased) AS BIGINT) AS deaths,
         CAST(sum(new_recovered) AS BIGINT) AS recovered, max(cumulative_confirmed) AS cum_cases,
         count(*) AS days,
         {ratio_pct('sum(new_deceased)', 'sum(new_confirmed)')} AS cfr_pct
  FROM clean GROUP BY location_key, country_name, year, quarter
)"""

YEARLY_CTE = f"""yearly AS (
  SELECT location_key, country_name, year,
         CAST(sum(new_confirmed) AS BIGINT) AS cases, CAST(sum(new_deceased) AS BIGINT) AS deaths,
         CAST(sum(new_recovered) AS BIGINT) AS recovered,
         max(cumulative_confirmed) AS cum_cases, max(cumulative_deceased) AS cum_deaths,
         {ratio_pct('sum(new_deceased)', 'sum(new_confirmed)')} AS cfr_pct
  FROM clean GROUP BY location_key, country_name, year
)"""

WEEKLY_CTE = f"""weekly AS (
  SELECT location_key, country_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(sum(new_confirmed) AS BIGINT) AS cases, CAST(sum(new_deceased) AS BIGINT) AS deaths,
         CAST(sum(new_recovered) AS BIGINT) AS recovered, max(cumulative_confirmed) AS cum_cases,
         count(*) AS days,
         {ratio_pct('sum(new_deceased)', 'sum(new_confirmed)')} AS cfr_pct,
         {half_up('CAST(sum(new_confirmed) AS DOUBLE) / CAST(count(*) AS DOUBLE)', 0)} AS avg_daily_cases
  FROM clean GROUP BY location_key, country_name, CAST(date_trunc('week', date) AS DATE)
)"""

WEEKLY_ROLLUP_SQL = with_ctes(CLEAN_CTES, WEEKLY_CTE, "SELECT * FROM weekly")
MONTHLY_ROLLUP_SQL = with_ctes(CLEAN_CTES, MONTHLY_CTE, "SELECT * FROM monthly")
QUARTERLY_ROLLUP_SQL = with_ctes(CLEAN_CTES, QUARTERLY_CTE, "SELECT * FROM quarterly")
YEARLY_ROLLUP_SQL = with_ctes(CLEAN_CTES, YEARLY_CTE, "SELECT * FROM yearly")

INCIDENCE_PER_100K_SQL = with_ctes(CLEAN_CTES, MONTHLY_CTE, """
SELECT location_key, country_name, year, month, cases, deaths, population,
       CASE WHEN population > 0 THEN cases / population * 100000 END AS cases_per_100k,
       CASE WHEN population > 0 THEN deaths / population * 100000 END AS deaths_per_100k
FROM monthly LEFT JOIN (SELECT country_code, max(population) AS population FROM population GROUP BY country_code)
  ON country_code = location_key""")

REGION_BY_QUARTER_SQL = with_ctes(CLEAN_CTES, QUARTERLY_CTE, """
SELECT year, quarter, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
FROM quarterly GROUP BY year, quarter""")

REGION_BY_YEAR_SQL = with_ctes(CLEAN_CTES, YEARLY_CTE, f"""
SELECT year, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
       {sql_exact_mean('cfr_pct', 3)} AS avg_cfr_pct
FROM yearly GROUP BY year""")

COUNTRY_TOTALS_SQL = with_ctes(CLEAN_CTES, YEARLY_CTE, f"""
SELECT country_name, cases, deaths, cum_cases,
       CASE WHEN cases <> 0 THEN {half_up('CAST(deaths AS DOUBLE) / CAST(cases AS DOUBLE) * 100', 3)} END
         AS cfr_pct
FROM (SELECT location_key, country_name, CAST(sum(cases) AS BIGINT) AS cases,
             CAST(sum(deaths) AS BIGINT) AS deaths, max(cum_cases) AS cum_cases
      FROM yearly GROUP BY location_key, country_name)""")

MONTHLY_SERIES_SQL = with_ctes(CLEAN_CTES, MONTHLY_CTE, """
SELECT location_key, year, month, cases, deaths, cfr_pct, avg_daily_cases
FROM monthly WHERE location_key IN ('VN', 'ID')""")

QUARTERLY_SERIES_SQL = with_ctes(CLEAN_CTES, QUARTERLY_CTE, """
SELECT year, quarter, cases, deaths, cfr_pct FROM quarterly WHERE location_key = 'VN'""")

YEARLY_SERIES_SQL = with_ctes(CLEAN_CTES, YEARLY_CTE, """
SELECT location_key, year, cases, deaths, cfr_pct
FROM yearly WHERE location_key IN ('VN', 'ID', 'MY', 'TH', 'PH')""")

TOP_QUARTERS_SQL = with_ctes(CLEAN_CTES, QUARTERLY_CTE, """
SELECT country_name, year, quarter, cases, deaths FROM quarterly
ORDER BY cases DESC, year, quarter, location_key LIMIT 15""")

YEARLY_SUMMARY_SQL = with_ctes(CLEAN_CTES, YEARLY_CTE, """
SELECT year, country_name, cases, deaths, cfr_pct, cum_cases FROM yearly""")

YEARLY_LEADER_SQL = with_ctes(CLEAN_CTES, YEARLY_CTE, """
SELECT year, country_name, cases, cfr_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY cases DESC, location_key) AS pos
  FROM yearly) WHERE pos = 1""")
