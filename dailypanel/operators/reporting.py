"""How countries report: late days, gap-free series, tests, and when cases
first reached each location.

Dates outside ``FIRST_DAY`` to ``LAST_DAY`` are mistyped in such feeds and
left out of the series. Windows run over the clean table, one row per key and
day, so a partition is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DATE, KEY
from ..functions import valid_date
from ..functions.sqltext import valid_day, with_ctes
from ..sources.feed import region_codes
from .cleaning import CLEAN_CTES, reported_rows

FIRST_DAY = "2020-01-01"
LAST_DAY = "2022-12-31"


def with_covered_days(clean: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Clean rows of the period with ``covered_days``: the row's own day and
    the silent days directly before it; a key's first row covers one day."""
    before = F.lag(DATE).over(Window.partitionBy(KEY).orderBy(DATE))
    period = clean.where(F.col(DATE).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return period.withColumn("covered_days", F.coalesce(F.datediff(DATE, before), F.lit(1)))


def reporting_delay_profile(clean: DataFrame) -> DataFrame:
    """Per key, the share of reports that follow a silent stretch and the
    share of cases that these catch-up reports hold."""
    late = F.col("covered_days") > 1
    totals = with_covered_days(clean).groupBy(KEY, "country_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(late).alias("late_days"),
        F.sum(F.col("covered_days") - 1).alias("silent_days"),
        F.sum(F.when(late, F.col("new_confirmed")).otherwise(0)).alias("catch_up_cases"),
        F.sum("new_confirmed").alias("_cases"),
    )
    return totals.select(
        KEY, "country_name", "days", "late_days", (F.col("late_days") / F.col("days") * 100).alias("late_pct"),
        "silent_days", "catch_up_cases",
        F.when(F.col("_cases") > 0, F.col("catch_up_cases") / F.col("_cases") * 100).alias("catch_up_pct"),
    )


def gap_free_daily_series(clean: DataFrame) -> DataFrame:
    """A row per key and calendar day from its first to its last report, each
    report spread evenly over the days it covers, so sums stay the same."""
    covered = with_covered_days(clean)
    back = F.explode(F.sequence(F.lit(0), F.col("covered_days") - 1))
    return covered.withColumn("_back", back).select(
        KEY, F.date_sub(DATE, F.col("_back")).alias(DATE),
        (F.col("new_confirmed") / F.col("covered_days")).alias("cases"),
        (F.col("new_deceased") / F.col("covered_days")).alias("deaths"),
        "covered_days", (F.col("_back") == 0).alias("reported"),
    )


def test_positivity(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly share of tests that were positive, over the days on which a
    country reported both cases and tests; NULL where it reported no tests."""
    usable = F.col("new_confirmed").isNotNull() & F.col("new_tested").isNotNull()
    monthly = reported_rows(feed, countries).groupBy(
        KEY, "country_name", F.year(DATE).alias("year"), F.month(DATE).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(usable).alias("tested_days"),
        F.sum(F.when(usable, F.col("new_confirmed")).otherwise(0)).alias("cases"),
        F.sum(F.when(usable, F.col("new_tested")).otherwise(0)).alias("tested"),
    )
    return monthly.withColumn("positivity_pct", F.when(F.col("tested") > 0, F.col("cases") / F.col("tested") * 100))


def epidemic_arrival(feed: DataFrame, countries: DataFrame, locations: DataFrame,
                     first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """The first day with cases of every in-scope location and how many days
    after its country's first that was. The feed is reduced to one row per key
    before it meets the location index."""
    day = valid_date(DATE)
    first = (
        feed.where((F.col("new_confirmed") > 0) & day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        .groupBy(KEY).agg(F.min(day).alias("first_case_date"))
    )
    listed = locations.join(region_codes(countries).select("country_code"), "country_code", "left_semi")
    country_first = F.min("first_case_date").over(Window.partitionBy("country_code"))
    return listed.join(first, KEY, "left").select(
        KEY, "country_code", "location_name", "aggregation_level", "first_case_date",
        F.datediff("first_case_date", country_first).alias("days_after_country"),
    )


# Plain-SQL statements (DuckDB, over the input tables); the tests compare
# each job with its statement.

_PERIOD = f"BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"

COVERED_CTE = f"""covered AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY location_key ORDER BY date), 1) AS covered_days
  FROM clean WHERE date {_PERIOD})"""

REPORTING_DELAY_PROFILE_SQL = with_ctes(CLEAN_CTES, COVERED_CTE, """
SELECT location_key, country_name, count(*) AS days, count(*) FILTER (covered_days > 1) AS late_days,
  count(*) FILTER (covered_days > 1) / count(*) * 100 AS late_pct,
  max(date) - min(date) + 1 - count(*) AS silent_days,
  coalesce(sum(new_confirmed) FILTER (covered_days > 1), 0) AS catch_up_cases,
  CASE WHEN sum(new_confirmed) > 0
    THEN coalesce(sum(new_confirmed) FILTER (covered_days > 1), 0) / sum(new_confirmed) * 100 END AS catch_up_pct
FROM covered GROUP BY location_key, country_name""")

GAP_FREE_DAILY_SERIES_SQL = with_ctes(CLEAN_CTES, COVERED_CTE, """
days AS (
  SELECT location_key, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM covered GROUP BY location_key)""", """
SELECT d.location_key, d.date, c.new_confirmed / c.covered_days AS cases, c.new_deceased / c.covered_days AS deaths,
  CAST(c.covered_days AS INTEGER) AS covered_days, c.date = d.date AS reported
FROM days AS d JOIN covered AS c
  ON c.location_key = d.location_key AND d.date <= c.date AND d.date > c.date - CAST(c.covered_days AS INTEGER)""")

TEST_POSITIVITY_SQL = with_ctes(CLEAN_CTES, """
usable AS (
  SELECT *, new_confirmed IS NOT NULL AND new_tested IS NOT NULL AS usable FROM ranked WHERE pos = 1)""", """
SELECT location_key, country_name, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
  count(*) AS days, count(*) FILTER (usable) AS tested_days,
  coalesce(sum(new_confirmed) FILTER (usable), 0) AS cases, coalesce(sum(new_tested) FILTER (usable), 0) AS tested,
  CASE WHEN sum(new_tested) FILTER (usable) > 0
    THEN sum(new_confirmed) FILTER (usable) / sum(new_tested) FILTER (usable) * 100 END AS positivity_pct
FROM usable GROUP BY ALL""")

EPIDEMIC_ARRIVAL_SQL = with_ctes(f"""
arrival AS (
  SELECT l.location_key, l.country_code, l.location_name, l.aggregation_level, min({valid_day('e.date')}) AS first_case_date
  FROM locations AS l LEFT JOIN epidemiology AS e
    ON e.location_key = l.location_key AND e.new_confirmed > 0 AND ({valid_day('e.date')}) {_PERIOD}
  WHERE l.country_code IN (SELECT country_code FROM countries WHERE in_region)
  GROUP BY ALL)""", """
SELECT *, CAST(first_case_date - min(first_case_date) OVER (PARTITION BY country_code) AS INTEGER) AS days_after_country
FROM arrival""")
