"""Sub-national rollups and the checks that tie the levels and periods
together.

The province and district series are cleaned by exactly the rules of the
country table and rolled up by the same monthly aggregation. The checks
compare small aggregated tables, so each join moves one row per group,
never a feed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DATE, KEY
from ..functions import country_prefix, is_country_key
from ..functions.sqltext import with_ctes
from .cleaning import (
    add_calendar,
    clean_level,
    clean_sql_ctes,
    deduplicate,
    drop_null_keys,
    fill_measures,
    parse_dates,
    scope_keys,
)
from .rollups import MONTHLY_CTE, monthly_rollup


def province_monthly_rollup(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly rollup of province keys (``CC_P``) of in-scope countries."""
    return monthly_rollup(clean_level(feed, countries, "province"))


def district_monthly_rollup(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly rollup of district keys (``CC_P_D``) of in-scope countries."""
    return monthly_rollup(clean_level(feed, countries, "district"))


def reconcile_levels(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Country monthly cases next to the sum over the country's provinces.

    Country and province rows are cleaned together (one scan, one
    deduplication), by the rules of the monthly tables but for cases alone. One
    aggregate per country and month then sums the country's days and those of
    its provinces side by side. A side without rows sums to NULL, as the full
    join of the two tables would leave it, and no join is needed.
    """
    cases = feed.select(DATE, KEY, "new_confirmed")
    scoped = drop_null_keys(parse_dates(scope_keys(cases, countries, ("country", "province")))).drop("country_name")
    daily = add_calendar(fill_measures(deduplicate(scoped, measures=["new_confirmed"]), ["new_confirmed"]))
    is_country = is_country_key(KEY)
    sums = daily.groupBy(country_prefix(KEY).alias(KEY), "year", "month").agg(
        F.sum(F.when(is_country, F.col("new_confirmed"))).alias("country_cases"),
        F.sum(F.when(~is_country, F.col("new_confirmed"))).alias("province_cases"),
    )
    return sums.select(
        KEY, "year", "month", "country_cases", "province_cases",
        (F.col("country_cases") - F.col("province_cases")).alias("difference"),
    )


def rollup_consistency(monthly: DataFrame, quarterly: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per key and year: case totals of the months, of the quarters and of
    the yearly row, and whether all three agree."""
    by_month = monthly.groupBy(KEY, "year").agg(F.sum("cases").alias("monthly_cases"))
    by_quarter = quarterly.groupBy(KEY, "year").agg(F.sum("cases").alias("quarterly_cases"))
    out = (
        yearly.select(KEY, "year", F.col("cases").alias("yearly_cases"))
        .join(by_month, on=[KEY, "year"], how="left")
        .join(by_quarter, on=[KEY, "year"], how="left")
    )
    agree = (F.col("monthly_cases") == F.col("yearly_cases")) & (
        F.col("quarterly_cases") == F.col("yearly_cases")
    )
    return out.select(
        KEY, "year", "monthly_cases", "quarterly_cases", "yearly_cases",
        F.coalesce(agree, F.lit(False)).alias("consistent"),
    )


def cumulative_consistency(clean: DataFrame) -> DataFrame:
    """Clean days whose running case total is below that of the key's
    previous clean day.

    The window partitions by key: the clean table holds one row per key and
    day, so a partition is one series of at most a few thousand days.
    """
    w = Window.partitionBy(KEY).orderBy(DATE)
    prev = clean.select(
        KEY, DATE, "cumulative_confirmed",
        F.lag("cumulative_confirmed").over(w).alias("prev_cumulative"),
    )
    return prev.where(F.col("cumulative_confirmed") < F.col("prev_cumulative")).select(
        KEY, DATE, "prev_cumulative", "cumulative_confirmed"
    )


# Plain-SQL statements (DuckDB, over the input tables); the tests compare
# each job with its statement.

PROVINCE_MONTHLY_ROLLUP_SQL = with_ctes(clean_sql_ctes("province"), MONTHLY_CTE, "SELECT * FROM monthly")
DISTRICT_MONTHLY_ROLLUP_SQL = with_ctes(clean_sql_ctes("district"), MONTHLY_CTE, "SELECT * FROM monthly")

_PROVINCE_MONTHLY_CTE = "province_monthly AS (" + with_ctes(
    clean_sql_ctes("province"), MONTHLY_CTE, "SELECT * FROM monthly") + ")"
_COUNTRY_MONTHLY_CTE = "country_monthly AS (" + with_ctes(
    clean_sql_ctes("country"), MONTHLY_CTE, "SELECT * FROM monthly") + ")"

LOCATION_RECONCILIATION_SQL = with_ctes(
    _PROVINCE_MONTHLY_CTE,
    _COUNTRY_MONTHLY_CTE,
    """p AS (SELECT substr(location_key, 1, 2) AS location_key, year, month,
               CAST(sum(cases) AS BIGINT) AS province_cases
        FROM province_monthly GROUP BY 1, 2, 3)""",
    """SELECT coalesce(c.location_key, p.location_key) AS location_key,
       coalesce(c.year, p.year) AS year, coalesce(c.month, p.month) AS month,
       c.cases AS country_cases, p.province_cases,
       c.cases - p.province_cases AS difference
FROM country_monthly AS c FULL OUTER JOIN p
  ON c.location_key = p.location_key AND c.year = p.year AND c.month = p.month""",
)

CUMULATIVE_CONSISTENCY_SQL = with_ctes(
    clean_sql_ctes("country"),
    """prev AS (SELECT location_key, date, cumulative_confirmed,
       lag(cumulative_confirmed) OVER (PARTITION BY location_key ORDER BY date) AS prev_cumulative
     FROM clean)""",
    """SELECT location_key, date, prev_cumulative, cumulative_confirmed FROM prev
WHERE cumulative_confirmed < prev_cumulative""",
)
