"""Cleaning: from raw feed rows to the clean location-by-day table.

Steps, each a ``DataFrame -> DataFrame`` function:

1. keep the wanted level (country keys by default),
2. parse the day strictly, so malformed or impossible days become NULL,
3. drop rows without a day or key,
4. keep one row per day and key (the one first in measure order),
5. replace NULL measures by 0 (negative corrections stay),
6. attach the country name, 7. add year, month and quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CLEAN_COLUMNS, DATE, KEY, MEASURES
from ..functions import best_row, country_prefix, is_country_key, key_parts, valid_date
from ..functions.sqltext import valid_day, with_ctes
from ..sources.feed import region_codes


def level_condition(key: Column | str, level: str) -> Column:
    """Whether a key is of one level: ``country`` (two characters),
    ``province`` (two ``_``-separated parts) or ``district`` (three parts)."""
    if level == "country":
        return is_country_key(key)
    return key_parts(key) == {"province": 2, "district": 3}[level]


def filter_level(df: DataFrame, level: str = "country") -> DataFrame:
    """Rows of one key level (see :func:`level_condition`)."""
    return df.where(level_condition(KEY, level))


def parse_dates(df: DataFrame) -> DataFrame:
    """``date`` as a DateType column; invalid texts become NULL."""
    return df.withColumn(DATE, valid_date(DATE))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = (DATE, KEY)) -> DataFrame:
    return df.dropna(subset=list(keys))


def deduplicate(df: DataFrame, keys: Sequence[str] = (DATE, KEY),
                measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per ``keys``: the first when ordered by ``measures``, each
    descending with NULLs last. Conflicting revisions thus resolve the same
    way on every run and every partitioning.

    Columns other than keys and measures must be functions of the keys;
    they are carried as extra grouping columns. Callers that need only the
    first measure can leave out the others: the chosen row has its maximum,
    which a task finds by hashing, without sorting its rows.
    """
    carried = [c for c in df.columns if c not in set(keys) | set(measures)]
    group = list(keys) + carried
    if len(measures) == 1:
        return df.groupBy(*group).agg(F.max(measures[0]).alias(measures[0]))
    return (
        df.groupBy(*group)
        .agg(best_row(measures).alias("_best"))
        .select(*group, *[F.col(f"_best.{m}").alias(m) for m in measures])
    )


def fill_measures(df: DataFrame, cols: Sequence[str] = MEASURES, value: int = 0) -> DataFrame:
    return df.fillna(value, subset=list(cols))


def add_calendar(df: DataFrame) -> DataFrame:
    """Integer ``year`` and ``month`` and the string quarter ``Q1``..``Q4``."""
    return (
        df.withColumn("year", F.year(DATE))
        .withColumn("month", F.month(DATE))
        .withColumn("quarter", F.concat(F.lit("Q"), F.quarter(DATE).cast("string")))
    )


def scope_keys(feed: DataFrame, countries: DataFrame, level: str | Sequence[str] = "country") -> DataFrame:
    """Feed rows of one level (or several) whose key belongs to an in-scope
    country, with ``country_name`` attached.

    Country keys must equal a code exactly; province and district keys must
    begin with a code followed by ``_`` and have two or three parts. The
    country list is broadcast when the planner measures it small, so this is
    a map-side join.
    """
    codes = region_codes(countries)
    if level == "country":
        return feed.join(codes, feed[KEY] == codes["country_code"], "inner").drop("country_code")
    levels = [level] if isinstance(level, str) else list(level)
    key = feed[KEY]
    wanted = None
    for lv in levels:
        cond = is_country_key(key) if lv == "country" else (
            (F.substring(key, 3, 1) == F.lit("_")) & level_condition(key, lv)
        )
        wanted = cond if wanted is None else wanted | cond
    rows = feed.where(wanted)
    return rows.join(codes, country_prefix(rows[KEY]) == codes["country_code"], "inner").drop("country_code")


def reported_rows(feed: DataFrame, countries: DataFrame, level: str | Sequence[str] = "country") -> DataFrame:
    """One row per valid date and key of a level, measures as reported: those
    missing are still NULL."""
    return deduplicate(drop_null_keys(parse_dates(scope_keys(feed, countries, level))))


def clean_level(feed: DataFrame, countries: DataFrame, level: str | Sequence[str] = "country") -> DataFrame:
    """Clean table of one key level, or of several levels in one pass (see
    the module steps); a key's level follows from the key itself."""
    return add_calendar(fill_measures(reported_rows(feed, countries, level))).select(*CLEAN_COLUMNS)


def clean_feed(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """The clean country-by-day table: one row per ``(date, location_key)`` of
    the in-scope countries, no NULLs, with name and calendar columns."""
    return clean_level(feed, countries, "country")


# Plain-SQL statement of the clean table for DuckDB over the input tables
# ``epidemiology`` and ``countries``; the tests compare clean_feed with it.

def clean_sql_ctes(level: str = "country") -> str:
    """CTEs ``scoped``, ``ranked`` and ``clean`` for one key level."""
    measures = ", ".join(f"e.{m}" for m in MEASURES)
    order = ", ".join(f"{m} DESC NULLS LAST" for m in MEASURES)
    filled = ", ".join(f"coalesce({m}, 0) AS {m}" for m in MEASURES)
    if level == "country":
        join = "e.location_key = c.country_code"
    else:
        parts = {"province": 2, "district": 3}[level]
        join = (
            "substr(e.location_key, 1, 2) = c.country_code "
            "AND substr(e.location_key, 3, 1) = '_' "
            f"AND len(string_split(e.location_key, '_')) = {parts}"
        )
    return f"""scoped AS (
  SELECT {valid_day('e.date')} AS day, e.location_key, {measures}, c.country_name
  FROM epidemiology AS e JOIN countries AS c ON {join} AND c.in_region
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, location_key ORDER BY {order}) AS pos
  FROM scoped WHERE day IS NOT NULL
),
clean AS (
  SELECT day AS date, location_key, {filled}, country_name,
         CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         'Q' || CAST(quarter(day) AS VARCHAR) AS quarter
  FROM ranked WHERE pos = 1
)"""


CLEAN_CTES = clean_sql_ctes("country")
CLEAN_FEED_SQL = with_ctes(CLEAN_CTES, "SELECT * FROM clean")
