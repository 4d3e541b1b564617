"""Profiling and data-quality reports of the raw zone and the clean table.

Each report is one aggregation over one scan: conditional counts
(``count_if``) replace a scan per level or per column, and a fixed list of
output rows is produced by ``inline`` over the single aggregate row, so no
per-column loop runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CLEAN_COLUMNS, DATE, FEED_COLUMNS, KEY, MEASURES
from ..functions import exact_avg, is_country_key, is_district_key, is_province_key, valid_date
from ..functions.sqltext import half_up, valid_day, with_ctes
from ..sources.feed import RAW_CTE
from .cleaning import CLEAN_CTES


def _rows(*structs: Column) -> Column:
    """``inline`` of a literal array of structs: one output row per struct."""
    return F.inline(F.array(*structs))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in order: position, name, Spark type name, column
    count and row count, from one count over the table."""
    fields = df.schema.fields
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        _rows(*entries), F.lit(len(fields)).cast("int").alias("column_count"), "row_count"
    )


def preview(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` clean rows by date, then key (a total order)."""
    return clean.orderBy(DATE, KEY).limit(n)


def describe_columns(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Non-NULL count, mean, sample standard deviation, minimum and maximum
    of the key and the measures, in one aggregation.

    Means use an exact decimal sum; extremes are returned as text, numbers
    as plain decimal integers and the key by code point.
    """
    aggs = [
        F.count(KEY).alias(f"n_{KEY}"),
        F.min(KEY).alias(f"lo_{KEY}"),
        F.max(KEY).alias(f"hi_{KEY}"),
    ]
    for m in measures:
        aggs += [
            F.count(m).alias(f"n_{m}"),
            exact_avg(m).alias(f"mean_{m}"),
            F.stddev_samp(m).alias(f"sd_{m}"),
            F.min(m).cast("string").alias(f"lo_{m}"),
            F.max(m).cast("string").alias(f"hi_{m}"),
        ]
    entries = [
        F.struct(
            F.lit(KEY).alias("column_name"),
            F.col(f"n_{KEY}").alias("non_null"),
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("stddev"),
            F.col(f"lo_{KEY}").alias("min_value"),
            F.col(f"hi_{KEY}").alias("max_value"),
        )
    ] + [
        F.struct(
            F.lit(m).alias("column_name"),
            F.col(f"n_{m}").alias("non_null"),
            F.col(f"mean_{m}").alias("mean"),
            F.col(f"sd_{m}").alias("stddev"),
            F.col(f"lo_{m}").alias("min_value"),
            F.col(f"hi_{m}").alias("max_value"),
        )
        for m in measures
    ]
    return raw.agg(*aggs).select(_rows(*entries))


def date_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest valid day over all levels; invalid texts ignored."""
    day = valid_date(DATE)
    return raw.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def distinct_countries(raw: DataFrame) -> DataFrame:
    """Distinct two-character keys, ascending by code point."""
    return raw.where(is_country_key(KEY)).select(KEY).distinct().orderBy(KEY)


def feed_overview(raw: DataFrame) -> DataFrame:
    """Row count, column count, span of valid days and number of distinct
    two-character keys, in one aggregation."""
    day = valid_date(DATE)
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_distinct(F.when(is_country_key(KEY), F.col(KEY))).alias("country_count"),
    )


def _level_counts() -> list[Column]:
    return [
        F.count_if(is_country_key(KEY)).alias("country_rows"),
        F.count_if(is_province_key(KEY)).alias("province_rows"),
        F.count_if(is_district_key(KEY)).alias("district_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ]


def level_counts(raw: DataFrame) -> DataFrame:
    """Rows at country, province and district level and in total. A key can
    count at two levels or none, so the levels need not add up."""
    return raw.agg(*_level_counts())


def _country_pairs() -> Column:
    # The (date text, key) pair of a country row; a struct is never NULL, so
    # rows with a NULL date still form one pair per key.
    return F.when(is_country_key(KEY), F.struct(F.col(DATE), F.col(KEY)))


def quality_report(raw: DataFrame) -> DataFrame:
    """Level counts and the surplus of country rows over their distinct
    (date text, key) pairs, in one aggregation."""
    return raw.agg(*_level_counts(), F.count_distinct(_country_pairs()).alias("_pairs")).select(
        "country_rows", "province_rows", "district_rows", "total_rows",
        (F.col("country_rows") - F.col("_pairs")).alias("duplicate_surplus"),
    )


def null_profile(df: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Per column: NULL count, share of rows in percent (1 place, NULL on an
    empty input) and whether any NULL occurs."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns
    ]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("null_count"))
        for c in columns
    ]
    return (
        df.agg(*aggs)
        .select(_rows(*entries), "_rows")
        .select(
            "column_name",
            "null_count",
            F.round(F.try_divide(F.col("null_count"), F.col("_rows")) * 100, 1).alias("null_pct"),
            (F.col("null_count") > 0).alias("has_nulls"),
        )
    )


def country_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose key has exactly two characters, copies included."""
    return raw.where(is_country_key(KEY))


def duplicate_count(rows: DataFrame, keys: Sequence[str] = (DATE, KEY)) -> DataFrame:
    """Rows minus distinct ``keys`` tuples; NULLs compare equal."""
    pair = F.struct(*[F.col(k) for k in keys])
    return rows.agg((F.count(F.lit(1)) - F.count_distinct(pair)).alias("surplus"))


def duplicate_keys(rows: DataFrame, keys: Sequence[str] = (DATE, KEY)) -> DataFrame:
    """Each ``keys`` tuple occurring more than once, with its copies."""
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .orderBy(F.desc("copies"), *keys)
    )


def raw_country_totals(rows: DataFrame) -> DataFrame:
    """Per country key, before deduplication and with NULL counts as 0: rows
    with a date text, summed new cases and deaths, highest running total."""
    filled = rows.fillna(0, subset=list(MEASURES))
    return (
        filled.groupBy(KEY)
        .agg(
            F.count(DATE).alias("days"),
            F.sum("new_confirmed").alias("cases"),
            F.sum("new_deceased").alias("deaths"),
            F.max("cumulative_confirmed").alias("cum_cases"),
        )
        .orderBy(F.desc("cases"), KEY)
    )


FUNNEL_STEPS = ("raw", "country_level", "has_keys", "deduplicated", "filled")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, rows removed by it and the share
    of the raw zone removed so far, from one aggregation over the raw zone."""
    day = valid_date(DATE)
    country = is_country_key(KEY)
    kept = country & day.isNotNull() & F.col(KEY).isNotNull()
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(country).alias("country_level"),
        F.count_if(kept).alias("has_keys"),
        F.count_distinct(F.when(kept, F.struct(day.alias("d"), F.col(KEY)))).alias("deduplicated"),
    )
    sequence = ["raw", "country_level", "has_keys", "deduplicated", "deduplicated"]
    entries = []
    for i, (step, source) in enumerate(zip(FUNNEL_STEPS, sequence)):
        previous = F.col(sequence[i - 1]) if i else F.col(source)
        entries.append(
            F.struct(
                F.lit(step).alias("step"),
                F.col(source).alias("rows_left"),
                (previous - F.col(source)).alias("rows_removed"),
            )
        )
    return counts.select(_rows(*entries), "raw").select(
        "step",
        "rows_left",
        "rows_removed",
        F.round(F.try_divide(F.col("raw") - F.col("rows_left"), F.col("raw")) * 100, 1)
        .alias("total_removed_pct"),
    )


def check_not_null(clean: DataFrame,
                   columns: Sequence[str] = (DATE, KEY, "new_confirmed", "new_deceased")) -> DataFrame:
    """Post-clean NULL check: reports, never raises."""
    missing = [c for c in columns if c not in CLEAN_COLUMNS and c not in clean.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("null_count"))
        for c in columns
    ]
    return clean.agg(*aggs).select(_rows(*entries)).withColumn("passed", F.col("null_count") == 0)


# Plain-SQL statements (DuckDB, over the input tables) of the profiling and
# quality reports; the tests compare each job with its statement.

_COUNTRY = "length(location_key) = 2"
_PARTS = "len(string_split(location_key, '_'))"
_DAY = valid_day("date")
_PAIRS = f"(SELECT count(*) FROM (SELECT DISTINCT date, location_key FROM raw WHERE {_COUNTRY}))"
_LEVELS = f"""count(*) FILTER (WHERE {_COUNTRY}) AS country_rows,
       count(*) FILTER (WHERE {_PARTS} = 2) AS province_rows,
       count(*) FILTER (WHERE {_PARTS} = 3) AS district_rows,
       count(*) AS total_rows"""

FEED_OVERVIEW_SQL = with_ctes(RAW_CTE, f"""
SELECT count(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       min({_DAY}) AS first_date, max({_DAY}) AS last_date,
       count(DISTINCT CASE WHEN {_COUNTRY} THEN location_key END) AS country_count
FROM raw""")

QUALITY_REPORT_SQL = with_ctes(RAW_CTE, f"""
SELECT {_LEVELS}, count(*) FILTER (WHERE {_COUNTRY}) - {_PAIRS} AS duplicate_surplus
FROM raw""")

LEVEL_COUNTS_SQL = with_ctes(RAW_CTE, f"SELECT {_LEVELS} FROM raw")

TABLE_SHAPE_SQL = with_ctes(RAW_CTE, """
SELECT CAST(t.position AS INTEGER) AS position, t.column_name, t.data_type,
       CAST(10 AS INTEGER) AS column_count, s.row_count
FROM (VALUES (1, 'date', 'string'), (2, 'location_key', 'string'),
             (3, 'new_confirmed', 'bigint'), (4, 'new_deceased', 'bigint'),
             (5, 'new_recovered', 'bigint'), (6, 'new_tested', 'bigint'),
             (7, 'cumulative_confirmed', 'bigint'), (8, 'cumulative_deceased', 'bigint'),
             (9, 'cumulative_recovered', 'bigint'), (10, 'cumulative_tested', 'bigint'))
       AS t(position, column_name, data_type),
     (SELECT count(*) AS row_count FROM raw) AS s""")

PREVIEW_SQL = with_ctes(CLEAN_CTES, "SELECT * FROM clean ORDER BY date, location_key LIMIT 10")

DESCRIBE_COLUMNS_SQL = with_ctes(RAW_CTE, "\nUNION ALL\n".join(
    ["""SELECT 'location_key' AS column_name, count(location_key) AS non_null,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       min(location_key) AS min_value, max(location_key) AS max_value FROM raw"""]
    + [f"""SELECT '{m}', count({m}), avg({m}), stddev_samp({m}),
       CAST(min({m}) AS VARCHAR), CAST(max({m}) AS VARCHAR) FROM raw""" for m in MEASURES]))

DATE_RANGE_SQL = with_ctes(RAW_CTE, f"SELECT min({_DAY}) AS first_date, max({_DAY}) AS last_date FROM raw")

DISTINCT_COUNTRIES_SQL = with_ctes(RAW_CTE, f"""
SELECT DISTINCT location_key FROM raw WHERE {_COUNTRY} ORDER BY location_key""")

NULL_PROFILE_SQL = with_ctes(RAW_CTE, f"country AS (SELECT * FROM raw WHERE {_COUNTRY})", "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN {half_up(f'CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100', 1)} END AS null_pct,
       count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_nulls FROM country""" for c in FEED_COLUMNS))

DUPLICATE_COUNT_SQL = with_ctes(RAW_CTE, f"""
SELECT count(*) - {_PAIRS} AS surplus FROM raw WHERE {_COUNTRY}""")

DUPLICATE_KEYS_SQL = with_ctes(RAW_CTE, f"""
SELECT date, location_key, count(*) AS copies FROM raw WHERE {_COUNTRY}
GROUP BY date, location_key HAVING count(*) > 1""")

RAW_COUNTRY_TOTALS_SQL = with_ctes(RAW_CTE, f"""
SELECT location_key, count(date) AS days,
       CAST(sum(coalesce(new_confirmed, 0)) AS BIGINT) AS cases,
       CAST(sum(coalesce(new_deceased, 0)) AS BIGINT) AS deaths,
       max(coalesce(cumulative_confirmed, 0)) AS cum_cases
FROM raw WHERE {_COUNTRY} GROUP BY location_key""")

CLEANING_FUNNEL_SQL = with_ctes(RAW_CTE, f"""counts AS (
  SELECT count(*) AS raw,
         count(*) FILTER (WHERE {_COUNTRY}) AS country_level,
         count(*) FILTER (WHERE {_COUNTRY} AND {_DAY} IS NOT NULL AND location_key IS NOT NULL) AS has_keys,
         (SELECT count(*) FROM (SELECT DISTINCT {_DAY}, location_key FROM raw
           WHERE {_COUNTRY} AND {_DAY} IS NOT NULL AND location_key IS NOT NULL)) AS deduplicated
  FROM raw
),
steps AS (
  SELECT 1 AS i, 'raw' AS step, raw AS rows_left, raw AS prev, raw FROM counts
  UNION ALL SELECT 2, 'country_level', country_level, raw, raw FROM counts
  UNION ALL SELECT 3, 'has_keys', has_keys, country_level, raw FROM counts
  UNION ALL SELECT 4, 'deduplicated', deduplicated, has_keys, raw FROM counts
  UNION ALL SELECT 5, 'filled', deduplicated, deduplicated, raw FROM counts
)""", f"""SELECT step, rows_left, prev - rows_left AS rows_removed,
       CASE WHEN raw > 0 THEN {half_up('CAST(raw - rows_left AS DOUBLE) / CAST(raw AS DOUBLE) * 100', 1)} END
         AS total_removed_pct
FROM steps""")

CHECK_NOT_NULL_SQL = with_ctes(CLEAN_CTES, "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM clean"""
    for c in (DATE, KEY, "new_confirmed", "new_deceased")))
