"""Feed validation, unknown locations and skew diagnostics.

The feed is the only large input. Each report here first aggregates it by
key (a map-side partial aggregate, so a key holding a third of the rows
ships one partial row per task) and only then joins the small per-key
result with the location index, instead of joining every feed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DATE, FEED_SCHEMA, KEY
from ..functions import country_prefix, valid_date
from ..functions.sqltext import valid_day, with_ctes
from ..sources.feed import region_codes

CLASSIFIED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("reason", T.StringType())])

#: Session setting: files that a task may write side by side; 0 sorts the rows instead.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

REASONS = ("missing_key", "out_of_scope", "missing_date", "bad_date", "unknown_location", "valid")


def _date_state(date: Column) -> Column:
    return (
        F.when(date.isNull(), F.lit("missing_date"))
        .when(valid_date(date).isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )


def _reason(key: Column, in_scope: Column, date_state: Column, known: Column) -> Column:
    """First reason that applies to a feed row, in the fixed order above."""
    return (
        F.when(key.isNull(), F.lit("missing_key"))
        .when(~in_scope, F.lit("out_of_scope"))
        .when(date_state != "ok", date_state)
        .when(~known, F.lit("unknown_location"))
        .otherwise(F.lit("valid"))
    )


def classify_feed(feed: DataFrame, countries: DataFrame, unknown: DataFrame) -> DataFrame:
    """Every feed row with its ``reason``, in one pass over the feed.

    ``unknown`` lists the in-scope keys without an entry in the location index
    (see :func:`orphan_locations`), each once. That list is short, while the
    index grows with the data: stored before it is joined, it is measured
    small by the planner and the feed's rows stay where they are.
    """
    codes = region_codes(countries).select(F.col("country_code").alias("_code")).distinct()
    unlisted = unknown.select(F.col(KEY).alias("_unlisted"))
    joined = (
        feed.join(codes, country_prefix(feed[KEY]) == codes["_code"], "left")
        .join(unlisted, feed[KEY] == unlisted["_unlisted"], "left")
    )
    reason = _reason(
        F.col(KEY), F.col("_code").isNotNull(), _date_state(F.col(DATE)), F.col("_unlisted").isNull(),
    )
    return joined.withColumn("reason", reason).select(*feed.columns, "reason")


def store_classified(classified: DataFrame, path: str) -> dict[str, int]:
    """Replace ``path`` with the valid and the rejected rows, partitioned by
    ``reason``, and return the feed's rows per reason that occurs.

    Rows out of scope are counted in the same pass but not stored.
    ``reason=valid`` holds the valid rows unchanged, the rejection reasons
    form the quarantine. Each task keeps a file open per reason, so it
    needn't sort its rows by reason first.
    """
    counts = Observation("feed_validation")
    counted = classified.observe(counts, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    conf = classified.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, len(REASONS))
    try:
        counted.where(F.col("reason") != "out_of_scope").write.mode("overwrite").partitionBy("reason").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)
    return {reason: n for reason, n in sorted(counts.get.items()) if n}


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    """The stored valid and rejected rows; readers filtering on ``reason``
    read only that reason's folder."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(path)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected rows, with reason."""
    return classified.where(F.col("reason") != "valid")


def valid_rows(classified: DataFrame) -> DataFrame:
    """Valid rows, unchanged."""
    return classified.where(F.col("reason") == "valid").drop("reason")


def orphan_locations(feed: DataFrame, countries: DataFrame, locations: DataFrame) -> DataFrame:
    """In-scope feed keys that the location index does not list exactly, with
    their feed rows (copies included)."""
    codes = region_codes(countries).select("country_code")
    per_key = (
        feed.where(F.col(KEY).isNotNull())
        .join(codes, country_prefix(feed[KEY]) == codes["country_code"], "left_semi")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = locations.select(KEY)
    return per_key.join(listed, on=KEY, how="left_anti").orderBy(F.desc("rows"), KEY)


def hot_keys(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all feed rows (NULL-key rows
    count in the total), with their rows and unrounded share.

    The feed is counted once per key (a partial aggregate per task; NULL
    keys form one group). The total is a scalar subquery summing those
    per-key counts, so it reads the same shuffled aggregate rather than the
    feed again; nothing is gathered in one partition.
    """
    per_key = feed.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    total = per_key.select(F.sum("rows")).scalar()
    # One predicate over the key and the count: it cannot be pushed below
    # the aggregate, so the query and its total share one shuffle.
    hot = F.when(F.col(KEY).isNull(), F.lit(False)).otherwise(F.col("rows") >= total * F.lit(min_share))
    return (
        per_key.where(hot)
        .select(KEY, "rows", (F.col("rows") / total).alias("share"))
        .orderBy(F.desc("rows"), KEY)
    )


def approx_distinct_locations(feed: DataFrame, countries: DataFrame,
                              relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct keys under each in-scope country: keys
    equal to the code or beginning with the code and ``_``. A HyperLogLog++
    sketch per country, merged across tasks; 0 for a code without keys."""
    codes = region_codes(countries).select("country_code")
    key = F.col(KEY)
    under = (F.length(key) == 2) | (F.substring(key, 3, 1) == F.lit("_"))
    per_code = (
        feed.where(key.isNotNull() & under)
        .join(codes, country_prefix(key) == codes["country_code"], "inner")
        .groupBy("country_code")
        .agg(F.approx_count_distinct(KEY, relative_error).alias("_est"))
    )
    return (
        codes.join(per_code, on="country_code", how="left")
        .select("country_code", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("location_count_est"))
        .orderBy("country_code")
    )


# Plain-SQL statements (DuckDB, over the input tables); the tests compare
# each job with its statement.

_IN_SCOPE = "substr(location_key, 1, 2) IN (SELECT country_code FROM countries WHERE in_region)"

CLASSIFIED_CTE = f"""classified AS (
  SELECT e.*, CASE
    WHEN e.location_key IS NULL THEN 'missing_key'
    WHEN substr(e.location_key, 1, 2) NOT IN (SELECT country_code FROM countries WHERE in_region)
      THEN 'out_of_scope'
    WHEN e.date IS NULL THEN 'missing_date'
    WHEN {valid_day('e.date')} IS NULL THEN 'bad_date'
    WHEN e.location_key NOT IN (SELECT location_key FROM locations) THEN 'unknown_location'
    ELSE 'valid' END AS reason
  FROM epidemiology AS e)"""

FEED_VALIDATION_SQL = with_ctes(CLASSIFIED_CTE, "SELECT reason, count(*) AS rows FROM classified GROUP BY reason")

QUARANTINED_ROWS_SQL = with_ctes(
    CLASSIFIED_CTE, "SELECT * FROM classified WHERE reason NOT IN ('valid', 'out_of_scope')")

ORPHAN_LOCATIONS_SQL = f"""
SELECT location_key, count(*) AS rows FROM epidemiology
WHERE location_key IS NOT NULL AND {_IN_SCOPE}
  AND location_key NOT IN (SELECT location_key FROM locations)
GROUP BY location_key"""

HOT_KEYS_SQL = with_ctes(
    "total AS (SELECT count(*) AS n FROM epidemiology)",
    """SELECT location_key, count(*) AS rows, count(*) / (SELECT CAST(n AS DOUBLE) FROM total) AS share
FROM epidemiology WHERE location_key IS NOT NULL GROUP BY location_key
HAVING count(*) >= 0.01 * (SELECT n FROM total)""")
