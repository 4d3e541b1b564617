"""Repair of feed rows that validation rejects, and likely meanings of keys
that the location index doesn't know."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DATE, KEY, MEASURES
from ..functions import country_prefix, valid_date
from ..functions.sqltext import valid_day, with_ctes
from ..sources.feed import region_codes

#: Year, month and day in the orders and with the separators that senders use.
YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})$"
DAY_FIRST = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})$"
UNSEPARATED = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
TIME_SUFFIX = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def repaired_date(text: Column) -> Column:
    """The day that a misformatted date text names, else NULL.

    Surrounding spaces and a time of day are dropped. What is left may be
    year-month-day or day-month-year, separated by ``-`` or ``/``, or
    ``yyyymmdd``. Impossible days stay unrepaired.
    """
    text = F.regexp_replace(F.trim(text), TIME_SUFFIX, "")

    def day(pattern: str, year: int, month: int, day: int) -> Column:
        part = lambda group, width: F.lpad(F.regexp_extract(text, pattern, group), width, "0")
        return F.when(text.rlike(pattern), F.concat_ws("-", part(year, 4), part(month, 2), part(day, 2)))

    return valid_date(F.coalesce(day(YEAR_FIRST, 1, 3, 4), day(DAY_FIRST, 4, 3, 1), day(UNSEPARATED, 1, 2, 3)))


def repaired_key(key: Column) -> Column:
    """A key without surrounding spaces and trailing ``_``, in upper case."""
    return F.translate(F.rtrim(F.trim(key), F.lit("_")), string.ascii_lowercase, string.ascii_uppercase)


def _listed_in_scope(countries: DataFrame, locations: DataFrame) -> DataFrame:
    codes = region_codes(countries).select("country_code").distinct()
    listed = locations.select(F.col(KEY).alias("_listed")).distinct()
    return listed.join(codes, country_prefix(F.col("_listed")) == F.col("country_code"), "left_semi")


def misspelt_keys(feed: DataFrame, countries: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct feed keys that aren't listed as given but, once repaired, name
    a listed location in scope: ``given_key`` and the repaired ``_key``."""
    keys = feed.select(F.col(KEY).alias("given_key")).where("given_key IS NOT NULL").distinct()
    unlisted = keys.join(locations.select(F.col(KEY).alias("given_key")), "given_key", "left_anti")
    fixed = unlisted.withColumn("_key", repaired_key(F.col("given_key")))
    return fixed.join(_listed_in_scope(countries, locations), F.col("_key") == F.col("_listed"), "left_semi")


def rejected_row_repair(feed: DataFrame, countries: DataFrame, locations: DataFrame,
                        misspelt: DataFrame | None = None) -> DataFrame:
    """Feed rows that validation rejects as given but accepts once their date
    or key is written as it should be, copies included.

    The repaired values come with the texts given. ``misspelt`` may bring the
    stored result of :func:`misspelt_keys`: the planner then knows how short
    it is, and the feed's rows stay where they are. Only rows with such a key
    or without an exact date are repaired and looked up in the index.
    """
    if misspelt is None:
        misspelt = misspelt_keys(feed, countries, locations)
    rows = feed.withColumnsRenamed({KEY: "given_key", DATE: "given_date"}).join(misspelt, "given_key", "left")
    # One condition over both sides of the join, so that valid rows never reach the date's repair.
    rejected = F.col("_key").isNotNull() | valid_date("given_date").isNull()
    day = F.when(rejected, repaired_date(F.col("given_date")))
    repaired = rows.where(day.isNotNull()).select(
        day.alias(DATE), F.coalesce("_key", "given_key").alias(KEY), "given_date", "given_key", *MEASURES
    )
    return repaired.join(_listed_in_scope(countries, locations), F.col(KEY) == F.col("_listed"), "left_semi")


def _one_less(texts: Column) -> Column:
    """All texts that deleting one character of one of ``texts`` leaves."""
    return F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    )))


def shortened(key: Column, deletions: int) -> Column:
    """The key and what deleting up to so many of its characters leaves.

    Two texts within so many edits of each other have one of these in common.
    """
    found = last = F.array(key)
    for _ in range(deletions):
        last = F.array_distinct(_one_less(F.filter(last, lambda t: F.length(t) > 0)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def _near_pairs(orphans: DataFrame, listed: DataFrame, distance: int) -> DataFrame:
    """``orphans`` with the listed keys within ``distance`` edits added to
    ``_near``, for those whose ``_near`` is still empty.

    The index holds many shortened texts per listed key, far more than its few
    columns suggest to the planner, so it is shuffled and never broadcast.
    """
    index = listed.select("matched_key", F.explode_outer(shortened(F.col("matched_key"), distance)).alias("_short"))
    # Run-on keys are longer than any listed one could become.
    longest = listed.select(F.max(F.length("matched_key"))).scalar()
    open_key = (F.size("_near") == 0) & (F.length(KEY) <= longest + distance)
    short = F.when(open_key, shortened(F.col(KEY), distance)).otherwise(F.array(KEY))
    pairs = orphans.select("*", F.explode_outer(short).alias("_short")).select(
        "*", F.xxhash64("_short").alias("_hash")
    ).drop("_short").join(
        index.select("matched_key", F.xxhash64("_short").alias("_hash")).hint("merge"), "_hash", "left"
    )
    edits = F.levenshtein(KEY, "matched_key", distance)  # -1 beyond the distance
    near = F.when(edits >= 0, F.struct(edits.alias("distance"), "matched_key"))
    return pairs.groupBy(KEY, "rows").agg(F.array_union(F.any_value("_near"), F.collect_set(near)).alias("_near"))


def orphan_location_matches(feed: DataFrame, locations: DataFrame, max_distance: int = 2) -> DataFrame:
    """Feed keys that the index doesn't list, with the listed keys closest to
    them by edits of single characters.

    All listed keys at the smallest distance appear, if it is at most
    ``max_distance``; otherwise one row with NULL. ``rows`` counts the key's feed
    rows and ``candidates`` its matches. Keys meet only where deleting a few
    characters makes them equal, so not all are compared with all, and keys
    with a match at one edit aren't compared at two.
    """
    # Keys are few bytes but much work each: all cores take part.
    tasks = feed.sparkSession.sparkContext.defaultParallelism
    orphans = feed.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count("*").alias("rows")).join(
        locations.select(KEY), KEY, "left_anti"
    )
    listed = locations.select(F.col(KEY).alias("matched_key")).distinct().repartition(tasks, "matched_key")
    found = orphans.repartition(tasks, KEY).withColumn(
        "_near", F.array().cast("array<struct<distance:int,matched_key:string>>")
    )
    for distance in range(1, max_distance + 1):
        found = _near_pairs(found, listed, distance)
    closest = F.filter("_near", lambda pair: pair["distance"] == F.array_min("_near")["distance"])
    return found.withColumn("_near", closest).select(
        KEY, "rows", F.size("_near").cast("long").alias("candidates"), F.explode_outer("_near").alias("_pair")
    ).select(KEY, "_pair.matched_key", "_pair.distance", "rows", "candidates")


# Plain-SQL statements (DuckDB, over the input tables) for the tests.

_TEXT = f"regexp_replace(trim(date), '{TIME_SUFFIX}', '')"
_PARTS = f"string_split(replace({_TEXT}, '/', '-'), '-')"
_UPPER = f"translate(rtrim(trim(location_key), '_'), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
_SCOPE = "(SELECT country_code FROM countries WHERE in_region)"

REJECTED_ROW_REPAIR_SQL = with_ctes(f"""written AS (
  SELECT *, CASE
    WHEN regexp_full_match({_TEXT}, '[0-9]{{8}}')
      THEN concat_ws('-', substr({_TEXT}, 1, 4), substr({_TEXT}, 5, 2), substr({_TEXT}, 7, 2))
    WHEN regexp_full_match({_TEXT}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
      THEN concat_ws('-', {_PARTS}[1], lpad({_PARTS}[2], 2, '0'), lpad({_PARTS}[3], 2, '0'))
    WHEN regexp_full_match({_TEXT}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}|[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
      THEN concat_ws('-', {_PARTS}[3], lpad({_PARTS}[2], 2, '0'), lpad({_PARTS}[1], 2, '0')) END AS day_text,
    CASE WHEN location_key IN (SELECT location_key FROM locations) THEN location_key ELSE {_UPPER} END AS new_key
  FROM epidemiology)""", f"""
SELECT {valid_day('day_text')} AS date, new_key AS location_key, date AS given_date, location_key AS given_key,
  {', '.join(MEASURES)}
FROM written
WHERE {valid_day('day_text')} IS NOT NULL AND new_key IN (SELECT location_key FROM locations)
  AND substr(new_key, 1, 2) IN {_SCOPE}
  AND NOT (new_key = location_key AND {valid_day('date')} IS NOT NULL)""")

ORPHAN_LOCATION_MATCHES_SQL = with_ctes("""orphans AS (
  SELECT location_key, count(*) AS rows FROM epidemiology
  WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM locations) GROUP BY location_key)""", """
near AS (
  SELECT o.location_key, l.location_key AS matched_key, levenshtein(o.location_key, l.location_key) AS distance
  FROM orphans AS o JOIN locations AS l ON levenshtein(o.location_key, l.location_key) <= 2
  QUALIFY distance = min(distance) OVER (PARTITION BY o.location_key))""", """
SELECT o.location_key, n.matched_key, CAST(n.distance AS INTEGER) AS distance, o.rows,
  count(n.matched_key) OVER (PARTITION BY o.location_key) AS candidates
FROM orphans AS o LEFT JOIN near AS n USING (location_key)""")
