"""Countries whose epidemic waves ran at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DATE, KEY
from ..functions.sqltext import with_ctes
from .reporting import GAP_FREE_DAILY_SERIES_SQL

#: Cases of seven days per 100,000 inhabitants from which a day belongs to a wave.
LEAST_INCIDENCE = 50
LEAST_DAYS = 14
#: Waves are looked up by the stretches of so many days that they touch.
BIN_DAYS = 64


def incidence_waves(daily: DataFrame, population: DataFrame, least_incidence: float = LEAST_INCIDENCE,
                    least_days: int = LEAST_DAYS) -> DataFrame:
    """``start`` and ``end`` of each key's longest runs of days on which the
    cases of the last seven days, per 100,000 inhabitants, reach
    ``least_incidence``. ``daily`` is the gap-free series; shorter runs than
    ``least_days`` are no waves, and countries without inhabitants have none."""
    people = population.groupBy(F.col("country_code").alias(KEY)).agg(F.max("population").alias("people")).where("people > 0")
    by_day = Window.partitionBy(KEY).orderBy(DATE)
    week = F.sum("cases").over(by_day.rowsBetween(-6, 0))
    high = daily.withColumn("week", week).join(people, KEY).where(F.col("week") / F.col("people") * 100000 >= least_incidence)
    # Day number minus position is the same for consecutive days.
    run = F.unix_date(DATE) - F.row_number().over(by_day)
    waves = high.withColumn("run", run).groupBy(KEY, "run").agg(F.min(DATE).alias("start"), F.max(DATE).alias("end"))
    return waves.where(F.datediff("end", "start") >= least_days - 1).drop("run")


def overlapping_waves(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Each two waves of different countries that share a day, with the shared
    days; the country whose key comes first is ``a``.

    Waves meet in the stretches of time that both touch, so not all are
    compared with all, and a pair counts in the stretch where its overlap starts.
    """
    waves = incidence_waves(daily, population)
    stretch = lambda day: F.floor(F.unix_date(day) / BIN_DAYS)
    placed = waves.withColumn("stretch", F.explode(F.sequence(stretch("start"), stretch("end"))))
    side = lambda s: placed.select("stretch", *[F.col(c).alias(f"{c}_{s}") for c in (KEY, "start", "end")])
    first, last = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return side("a").join(side("b"), "stretch").where(
        (F.col(f"{KEY}_a") < F.col(f"{KEY}_b")) & (first <= last) & (F.col("stretch") == stretch(first))
    ).select(
        f"{KEY}_a", "start_a", "end_a", f"{KEY}_b", "start_b", "end_b", first.alias("overlap_start"),
        last.alias("overlap_end"), (F.datediff(last, first) + 1).alias("overlap_days"),
    )


# Plain-SQL statement (DuckDB, over the input tables) for the tests.
OVERLAPPING_WAVES_SQL = with_ctes(f"daily AS ({GAP_FREE_DAILY_SERIES_SQL})", """
weekly AS (
  SELECT location_key, date,
    sum(cases) OVER (PARTITION BY location_key ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week
  FROM daily)""", f"""
high AS (
  SELECT w.location_key, w.date, w.date - CAST(row_number() OVER (PARTITION BY w.location_key ORDER BY w.date) AS INTEGER) AS run
  FROM weekly AS w JOIN population AS p ON p.country_code = w.location_key
  WHERE p.population > 0 AND w.week / p.population * 100000 >= {LEAST_INCIDENCE})""", f"""
waves AS (
  SELECT location_key, min(date) AS "start", max(date) AS "end" FROM high
  GROUP BY location_key, run HAVING count(*) >= {LEAST_DAYS})""", """
SELECT a.location_key AS location_key_a, a."start" AS start_a, a."end" AS end_a, b.location_key AS location_key_b,
  b."start" AS start_b, b."end" AS end_b, greatest(a."start", b."start") AS overlap_start, least(a."end", b."end") AS overlap_end,
  CAST(least(a."end", b."end") - greatest(a."start", b."start") + 1 AS INTEGER) AS overlap_days
FROM waves AS a JOIN waves AS b ON a.location_key < b.location_key AND a."start" <= b."end" AND b."start" <= a."end" """)
