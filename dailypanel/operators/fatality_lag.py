"""How many weeks deaths trail cases, and the fatality rate corrected for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DATE, KEY
from ..functions.sqltext import with_ctes
from .cleaning import CLEAN_CTES
from .reporting import FIRST_DAY, LAST_DAY

MOST_LAG_WEEKS = 8
#: Fewer pairs of weeks than this give no correlation.
LEAST_PAIRS = 10


def weekly_series(clean: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Cases and deaths per key and week starting Monday, from the week of the
    key's first row in the period to that of its last; weeks without rows are 0."""
    period = clean.where(F.col(DATE).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    week = F.date_trunc("week", F.col(DATE)).cast("date")
    weeks = period.groupBy(KEY, "country_name", week.alias("week_start")).agg(
        F.sum("new_confirmed").alias("cases"), F.sum("new_deceased").alias("deaths")
    )
    # Each week also stands for the silent weeks after it, up to the next one.
    following = F.lead("week_start").over(Window.partitionBy(KEY).orderBy("week_start"))
    spans = weeks.withColumn("last", F.coalesce(F.date_sub(following, 7), F.col("week_start")))
    filled = spans.withColumn("week", F.explode(F.expr("sequence(week_start, last, INTERVAL 7 DAYS)")))
    own = F.col("week") == F.col("week_start")
    return filled.select(
        KEY, "country_name", F.col("week").alias("week_start"),
        *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in ("cases", "deaths")],
    )


def correlation(n: Column, x: Column, y: Column, xx: Column, yy: Column, xy: Column, least_pairs: int) -> Column:
    """Pearson correlation from exact sums; NULL with too few pairs or when
    one side is constant."""
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    defined = (n >= least_pairs) & (spread_x > 0) & (spread_y > 0)
    return F.when(defined, (n * xy - x * y).cast("double") / F.sqrt(spread_x.cast("double")) / F.sqrt(spread_y.cast("double")))


def fatality_lag(clean: DataFrame, most_weeks: int = MOST_LAG_WEEKS, least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """The lag between weekly cases and deaths, a row per key.

    Every week's cases are paired with the deaths 0 to ``most_weeks`` weeks
    later. ``lag_weeks`` is the lag with the highest ``correlation`` (the
    smallest if equal), and ``lagged_cfr_pct`` relates the deaths to the cases
    of its pairs; NULL without cases. All are NULL for a key on which no lag
    can be judged: too few weeks, or constant cases or deaths.
    """
    by_week = Window.partitionBy(KEY).orderBy("week_start")
    later = F.array(*[F.lead("deaths", lag).over(by_week) for lag in range(most_weeks + 1)])
    weeks = weekly_series(clean).withColumn("later", later)
    pairs = weeks.select(KEY, "country_name", F.col("cases").alias("x"), F.posexplode("later").alias("lag", "y"))
    total = lambda *factors: F.sum(F.expr(" * ".join(f"CAST({f} AS DECIMAL(13, 0))" for f in factors))).cast("decimal(38,0)")
    sums = pairs.where("y IS NOT NULL").groupBy(KEY, "country_name", "lag").agg(
        F.count("*").cast("decimal(10,0)").alias("n"), total("x").alias("x"), total("y").alias("y"),
        total("x", "x").alias("xx"), total("y", "y").alias("yy"), total("x", "y").alias("xy"),
    )
    r = correlation(*[F.col(c) for c in ("n", "x", "y", "xx", "yy", "xy")], least_pairs)
    rate = F.when(F.col("x") > 0, F.col("y").cast("double") / F.col("x").cast("double") * 100)
    judged = sums.select(KEY, "country_name", "lag", r.alias("r"), rate.alias("rate"))
    # Rounded, as the last digits of equal correlations can differ.
    order = F.struct(F.round("r", 12).alias("rounded"), (-F.col("lag")).alias("earlier"), "r", "rate")
    best = F.max(F.when(F.col("r").isNotNull(), order)).alias("best")
    return judged.groupBy(KEY, "country_name").agg(best).select(
        KEY, "country_name", (-F.col("best.earlier")).cast("int").alias("lag_weeks"),
        F.col("best.r").alias("correlation"), F.col("best.rate").alias("lagged_cfr_pct"),
    )


# Plain-SQL statement (DuckDB, over the input tables) for the tests.
FATALITY_LAG_SQL = with_ctes(CLEAN_CTES, f"""
period AS (
  SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM clean
  WHERE date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}')""", """
weeks AS (
  SELECT location_key, country_name,
    CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM period GROUP BY location_key, country_name)""", """
series AS (
  SELECT w.location_key, w.country_name, w.week, coalesce(sum(p.new_confirmed), 0) AS cases,
    coalesce(sum(p.new_deceased), 0) AS deaths
  FROM weeks AS w LEFT JOIN period AS p ON p.location_key = w.location_key AND p.week = w.week
  GROUP BY w.location_key, w.country_name, w.week)""", f"""
lags AS (
  SELECT a.location_key, lag, count(*) AS n, sum(a.cases) AS cases, sum(b.deaths) AS deaths,
    CASE WHEN count(*) >= {LEAST_PAIRS} AND min(a.cases) < max(a.cases) AND min(b.deaths) < max(b.deaths)
      THEN corr(a.cases, b.deaths) END AS r
  FROM range({MOST_LAG_WEEKS + 1}) AS l(lag) JOIN series AS a ON true
  JOIN series AS b ON b.location_key = a.location_key AND b.week = a.week + CAST(7 * lag AS INTEGER)
  GROUP BY a.location_key, lag)""", """
best AS (
  SELECT * FROM lags WHERE r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY round(r, 12) DESC, lag) = 1)""", """
SELECT k.location_key, k.country_name, CAST(b.lag AS INTEGER) AS lag_weeks, b.r AS correlation,
  CASE WHEN b.cases > 0 THEN b.deaths / b.cases * 100 END AS lagged_cfr_pct
FROM (SELECT DISTINCT location_key, country_name FROM period) AS k LEFT JOIN best AS b USING (location_key)""")
