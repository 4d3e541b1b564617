"""Monthly province and district cases that add up to their country's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY
from ..functions import country_prefix, is_country_key, is_district_key
from ..functions.sqltext import with_ctes
from .cleaning import clean_level
from .consistency import DISTRICT_MONTHLY_ROLLUP_SQL, PROVINCE_MONTHLY_ROLLUP_SQL
from .rollups import MONTHLY_ROLLUP_SQL, monthly_rollup

LEVELS = ("country", "province", "district")


def reconciled_district_cases(feed: DataFrame, countries: DataFrame, locations: DataFrame) -> DataFrame:
    """Every listed province's and district's monthly cases, scaled so that
    children add up to their parent, from the country down.

    Negative cases weigh 0. A province that has only districts in a month gets
    a row with ``cases`` NULL and weighs what they add up to. Where a country has
    no row, or negative cases, its provinces keep their weights; children whose
    weights are all 0 stay 0. ``factor`` is what a row's cases were multiplied by.

    All levels are cleaned and rolled up in one pass. A province and its
    districts are then one row per month, and so are joined to their country by
    one window over its provinces.
    """
    monthly = monthly_rollup(clean_level(feed, countries, LEVELS)).join(
        locations.select(KEY).distinct(), KEY, "left_semi"
    )
    country, district = is_country_key(KEY), is_district_key(KEY)
    above = F.when(district, F.regexp_replace(KEY, "_[^_]*$", "")).otherwise(F.col(KEY))
    provinces = monthly.groupBy(country_prefix(KEY).alias("country"), above.alias("province"), "year", "month").agg(
        F.max(F.when(~district, F.col("cases"))).alias("cases"),
        F.collect_list(F.when(district, F.struct(KEY, "cases"))).alias("districts"),
        F.sum(F.when(district, F.greatest("cases", F.lit(0)))).alias("district_weight"),
    )
    own = F.col("province") == F.col("country")
    weight = F.greatest(F.coalesce("cases", "district_weight"), F.lit(0))
    siblings = Window.partitionBy("country", "year", "month")
    weighed = provinces.withColumns({
        "weight": weight,
        "country_cases": F.max(F.when(own, F.col("cases"))).over(siblings),
        "country_weight": F.sum(F.when(~own, weight)).over(siblings),
    }).where(~own)
    share = lambda whole, part, parts: F.when(parts > 0, whole * part / parts).otherwise(0.0)
    total = F.when(
        F.col("country_cases") >= 0, share(F.col("country_cases").cast("double"), F.col("weight"), F.col("country_weight"))
    ).otherwise(F.col("weight").cast("double"))
    scaled = weighed.withColumn("total", total)
    rows = scaled.select("year", "month", "total", "district_weight", F.explode(F.concat(
        F.array(F.struct(F.col("province").alias(KEY), "cases", F.lit(True).alias("is_province"))),
        F.transform("districts", lambda d: F.struct(d[KEY].alias(KEY), d["cases"].alias("cases"), F.lit(False).alias("is_province"))),
    )).alias("row"))
    cases = F.col("row.cases")
    reconciled = F.when(F.col("row.is_province"), F.col("total")).otherwise(
        share(F.col("total"), F.greatest(cases, F.lit(0)), F.col("district_weight"))
    )
    return rows.select(
        F.col(f"row.{KEY}").alias(KEY), "year", "month", cases.alias("cases"), reconciled.alias("reconciled_cases"),
        F.when(cases > 0, reconciled / cases).alias("factor"),
    )


# Plain-SQL statement (DuckDB, over the input tables) for the tests.
_LISTED = "WHERE location_key IN (SELECT location_key FROM locations)"
RECONCILED_DISTRICT_CASES_SQL = with_ctes(
    f"country_rows AS (SELECT * FROM ({MONTHLY_ROLLUP_SQL}) {_LISTED})",
    f"province_rows AS (SELECT * FROM ({PROVINCE_MONTHLY_ROLLUP_SQL}) {_LISTED})",
    f"""district_rows AS (
  SELECT *, regexp_replace(location_key, '_[^_]*$', '') AS parent, greatest(cases, 0) AS weight
  FROM ({DISTRICT_MONTHLY_ROLLUP_SQL}) {_LISTED})""",
    """parents AS (SELECT parent, year, month, sum(weight) AS weight FROM district_rows GROUP BY ALL)""",
    """provinces AS (
  SELECT coalesce(p.location_key, d.parent) AS location_key, coalesce(p.year, d.year) AS year,
    coalesce(p.month, d.month) AS month, p.cases, CASE WHEN p.cases IS NULL THEN d.weight ELSE greatest(p.cases, 0) END AS weight
  FROM province_rows AS p FULL JOIN parents AS d ON d.parent = p.location_key AND d.year = p.year AND d.month = p.month)""",
    """sums AS (SELECT substr(location_key, 1, 2) AS country, year, month, sum(weight) AS weight FROM provinces GROUP BY ALL)""",
    """scaled AS (
  SELECT p.location_key, p.year, p.month, p.cases,
    CASE WHEN c.cases IS NULL OR c.cases < 0 THEN p.weight WHEN s.weight = 0 THEN 0 ELSE c.cases * p.weight / s.weight END AS total
  FROM provinces AS p JOIN sums AS s ON s.country = substr(p.location_key, 1, 2) AND s.year = p.year AND s.month = p.month
  LEFT JOIN country_rows AS c ON c.location_key = s.country AND c.year = p.year AND c.month = p.month)""",
    """both_levels AS (
  SELECT location_key, year, month, cases, total FROM scaled
  UNION ALL
  SELECT d.location_key, d.year, d.month, d.cases, CASE WHEN w.weight = 0 THEN 0 ELSE s.total * d.weight / w.weight END
  FROM district_rows AS d JOIN parents AS w USING (parent, year, month)
  JOIN scaled AS s ON s.location_key = d.parent AND s.year = d.year AND s.month = d.month)""",
    """SELECT location_key, year, month, cases, CAST(total AS DOUBLE) AS reconciled_cases,
  CASE WHEN cases > 0 THEN total / cases END AS factor FROM both_levels""",
)
