"""Cases and deaths of provinces with every subtotal over places and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import KEY
from ..functions import country_prefix, rate_pct
from ..functions.sqltext import ratio_pct, with_ctes
from .consistency import PROVINCE_MONTHLY_ROLLUP_SQL

PLACES = {"region": [], "country": ["country_code"], "province": ["country_code", KEY]}
TIMES = {"all": [], "year": ["year"], "month": ["month"], "year_month": ["year", "month"]}


def case_cube(province_monthly: DataFrame, locations: DataFrame) -> DataFrame:
    """Totals of listed provinces at every combination of a place level
    (``region``, ``country``, ``province``) and a time level (``all``, ``year``,
    ``month`` over all years, ``year_month``), in one pass.

    Columns that a level sums over are NULL. ``provinces`` counts the provinces
    with rows in the group; the fatality rate comes from the group's sums.
    """
    listed = province_monthly.join(locations.select(KEY).distinct(), KEY, "left_semi")
    rows = listed.select(
        country_prefix(KEY).alias("country_code"), KEY, "year", "month", F.col(KEY).alias("province"), "cases", "deaths"
    )
    keys = ["country_code", KEY, "year", "month"]
    sets = [[F.col(c) for c in place + time] for place in PLACES.values() for time in TIMES.values()]
    over = lambda column: F.grouping(column) == 1
    totals = rows.groupingSets(sets, *keys).agg(
        F.when(over("country_code"), "region").when(over(KEY), "country").otherwise("province").alias("place_level"),
        F.when(over("year") & over("month"), "all").when(over("month"), "year").when(over("year"), "month")
        .otherwise("year_month").alias("time_level"),
        F.count_distinct("province").alias("provinces"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
    )
    return totals.where(F.col("provinces") > 0).select(
        "place_level", "time_level", *keys, "provinces", "cases", "deaths", rate_pct("deaths", "cases").alias("cfr_pct")
    )


# Plain-SQL statement (DuckDB, over the input tables) for the tests.
CASE_CUBE_SQL = with_ctes(f"monthly_rows AS ({PROVINCE_MONTHLY_ROLLUP_SQL})", f"""
SELECT place_level, time_level, CASE WHEN place_level <> 'region' THEN substr(location_key, 1, 2) END AS country_code,
  CASE WHEN place_level = 'province' THEN location_key END AS location_key,
  CASE WHEN time_level LIKE 'year%' THEN year END AS year, CASE WHEN time_level LIKE '%month' THEN month END AS month,
  count(DISTINCT location_key) AS provinces, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
  {ratio_pct('sum(deaths)', 'sum(cases)')} AS cfr_pct
FROM monthly_rows, (VALUES ('region'), ('country'), ('province')) AS p(place_level),
  (VALUES ('all'), ('year'), ('month'), ('year_month')) AS t(time_level)
WHERE location_key IN (SELECT location_key FROM locations) GROUP BY 1, 2, 3, 4, 5, 6""")
