"""Schemas, column vocabulary and default parameters of the daily count feed.

Every threshold, label and table name used by the operators lives here so
that callers can pass their own; the defaults are the published behaviour
of the surveillance jobs this library reproduces.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw feed, in delivery order.
DATE = "date"
KEY = "location_key"
NEW_MEASURES = ("new_confirmed", "new_deceased", "new_recovered", "new_tested")
CUMULATIVE_MEASURES = (
    "cumulative_confirmed",
    "cumulative_deceased",
    "cumulative_recovered",
    "cumulative_tested",
)
MEASURES = NEW_MEASURES + CUMULATIVE_MEASURES
FEED_COLUMNS = (DATE, KEY) + MEASURES

# The feed is declared, never inferred: the day stays text until it is
# validated, every count is a 64-bit integer.
FEED_SCHEMA = T.StructType(
    [T.StructField(DATE, T.StringType()), T.StructField(KEY, T.StringType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("in_region", T.BooleanType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_key", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("subregion1_code", T.StringType()),
        T.StructField("subregion2_code", T.StringType()),
        T.StructField("aggregation_level", T.IntegerType()),
        T.StructField("location_name", T.StringType()),
    ]
)

# Columns added by cleaning and kept by the clean table.
CLEAN_COLUMNS = FEED_COLUMNS + ("country_name", "year", "month", "quarter")

MONTHLY_COLUMNS = (
    "location_key", "country_name", "year", "month", "quarter",
    "cases", "deaths", "recovered", "tested", "cum_cases", "cum_deaths",
    "days", "cfr_pct", "avg_daily_cases",
)
QUARTERLY_COLUMNS = (
    "location_key", "country_name", "year", "quarter",
    "cases", "deaths", "recovered", "cum_cases", "days", "cfr_pct",
)
YEARLY_COLUMNS = (
    "location_key", "country_name", "year",
    "cases", "deaths", "recovered", "cum_cases", "cum_deaths", "cfr_pct",
)
PEAK_COLUMNS = (
    "country_name", "year", "month", "cases", "deaths", "cfr_pct", "avg_daily_cases",
)

# Spread tier of a country-month by its cases: (inclusive lower bound, label),
# first match wins, the last label catches everything below.
SPREAD_BANDS = (
    (500000, "1. Cuc ky nghiem trong"),
    (100000, "2. Rat cao (Bao dong)"),
    (10000, "3. Cao"),
    (1000, "4. Trung binh"),
)
SPREAD_DEFAULT = "5. Thap (Kiem soat)"

# Fatality tier by the rounded case fatality rate in percent, same rules.
FATALITY_BANDS = (
    (3.0, "1. Nguy hiem (>=3%)"),
    (1.0, "2. Cao (1-3%)"),
    (0.5, "3. Trung binh (0.5-1%)"),
)
FATALITY_DEFAULT = "4. Thap (<0.5%)"

# Month-over-month trend labels: the label for an undefined growth, the
# exclusive lower bounds with their labels, the label of exactly zero growth
# (checked after the positive bands), then the labels below zero.
TREND_NO_BASELINE = "-- Thang dau --"
TREND_RISING_BANDS = (
    (100.0, "Bung phat cuc manh (>100%)"),
    (20.0, "Dang tang nhanh (>20%)"),
    (0.0, "Tang nhe (0-20%)"),
)
TREND_FLAT = "Di ngang (0%)"
TREND_FALLING_BANDS = ((-20.0, "Giam nhe (0 den -20%)"),)
TREND_DEFAULT = "Suy giam manh (<-20%)"

# Names of the stored tables, in the order the pipeline writes them.
CLEAN_TABLE = "1_cleaned_data"
MONTHLY_TABLE = "2_monthly_aggregated"
QUARTERLY_TABLE = "2_quarterly_aggregated"
YEARLY_TABLE = "2_yearly_aggregated"
RISK_TABLE = "datamart_1_risk"
GROWTH_TABLE = "datamart_2_mom_growth"
RANKING_TABLE = "datamart_3_ranking"
YEARLY_MART_TABLE = "datamart_4_yearly_summary"
PEAK_TABLE = "datamart_5_peak"
STORED_TABLES = (
    CLEAN_TABLE, MONTHLY_TABLE, QUARTERLY_TABLE, YEARLY_TABLE,
    RISK_TABLE, GROWTH_TABLE, RANKING_TABLE, YEARLY_MART_TABLE, PEAK_TABLE,
)
RAW_ZONE = "raw"
EXPORT_SUFFIX = "_csv"
TOP_RANKED_EXPORT = "datamart_3_ranking_top_csv"

# Report parameters used by the published reports.
SERIES_KEYS = ("VN", "ID")
QUARTER_SERIES_KEY = "VN"
YEAR_SERIES_KEYS = ("VN", "ID", "MY", "TH", "PH")
REPORT_YEARS = (2020, 2021, 2022)
TOP_QUARTERS_N = 15
SEVERE_MIN_CASES = 500000
ALERT_MIN_CASES = 100000
SURGE_ABOVE = 100.0
SURGE_N = 10
TOP_K = 3
LEADERBOARD_YEAR = 2021
LEADERBOARD_MONTH = 8
