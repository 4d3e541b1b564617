"""Scans of the feed and its two dimensions, and the in-scope filter.

The feed is read with its declared schema (no inference pass). The country
dimension is joined without a broadcast hint: the planner broadcasts it
from its measured size and falls back to a shuffled join beyond the
threshold.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COUNTRY_SCHEMA, FEED_COLUMNS, FEED_SCHEMA, KEY, LOCATION_SCHEMA
from ..functions import country_prefix
from .storage import read_csv_feed

FEED_TABLE = "epidemiology"
COUNTRY_TABLE = "countries"
LOCATION_TABLE = "locations"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan of the feed with the declared ten-column schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_COLUMNS)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNTRY_SCHEMA).parquet(path)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOCATION_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The three input tables of one data folder."""

    feed: DataFrame
    countries: DataFrame
    locations: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_sources(spark: SparkSession, data_dir: str, feed_csv: str | None = None) -> Sources:
    """Lazy scans of ``epidemiology``, ``countries`` and ``locations``; with
    ``feed_csv`` the feed is that folder of headered CSV files instead."""
    return Sources(
        feed=read_csv_feed(spark, feed_csv) if feed_csv else read_feed(spark, table_path(data_dir, FEED_TABLE)),
        countries=read_countries(spark, table_path(data_dir, COUNTRY_TABLE)),
        locations=read_locations(spark, table_path(data_dir, LOCATION_TABLE)),
    )


def region_codes(countries: DataFrame) -> DataFrame:
    """``country_code, country_name`` of the in-scope countries.

    No broadcast hint is given: the planner broadcasts this side when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (a
    country list is a few kilobytes), adaptive execution re-checks the
    measured size at run time, and a list beyond the threshold is joined by
    a shuffled sort-merge join instead.
    """
    return countries.where(F.col("in_region")).select("country_code", "country_name")


def ingest_by_prefix(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Feed rows of every level whose key begins with an in-scope country code.

    The test is exact (case and white space matter) and NULL keys are
    dropped; kept rows are not changed. A semi join on the key's
    two-character prefix, planned as a broadcast join for a list of
    ordinary size, streams the feed once with no shuffle.
    """
    codes = region_codes(countries).select("country_code")
    return feed.join(codes, country_prefix(feed[KEY]) == codes["country_code"], "left_semi")


# Plain-SQL statement of the in-scope filter for DuckDB over the input
# tables; the raw zone as a CTE named ``raw``.
RAW_ZONE_SQL = """SELECT e.* FROM epidemiology AS e
WHERE substr(e.location_key, 1, 2) IN (SELECT country_code FROM countries WHERE in_region)"""
RAW_CTE = f"raw AS ({RAW_ZONE_SQL})"
