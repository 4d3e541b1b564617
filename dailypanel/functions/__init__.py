"""Shared column expressions: date validation, key levels, ratios, bands."""

from .expressions import (
    band,
    best_row,
    country_prefix,
    exact_avg,
    exact_mean,
    is_country_key,
    is_district_key,
    is_province_key,
    key_parts,
    rate_pct,
    unguarded_rate_pct,
    valid_date,
)

__all__ = [
    "band",
    "best_row",
    "country_prefix",
    "exact_avg",
    "exact_mean",
    "is_country_key",
    "is_district_key",
    "is_province_key",
    "key_parts",
    "rate_pct",
    "unguarded_rate_pct",
    "valid_date",
]
