"""Column -> Column cleansing rules, all built from JVM-side Spark SQL functions."""

from strata.functions.codes import map_codes, normalize_country
from strata.functions.dates import (
    calendar_months_between,
    null_after,
    parse_compact_date,
    parse_iso_date,
    strict_iso_date,
    wall_clock,
)
from strata.functions.numbers import (
    is_raw_null,
    repair_price,
    repair_sales,
    strict_int,
    whole_number,
)
from strata.functions.text import (
    match_key,
    remove_separator,
    split_composite_key,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "calendar_months_between", "is_raw_null", "map_codes", "match_key",
    "normalize_country", "null_after", "parse_compact_date", "parse_iso_date",
    "remove_separator", "repair_price", "repair_sales", "split_composite_key",
    "strict_int", "strict_iso_date", "strip_prefix",
    "trim_spaces", "wall_clock", "whole_number",
]
