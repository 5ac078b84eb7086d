"""Reusable DataFrame -> DataFrame operators.

They know nothing of the six source tables: column names, keys and rules are
parameters, so the same operator serves every table that needs it.
"""

from strata.operators.aggregates import count_by, distinct_rows, repeated_rows
from strata.operators.cleanse import conform_to_schema, drop_null_keys
from strata.operators.history import derive_end_dates, keep_latest
from strata.operators.joins import anti_join

__all__ = ["anti_join", "conform_to_schema", "count_by", "derive_end_dates", "distinct_rows", "drop_null_keys",
           "keep_latest", "repeated_rows"]
