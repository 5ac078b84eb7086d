"""Code-list decoding and cross-source survivorship."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col
from strata.schemas import NOT_AVAILABLE


def map_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Decode ``upper(trim(c))`` through ``mapping``; NULL or unknown gives ``default``."""
    code = F.upper(F.trim(_col(c)))
    out = None
    for key, value in mapping.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_country(c: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Map country spellings to codes.

    NULL or space-only text gives ``n/a``; a known spelling gives its code;
    anything else passes through with spaces trimmed and case kept.
    """
    col = _col(c)
    trimmed = F.trim(col)
    code = F.upper(trimmed)
    out = F.when(col.isNull() | (trimmed == F.lit("")), F.lit(NOT_AVAILABLE))
    for key, value in synonyms.items():
        out = out.when(code == F.lit(key), F.lit(value))
    return out.otherwise(trimmed)
