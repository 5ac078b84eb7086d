"""Text rules: space trimming, key normalisation and key reshaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def match_key(c: ColumnOrName) -> Column:
    """Comparison form of a text key: case and trailing spaces are ignored.

    The source systems compare text keys case-insensitively and ignore
    trailing spaces, so joins and groupings on text keys use this form while
    the stored values stay as delivered.  NULL stays NULL and never matches.
    """
    return F.upper(F.rtrim(_col(c)))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Drop one leading ``prefix`` (any letter case); other values pass through."""
    col = _col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == prefix.upper(),
        F.substring(col, len(prefix) + 1, 2147483647),
    ).otherwise(col)


def remove_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def split_composite_key(c: ColumnOrName, prefix_len: int = 5) -> tuple[Column, Column]:
    """Split a product key into (category id, product number).

    The category id is the first ``prefix_len`` characters with ``-`` turned
    into ``_``; the product number starts after the separator that follows
    (``''`` when the key is shorter).
    """
    col = _col(c)
    category = F.translate(F.substring(col, 1, prefix_len), "-", "_")
    number = F.substring(col, prefix_len + 2, 2147483647)
    return category, number
