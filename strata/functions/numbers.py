"""Whole-number parsing and the sales / price repair rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def is_raw_null(c: ColumnOrName) -> Column:
    """True for NULL or blank (space-only) text: a value the source left empty."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def whole_number(c: ColumnOrName, default: int | None = None) -> Column:
    """Space-trimmed text as an ``int``; NULL (or ``default``) when it is not a
    whole number in int range.  ``'12.5'``, ``'2.0'``, ``'n/a'`` and blanks fail."""
    t = F.trim(_col(c))
    value = F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def strict_int(c: ColumnOrName, what: str) -> Column:
    """Like :func:`whole_number`, but a non-NULL value that fails stops the job."""
    col = _col(c)
    value = whole_number(col)
    return F.when(col.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot convert {what} to int: "), col))
                  ).otherwise(value).cast("int")


def repair_sales(sales: Column, quantity: Column, price: Column, sales_missing: Column) -> Column:
    """Sales amount restated from quantity and price.

    ``sales``, ``quantity`` and ``price`` are ints; ``sales_missing`` tells
    whether the source left the sales empty (for raw text, :func:`is_raw_null`;
    unparseable text is not missing).  The amount becomes
    ``quantity * |price|`` when sales is missing, not positive, or differs
    from that product (both known); otherwise it is kept.
    """
    expected = quantity.cast("long") * F.abs(price.cast("long"))
    bad = sales_missing | (sales <= 0) | (sales.cast("long") != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(sales)


def repair_price(sales: Column, quantity: Column, price: Column, price_missing: Column) -> Column:
    """Unit price restated from sales and quantity.

    A negative price becomes its absolute value; a zero or empty price becomes
    ``sales / quantity`` truncated toward zero (NULL for a zero or unknown
    quantity); otherwise the price is kept.  Reads the original values;
    ``price_missing`` tells whether the source left the price empty.
    """
    derived = F.try_divide(sales.cast("long"), F.nullif(quantity, F.lit(0)).cast("long"))
    truncated = F.when(derived >= 0, F.floor(derived)).otherwise(F.ceil(derived))
    return (
        F.when(price < 0, F.abs(price.cast("long")).try_cast("int"))
        .when((price == 0) | price_missing, truncated.try_cast("int"))
        .otherwise(price)
    )
