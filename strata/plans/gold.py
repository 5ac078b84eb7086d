"""The gold star schema: customer and product dimensions and the sales fact.

The definitions are Spark SQL (``strata/plans/sql``) with placeholders for
their inputs.  The same text serves two uses:

* as DataFrames, by passing input DataFrames to ``spark.sql`` - see the
  functions below;
* as published views over the cleansed tables, by filling in table names
  (see :func:`view_sql`), so that every read sees current cleansed data.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    """The SQL definition of a gold relation, with ``{input}`` placeholders."""
    return resources.files("strata.plans").joinpath("sql", f"{name}.sql").read_text()


FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def _text(name: str) -> str:
    if name == "fact_sales":
        return f"SELECT {', '.join(FACT_COLUMNS)} FROM ({sql_text('sales_star_flat')}) star"
    return sql_text(name)


def _run(name: str, **inputs: DataFrame) -> DataFrame:
    first = next(iter(inputs.values()))
    return first.sparkSession.sql(_text(name), **inputs)


def dim_customers(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension from cleansed CRM customers, ERP demographics and locations."""
    return _run("dim_customers", customers=customers, erp_customers=erp_customers, locations=locations)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: open product versions with their category."""
    return _run("dim_products", products=products, categories=categories)


def fact_sales(sales: DataFrame, dim_products_df: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Sales fact keyed by the dimensions' surrogate keys."""
    return _run("fact_sales", sales=sales, dim_products=dim_products_df, dim_customers=dim_customers_df)


def sales_star_flat(sales: DataFrame, dim_products_df: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Fact rows widened with their customer and product attributes."""
    return _run("sales_star_flat", sales=sales, dim_products=dim_products_df, dim_customers=dim_customers_df)


def view_sql(name: str, **tables: str) -> str:
    """SQL of a gold relation over named tables or views."""
    return _text(name).format(**tables)
