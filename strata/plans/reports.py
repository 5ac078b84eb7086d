"""Reports over the flattened star (``sales_star_flat``).

Every report is a declarative aggregate: partial aggregation runs before each
shuffle, so a customer or product holding a large share of the lines sends one
partial row per map task rather than all of its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import calendar_months_between, match_key
from strata.plans.silver import DEFAULT_AS_OF


def _sum_long(c: str):
    return F.sum(F.col(c).cast("long"))


def revenue_by_country_category(star: DataFrame) -> DataFrame:
    """Revenue, units and line count per (customer country, product category);
    NULL is a group of its own in either column."""
    return star.groupBy("country", "category").agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def _month(c: str = "order_date"):
    return F.trunc(F.col(c), "month")


def sales_by_month(star: DataFrame) -> DataFrame:
    """Revenue, units, distinct customers and orders, and lines per order month
    (NULL order dates form one group)."""
    return star.groupBy(_month().alias("month")).agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").alias("customer_count"),
        F.countDistinct("order_number").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def sales_running_totals(star: DataFrame) -> DataFrame:
    """Monthly revenue with a running total and a moving average price, both
    restarting each calendar year.  The windows run over the small monthly
    table, partitioned by year."""
    monthly = star.where(F.col("order_date").isNotNull()).groupBy(_month().alias("month")).agg(
        _sum_long("sales_amount").alias("total_sales"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month", "total_sales",
        F.sum("total_sales").over(ytd).alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(ytd).alias("moving_avg_price"),
    )


def top_products_by_revenue(star: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ties to the smaller key.
    The limit runs as a per-partition top-n whose small results are merged in
    one final step, so no task handles more than ``n`` rows per input partition."""
    totals = (star.where(F.col("product_key").isNotNull())
              .groupBy("product_key", "product_name")
              .agg(_sum_long("sales_amount").alias("total_sales"))
              .where(F.col("total_sales").isNotNull()))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("product_key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("product_key").asc()))
    return top.select(rank.alias("rank"), "product_key", "product_name", "total_sales")


def top_customers_per_country(star: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers per country (NULL country a group of
    its own).  ``row_number() <= n`` is planned as a group limit before the
    shuffle, so each map task sends at most ``n`` customers per country."""
    totals = (star.where(F.col("customer_key").isNotNull())
              .groupBy("customer_key", "customer_number", "country")
              .agg(_sum_long("sales_amount").alias("total_sales"))
              .where(F.col("total_sales").isNotNull()))
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc(), F.col("customer_key").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("country", "rank", "customer_key", "customer_number", "total_sales")


def category_revenue_share(star: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue."""
    totals = star.groupBy("category").agg(_sum_long("sales_amount").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return totals.select("category", "total_sales",
                         F.try_divide(F.col("total_sales").cast("double"), grand).alias("share"))


def product_yearly_performance(star: DataFrame) -> DataFrame:
    """Each product's yearly revenue against its own average year and its
    previous year with sales."""
    yearly = (star.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("year"), "product_name")
              .agg(_sum_long("sales_amount").alias("current_sales"))
              .where(F.col("current_sales").isNotNull()))
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("year")
    avg_sales = F.avg(F.col("current_sales").cast("double")).over(per_product)
    py = F.lag("current_sales").over(by_year)
    return yearly.select(
        "product_key", F.col("year").cast("int").alias("year"), "product_name", "current_sales",
        avg_sales.alias("avg_sales"),
        (F.col("current_sales") - avg_sales).alias("diff_avg"),
        py.alias("py_sales"),
        (F.col("current_sales") - py).alias("diff_py"),
    )


def customer_report(star: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per customer: orders, revenue, units, products, first
    and last order, lifespan and recency in calendar months."""
    agg = (star.where(F.col("customer_key").isNotNull())
           .groupBy("customer_key", "customer_number")
           .agg(F.countDistinct("order_number").alias("order_count"),
                F.count(F.lit(1)).alias("line_count"),
                _sum_long("sales_amount").alias("total_sales"),
                _sum_long("quantity").alias("total_quantity"),
                F.countDistinct("product_key").alias("product_count"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    return agg.select(
        "customer_key", "customer_number", "order_count", "line_count", "total_sales", "total_quantity",
        "product_count", "first_order_date", "last_order_date",
        calendar_months_between("first_order_date", "last_order_date").alias("lifespan_months"),
        calendar_months_between(F.col("last_order_date"), F.lit(as_of).cast("date")).alias("recency_months"),
        F.when(F.col("order_count") > 0, F.col("total_sales") / F.col("order_count")).alias("avg_order_value"),
    )


def product_report(star: DataFrame) -> DataFrame:
    """One profile row per product: orders, customers, revenue, units, first
    and last sale and average selling price."""
    agg = (star.where(F.col("product_key").isNotNull())
           .groupBy("product_key", "product_name", "category", "subcategory", "cost")
           .agg(F.countDistinct("order_number").alias("order_count"),
                F.countDistinct("customer_key").alias("customer_count"),
                _sum_long("sales_amount").alias("total_sales"),
                _sum_long("quantity").alias("total_quantity"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    return agg.select(
        "product_key", "product_name", "category", "subcategory", "cost", "order_count", "customer_count",
        "total_sales", "total_quantity", "first_order_date", "last_order_date",
        F.when(F.col("total_quantity") != 0, F.col("total_sales") / F.col("total_quantity"))
        .alias("avg_selling_price"),
    )


# Upper bounds (exclusive) of the age bands, in years, and their labels.
AGE_BANDS: list[tuple[int, str]] = [
    (20, "under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"),
    (60, "50-59"), (70, "60-69"), (80, "70-79"),
]


def age_at(birthdate, as_of: dt.date):
    """Completed years from ``birthdate`` to ``as_of``."""
    b = F.col(birthdate) if isinstance(birthdate, str) else birthdate
    ref = F.lit(as_of).cast("date")
    before_birthday = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band(age):
    out = F.when(age.isNull(), F.lit("unknown"))
    for bound, label in AGE_BANDS:
        out = out.when(age < bound, F.lit(label))
    return out.otherwise(F.lit("80+"))


def sales_by_age_band_gender(star: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, customers and lines by age band at ``as_of`` and by gender."""
    banded = star.withColumn("age_band", age_band(age_at("birthdate", as_of)))
    return banded.groupBy("age_band", "gender").agg(
        _sum_long("sales_amount").alias("total_sales"),
        F.countDistinct("customer_key").alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def shipping_lead_times(star: DataFrame) -> DataFrame:
    """Per order month: shipped lines, mean days to ship, late shipments and
    ship dates before the order date."""
    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))
    return star.where(F.col("order_date").isNotNull()).groupBy(_month().alias("month")).agg(
        F.count("shipping_date").alias("shipped_lines"),
        F.avg(F.datediff("shipping_date", "order_date").cast("double")).alias("avg_days_to_ship"),
        count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
        count_if(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order_lines"),
    )


def gross_margin_by_category(star: DataFrame) -> DataFrame:
    """Revenue, cost of goods (at current product cost) and margin per category."""
    agg = star.groupBy("category").agg(
        _sum_long("sales_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("long") * F.col("cost").cast("long")).alias("cost_of_sales"),
    )
    return agg.select("category", "revenue", "cost_of_sales",
                      (F.col("revenue") - F.col("cost_of_sales")).alias("margin"))


def customer_cohorts(star: DataFrame) -> DataFrame:
    """Retention by first-order month: active customers per later month.

    Lines reduce to distinct (customer, month) pairs first, so a customer with
    many lines costs no more than one with a line per month.
    """
    active = (star.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", _month().alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_key"))
    tagged = active.withColumn("cohort_month", first)
    counts = tagged.groupBy(
        "cohort_month",
        (F.lit(12) * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month"))
        .cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def product_pairs_in_orders(star: DataFrame, min_support: int = 5) -> DataFrame:
    """Pairs of products bought together in at least ``min_support`` orders.

    Orders reduce to distinct (order, product) pairs.  A pair can only reach
    the threshold if both products do, so products below it are removed
    (exactly) before the self-join on the order number that forms the pairs.
    """
    # Used six times below: written once, so the star is computed once.
    items = (star.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
             .select("order_number", "product_key").distinct().checkpoint())
    support = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.where(F.col("support") >= min_support)
    kept = items.join(frequent.select("product_key"), "product_key", "left_semi")
    a = kept.select(F.col("order_number"), F.col("product_key").alias("product_a"))
    b = kept.select(F.col("order_number"), F.col("product_key").alias("product_b"))
    pairs = (a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
             .where(F.col("order_count") >= min_support))
    sa = frequent.select(F.col("product_key").alias("product_a"), F.col("support").alias("support_a"))
    sb = frequent.select(F.col("product_key").alias("product_b"), F.col("support").alias("support_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "order_count", "support_a", "support_b")


def customer_source_coverage(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """How many cleansed CRM customer rows the ERP extracts enrich: with
    demographics, with a location, with both and with neither.

    Each ERP side is reduced to its distinct match keys first, so repeated
    ERP rows neither multiply customers nor travel through the join.
    """
    e = erp_customers.where(F.col("cid").isNotNull()).select(match_key("cid").alias("_k")).distinct() \
        .withColumn("_e", F.lit(True))
    loc = locations.where(F.col("cid").isNotNull()).select(match_key("cid").alias("_k")).distinct() \
        .withColumn("_l", F.lit(True))
    c = customers.select(match_key("cst_key").alias("_k"))
    flagged = c.join(e, "_k", "left").join(loc, "_k", "left").select(
        F.coalesce("_e", F.lit(False)).alias("e"), F.coalesce("_l", F.lit(False)).alias("l"))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return flagged.agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("e")).alias("with_demographics"),
        count_if(F.col("l")).alias("with_location"),
        count_if(F.col("e") & F.col("l")).alias("with_both"),
        count_if(~F.col("e") & ~F.col("l")).alias("with_neither"),
    )


def sales_by_product_line_and_country(star: DataFrame) -> DataFrame:
    """Revenue, units, distinct customers and lines per (product line, customer
    country); NULL is a group of its own in either column."""
    return star.groupBy("product_line", "country").agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def aggregated_sales(star: DataFrame) -> DataFrame:
    """Sales by order year, country and category with all subtotals, down to the grand total.

    ``by_year``, ``by_country`` and ``by_category`` tell which columns a row is grouped by, as
    a NULL may also be a missing date, customer or product.  Subtotals count each order
    and customer once.  For that, each one's different years, countries and categories are
    put in one list.  Those with equal lists are counted together, and of a list only the
    first entry that reaches a subtotal counts there.  So subtotals are formed from few rows.
    """
    groups, flags = ["order_year", "country", "category"], ["by_year", "by_country", "by_category"]
    amounts = {"sales": F.col("sales_amount"), "units": F.col("quantity"), "lines": F.lit(1)}

    def entry(order: Column, customer: Column, **given: Column) -> Column:
        return F.struct(order.cast("string").alias("order_number"), customer.cast("long").alias("customer_key"),
                        *[given.get(name, F.lit(None)).cast("long").alias(name) for name in amounts])

    none = F.lit(None)
    # The amounts belong to no order or customer, so their list is the only one that holds any.
    entries = F.array(entry(none, none, **amounts), entry(F.col("order_number"), none), entry(none, F.col("customer_key")))
    places = star.select(F.year("order_date").alias("order_year"), "country", "category", F.inline(entries)).groupBy(
        *groups, "order_number", "customer_key").agg(*[F.sum(name).alias(name) for name in amounts])
    lists = places.groupBy("order_number", "customer_key").agg(F.sort_array(F.collect_list(F.struct(*groups, *amounts))).alias("places")).groupBy(
        "places").agg(F.count("order_number").alias("orders"), F.count("customer_key").alias("customers"))
    for flag in flags:
        lists = lists.withColumn(flag, F.explode(F.array(F.lit(True), F.lit(False))))
    reached = F.transform("places", lambda place: F.struct(*[F.when(F.col(flag), place[c]).alias(c) for flag, c in zip(flags, groups)]))
    first = F.transform("reached", lambda place, n: F.array_position("reached", place) == n + 1)
    rows = lists.withColumn("reached", reached).select(*flags, "orders", "customers", F.inline(F.arrays_zip("reached", "places", first.alias("first"))))
    return rows.groupBy(*flags, *[F.col(f"reached.{c}").alias(c) for c in groups]).agg(
        F.sum("places.sales").alias("total_sales"), F.sum("places.units").alias("total_quantity"), F.sum("places.lines").alias("line_count"),
        F.sum(F.when(F.col("first"), F.col("orders"))).alias("order_count"), F.sum(F.when(F.col("first"), F.col("customers"))).alias("customer_count"))
