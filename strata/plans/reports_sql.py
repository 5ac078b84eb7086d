"""Independent DuckDB statements of the reports in :mod:`strata.plans.reports`."""

from strata.plans.gold_sql import FLAT_STAR, SALES_FACT
from strata.plans.silver_sql import CLEANSED_CUSTOMERS, CLEANSED_ERP_CUSTOMERS, CLEANSED_LOCATIONS, CLEANSED_SALES

REVENUE_BY_COUNTRY_CATEGORY = f"""
WITH star AS ({FLAT_STAR})
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS line_count
FROM star GROUP BY country, category
"""

_STAR = f"WITH star AS ({FLAT_STAR})"
_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"

MONTHLY_SALES = f"""
{_STAR}
SELECT {_MONTH} AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count,
       CAST(count(*) AS BIGINT) AS line_count
FROM star GROUP BY 1
"""

YEAR_TO_DATE_SALES = f"""
{_STAR},
m AS (
  SELECT {_MONTH} AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price
  FROM star WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, total_sales,
  CAST(sum(total_sales) OVER (PARTITION BY year(month) ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales,
  avg_price,
  avg(avg_price) OVER (PARTITION BY year(month) ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_avg_price
FROM m
"""

TOP_TEN_PRODUCTS = f"""
{_STAR},
t AS (
  SELECT product_key, product_name, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM star WHERE product_key IS NOT NULL GROUP BY product_key, product_name
  HAVING sum(sales_amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_key) AS INTEGER) AS rank,
       product_key, product_name, total_sales
FROM t ORDER BY total_sales DESC, product_key LIMIT 10
"""

TOP_THREE_CUSTOMERS_PER_COUNTRY = f"""
{_STAR},
t AS (
  SELECT customer_key, customer_number, country, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM star WHERE customer_key IS NOT NULL GROUP BY customer_key, customer_number, country
  HAVING sum(sales_amount) IS NOT NULL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, customer_key) AS INTEGER) AS rank
  FROM t
)
SELECT country, rank, customer_key, customer_number, total_sales FROM r WHERE rank <= 3
"""

CATEGORY_SHARES = f"""
{_STAR},
t AS (SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM star GROUP BY category)
SELECT category, total_sales, CAST(total_sales AS DOUBLE) / sum(total_sales) OVER () AS share FROM t
"""

PRODUCT_YEARS = f"""
{_STAR},
y AS (
  SELECT product_key, CAST(year(order_date) AS INTEGER) AS year, product_name,
         CAST(sum(sales_amount) AS BIGINT) AS current_sales
  FROM star WHERE product_key IS NOT NULL AND order_date IS NOT NULL
  GROUP BY product_key, year(order_date), product_name
  HAVING sum(sales_amount) IS NOT NULL
)
SELECT product_key, year, product_name, current_sales,
  avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales,
  current_sales - avg(current_sales) OVER (PARTITION BY product_key) AS diff_avg,
  lag(current_sales) OVER (PARTITION BY product_key ORDER BY year) AS py_sales,
  current_sales - lag(current_sales) OVER (PARTITION BY product_key ORDER BY year) AS diff_py
FROM y
"""


def _months(a: str, b: str) -> str:
    return f"CAST(12 * (year({b}) - year({a})) + month({b}) - month({a}) AS INTEGER)"


CUSTOMER_PROFILES = f"""
{_STAR},
a AS (
  SELECT customer_key, customer_number,
    CAST(count(DISTINCT order_number) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(count(DISTINCT product_key) AS BIGINT) AS product_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM star WHERE customer_key IS NOT NULL GROUP BY customer_key, customer_number
)
SELECT *, {_months('first_order_date', 'last_order_date')} AS lifespan_months,
  {_months('last_order_date', "DATE '2025-01-01'")} AS recency_months,
  CASE WHEN order_count > 0 THEN CAST(total_sales AS DOUBLE) / order_count END AS avg_order_value
FROM a
"""

PRODUCT_PROFILES = f"""
{_STAR},
a AS (
  SELECT product_key, product_name, category, subcategory, cost,
    CAST(count(DISTINCT order_number) AS BIGINT) AS order_count,
    CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM star WHERE product_key IS NOT NULL GROUP BY product_key, product_name, category, subcategory, cost
)
SELECT *, CASE WHEN total_quantity <> 0 THEN CAST(total_sales AS DOUBLE) / total_quantity END AS avg_selling_price
FROM a
"""

AGE_BAND_GENDER_SALES = f"""
{_STAR},
g AS (
  SELECT *, 2025 - year(birthdate)
            - CASE WHEN 1 < month(birthdate) OR (1 = month(birthdate) AND 1 < day(birthdate)) THEN 1 ELSE 0 END AS age
  FROM star
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under 20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
            WHEN age < 70 THEN '60-69' WHEN age < 80 THEN '70-79' ELSE '80+' END AS age_band,
       gender, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count, CAST(count(*) AS BIGINT) AS line_count
FROM g GROUP BY 1, 2
"""

SHIPPING_BY_MONTH = f"""
{_STAR}
SELECT {_MONTH} AS month, CAST(count(shipping_date) AS BIGINT) AS shipped_lines,
  avg(CAST(shipping_date - order_date AS DOUBLE)) AS avg_days_to_ship,
  CAST(count(*) FILTER (WHERE shipping_date > due_date) AS BIGINT) AS late_lines,
  CAST(count(*) FILTER (WHERE shipping_date < order_date) AS BIGINT) AS ship_before_order_lines
FROM star WHERE order_date IS NOT NULL GROUP BY 1
"""

CATEGORY_MARGINS = f"""
{_STAR},
a AS (
  SELECT category, CAST(sum(sales_amount) AS BIGINT) AS revenue,
         CAST(sum(CAST(quantity AS BIGINT) * cost) AS BIGINT) AS cost_of_sales
  FROM star GROUP BY category
)
SELECT category, revenue, cost_of_sales, revenue - cost_of_sales AS margin FROM a
"""

COHORT_RETENTION = f"""
{_STAR},
act AS (SELECT DISTINCT customer_key, {_MONTH} AS month FROM star
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM act),
g AS (
  SELECT cohort_month, {_months('cohort_month', 'month')} AS months_since,
         CAST(count(*) AS BIGINT) AS active_customers
  FROM c GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM g
"""

FREQUENT_PRODUCT_PAIRS = f"""
{_STAR},
items AS (SELECT DISTINCT order_number, product_key FROM star
          WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
support AS (SELECT product_key, CAST(count(*) AS BIGINT) AS support FROM items GROUP BY product_key),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, CAST(count(*) AS BIGINT) AS order_count
  FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, p.order_count, sa.support AS support_a, sb.support AS support_b
FROM pairs p JOIN support sa ON sa.product_key = p.product_a JOIN support sb ON sb.product_key = p.product_b
"""

REPEATED_RAW_SALES_LINES = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, CAST(count(*) AS BIGINT) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""

PRODUCTS_ON_OVER_ONE_PERCENT_OF_LINES = f"""
WITH f AS ({SALES_FACT}),
c AS (SELECT product_key, count(*) AS lines FROM f GROUP BY product_key)
SELECT product_key, CAST(lines AS DOUBLE) / (SELECT sum(lines) FROM c) AS est_share
FROM c WHERE product_key IS NOT NULL AND CAST(lines AS DOUBLE) / (SELECT sum(lines) FROM c) > 0.01
"""

DAILY_REVENUE = f"""
WITH s AS ({CLEANSED_SALES})
SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS line_count
FROM s WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
"""

CUSTOMER_SOURCE_COVERAGE = f"""
WITH c AS ({CLEANSED_CUSTOMERS}), e AS ({CLEANSED_ERP_CUSTOMERS}), l AS ({CLEANSED_LOCATIONS}),
f AS (
  SELECT EXISTS (SELECT 1 FROM e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_e,
         EXISTS (SELECT 1 FROM l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_l
  FROM c
)
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE has_e) AS BIGINT) AS with_demographics,
       CAST(count(*) FILTER (WHERE has_l) AS BIGINT) AS with_location,
       CAST(count(*) FILTER (WHERE has_e AND has_l) AS BIGINT) AS with_both,
       CAST(count(*) FILTER (WHERE NOT has_e AND NOT has_l) AS BIGINT) AS with_neither
FROM f
"""

PRODUCT_LINE_COUNTRY_SALES = f"""
{_STAR}
SELECT product_line, country, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count, CAST(count(*) AS BIGINT) AS line_count
FROM star GROUP BY product_line, country
"""

SALES_WITH_SUBTOTALS = f"""
SELECT grouping(order_year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       order_year, country, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM (SELECT *, CAST(year(order_date) AS INT) AS order_year FROM ({FLAT_STAR})) GROUP BY CUBE (order_year, country, category)
"""
