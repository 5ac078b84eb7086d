"""Independent DuckDB statements of :mod:`strata.plans.order_deliveries`."""

from strata.plans.silver_sql import CLEANSED_SALES, _iso

_LOADS = f"""SELECT upper(rtrim(sls_ord_num, ' ')) AS o, min({_iso('load_dt')}) AS first_load, max({_iso('load_dt')}) AS last_load
FROM crm_sales_loads WHERE {_iso('load_dt')} IS NOT NULL GROUP BY 1"""

DELIVERED_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price, first_load, last_load
FROM ({CLEANSED_SALES}) s JOIN ({_LOADS}) l ON upper(rtrim(sls_ord_num, ' ')) = o
"""

RESTATED_REVENUE = f"""
WITH added AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, first_load AS load_date, count(*) AS added_lines,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS added_sales
  FROM ({DELIVERED_SALES}) WHERE sls_order_dt BETWEEN DATE '2011-01-01' AND DATE '2015-12-31' GROUP BY 1, 2
)
SELECT *, CAST(sum(added_sales) OVER (PARTITION BY month ORDER BY load_date) AS BIGINT) AS known_sales,
       sum(added_sales) OVER (PARTITION BY month ORDER BY load_date) / nullif(sum(added_sales) OVER (PARTITION BY month), 0) AS known_share
FROM added
"""
