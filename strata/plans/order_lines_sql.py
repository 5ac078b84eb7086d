"""Independent DuckDB statements of :mod:`strata.plans.order_lines` and the customer master."""

from strata.plans.gold_sql import SALES_FACT
from strata.plans.silver_sql import (
    CLEANSED_CUSTOMERS, CLEANSED_ERP_CUSTOMERS, CLEANSED_LOCATIONS, CLEANSED_PRODUCTS, CLEANSED_SALES, _compact, _int, _iso)

LATE_LINES = f"""
WITH s AS ({CLEANSED_SALES}),
arrival AS (SELECT upper(rtrim(sls_ord_num, ' ')) AS o, min({_iso('load_dt')}) AS load_date
            FROM crm_sales_loads WHERE {_iso('load_dt')} IS NOT NULL GROUP BY 1),
a AS (SELECT s.*, load_date FROM s JOIN arrival ON upper(rtrim(sls_ord_num, ' ')) = o),
m AS (SELECT load_date, quantile_disc(sls_order_dt, 0.5) AS typical_date FROM a GROUP BY 1)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, load_date, typical_date,
       CAST(typical_date - sls_order_dt AS INTEGER) AS days_late
FROM a JOIN m USING (load_date) WHERE typical_date - sls_order_dt BETWEEN 30 AND 1000
"""

SALES_WITH_VERSION_COST = f"""
WITH s AS (SELECT *, row_number() OVER () AS line FROM ({CLEANSED_SALES})), p AS ({CLEANSED_PRODUCTS}),
ranked AS (
  SELECT s.*, p.prd_id, p.prd_start_dt, p.prd_cost, row_number() OVER (PARTITION BY line
           ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST) AS choice
  FROM s LEFT JOIN p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
    AND s.sls_order_dt BETWEEN p.prd_start_dt AND coalesce(p.prd_end_dt, DATE '9999-12-31')
)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_start_dt AS version_start,
       prd_cost AS unit_cost, CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * prd_cost AS margin
FROM ranked WHERE choice = 1
"""

SALES_BY_LAYER = f"""
WITH raw AS (SELECT date_trunc('month', {_compact('sls_order_dt')}) AS month, count(*) AS raw_lines, sum({_int('sls_sales')}) AS raw_sales
             FROM crm_sales_details GROUP BY 1),
paired AS (SELECT c.*, {_int('raw_text')} AS raw_amount
           FROM ({CLEANSED_SALES.replace('FROM crm_sales_details', ', sls_sales AS raw_text FROM crm_sales_details')}) c),
cleansed AS (SELECT date_trunc('month', sls_order_dt) AS month, sum(sls_sales) AS cleansed_sales,
                    count(*) FILTER (sls_sales IS DISTINCT FROM raw_amount) AS repaired_lines FROM paired GROUP BY 1),
fact AS (SELECT date_trunc('month', order_date) AS month, count(*) AS reported_lines, sum(sales_amount) AS reported_sales,
                count(*) FILTER (customer_key IS NULL OR product_key IS NULL) AS unlinked_lines FROM ({SALES_FACT}) GROUP BY 1)
SELECT CAST(raw.month AS DATE) AS month, raw_lines, CAST(raw_sales AS BIGINT) AS raw_sales, CAST(cleansed_sales AS BIGINT) AS cleansed_sales,
       repaired_lines, reported_lines, CAST(reported_sales AS BIGINT) AS reported_sales, reported_lines - raw_lines AS extra_lines, unlinked_lines
FROM raw JOIN cleansed ON raw.month IS NOT DISTINCT FROM cleansed.month JOIN fact ON raw.month IS NOT DISTINCT FROM fact.month
"""

MASTER_CUSTOMERS = f"""
WITH c AS (SELECT *, upper(rtrim(cst_key, ' ')) AS k, nullif(cst_gndr, 'n/a') AS g FROM ({CLEANSED_CUSTOMERS})),
e AS (SELECT upper(rtrim(cid, ' ')) AS k, nullif(gen, 'n/a') AS g, bdate FROM ({CLEANSED_ERP_CUSTOMERS})),
l AS (SELECT upper(rtrim(cid, ' ')) AS k, nullif(cntry, 'n/a') AS country FROM ({CLEANSED_LOCATIONS})),
keys AS (SELECT k FROM c UNION SELECT k FROM e UNION SELECT k FROM l),
best AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY k ORDER BY cst_create_date DESC NULLS LAST, cst_id NULLS FIRST,
           cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
           cst_gndr NULLS FIRST) = 1),
genders AS (SELECT k, count(DISTINCT g) AS n FROM (SELECT k, g FROM c UNION ALL SELECT k, g FROM e) GROUP BY k),
people AS (SELECT k, min(g) AS g, min(bdate) AS birthdate, count(DISTINCT bdate) AS n FROM e GROUP BY k),
places AS (SELECT k, min(country) AS country, count(DISTINCT country) AS n FROM l GROUP BY k)
SELECT keys.k AS customer_number, b.cst_id AS customer_id, b.cst_firstname AS first_name, b.cst_lastname AS last_name,
       b.cst_marital_status AS marital_status, coalesce(b.g, p.g, 'n/a') AS gender, p.birthdate, q.country,
       b.k IS NOT NULL AS in_crm, p.k IS NOT NULL AS in_demographics, q.k IS NOT NULL AS in_locations,
       CAST(coalesce(s.n > 1, false) AS INT) + CAST(coalesce(p.n > 1, false) AS INT) + CAST(coalesce(q.n > 1, false) AS INT) AS conflicts
FROM keys LEFT JOIN best b ON b.k = keys.k LEFT JOIN genders s ON s.k = keys.k
LEFT JOIN people p ON p.k = keys.k LEFT JOIN places q ON q.k = keys.k
WHERE keys.k IS NOT NULL
"""
