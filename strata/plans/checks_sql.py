"""Independent DuckDB statements of the checks in :mod:`strata.plans.checks`."""

from strata import schemas
from strata.plans.gold_sql import CUSTOMER_DIMENSION, FLAT_STAR, PRODUCT_DIMENSION, SALES_FACT
from strata.plans.silver_sql import (
    CLEANSED_CATEGORIES,
    CLEANSED_CUSTOMERS,
    CLEANSED_ERP_CUSTOMERS,
    CLEANSED_LOCATIONS,
    CLEANSED_PRODUCTS,
    CLEANSED_SALES,
    _int,
    _iso,
)


def _key(x: str) -> str:
    return f"upper(rtrim({x}, ' '))"


REPEATED_CUSTOMER_IDS = f"""
WITH c AS ({CLEANSED_CUSTOMERS})
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM c GROUP BY cst_id
HAVING cst_id IS NULL OR count(*) > 1
"""

REPEATED_PRODUCT_IDS = f"""
WITH p AS ({CLEANSED_PRODUCTS})
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM p GROUP BY prd_id
HAVING prd_id IS NULL OR count(*) > 1
"""

PADDED_TEXT = f"""
WITH p AS ({CLEANSED_PRODUCTS}),
long AS (
  SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value FROM crm_prd_info
  UNION ALL SELECT 'silver.crm_prd_info', 'prd_nm', prd_nm FROM p
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count
FROM long WHERE value <> trim(value, ' ') GROUP BY table_name, column_name, value
"""

BAD_PRODUCT_COST = f"""
WITH p AS ({CLEANSED_PRODUCTS})
SELECT prd_id, prd_key, prd_cost FROM p WHERE prd_cost < 0 OR prd_cost IS NULL
"""

PRODUCT_END_BEFORE_START = f"""
WITH p AS ({CLEANSED_PRODUCTS})
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM p WHERE prd_end_dt < prd_start_dt
"""

ORDER_AFTER_SHIP_OR_DUE = f"""
WITH s AS ({CLEANSED_SALES})
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM s
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
"""

SALES_WITH_UNKNOWN_PRODUCT = f"""
WITH s AS ({CLEANSED_SALES}), p AS ({CLEANSED_PRODUCTS})
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM s
WHERE sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.prd_key IS NOT NULL AND {_key('p.prd_key')} = {_key('s.sls_prd_key')})
"""

SALES_WITH_UNKNOWN_CUSTOMER = f"""
WITH c AS ({CLEANSED_CUSTOMERS})
SELECT sls_ord_num, sls_cust_id FROM crm_sales_details s
WHERE {_int('s.sls_cust_id')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.cst_id IS NOT NULL AND c.cst_id = {_int('s.sls_cust_id')})
"""

ERP_CUSTOMER_ORPHANS = f"""
WITH c AS ({CLEANSED_CUSTOMERS}),
e AS (SELECT cid, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS k
      FROM erp_cust_az12)
SELECT cid, k AS customer_key_text FROM e
WHERE k IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key IS NOT NULL AND {_key('c.cst_key')} = {_key('e.k')})
"""

LOCATION_ORPHANS = f"""
WITH c AS ({CLEANSED_CUSTOMERS}),
l AS (SELECT cid, replace(cid, '-', '') AS k, cntry FROM erp_loc_a101)
SELECT cid, k AS customer_key_text, cntry FROM l
WHERE k IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key IS NOT NULL AND {_key('c.cst_key')} = {_key('l.k')})
"""

UNUSED_CATEGORIES = f"""
WITH p AS ({CLEANSED_PRODUCTS})
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2 k
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.cat_id IS NOT NULL AND {_key('p.cat_id')} = {_key('k.id')})
"""

BAD_COMPACT_DATES = """
WITH long AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
),
n AS (
  SELECT column_name, raw,
         CASE WHEN regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw, ' ') AS BIGINT) END AS n
  FROM long WHERE raw IS NOT NULL
)
SELECT column_name, CASE WHEN n = 0 THEN NULL ELSE raw END AS shown, CAST(count(*) AS BIGINT) AS row_count
FROM n
WHERE coalesce(n <= 0, false) OR length(rtrim(raw, ' ')) <> 8 OR coalesce(n > 20500101, false)
   OR coalesce(n < 19000101, false)
GROUP BY column_name, CASE WHEN n = 0 THEN NULL ELSE raw END
"""

INCONSISTENT_SALES = f"""
WITH s AS ({CLEANSED_SALES}),
b AS (
  SELECT sls_sales AS s, sls_quantity AS q, sls_price AS p FROM s
  WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
     OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
     OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
)
SELECT DISTINCT
  CASE WHEN s IS NULL OR s <= 0 OR CAST(s AS BIGINT) <> CAST(q AS BIGINT) * abs(CAST(p AS BIGINT))
       THEN CAST(CAST(q AS BIGINT) * abs(CAST(p AS BIGINT)) AS INTEGER) ELSE s END AS sls_sales,
  q AS sls_quantity,
  CASE WHEN p < 0 THEN CAST(abs(CAST(p AS BIGINT)) AS INTEGER)
       WHEN p = 0 OR p IS NULL THEN CAST(trunc(CAST(s AS DOUBLE) / nullif(q, 0)) AS INTEGER)
       ELSE p END AS sls_price
FROM b
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

BIRTHDATES_OUT_OF_RANGE = f"""
WITH e AS ({CLEANSED_ERP_CUSTOMERS})
SELECT cid, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate FROM e
WHERE bdate < DATE '1925-01-01' OR bdate > DATE '2025-01-01'
"""

CODE_DOMAINS = f"""
WITH c AS ({CLEANSED_CUSTOMERS}), p AS ({CLEANSED_PRODUCTS}), e AS ({CLEANSED_ERP_CUSTOMERS}),
k AS ({CLEANSED_CATEGORIES}),
long AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value FROM c
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM c
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM p
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM e
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM k
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM k
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM k
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count
FROM long GROUP BY table_name, column_name, value
"""

GENDER_DECODING = """
SELECT gen AS gen_raw,
       CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gen,
       CAST(count(*) AS BIGINT) AS row_count
FROM erp_cust_az12 GROUP BY gen
"""

COUNTRY_NORMALISATION = """
SELECT cntry AS old_cntry,
  CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'DE'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'USA'
       WHEN upper(trim(cntry, ' ')) IN ('AUSTRALIA', 'AU') THEN 'AU'
       WHEN upper(trim(cntry, ' ')) IN ('UNITED KINGDOM', 'UK') THEN 'UK'
       WHEN upper(trim(cntry, ' ')) IN ('CANADA', 'CN') THEN 'CN'
       WHEN upper(trim(cntry, ' ')) IN ('FRANCE', 'FR') THEN 'FR'
       ELSE trim(cntry, ' ') END AS cntry,
  CAST(count(*) AS BIGINT) AS row_count
FROM erp_loc_a101 GROUP BY cntry
ORDER BY old_cntry NULLS FIRST
"""

REPEATED_SURROGATE_KEYS = f"""
WITH dc AS ({CUSTOMER_DIMENSION}), dp AS ({PRODUCT_DIMENSION})
SELECT 'dim_customers' AS dimension, customer_key AS surrogate_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dc GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, CAST(count(*) AS BIGINT) FROM dp GROUP BY product_key HAVING count(*) > 1
"""

REPEATED_NATURAL_KEYS = f"""
WITH dc AS ({CUSTOMER_DIMENSION}), dp AS ({PRODUCT_DIMENSION})
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM dc GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, CAST(count(*) AS BIGINT) FROM dp
GROUP BY product_number HAVING product_number IS NULL OR count(*) > 1
"""

DISCONNECTED_FACTS = f"""
WITH star AS ({FLAT_STAR})
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM star WHERE customer_id IS NULL OR product_number IS NULL
"""


PUBLISHED_VIEW_ROWS = f"""
SELECT 'gold' AS layer, 'dim_customers' AS view_name, CAST((SELECT count(*) FROM ({CUSTOMER_DIMENSION})) AS BIGINT) AS rows
UNION ALL SELECT 'gold', 'dim_products', CAST((SELECT count(*) FROM ({PRODUCT_DIMENSION})) AS BIGINT)
UNION ALL SELECT 'gold', 'fact_sales', CAST((SELECT count(*) FROM ({SALES_FACT})) AS BIGINT)
"""

_SILVER_BY_TABLE = {
    "crm_cust_info": CLEANSED_CUSTOMERS, "crm_prd_info": CLEANSED_PRODUCTS, "crm_sales_details": CLEANSED_SALES,
    "erp_cust_az12": CLEANSED_ERP_CUSTOMERS, "erp_loc_a101": CLEANSED_LOCATIONS, "erp_px_cat_g1v2": CLEANSED_CATEGORIES,
}

WAREHOUSE_OBJECT_ROWS = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
     for t in _SILVER_BY_TABLE]
    + [f"SELECT 'silver', '{t}', CAST((SELECT count(*) FROM ({q})) AS BIGINT)" for t, q in _SILVER_BY_TABLE.items()]
    + [f"SELECT 'gold', 'dim_customers', CAST((SELECT count(*) FROM ({CUSTOMER_DIMENSION})) AS BIGINT)",
       f"SELECT 'gold', 'dim_products', CAST((SELECT count(*) FROM ({PRODUCT_DIMENSION})) AS BIGINT)",
       f"SELECT 'gold', 'fact_sales', CAST((SELECT count(*) FROM ({SALES_FACT})) AS BIGINT)"])

ORDERS_WITH_DISAGREEING_LINES = f"""
WITH s AS ({CLEANSED_SALES}),
o AS (
  SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS line_count,
    min(sls_cust_id) < max(sls_cust_id) OR (count(sls_cust_id) > 0 AND count(sls_cust_id) < count(*)) AS sls_cust_id_differs,
    min(sls_order_dt) < max(sls_order_dt) OR (count(sls_order_dt) > 0 AND count(sls_order_dt) < count(*)) AS sls_order_dt_differs,
    min(sls_ship_dt) < max(sls_ship_dt) OR (count(sls_ship_dt) > 0 AND count(sls_ship_dt) < count(*)) AS sls_ship_dt_differs,
    min(sls_due_dt) < max(sls_due_dt) OR (count(sls_due_dt) > 0 AND count(sls_due_dt) < count(*)) AS sls_due_dt_differs
  FROM s WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
)
SELECT * FROM o
WHERE coalesce(sls_cust_id_differs, false) OR coalesce(sls_order_dt_differs, false)
   OR coalesce(sls_ship_dt_differs, false) OR coalesce(sls_due_dt_differs, false)
"""


def _length_checks() -> str:
    from strata import schemas

    parts = []
    for t in schemas.TABLE_ORDER:
        for c in schemas.BRONZE_COLUMNS[t]:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, 'length' AS rule "
                         f"FROM {t} WHERE length({c}) > 50")
    return "\nUNION ALL ".join(parts)


REJECTED_RAW_VALUES = f"""
WITH cust AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
f AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, cst_id AS value, 'int' AS rule
  FROM cust WHERE {_int('cst_id')} IS NULL
  UNION ALL SELECT 'crm_cust_info', 'cst_create_date', cst_create_date, 'date'
  FROM cust WHERE cst_create_date IS NOT NULL AND {_iso('cst_create_date')} IS NULL
  UNION ALL SELECT 'crm_prd_info', 'prd_start_dt', prd_start_dt, 'date'
  FROM crm_prd_info WHERE prd_start_dt IS NOT NULL AND {_iso('prd_start_dt')} IS NULL
  UNION ALL {_length_checks()}
)
SELECT table_name, column_name, value, rule, CAST(count(*) AS BIGINT) AS occurrences
FROM f GROUP BY table_name, column_name, value, rule
"""

COLUMN_PROFILES = "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) FILTER (v IS NULL) AS null_count,
       count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(*) FILTER (trim(v, ' ') <> '' AND trim(v, ' ') <> v) AS padded_count,
       count(DISTINCT v) AS distinct_count, CAST(min(length(v)) AS INT) AS min_length, CAST(max(length(v)) AS INT) AS max_length,
       (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS top_count
FROM (SELECT {column} AS v FROM {table})""" for table in schemas.TABLE_ORDER for column in schemas.BRONZE_COLUMNS[table])
