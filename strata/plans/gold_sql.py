"""Independent DuckDB statements of the star schema, used to test the Spark
plans in :mod:`strata.plans.gold`.  Keys are numbered with one global
``row_number()``, the plain definition that the Spark plan parallelises."""

from strata.plans.silver_sql import (
    CLEANSED_CATEGORIES,
    CLEANSED_CUSTOMERS,
    CLEANSED_ERP_CUSTOMERS,
    CLEANSED_LOCATIONS,
    CLEANSED_PRODUCTS,
    CLEANSED_SALES,
)

CUSTOMER_DIMENSION = f"""
WITH c AS ({CLEANSED_CUSTOMERS}), e AS ({CLEANSED_ERP_CUSTOMERS}), l AS ({CLEANSED_LOCATIONS}),
joined AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), e.gen, 'n/a') AS gender, e.bdate AS birthdate,
         c.cst_create_date AS create_date
  FROM c
  LEFT JOIN e ON upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
  LEFT JOIN l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
)
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
         first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
         gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM joined
"""

PRODUCT_DIMENSION = f"""
WITH p AS ({CLEANSED_PRODUCTS}), k AS ({CLEANSED_CATEGORIES}),
joined AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM p LEFT JOIN k ON upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' '))
  WHERE p.prd_end_dt IS NULL
)
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
         product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
         subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
         product_line NULLS FIRST) AS BIGINT) AS product_key,
       *
FROM joined
"""

SALES_FACT = f"""
WITH s AS ({CLEANSED_SALES}), dp AS ({PRODUCT_DIMENSION}), dc AS ({CUSTOMER_DIMENSION})
SELECT s.sls_ord_num AS order_number, dp.product_key, dc.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM s
LEFT JOIN dp ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(dp.product_number, ' '))
LEFT JOIN dc ON s.sls_cust_id = dc.customer_id
"""

FLAT_STAR = f"""
WITH f AS ({SALES_FACT}), dp AS ({PRODUCT_DIMENSION}), dc AS ({CUSTOMER_DIMENSION})
SELECT f.*, dc.customer_id, dc.customer_number, dc.country, dc.gender, dc.birthdate,
       dp.product_number, dp.product_name, dp.category, dp.subcategory, dp.product_line, dp.cost
FROM f
LEFT JOIN dc ON f.customer_key = dc.customer_key
LEFT JOIN dp ON f.product_key = dp.product_key
"""
