-- The star flattened into one wide table: each cleansed order line with the
-- surrogate key and attributes of its current product version and customer.
--
-- Surrogate keys are unique, so joining a fact back to a dimension on its
-- surrogate key returns exactly the dimension row it was keyed from; each
-- dimension is therefore joined once, on the natural key.
--
-- The partition of a hot customer or product is split by adaptive execution
-- (its order lines are the left side, which may be cut anywhere).  Lines without a
-- key get stand-ins that no dimension row can have - an id below the 32-bit range, a
-- text ending in a space - so they spread over all tasks instead of meeting in one.
WITH s AS (
  SELECT *,
    coalesce(CAST(sls_cust_id AS BIGINT), -4294967296 - pmod(xxhash64(sls_ord_num, sls_prd_key), 65536)) AS customer_match,
    coalesce(upper(rtrim(sls_prd_key)), concat(pmod(xxhash64(sls_ord_num, sls_cust_id), 65536), ' ')) AS product_match
  FROM {sales}
)
SELECT
  s.sls_ord_num AS order_number,
  p.product_key,
  c.customer_key,
  s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date,
  s.sls_due_dt AS due_date,
  s.sls_sales AS sales_amount,
  s.sls_quantity AS quantity,
  s.sls_price AS price,
  c.customer_id,
  c.customer_number,
  c.country,
  c.gender,
  c.birthdate,
  p.product_number,
  p.product_name,
  p.category,
  p.subcategory,
  p.product_line,
  p.cost
FROM s
LEFT JOIN {dim_products} p ON s.product_match = upper(rtrim(p.product_number))
LEFT JOIN {dim_customers} c ON s.customer_match = CAST(c.customer_id AS BIGINT)
