-- Customer dimension: CRM customers enriched with ERP birthdate and gender
-- and with their country, numbered 1..N by customer id.
--
-- Text keys compare ignoring case and trailing spaces.  Both lookups join on
-- the same key expression, so the customer side is shuffled once.
-- The dense key is computed per bucket of 4096 ids in parallel and shifted by
-- the rows of all earlier buckets, which equals a global row_number().  Ids are
-- 32-bit, so there are at most a million buckets.  Bucket sizes are read off the
-- numbered rows, so the joins above run once.  A reader that leaves out
-- customer_key pays for none of this: the offsets join on their own unique key
-- and so drop out of its plan, and the numbering with them.
WITH joined AS (
  SELECT
    c.cst_id AS customer_id,
    c.cst_key AS customer_number,
    c.cst_firstname AS first_name,
    c.cst_lastname AS last_name,
    l.cntry AS country,
    c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), e.gen, 'n/a') AS gender,
    e.bdate AS birthdate,
    c.cst_create_date AS create_date
  FROM {customers} c
  LEFT JOIN {erp_customers} e ON upper(rtrim(e.cid)) = upper(rtrim(c.cst_key))
  LEFT JOIN {locations} l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))
),
numbered AS (
  SELECT *,
    coalesce(floor(customer_id / 4096), -1000000) AS bucket,
    row_number() OVER (
      PARTITION BY coalesce(floor(customer_id / 4096), -1000000)
      ORDER BY customer_id, customer_number, first_name, last_name, country,
               marital_status, gender, birthdate, create_date
    ) AS row_in_bucket
  FROM joined
),
bucket_offsets AS (
  SELECT bucket,
    coalesce(sum(rows_in_bucket) OVER (
      ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before
  FROM (SELECT bucket, max(row_in_bucket) AS rows_in_bucket FROM numbered GROUP BY bucket)
)
SELECT
  CAST(o.rows_before + n.row_in_bucket AS BIGINT) AS customer_key,
  n.customer_id, n.customer_number, n.first_name, n.last_name, n.country,
  n.marital_status, n.gender, n.birthdate, n.create_date
FROM numbered n
LEFT JOIN bucket_offsets o ON n.bucket = o.bucket
