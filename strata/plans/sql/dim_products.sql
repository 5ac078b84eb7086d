-- Product dimension: the open version of each product with its category,
-- numbered 1..N by start date and product number.
--
-- Rows are numbered in parallel within ranges of the sort order, and each range
-- is shifted by the rows of all earlier ones, which equals a global row_number().
-- A hash picks about one product version in 16384 as a border, so ranges
-- stay small however alike dates and numbers are, and a row finds its range by
-- binary search among the sorted borders.  As in the customer dimension, a reader
-- that leaves out product_key pays for none of this.
WITH joined AS (
  SELECT
    p.prd_id AS product_id,
    p.prd_key AS product_number,
    p.prd_nm AS product_name,
    p.cat_id AS category_id,
    k.cat AS category,
    k.subcat AS subcategory,
    k.maintenance AS maintenance,
    p.prd_cost AS cost,
    p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM {products} p
  LEFT JOIN {categories} k ON upper(rtrim(k.id)) = upper(rtrim(p.cat_id))
  WHERE p.prd_end_dt IS NULL
),
bordered AS (
  SELECT *,
    struct(start_date, product_number, product_id) AS place,
    (SELECT array_sort(collect_list(struct(prd_start_dt AS start_date, prd_key AS product_number, prd_id AS product_id)))
     FROM {products}
     WHERE prd_end_dt IS NULL AND pmod(xxhash64(prd_start_dt, prd_key, prd_id), 16384) = 0) AS borders
  FROM joined
),
ranged AS (
  SELECT *,
    -- The number of borders up to the row, halving what is left of them with every bit of their count.
    aggregate(
      sequence(1, length(bin(size(borders)))),
      struct(0 AS low, size(borders) AS high),
      (left, bit) -> CASE
        WHEN left.low >= left.high THEN left
        WHEN borders[(left.low + left.high) DIV 2] <= place THEN struct(CAST((left.low + left.high) DIV 2 + 1 AS INT) AS low, left.high AS high)
        ELSE struct(left.low AS low, CAST((left.low + left.high) DIV 2 AS INT) AS high)
      END,
      left -> left.low
    ) AS sort_range
  FROM bordered
),
numbered AS (
  SELECT * EXCEPT (place, borders),
    row_number() OVER (
      PARTITION BY sort_range
      ORDER BY start_date, product_number, product_id, product_name, category_id,
               category, subcategory, maintenance, cost, product_line
    ) AS row_in_range
  FROM ranged
),
range_offsets AS (
  SELECT sort_range,
    coalesce(sum(max(row_in_range)) OVER (
      ORDER BY sort_range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before
  FROM numbered GROUP BY sort_range
)
SELECT
  CAST(o.rows_before + n.row_in_range AS BIGINT) AS product_key,
  n.product_id, n.product_number, n.product_name, n.category_id, n.category,
  n.subcategory, n.maintenance, n.cost, n.product_line, n.start_date
FROM numbered n
LEFT JOIN range_offsets o ON n.sort_range = o.sort_range
