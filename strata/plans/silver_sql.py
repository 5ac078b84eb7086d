"""Independent DuckDB statements of the cleansing rules, used to test the
Spark plans in :mod:`strata.plans.silver`.

Each constant is a query over the raw tables registered under their own names.
"""

# Space-trimmed whole number in int range, else NULL.
def _int(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END)")


# yyyyMMdd text (trailing spaces ignored) as a date from year 1, else NULL.
def _compact(x: str) -> str:
    t = f"rtrim({x}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') AND substr({t}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)")


# yyyy-MM-dd text as a date from year 1, else NULL.
def _iso(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({x}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


LOADED_AT = "TIMESTAMP '2025-01-01 00:00:00'"

CLEANSED_CUSTOMERS = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
             cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
             cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
)
SELECT
  {_int('cst_id')} AS cst_id,
  cst_key,
  trim(cst_firstname, ' ') AS cst_firstname,
  trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  {_iso('cst_create_date')} AS cst_create_date,
  {LOADED_AT} AS dwh_create_date
FROM ranked WHERE rn = 1
"""

CLEANSED_PRODUCTS = f"""
WITH typed AS (
  SELECT prd_id AS raw_id, prd_key AS raw_key, prd_nm, prd_cost AS raw_cost, prd_line AS raw_line,
         prd_end_dt AS raw_end, {_int('prd_id')} AS id_num, {_iso('prd_start_dt')} AS start_dt
  FROM crm_prd_info
)
SELECT
  id_num AS prd_id,
  replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
  substr(raw_key, 7) AS prd_key,
  prd_nm,
  coalesce({_int('raw_cost')}, 0) AS prd_cost,
  CASE upper(trim(raw_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
    WHEN 'S' THEN 'other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  start_dt AS prd_start_dt,
  lead(start_dt) OVER (
    PARTITION BY upper(rtrim(raw_key, ' '))
    ORDER BY start_dt ASC NULLS FIRST, id_num ASC NULLS FIRST, raw_key ASC NULLS FIRST,
             prd_nm ASC NULLS FIRST, raw_cost ASC NULLS FIRST, raw_line ASC NULLS FIRST,
             raw_end ASC NULLS FIRST) - 1 AS prd_end_dt,
  {LOADED_AT} AS dwh_create_date
FROM typed
"""

_S, _Q, _P = _int('sls_sales'), _int('sls_quantity'), _int('sls_price')

CLEANSED_SALES = f"""
SELECT
  sls_ord_num,
  sls_prd_key,
  {_int('sls_cust_id')} AS sls_cust_id,
  {_compact('sls_order_dt')} AS sls_order_dt,
  {_compact('sls_ship_dt')} AS sls_ship_dt,
  {_compact('sls_due_dt')} AS sls_due_dt,
  CASE WHEN {_blank('sls_sales')} OR {_S} <= 0 OR CAST({_S} AS BIGINT) <> CAST({_Q} AS BIGINT) * abs(CAST({_P} AS BIGINT))
       THEN CAST(CAST({_Q} AS BIGINT) * abs(CAST({_P} AS BIGINT)) AS INTEGER)
       ELSE {_S} END AS sls_sales,
  {_Q} AS sls_quantity,
  CASE WHEN {_P} < 0 THEN CAST(abs(CAST({_P} AS BIGINT)) AS INTEGER)
       WHEN {_P} = 0 OR {_blank('sls_price')}
       THEN CAST(trunc(CAST({_S} AS DOUBLE) / nullif({_Q}, 0)) AS INTEGER)
       ELSE {_P} END AS sls_price,
  {LOADED_AT} AS dwh_create_date
FROM crm_sales_details
"""

CLEANSED_ERP_CUSTOMERS = f"""
SELECT
  CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
  CASE WHEN {_iso("trim(bdate, ' ')")} <= DATE '2025-01-01' THEN {_iso("trim(bdate, ' ')")} END AS bdate,
  CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
       WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gen,
  {LOADED_AT} AS dwh_create_date
FROM erp_cust_az12
"""

CLEANSED_LOCATIONS = f"""
SELECT
  replace(cid, '-', '') AS cid,
  CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'DE'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'USA'
       WHEN upper(trim(cntry, ' ')) IN ('AUSTRALIA', 'AU') THEN 'AU'
       WHEN upper(trim(cntry, ' ')) IN ('UNITED KINGDOM', 'UK') THEN 'UK'
       WHEN upper(trim(cntry, ' ')) IN ('CANADA', 'CN') THEN 'CN'
       WHEN upper(trim(cntry, ' ')) IN ('FRANCE', 'FR') THEN 'FR'
       ELSE trim(cntry, ' ') END AS cntry,
  {LOADED_AT} AS dwh_create_date
FROM erp_loc_a101
"""

CLEANSED_CATEGORIES = f"""
SELECT id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance,
       {LOADED_AT} AS dwh_create_date
FROM erp_px_cat_g1v2
"""
