"""Declared schemas of the six extracts and their cleansed tables, plus code lists.

Every raw (bronze) column is a nullable string: the source systems declare no
types, keys or NOT NULL constraints, so bad values must still load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extract columns, in file order, per table.
BRONZE_COLUMNS: dict[str, list[str]] = {
    "crm_cust_info": [
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    ],
    "crm_prd_info": [
        "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
        "prd_start_dt", "prd_end_dt",
    ],
    "crm_sales_details": [
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
        "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
    ],
    "erp_cust_az12": ["cid", "bdate", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
    # Which order arrived in which load; read as it is, never loaded.
    "crm_sales_loads": ["load_dt", "sls_ord_num"],
}

# Load order of the raw and cleansed layers: CRM first, then ERP.
TABLE_ORDER: list[str] = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]

# Longest text a raw column may hold.
MAX_TEXT_LENGTH = 50


def bronze_schema(table: str) -> T.StructType:
    """All-text, all-nullable schema of one raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS[table]])


# Typed columns of each cleansed (silver) table, including the audit column.
SILVER_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": (
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}



def silver_table_ddl(table: str) -> str:
    """Column declarations of a stored cleansed table: text columns are
    ``varchar(50)``, so writing a longer value fails the load."""
    return SILVER_DDL[table].replace(" string", f" varchar({MAX_TEXT_LENGTH})")


# Code lists.  Keys are upper-cased, space-trimmed source codes; values are the
# exact output spelling of the cleansed tables (note the lower-case "other Sales").
MARITAL_STATUS_CODES: dict[str, str] = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES: dict[str, str] = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES: dict[str, str] = {
    "M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring",
}
ERP_GENDER_CODES: dict[str, str] = {
    "M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female",
}
# Country synonyms mapped to the code the warehouse reports; anything else
# passes through trimmed.
COUNTRY_SYNONYMS: dict[str, str] = {
    "DE": "DE", "GERMANY": "DE",
    "US": "USA", "USA": "USA", "UNITED STATES": "USA",
    "AUSTRALIA": "AU", "AU": "AU",
    "UNITED KINGDOM": "UK", "UK": "UK",
    "CANADA": "CN", "CN": "CN",
    "FRANCE": "FR", "FR": "FR",
}

# Value used for an unknown or missing code.
NOT_AVAILABLE = "n/a"
