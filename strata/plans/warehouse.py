"""Warehouse loads: raw extracts -> bronze tables -> silver tables -> gold views.

Each load replaces whole tables, so a rerun from the start always leaves the same
contents, whatever an earlier, interrupted run left behind.  Tables can become
current one by one or as a set.  Every table load yields one report row; a failure
is recorded and re-raised.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import parse_iso_date, whole_number
from strata.plans import gold, incremental, silver
from strata.sources.csv import ingest_csv, parse_lines, read_lines
from strata.sources.warehouse import Version, Warehouse

REPORT_DDL = ("layer string, table_name string, status string, rows bigint, "
              "started_at timestamp, seconds double, error string")
#: The status of a table that was written but not published, since another table of its set failed.
WITHHELD = "withheld"
GOLD_VIEWS = ["dim_customers", "dim_products", "fact_sales"]


@dataclass
class LoadStep:
    """One report row: a table load, or a whole layer when ``table_name`` is None."""

    layer: str
    table_name: str | None
    status: str
    rows: int | None
    started_at: dt.datetime
    seconds: float
    error: str | None = None

    def as_tuple(self):
        return (self.layer, self.table_name, self.status, self.rows, self.started_at, self.seconds, self.error)


@dataclass
class LoadReport:
    steps: list[LoadStep] = field(default_factory=list)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([s.as_tuple() for s in self.steps], REPORT_DDL)


class LoadFailed(RuntimeError):
    """A table load failed; ``report`` holds the steps so far, the failed one last."""

    def __init__(self, message: str, report: LoadReport):
        super().__init__(message)
        self.report = report


def _load_layer(wh: Warehouse, layer: str, load_one: Callable[[str], list[Version]], report: LoadReport, together: bool,
                loaded: Callable[[str], None] = lambda table: None) -> None:
    """Write the layer's tables in load order and publish each at once, or with ``together`` all of them after the last.

    ``loaded`` is called for every table that became current.
    """
    layer_start, layer_t0 = dt.datetime.now(), time.perf_counter()
    versions: dict[str, list[Version]] = {}  # the table's own first
    steps = []

    def publish(tables: list[str]) -> None:
        wh.publish([v for t in tables for v in versions[t]])
        for t in tables:
            loaded(t)

    for table in schemas.TABLE_ORDER:
        started, t0 = dt.datetime.now(), time.perf_counter()
        try:
            versions[table] = load_one(table)
            if not together:
                publish([table])
            elif table == schemas.TABLE_ORDER[-1]:
                publish(schemas.TABLE_ORDER)
        except Exception as exc:  # recorded in the report, then re-raised
            err = f"{type(exc).__name__}: {exc}" if str(exc) else traceback.format_exc()
            for step in steps if together else []:
                step.status = WITHHELD
            total = 0 if together else sum(s.rows for s in steps)
            report.steps += [*steps, LoadStep(layer, table, "failed", None, started, time.perf_counter() - t0, err),
                             LoadStep(layer, None, "failed", total, layer_start, time.perf_counter() - layer_t0, f"{table}: {err}")]
            raise LoadFailed(f"{layer} load of {table} failed: {err}", report) from exc
        steps.append(LoadStep(layer, table, "ok", versions[table][0].rows, started, time.perf_counter() - t0))
    report.steps += [*steps, LoadStep(layer, None, "ok", sum(s.rows for s in steps), layer_start, time.perf_counter() - layer_t0)]


#: Where the source systems deliver their extracts, below one common folder.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def extract_path(extract_dir: str, table: str, files: dict[str, str] | None = None) -> str:
    """Where the comma-separated extract of ``table`` is delivered: ``<table>.csv``
    unless ``files`` names another file."""
    return f"{extract_dir.rstrip('/')}/{(files or {}).get(table, f'{table}.csv')}"


def reset_layers(wh: Warehouse) -> None:
    """Drop everything in the raw, cleansed and reporting layers from the catalog
    and declare their twelve tables anew, empty, at fresh folders."""
    wh.create_layers()
    wh.clear_layers()
    for table in schemas.TABLE_ORDER:
        for layer, ddl in (("bronze", bronze_table_ddl(table)), ("silver", schemas.silver_table_ddl(table))):
            wh.write_version(wh.spark.createDataFrame([], ddl.replace(f"varchar({schemas.MAX_TEXT_LENGTH})", "string")), layer, table, ddl)


def bronze_table_ddl(table: str) -> str:
    return ", ".join(f"{c} string" for c in schemas.BRONZE_COLUMNS[table])


def describe_layers(wh: Warehouse, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """One row per column of every table and view: its place, type and filled rows."""
    out = None
    for layer in layers:
        for entry in wh.spark.catalog.listTables(wh.database(layer)):
            if entry.isTemporary:
                continue
            df = wh.read(layer, entry.name)
            columns = [F.struct(F.lit(i).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"), F.count(f.name).alias("filled_rows"))
                       for i, f in enumerate(df.schema, 1)]
            part = df.agg(F.array(*columns).alias("c")).select(
                F.lit(layer).alias("layer"), F.lit(entry.name).alias("table_name"), F.inline("c"))
            out = part if out is None else out.unionByName(part)
    return out


MALFORMED_DDL = "file string, line string, field_count int, table_name string"


def _well_formed(wh: Warehouse, path: str, table: str, most_malformed: float) -> list[Version]:
    """The raw table from the well-formed lines of an extract, and the others for the quarantine."""
    lines, seen = read_lines(wh.spark, path, table), Observation()
    counted = lines.observe(seen, F.count(F.lit(1)).alias("all"), F.count_if("malformed").alias("malformed"))
    raw = wh.new_version(parse_lines(counted, table), "bronze", table, bronze_table_ddl(table))
    bad = lines.where("malformed").select("file", "line", "field_count", F.lit(table).alias("table_name"))
    aside = wh.new_partitions(bad, "audit", "malformed_lines", MALFORMED_DDL, "table_name", replaced=[table])
    found = seen.get
    if found["malformed"] > most_malformed * found["all"]:
        wh.publish(aside)
        raise ValueError(f"{found['malformed']} of {found['all']} lines are malformed; see {wh.name('audit', 'malformed_lines')}")
    return [raw, *aside]


def load_bronze(spark: SparkSession, extract_dir: str, wh: Warehouse, report: LoadReport | None = None, files: dict[str, str] | None = None,
                together: bool = False, most_malformed: float | None = None) -> LoadReport:
    """Reload the six raw tables from their extracts, CRM first, then ERP.

    If a table fails, earlier ones keep their new rows; with ``together`` all six
    keep their old ones.

    A line with too few or too many fields fails its table, unless
    ``most_malformed`` allows a share of such lines.  They then replace the table's
    rows in the audit table ``malformed_lines``, with their file, and the other
    lines load.  If a file has more of them, its raw table keeps its old rows.
    """
    report = report or LoadReport()
    wh.create_layers()

    def one(table: str) -> list[Version]:
        path = extract_path(extract_dir, table, files)
        if most_malformed is not None:
            return _well_formed(wh, path, table, most_malformed)
        return [wh.new_version(ingest_csv(spark, path, table), "bronze", table, bronze_table_ddl(table))]

    _load_layer(wh, "bronze", one, report, together)
    return report


def validate_bronze_types(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw values that the cleansed load's strict conversions or the text
    length limit would reject, one row per (table, column, value, rule)."""
    cust = raw["crm_cust_info"].where(F.col("cst_id").isNotNull())
    parts = [
        cust.where(whole_number("cst_id").isNull())
        .select(F.lit("crm_cust_info").alias("table_name"), F.lit("cst_id").alias("column_name"),
                F.col("cst_id").alias("value"), F.lit("int").alias("rule")),
        cust.where(F.col("cst_create_date").isNotNull() & parse_iso_date("cst_create_date").isNull())
        .select(F.lit("crm_cust_info"), F.lit("cst_create_date"), F.col("cst_create_date"), F.lit("date")),
        raw["crm_prd_info"].where(F.col("prd_start_dt").isNotNull() & parse_iso_date("prd_start_dt").isNull())
        .select(F.lit("crm_prd_info"), F.lit("prd_start_dt"), F.col("prd_start_dt"), F.lit("date")),
    ]
    for table in schemas.TABLE_ORDER:
        cols = schemas.BRONZE_COLUMNS[table]
        long = raw[table].select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
        parts.append(long.where(F.length("value") > schemas.MAX_TEXT_LENGTH)
                     .select(F.lit(table), "column_name", "value", F.lit("length")))
    found = parts[0]
    for p in parts[1:]:
        found = found.union(p)
    return found.groupBy("table_name", "column_name", "value", "rule").agg(
        F.count(F.lit(1)).alias("occurrences"))


def load_silver(spark: SparkSession, wh: Warehouse, as_of: dt.date | None = None,
                loaded_at: dt.datetime | None = None, report: LoadReport | None = None,
                validate: bool = False, together: bool = False) -> LoadReport:
    """Cleanse the six raw tables into the silver tables, in load order.

    ``loaded_at`` stamps the rows and ``as_of`` tells which birthdates lie in
    the future; both default to now.

    With ``validate``, the raw tables are checked first and the load is
    refused if any value would be rejected.  Otherwise a failing table stops
    the load there, and the failure is recorded and raised.  Earlier tables keep
    their new rows; with ``together`` the six become current as a set, so after a
    failure readers still see all six as they were.
    """
    report = report or LoadReport()
    loaded_at = loaded_at or dt.datetime.now()
    as_of = as_of or loaded_at.date()
    wh.create_layers()
    if validate:
        raw = {t: wh.read("bronze", t) for t in schemas.TABLE_ORDER}
        bad = validate_bronze_types(raw).limit(1).collect()
        if bad:
            now = dt.datetime.now()
            first = bad[0]
            msg = f"raw value rejected by rule {first['rule']}: {first['column_name']}={first['value']!r}"
            report.steps.append(LoadStep("silver", first["table_name"], "failed", None, now, 0.0, msg))
            report.steps.append(LoadStep("silver", None, "failed", 0, now, 0.0, msg))
            raise LoadFailed(msg, report)

    def one(table: str) -> list[Version]:
        cleansed = silver.cleanse(table, wh.read("bronze", table), as_of, loaded_at)
        wh.bind_table("silver", table, schemas.silver_table_ddl(table))
        return [wh.new_version(cleansed, "silver", table, schemas.silver_table_ddl(table))]

    _load_layer(wh, "silver", one, report, together, lambda table: incremental.note_full_load(wh, table))
    return report


def store_cleansed(wh: Warehouse, table: str, cleansed: DataFrame) -> DataFrame:
    """Make ``cleansed`` the contents of one silver table and return it read back."""
    wh.create_layers()
    stored = wh.write_version(cleansed, "silver", table, schemas.silver_table_ddl(table))
    incremental.note_full_load(wh, table)
    return stored


def gold_view_sql(wh: Warehouse) -> dict[str, str]:
    """SQL of the three gold views over the silver tables (and each other)."""
    s = {t: wh.name("silver", t) for t in schemas.TABLE_ORDER}
    return {
        "dim_customers": gold.view_sql("dim_customers", customers=s["crm_cust_info"],
                                       erp_customers=s["erp_cust_az12"], locations=s["erp_loc_a101"]),
        "dim_products": gold.view_sql("dim_products", products=s["crm_prd_info"], categories=s["erp_px_cat_g1v2"]),
        "fact_sales": gold.view_sql("fact_sales", sales=s["crm_sales_details"],
                                    dim_products=wh.name("gold", "dim_products"),
                                    dim_customers=wh.name("gold", "dim_customers")),
    }


def publish_gold_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Publish (or replace) the three gold views and report each view's rows."""
    wh.create_layers()
    for view, sql in gold_view_sql(wh).items():
        wh.publish_view("gold", view, sql)
    rows = [("gold", v, wh.read("gold", v).count()) for v in GOLD_VIEWS]
    return spark.createDataFrame(rows, "layer string, view_name string, rows bigint")


def preview(raw: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each table in long form
    ``(table_name, row_no, column_name, value)``, in no set order."""
    out = None
    for table, df in raw.items():
        picked = df.limit(n).withColumn(
            "_row_no", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
        long = picked.select(
            F.lit(table).alias("table_name"), F.col("_row_no").cast("int").alias("row_no"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                               for c in df.columns])))
        out = long if out is None else out.unionByName(long)
    return out


def write_load_report(spark: SparkSession, wh: Warehouse, report: LoadReport, run_id: str) -> None:
    """Append a run's report rows to the audit table ``load_report``."""
    wh.create_layers()
    name = wh.bind_table("audit", "load_report", f"run_id string, {REPORT_DDL}")
    report.frame(spark).select(F.lit(run_id).alias("run_id"), "*").write.insertInto(name)


def refresh_warehouse(spark: SparkSession, extract_dir: str, wh: Warehouse,
                      as_of: dt.date | None = None, loaded_at: dt.datetime | None = None,
                      run_id: str | None = None, files: dict[str, str] | None = None, most_malformed: float | None = None) -> DataFrame:
    """The whole load as one entry point: raw extracts to bronze, bronze to
    silver unless a raw value would be rejected, publish the gold views, then run both check suites (their outcome
    is stored, not enforced).  The load report is appended to the audit table
    whether or not the load succeeds.  Both times default to now; ``most_malformed``
    is as for the raw load.  Returns one row per table and view
    with its row count."""
    loaded_at = loaded_at or dt.datetime.now()
    as_of = as_of or loaded_at.date()
    run_id = run_id or dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    report = LoadReport()
    try:
        load_bronze(spark, extract_dir, wh, report, files, together=True, most_malformed=most_malformed)
        load_silver(spark, wh, as_of, loaded_at, report, validate=True, together=True)
    finally:
        write_load_report(spark, wh, report, run_id)
    views = publish_gold_views(spark, wh)
    run_check_suites(wh, as_of)
    tables = [(s.layer, s.table_name, s.rows) for s in report.steps if s.table_name is not None]
    objects = spark.createDataFrame(tables, "layer string, table_name string, rows bigint")
    return objects.unionByName(views.withColumnRenamed("view_name", "table_name"))


def run_check_suites(wh: Warehouse, as_of: dt.date) -> None:
    """Run both check suites over the stored tables and published views, and store their outcome."""
    from strata.plans import checks  # the checks build on this module's loads

    raw = {t: wh.read("bronze", t) for t in schemas.TABLE_ORDER}
    cleansed = {t: wh.read("silver", t) for t in schemas.TABLE_ORDER}
    checks.run_suite(wh, checks.silver_layer_checks(raw, cleansed, as_of), "quality_suite_silver")
    dc, dp = wh.read("gold", "dim_customers"), wh.read("gold", "dim_products")
    star = gold.sales_star_flat(cleansed["crm_sales_details"], dp, dc)
    checks.run_suite(wh, checks.gold_layer_checks(dc, dp, star), "quality_suite_gold")
