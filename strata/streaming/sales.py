"""Streaming ingestion of order lines and a streaming daily revenue rollup.

Both jobs keep their progress (and, for the rollup, their per-day state) in a
checkpoint folder, so they can be stopped at any point and restarted without
losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import schemas
from strata.plans.silver import silver_sales
from strata.plans.warehouse import LoadReport, LoadStep, bronze_table_ddl, write_load_report
from strata.sources.warehouse import Warehouse, is_complete


def sales_stream(spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line extracts arriving as comma-separated files under
    ``input_path`` (a folder or glob), read with the declared all-text schema."""
    reader = (spark.readStream.schema(schemas.bronze_schema("crm_sales_details"))
              .option("header", True).option("sep", ",").option("quote", "").option("escape", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(input_path)


def start_sales_ingest(wh: Warehouse, input_path: str, checkpoint_path: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each arriving order line raw and, cleansed as the batch cleansing does, in
    the cleansed sales table, where the reporting views see it.  The next full
    cleansing finds the line in the raw table.

    Every micro-batch has a folder of its own beneath each table's, named after the
    checkpoint and the batch, so a batch replayed after a failure replaces itself.
    The raw lines are written last.  If they are complete, so was the batch, and a
    full load since then may hold it already: a replay then writes nothing.  Each
    batch leaves one row in the load report.  ``dwh_create_date`` is the micro-batch time.
    """
    table = "crm_sales_details"
    ddl = {"silver": schemas.silver_table_ddl(table), "bronze": bronze_table_ddl(table)}
    wh.create_layers()
    for layer in ddl:
        wh.bind_table(layer, table, ddl[layer])
    stream = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        started, t0 = dt.datetime.now(), time.perf_counter()
        folder = {layer: f"{wh.location(layer, table)}/stream-{stream}/batch-{batch_id}" for layer in ddl}
        if is_complete(wh.spark, folder["bronze"]):
            return
        wh.write_files(silver_sales(batch, loaded_at=F.current_timestamp()), "silver", table, ddl["silver"], folder["silver"])
        rows = wh.write_files(batch, "bronze", table, ddl["bronze"], folder["bronze"])
        for layer in ddl:
            wh.spark.catalog.refreshTable(wh.name(layer, table))
        step = LoadStep("silver", table, "ok", rows, started, time.perf_counter() - t0)
        write_load_report(wh.spark, wh, LoadReport([step]), f"stream-{stream}/batch-{batch_id}")

    writer = (sales_stream(wh.spark, input_path, max_files_per_trigger).writeStream
              .foreachBatch(write).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_revenue(cleansed: DataFrame) -> DataFrame:
    """Revenue, units and lines per order date (NULL dates left out)."""
    return cleansed.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("order_date")).agg(
        F.sum(F.col("sls_sales").cast("long")).alias("total_sales"),
        F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def start_daily_revenue(spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day totals current while order lines stream in.

    The aggregation state holds one row per order date and is checkpointed;
    no watermark is set, so a late line for a past day updates that day
    instead of being dropped.  After each micro-batch the complete (small)
    per-day result replaces the table at ``table_path``; a replayed batch
    simply writes the same result again.
    """
    rollup = daily_revenue(silver_sales(sales_stream(spark, input_path, max_files_per_trigger)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (rollup.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
