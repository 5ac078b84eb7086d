"""Reading the six raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table stored as ``<source_dir>/<table>.parquet``, columns in
    declared order.  Column selection reaches the Parquet scan, so a job that
    needs two columns reads two."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet").select(*schemas.BRONZE_COLUMNS[table])
