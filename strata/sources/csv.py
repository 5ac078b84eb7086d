"""Comma-separated extracts: the delivery format of the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata import schemas


def ingest_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one extract with its declared all-text schema.

    The header row is skipped and fields bind by position.  Quotes are
    ordinary characters and padding is kept; an empty field reads as NULL.
    A row with the wrong number of fields fails the read (``FAILFAST``) when
    its columns are parsed, so callers should write or count the full rows.
    """
    return (
        spark.read.schema(schemas.bronze_schema(table))
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The lines of an extract, well-formed or not: file, line, field_count and malformed.

    A line is malformed if it hasn't as many fields as the table has columns; an
    empty line has one.  The header row that every file starts with is left out.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
                                         F.col("value").alias("line"))
    header = lines.where("at = 0").select("line").first()
    fields = F.size(F.split("line", ",", -1))
    found = lines.where((F.col("at") > 0) | (F.col("line") != header["line"])) if header else lines
    return found.select("file", "line", fields.alias("field_count"), (fields != len(schemas.BRONZE_COLUMNS[table])).alias("malformed"))


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """The raw rows of well-formed lines, as :func:`ingest_csv` reads them."""
    fields = F.split("line", ",", -1)
    return lines.where("NOT malformed").select(*[F.nullif(fields[k], F.lit("")).alias(c) for k, c in enumerate(schemas.BRONZE_COLUMNS[table])])


def write_extract(df: DataFrame, path: str) -> None:
    """Write a table as a comma-separated extract with a header row and
    unquoted values, spaces kept; NULL becomes an empty field.  Its files are
    compressed, as text repeats much."""
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
