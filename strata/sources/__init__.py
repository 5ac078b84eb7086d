"""Readers, writers and the layered warehouse catalog."""

from strata.sources.csv import ingest_csv, write_extract
from strata.sources.tables import read_raw_table

__all__ = ["ingest_csv", "read_raw_table", "write_extract"]
