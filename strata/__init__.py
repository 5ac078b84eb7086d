"""strata: a PySpark warehouse pipeline for CRM and ERP extracts.

Raw comma-separated extracts are loaded into an all-text *bronze* layer,
cleansed into a typed *silver* layer, and published as a *gold* star
schema (two dimensions and one fact) with data-quality checks and
reports on top.  Everything runs as Spark DataFrame / SQL plans.

Sub-packages:

* ``strata.functions`` - Column -> Column cleansing rules.
* ``strata.operators`` - reusable DataFrame -> DataFrame operators.
* ``strata.sources`` - readers, writers and the layered warehouse.
* ``strata.plans`` - the silver, gold, check and report plans.
* ``strata.streaming`` - Structured Streaming ingestion and rollups.
* ``strata.jobs`` - one entry point per job, taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
