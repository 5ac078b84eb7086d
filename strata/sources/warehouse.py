"""The layered warehouse: raw (bronze), cleansed (silver), reporting (gold)
and audit tables under one root folder, registered in the session catalog.

Tables are external Parquet tables below ``<root>/<layer>``, so their data lives
where the caller says and dropping a definition never deletes files.  New
contents, of a table or of some of its partitions, are first written to a folder
of their own.  Then the catalog is switched to them, for one table or for many as
a set; nothing that readers see is ever written to.  Views are SQL text and so are
resolved again on every read.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold", "audit")
#: Holds the versions of a set while the catalog is being switched to them.
SWITCHES = "unfinished_switch"


def _bare(path: str) -> str:
    """A path without its ``scheme:`` / ``scheme://`` prefix or trailing slash,
    so that ``file:/a/b``, ``file:///a/b`` and ``/a/b`` compare equal."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", path).rstrip("/")


def session_work_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Jobs that must write and have been given no folder work beneath it, so
    their files land on storage every executor can reach.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError("no warehouse folder given and spark.checkpoint.dir is not set")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder was finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


@dataclass(frozen=True)
class Version:
    """Written files that wait to become a table, or one partition of it.

    ``partition`` is empty for a whole table, else like ``load_date='2015-01-01'``.
    A partition without a path is taken out of the table.
    """

    table: str
    ddl: str
    path: str | None
    partition: str = ""
    partition_by: str = ""
    rows: int | None = None


VERSION_DDL = "table string, ddl string, path string, partition string, partition_by string, rows bigint"


@dataclass
class Warehouse:
    """Names and locations of the warehouse tables for one root folder."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None, prefix: str = "") -> "Warehouse":
        return cls(spark, (root or f"{session_work_dir(spark)}/strata_warehouse").rstrip("/"), prefix)

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_layers(self) -> None:
        """Create the layer databases if they are missing, and finish a switch that an ended session left half done."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.root}/{layer}'")
        if self.owns("audit", SWITCHES):
            self._finish_switch([Version(*row) for row in self.read("audit", SWITCHES).collect()])

    def _create(self, name: str, ddl: str, path: str, partition_by: str = "") -> None:
        # Without partitions, a table also reads the folders of streamed batches beneath its own.
        how = f"OPTIONS (compression 'zstd') PARTITIONED BY ({partition_by})" if partition_by else "OPTIONS (compression 'zstd', recursiveFileLookup 'true')"
        self.spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet {how} LOCATION '{path}'")

    def bind_table(self, layer: str, table: str, ddl: str) -> str:
        """Make ``layer.table`` name this warehouse's folder for it, keeping any
        rows already stored there (for tables that are appended to)."""
        name = self.name(layer, table)
        if not self.owns(layer, table):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._create(name, ddl, self.path(layer, table))
        return name

    def owns(self, layer: str, table: str) -> bool:
        """Whether ``layer.table`` exists and stores its data in this
        warehouse's folder for it (or a version folder beneath it)."""
        name = self.name(layer, table)
        if not self.spark.catalog.tableExists(name):
            return False
        location, mine = _bare(self.location(layer, table) or ""), _bare(self.path(layer, table))
        return location == mine or location.startswith((mine + "/", mine + "_versions/"))

    def location(self, layer: str, table: str) -> str | None:
        """The folder that the catalog names for a table; None for a view."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else None

    def current(self, layer: str, table: str) -> DataFrame | None:
        """The table if this warehouse holds it, else None."""
        return self.read(layer, table) if self.owns(layer, table) else None

    def write_files(self, df: DataFrame, layer: str, table: str, ddl: str, path: str, partition_by: str = "") -> int:
        """Write ``df`` to a folder of its own under the declared types, so text that is
        too long fails, and return the number of rows, counted during the write.
        Writing the same folder again replaces it."""
        name, rows = f"{self.name(layer, table)}_w{time.time_ns()}", Observation()
        self._create(name, ddl, path, partition_by)
        try:
            df.observe(rows, F.count(F.lit(1)).alias("n")).write.insertInto(name, overwrite=True)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
        return rows.get["n"]

    def new_version(self, df: DataFrame, layer: str, table: str, ddl: str | None = None) -> Version:
        """Write the next contents of a table; readers don't see them before ``publish``."""
        path = f"{self.path(layer, table)}_versions/v{time.time_ns()}"
        ddl = ddl or ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        return Version(self.name(layer, table), ddl, path, rows=self.write_files(df, layer, table, ddl, path))

    def new_partitions(self, df: DataFrame, layer: str, table: str, ddl: str, partition_by: str, replaced: Iterable = ()) -> list[Version]:
        """Write the next contents of the partitions that ``df`` has rows in.

        Partitions whose value is in ``replaced`` and that get no rows will be
        taken out; all others stay as they are.  ``partition_by`` is the last column.
        """
        path = f"{self.path(layer, table)}_versions/v{time.time_ns()}"
        self.write_files(df.repartition(partition_by), layer, table, ddl, path, partition_by)
        found = {str(row[0]) for row in self.spark.read.schema(df.schema).parquet(path).select(partition_by).distinct().collect()}
        name = self.name(layer, table)
        return [Version(name, ddl, f"{path}/{partition_by}={value}" if value in found else None, f"{partition_by}='{value}'", partition_by)
                for value in sorted(found | set(map(str, replaced)))]

    def publish(self, versions: list[Version]) -> None:
        """Make written versions current, as a set.

        All files are complete by now, so the switch takes moments.  If the session
        ends within it, the next load finishes it.
        """
        if len(versions) == 1:
            return self._switch(versions)
        plan = self.spark.createDataFrame([astuple(v) for v in versions], VERSION_DDL).coalesce(1)
        self._switch([self.new_version(plan, "audit", SWITCHES, VERSION_DDL)])
        self._finish_switch(versions)

    def _finish_switch(self, versions: list[Version]) -> None:
        self._switch(versions)
        self.spark.sql(f"DROP TABLE {self.name('audit', SWITCHES)}")

    def _switch(self, versions: Iterable[Version]) -> None:
        """Point the catalog to the versions' files; doing so again changes nothing."""
        for name, group in groupby(versions, lambda v: v.table):
            group = list(group)
            one = group[0]
            place = name.removeprefix(self.prefix).split(".")
            # The catalog lists text columns without their length, which only writing depends on.
            declared = re.sub(r"varchar\(\d+\)", "string", one.ddl), one.partition_by
            exists = self.owns(*place) and self._declared(name) == declared
            if not exists:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            if one.partition:
                if not exists:
                    self._create(name, one.ddl, self.path(*place), one.partition_by)
                self._switch_partitions(name, group)
            elif exists:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{one.path}'")
            else:
                self._create(name, one.ddl, one.path)
            self.spark.catalog.refreshTable(name)

    def _declared(self, name: str) -> tuple[str, str]:
        columns = self.spark.catalog.listColumns(name)
        return ", ".join(f"{c.name} {c.dataType}" for c in columns), ", ".join(c.name for c in columns if c.isPartition)

    def _switch_partitions(self, name: str, versions: list[Version]) -> None:
        held = {row["partition"] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        known = [v for v in versions if v.partition.replace("'", "") in held]
        if new := [f"PARTITION ({v.partition}) LOCATION '{v.path}'" for v in versions if v.path and v not in known]:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(new)}")
        for v in known:
            change = f"PARTITION ({v.partition}) SET LOCATION '{v.path}'" if v.path else f"DROP PARTITION ({v.partition})"
            self.spark.sql(f"ALTER TABLE {name} {change}")

    def write_version(self, df: DataFrame, layer: str, table: str, ddl: str | None = None) -> DataFrame:
        """Replace a table's contents with ``df`` in one step and return it read back."""
        self.publish([self.new_version(df, layer, table, ddl)])
        return self.read(layer, table)

    def clear_layers(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> None:
        """Drop every table and view of the given layers from the catalog.

        Tables here keep their files outside the catalog, so none are deleted.  A
        table whose files Spark would delete with it stops the reset before
        anything is dropped.
        """
        found = []
        for layer in layers:
            for entry in self.spark.catalog.listTables(self.database(layer)):
                if not entry.isTemporary:
                    found.append((self.name(layer, f"`{entry.name}`"), entry.tableType))
        if managed := [name for name, kind in found if kind == "MANAGED"]:
            raise ValueError(f"these tables own their files; move or drop them first: {', '.join(managed)}")
        for name, kind in found:
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")

    def write_result(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Store a result as a table (schema taken from ``df``) and return it read back."""
        path = self.path(layer, table)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        name = self.name(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet")
        return self.spark.table(name)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def publish_view(self, layer: str, view: str, sql: str) -> None:
        """``CREATE OR REPLACE VIEW``: the SQL is resolved again on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {sql}")
