"""Parquet tables under one root folder, registered in the catalog by name.

Silver snapshots are rebuilt in full and overwritten in place. Tables that are merged from their own
content are written in one of two ways. A dimension goes to a new folder of its own, and the
catalog's table then moves there. A fact is a partitioned table, of which a load rewrites only
the partitions it touches: they go to new folders too, and the catalog's partitions then move
there. If it is merged by key, each load adds a partition, and takes replaced rows out of earlier ones. Files that a table refers to are never replaced. If a write fails or its job is lost, the
table stays as it was and the load can be repeated. Folders that nothing refers to any more
are left to the storage's own clean-up, unless a job that wrote them itself drops them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import intermediate_tables, remove_folder
from strata.session import stored as kept

# The merge that wrote a row of a table merged by key. Rows that wait for something have number 0.
MERGE = "merge_number"


def _drop_external(spark: SparkSession, table: str) -> None:
    """Forget a table, but not its files."""
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and manages its own files")
    spark.sql(f"DROP TABLE {table}")


def register_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Name existing files as a catalog table, pointing it at ``path``.

    A table that exists is moved to ``path`` and its cached file listing refreshed. If the files have
    other columns than the table, it is named anew; its former files stay as they are.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "VIEW":
        spark.sql(f"DROP VIEW {table}")
    if spark.catalog.tableExists(table):
        known = [(column.name, column.dataType) for column in spark.catalog.listColumns(table)]
        if known != spark.read.format(fmt).load(path).dtypes:
            _drop_external(spark, table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys``, null equal to null."""
    others = others.select(*(F.col(key).alias(f"_{key}") for key in keys))
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return rows.join(others, reduce(and_, same), how)


def create_partitioned_table(spark: SparkSession, table: str, path: str, schema: StructType, partition: str) -> None:
    """Name a table of the given columns that has no partitions yet.

    It takes the place of one that pointed elsewhere, whose files stay as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if spark.catalog.tableExists(table):
        _drop_external(spark, table)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({partition}) LOCATION '{path}'")


def publish_partitions(spark: SparkSession, table: str, folder: str, partition: str, values: Sequence) -> None:
    """Move the named partitions of a table to the subfolders that a partitioned write left in ``folder``."""
    for value in values:
        own = f"PARTITION ({partition} = '{value}')"
        place = f"LOCATION '{folder}/{partition}={value}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {own} {place}")
        spark.sql(f"ALTER TABLE {table} {own} SET {place}")
    spark.sql(f"REFRESH TABLE {table}")


def save_managed_table(df: DataFrame, table: str, mode: str = "overwrite", folder: str | None = None) -> DataFrame:
    """Create or replace (or append to) a table whose files the catalog manages.

    ``folder`` is where the table's database keeps its files, if the database is new.
    """
    spark = df.sparkSession
    if "." in table:
        place = f" LOCATION '{folder}'" if folder else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}{place}")
    df.write.mode(mode).format("parquet").saveAsTable(table)
    return spark.table(table)


def create_external_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and name it as a new table. Fails, and changes nothing, if a table has that
    name or the path exists."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if spark.catalog.tableExists(table):
        raise ValueError(f"{table} exists already")
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


class TableStore:
    """Tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "strata"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._places: dict[tuple[str, object], str] = {}
        self._replaced: list[str] = []

    def _moved(self, name: str, folder: str | None, partition: object = None) -> None:
        """Note where a table or partition lies now, if anywhere, and that the folder written before is out of use."""
        former = self._places.pop((name, partition), None)
        self._replaced += [former] if former else []
        if folder:
            self._places[name, partition] = folder

    def drop_replaced(self) -> None:
        """Delete the folders that this store has written and since replaced.

        DataFrames read from these tables before the replacement can't be used any more.
        """
        while self._replaced:
            remove_folder(self.spark, self._replaced.pop())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    # -- snapshots -----------------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, register: bool = True,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Replace the snapshot ``name`` with ``df``; register it; return it read back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if register:
            register_table(self.spark, self.table_name(name), self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read_snapshot(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # -- merged tables -----------------------------------------------------------------
    def location(self, name: str) -> str | None:
        """Where the catalog's table ``name`` lies, or None if it has none under this root."""
        table = self.table_name(name)
        if not self.spark.catalog.tableExists(table):
            return None
        found = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                 .filter("col_name = 'Location'").select("data_type").first())
        plain = [re.sub(r"^[a-z0-9]+:/+", "/", path) for path in (found[0] if found else "", self.path(name))]
        return found[0] if f"{plain[0]}/".startswith(f"{plain[1]}/") else None

    def read(self, name: str, numbered: bool = False) -> DataFrame | None:
        """The table ``name``, or None before its first load; ``numbered`` adds the merges that wrote its rows."""
        found = self.location(name)
        if found is None:
            return None
        table = self.table_name(name)
        # The catalog knows where each partition lies; other tables are bound to their present files.
        parted = any(column.isPartition for column in self.spark.catalog.listColumns(table))
        rows = self.spark.table(table) if parted else self.spark.read.parquet(found)
        return rows if numbered else rows.drop(MERGE)

    def commit(self, df: DataFrame, name: str) -> DataFrame:
        """Make ``df`` the new content of the table ``name``, from which it may be read."""
        folder = f"{self.path(name)}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        register_table(self.spark, self.table_name(name), folder)
        self._moved(name, folder)
        return self.spark.read.parquet(folder)

    def merge_partitions(self, batch: DataFrame, name: str, partition: str, merge: Callable,
                         also: DataFrame | None = None) -> DataFrame:
        """Merge ``batch`` into the table ``name`` and rewrite only the partitions it touches.

        ``merge(stored, batch)`` gives the new content of those partitions, and never leaves one empty;
        ``stored`` is None for a new table. ``also`` names more partitions to merge. One
        value for each touched partition reaches the driver; it is never null.

        The partitions move to their new files one after another. If that is cut short, some hold the batch and
        the others don't yet; none loses a row, and repeating the merge completes it.
        """
        stored, touched = self.read(name), batch.select(partition)
        touched = touched if also is None else touched.union(also.select(partition))
        values = [row[0] for row in touched.distinct().collect()]
        folder = f"{self.path(name)}/{uuid.uuid4().hex}"
        merged = merge(None if stored is None else stored.filter(F.col(partition).isin(values)), batch)
        merged.write.partitionBy(partition).parquet(folder)
        if stored is None:
            create_partitioned_table(self.spark, self.table_name(name), self.path(name), merged.schema, partition)
        publish_partitions(self.spark, self.table_name(name), folder, partition, values)
        return self.read(name)

    def merge_by_key(self, batch: DataFrame, name: str, keys: Sequence[str], merge: Callable,
                     waiting: Column | None = None) -> DataFrame:
        """Merge ``batch`` into the table ``name``; stored rows without a key of the batch stay where they are.

        ``merge(stored, batch)`` gives new rows for the batch's keys (null equal to null) from the batch and the
        stored rows that have these keys; ``stored`` is None for a new table. The new rows form a partition of
        their own, and only partitions that held such stored rows are rewritten. Rows for which ``waiting``
        holds lie apart and take part in every merge. The batch is read twice.

        New rows appear before the rows they replace go. If that is cut short, some rows are there twice until
        the merge is repeated; none is lost.
        """
        with intermediate_tables(self.spark):
            self._merge_by_key(batch, name, keys, merge, waiting)
        return self.read(name)

    def _merge_by_key(self, batch: DataFrame, name: str, keys: Sequence[str], merge: Callable,
                      waiting: Column | None) -> None:
        table, folder = self.table_name(name), f"{self.path(name)}/{uuid.uuid4().hex}"
        old, number, touched, known = self.read(name, numbered=True), 1, [], None
        if old is not None:
            taken = [int(row[0].split("=")[1]) for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
            number = max(taken, default=0) + 1
            waited, settled = old.filter(F.col(MERGE) == 0), old.filter(F.col(MERGE) > 0)
            wanted = batch.select(*keys)
            if waiting is not None:
                wanted = wanted.unionByName(waited.select(*keys))
            met = kept(matching(settled.select(*keys, MERGE), wanted, keys, "left_semi"), "met")
            touched = sorted((row[0] for row in met.select(MERGE).distinct().collect()), reverse=True)
            met = met.select(*keys).distinct()
            held = settled.filter(F.col(MERGE).isin(touched))
            known = matching(held, met, keys, "left_semi").unionByName(waited).drop(MERGE)
        rows = merge(known, batch)
        waits = F.lit(False) if waiting is None else waiting
        written = rows.withColumn(MERGE, F.when(waits, 0).otherwise(number))
        if touched:
            written = written.unionByName(matching(held, met, keys, "left_anti"))
        written.write.partitionBy(MERGE).parquet(folder)
        if old is None:
            create_partitioned_table(self.spark, table, self.path(name), written.schema, MERGE)
        found = {row[0] for row in self.spark.read.schema(written.schema).parquet(folder).select(MERGE).distinct().collect()}
        moved = [part for part in (number, *touched, 0) if part in found]
        publish_partitions(self.spark, table, folder, MERGE, moved)
        for part in {*touched, 0} - found:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({MERGE} = {part})")
            self._moved(name, None, part)
        for part in moved:
            self._moved(name, f"{folder}/{MERGE}={part}", part)
