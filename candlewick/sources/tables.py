"""Reading input tables and publishing output tables.

Outputs are tables of Spark's catalog.  Parquet has no transactions, and overwriting a table
that a plan still reads deletes its input.  ``TableStore`` therefore writes every new state
with ``saveAsTable`` under a name of its own and then lets a view of the table's name show it.
Other sessions read the view, see the old state until the switch, and a failed write leaves
the view as it was.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schemas import TABLES

PART = "_part"
WHOLE, EMPTY = "", "-"  # names of the only part of a table without parts, or without rows


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``.  Known tables are
    read with their declared schema, which skips the schema-inference pass."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class TableStore:
    """The tables of one database, each read by name through a view.

    A large table can be kept in parts, such as years, so that a load writes only the parts
    it changes.  The view then joins the latest write of every part, and remembers in a
    property which write that is.  One job at a time is assumed to write a table.

    A job of many small steps can keep their changes beside a table (``keep_changes``), so that
    a step writes its own rows only.  The view shows them merged in, and the next
    ``publish_parts`` of what it shows ends that.

    Names last as long as the catalog does: with a shared metastore for every application,
    else for all sessions of this one.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        folder = os.path.basename(root.rstrip("/"))
        self.database = database or re.sub(r"\W", "_", f"{folder}_{zlib.crc32(root.encode()):x}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def parts(self, name: str) -> dict[str, str]:
        """The written table that holds each part of ``name``; ``WHOLE`` for one without parts."""
        return json.loads(self._properties(name).get("parts", "{}"))

    def _properties(self, name: str) -> dict[str, str]:
        if not self.exists(name):
            return {}
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts only."""
        if parts is None:
            return self.spark.table(self.qualified(name))
        return self.read_written(name, {part: table for part, table in self.parts(name).items() if part in parts})

    def read_written(self, name: str, parts: dict[str, str]) -> DataFrame:
        """The rows of some parts as ``parts`` listed them, now or before later writes."""
        return self.spark.sql(self._query(parts, self.read(name).columns)) if parts else self.read(name).limit(0)

    def read_or(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], schema)

    def publish(self, df: DataFrame, name: str, *partition_by: str) -> None:
        """Replace ``name`` by ``df``, with a folder for each value of the columns ``partition_by``."""
        self._show(name, {WHOLE: self._write(df, name, *partition_by)}, df.columns)

    def publish_parts(self, df: DataFrame, name: str, part: Column, replace: Collection[str] | None = None) -> None:
        """Replace the parts ``replace`` of ``name``, by default all, by the rows of ``df``.

        ``part`` names the part of each row.  The files of all other parts stay as they are.
        """
        table = self._write(df.withColumn(PART, part), name, PART)
        written = {row[0]: table for row in self.spark.table(self.qualified(table)).select(PART).distinct().collect()}
        parts = {} if replace is None else self.parts(name)
        if WHOLE in parts:
            raise ValueError(f"{name} is not kept in parts")
        kept = {p: t for p, t in parts.items() if p not in [*replace, EMPTY]} if parts else {}
        self._show(name, kept | written or {EMPTY: table}, df.columns)

    def keep_changes(self, name: str, schema: T.StructType, merged: str) -> str:
        """Create an empty table for changes of ``name``, merge it into what ``name`` shows, and
        return its own name.  ``merged`` goes on from ``WITH stored AS (...), changes AS (...)``, the
        rows written so far and the changes, whose column ``_part`` numbers the steps."""
        numbered = self.spark.createDataFrame([], schema).withColumn(PART, F.lit(0))
        changes, columns, parts = self._write(numbered, f"{name}_changes", PART), self.read(name).columns, self.parts(name)
        query = (f"WITH stored AS ({self._query(parts, columns)}), changes AS (SELECT * FROM {self.qualified(changes)}){merged}")
        self._show(name, parts, columns, query, changes)
        return changes

    def add_change(self, df: DataFrame, changes: str, step: int) -> None:
        """Add the rows of one step to a table of changes.  They appear all at once."""
        df.withColumn(PART, F.lit(step)).write.insertInto(self.qualified(changes))

    def changes(self, name: str) -> DataFrame | None:
        """The changes kept beside ``name``, if any are."""
        table = self._properties(name).get("changes")
        return self.read(table) if table else None

    def _write(self, df: DataFrame, name: str, *partition_by: str) -> str:
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).format("parquet").saveAsTable(self.qualified(table))
        return table

    def _query(self, parts: dict[str, str], columns: list[str]) -> str:
        names, queries = ", ".join(f"`{c}`" for c in columns), []
        for table in dict.fromkeys(parts.values()):
            held = ", ".join(f"'{part}'" for part, at in parts.items() if at == table)
            queries.append(f"SELECT {names} FROM {self.qualified(table)}" + (f" WHERE {PART} IN ({held})" if WHOLE not in parts else ""))
        return " UNION ALL ".join(queries)

    def _show(self, name: str, parts: dict[str, str], columns: list[str], query: str = "", changes: str = "") -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} "
                       f"TBLPROPERTIES ('parts' = '{json.dumps(parts)}', 'changes' = '{changes}') "
                       f"AS {query or self._query(parts, columns)}")

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create the table, empty and with ``schema``, if it does not exist yet."""
        if not self.exists(name):
            self.publish(self.spark.createDataFrame([], schema), name)


def stage_batch(df: DataFrame, target: T.StructType, view_name: str) -> DataFrame:
    """Stage a batch shaped like ``target``: the target's columns in its order, cast
    to its types (missing columns as NULL), published as a temporary view."""
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields]
    extra = [c for c in df.columns if c.startswith("_")]
    staged = df.select(*cols, *extra)
    staged.createOrReplaceTempView(view_name)
    return staged
