"""Register published files in the Spark catalog as documented tables and views."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordmill.functions.expressions import sql_text
from recordmill.sources.folders import Folder
from recordmill.sources.tables import LOAD_ID, Table

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Catalog:
    """A database of external tables and views, created at `root` on first use."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "recordmill"
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).qualified())
        self._database_name = database
        self._defined: dict[str, tuple[str, str]] = {}

    @cached_property
    def database(self) -> str:
        name = f"`{self._database_name}`"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_text(self.root.path)}"
        )
        return name

    def qualified(self, name: str) -> str:
        return f"{self.database}.`{name}`"

    def define_table(
        self,
        table: Table,
        location: str,
        schema: StructType,
        partitions: Mapping[str, str] | None = None,
    ) -> str:
        """Register files as an external table with table and column comments, and return its qualified name.

        Partitions are discovered under `location`, unless given as {'column=value': folder}.
        """
        name = self.qualified(table.name)
        self._unregister(name)
        column_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        partition_by = list(table.partition_by)
        if table.appendable:
            column_types[LOAD_ID] = "bigint"
            partition_by.insert(0, LOAD_ID)
        comments = {
            column: f" COMMENT {sql_text(text)}"
            for column, text in table.columns.items()
        }
        columns_ddl = ", ".join(
            f"`{column}` {data_type}{comments.get(column, '')}"
            for column, data_type in column_types.items()
        )
        properties = {
            "primary_key": ",".join(table.primary_key),
            "references": ",".join(t.name for t in table.references),
        }
        clauses = [
            f"CREATE TABLE {name} ({columns_ddl}) USING {table.format}",
            _key_value_clause("OPTIONS", table.options),
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "",
            f"LOCATION {sql_text(location)} COMMENT {sql_text(table.description)}",
            _key_value_clause("TBLPROPERTIES", properties),
        ]
        self.spark.sql(" ".join(clauses))
        if partitions:
            partition_clauses = (
                f"PARTITION ({spec}) LOCATION {sql_text(folder)}"
                for spec, folder in partitions.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}")
        elif partition_by and partitions is None:
            self.spark.catalog.recoverPartitions(name)
        self._defined[name] = (location, schema.simpleString())
        return name

    def define_loads(
        self,
        table: Table,
        table_dir: Folder,
        schema: StructType,
        load_ids: Collection[int],
    ) -> None:
        """Add the partitions of new loads to an appendable table without dropping it or relisting existing ones.

        The table is fully registered only when this instance first sees it, or its location or schema has changed.
        """
        name = self.qualified(table.name)
        if self._defined.get(name) != (table_dir.path, schema.simpleString()):
            self.define_table(table, table_dir.path, schema)
            return
        folders = [f"{LOAD_ID}={load_id}" for load_id in load_ids]
        for _ in table.partition_by:
            folders = [
                f"{folder}/{entry}"
                for folder in folders
                for entry in (table_dir / folder).names()
                if "=" in entry
            ]
        if folders:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, folders))}"
            )

    def define_view(self, name: str, description: str, query: str) -> DataFrame:
        """Create or replace a view, and return it as a DataFrame."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {sql_text(description)} AS {query}"
        )
        return self.spark.table(self.qualified(name))

    def _unregister(self, name: str) -> None:
        if not self.spark.catalog.tableExists(name):
            return
        # Dropping an external table keeps its files; dropping a managed table would delete its data.
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"{name} exists and is not an external table")
        self.spark.sql(f"DROP TABLE {name}")


def _partition_clause(folder: str) -> str:
    """Build the PARTITION clause for a partition path such as 'load_id=3/year=2020'."""
    pairs = (segment.split("=") for segment in folder.split("/"))
    specs = (
        f"{name} = {'NULL' if value == _NULL_PARTITION else sql_text(unquote(value))}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(specs)})"


def _key_value_clause(keyword: str, values: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in values.items() if value
    )
    return f"{keyword} ({pairs})" if pairs else ""
