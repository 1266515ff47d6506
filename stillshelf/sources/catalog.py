"""Publish outputs as catalog tables in the session's metastore, so SQL can query them by name."""

import hashlib
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stillshelf.sources.files import SharedPath
from stillshelf.sources.tables import Table

_MAX_LABEL_LENGTH = 64


def table_name_for(prefix: str, label: str) -> str:
    """Return a metastore-safe table name unique to ``label``, even if labels differ only by case."""
    slug = "_".join(re.findall("[a-z0-9]+", label.lower()[:_MAX_LABEL_LENGTH]))
    if slug and slug == label:
        return f"{prefix}_{slug}"
    return f"{prefix}_{slug}__{hashlib.sha256(label.encode()).hexdigest()[:32]}"


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A catalog database, created at ``location`` if it does not exist.

    Its tables are external, so the catalog never deletes data files. A table's data is replaced
    atomically under the database directory while its catalog entry stays in place.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self._parts = name.split(".")
        location_clause = (
            f"LOCATION {_quote_literal(SharedPath(spark, location).absolute())}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(*self._parts)} {location_clause}"
        )
        db_metadata = dict(
            spark.sql(f"DESCRIBE DATABASE {_quote_identifier(*self._parts)}").collect()
        )
        self._folder = f"{db_metadata['Location'].rstrip('/')}/published-tables"

    def qualified(self, table: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        return _quote_identifier(*self._parts, table)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def replace(
        self, table: str, rows: DataFrame, schema: StructType, **notes: Any
    ) -> None:
        """Overwrite the table with ``rows`` cast to ``schema``, setting ``notes`` as table properties.

        An existing table with a different schema or format is renamed, not dropped.
        """
        name = self.qualified(table)
        storage = Table(self.spark, f"{self._folder}/{table}")
        storage.replace(rows.to(schema), **notes)
        if self.has(table) and not self._fits(table, schema):
            backup_name = self.qualified(
                f"{table[:_MAX_LABEL_LENGTH]}__retired_{uuid.uuid4().hex}"
            )
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
        location_clause = f"LOCATION {_quote_literal(storage.path)}"
        if self.has(table):
            self.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {location_clause}"
            )
        if notes:
            properties = (
                f"{_quote_literal(key)} = {_quote_literal(str(value))}"
                for key, value in notes.items()
            )
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(properties)})"
            )
        self.spark.catalog.refreshTable(name)

    def _fits(self, table: str, schema: StructType) -> bool:
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        return (
            (metadata.get("Type"), metadata.get("Provider")) == ("EXTERNAL", "parquet")
            and metadata.keys().isdisjoint({"# Partition Information", "Num Buckets"})
            and self.read(table).schema.simpleString() == schema.simpleString()
        )
