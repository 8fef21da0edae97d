"""Catalog tables that are created once and fully overwritten on each load."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from hashmark.operators.relational import select_columns, quoted_name
from hashmark.sources.folders import Folder, create_scratch_folder


class MissingTableError(LookupError):
    """Raised when writing to a table that has not been created."""


class BucketSpec(NamedTuple):
    """A table's bucket count and bucketing columns."""

    count: int
    keys: Sequence[str]


class Database:
    """A database in the session catalog, created at `location` if it doesn't exist.

    Tables are stored at `<location>/<table>.parquet` and registered as external tables, so a session that starts
    with an empty catalog can recover data from previous runs.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        requested_path = Folder(spark, location).path if location else None
        location_clause = (
            f"LOCATION {_quote_string_literal(requested_path)}"
            if requested_path
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_identifier(name)} {location_clause}"
        )
        self.folder = Folder(
            spark,
            dict(spark.sql(f"DESCRIBE DATABASE {_identifier(name)}").collect())[
                "Location"
            ],
        )
        if requested_path not in (None, self.folder.path):
            raise ValueError(
                f"The database {name} already lies at {self.folder.path}, not at {requested_path}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Database":
        """Create a database in the shared scratch space. Its files are deleted when the application exits."""
        return cls(
            spark,
            f"hashmark_{label}_{uuid.uuid4().hex}",
            create_scratch_folder(spark, label),
        )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def create_table(
        self, table: str, schema: StructType, buckets: BucketSpec | None = None
    ) -> bool:
        """Create a table with nullable columns if it doesn't exist. Return True if it is new, not just re-registered.

        A marker file next to the folder records that the table owns it. A non-empty folder without that marker is
        rejected, since overwriting the table would destroy unrelated files.
        """
        if self.has_table(table):
            return False
        folder = self._folder_of(table)
        marker = _marker_file_name(table, buckets)
        is_new = not self.folder.contains(marker)
        if is_new and not folder.is_vacant():
            raise FileExistsError(
                f"{folder.path} was not written as the table {self.name}.{table} with this layout."
            )
        self.folder.touch(marker)
        folder.create()
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(buckets.keys)}) INTO {buckets.count} BUCKETS"
            if buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {_identifier(f'{self.name}.{table}')} ({', '.join(map(_column_definition, schema))}) "
            f"USING parquet {bucket_clause} LOCATION {_quote_string_literal(folder.path)}"
        )
        return is_new

    def replace(
        self, table: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Overwrite an existing table and read it back. `schema` is the schema of `df` with column comments.

        A table created by `create_table` adopts the columns and types of `df`. Any other table must already match.
        """
        name = f"{self.name}.{table}"
        if not self.has_table(table):
            raise MissingTableError(
                f"The table {name} must be created before it is loaded."
            )
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {_identifier(name)} AS JSON").first()[0]
        )
        buckets = (
            BucketSpec(metadata["num_buckets"], metadata["bucket_columns"])
            if "num_buckets" in metadata
            else None
        )
        if buckets:
            # Repartition by the bucket keys; otherwise every task would write a file to every bucket.
            df = df.repartition(buckets.count, *buckets.keys)
        in_own_folder = (
            metadata["type"] == "EXTERNAL"
            and metadata["location"] == self._folder_of(table).path
        )
        if (
            in_own_folder
            and self.folder.contains(_marker_file_name(table, buckets))
            and self.table(table).dtypes != df.dtypes
        ):
            # The table is external, so this drops only its catalog entry.
            self.spark.sql(f"DROP TABLE {_identifier(name)}")
            self.create_table(table, schema or df.schema, buckets)
        if dict(self.table(table).dtypes) != dict(df.dtypes):
            raise ValueError(
                f"The table {name} was created elsewhere, with other columns or types than the new rows."
            )
        select_columns(df, self.table(table).columns).write.insertInto(
            name, overwrite=True
        )
        return self.table(table)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Create the table if needed, overwrite it with `df` and read it back."""
        self.create_table(table, df.schema)
        return self.replace(table, df)

    def _folder_of(self, table: str) -> Folder:
        return Folder(self.spark, f"{self.folder.path}/{table}.parquet")


def _marker_file_name(table: str, buckets: BucketSpec | None) -> str:
    return f"_{table}.{buckets.count}-buckets.table" if buckets else f"_{table}.table"


def _column_definition(field: StructField) -> str:
    comment = (
        f" COMMENT {_quote_string_literal(field.metadata['comment'])}"
        if "comment" in field.metadata
        else ""
    )
    return f"{quoted_name(field.name)} {field.dataType.simpleString()}{comment}"


def _identifier(name: str) -> str:
    return f"IDENTIFIER({_quote_string_literal(name)})"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
