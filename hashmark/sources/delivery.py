"""Readers for CSV deliveries whose columns differ from file to file.

Spark's CSV reader maps columns by position across all files in a read, so reordered columns would be swapped, and
one read per layout doesn't scale to many layouts. Instead, files are read as text and each line is joined to its
file's header. Large files are split across tasks like any other text input.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    col,
    concat,
    expr,
    from_json,
    lit,
    repeat,
    size,
    transform,
)

from hashmark.functions.text import csv_fields
from hashmark.sources.folders import escape_glob, materialize
from hashmark.sources.specs import TableSpec, read_specs
from hashmark.sources.tables import read_table
from hashmark.sources.text_files import (
    select_header_lines,
    select_data_lines,
    relative_file_path,
    with_file_ids,
)

# Each lookup row holds a file name and one integer per declared column, about 1 KB for the widest table.
# Above this file count the lookup is materialized instead of broadcast, since adaptive execution can split a
# large file's skewed partition only in a join with a plain table.
MAX_BROADCAST_FILES = 50_000

# Header names cannot contain a newline, so it is a safe suffix for disambiguating duplicates.
DUPLICATE_HEADER_SUFFIX = "\n"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, split into `headers` (file_id, file_name, line) and data `lines` (file_id, line).

    With `keep_repeats`, a header name gets one `DUPLICATE_HEADER_SUFFIX` per earlier occurrence in the same file.
    """

    headers: DataFrame
    lines: DataFrame
    file_count: int
    keep_repeats: bool = False

    @classmethod
    def from_text(
        cls, text_df: DataFrame, base: str, files_df: DataFrame, file_count: int
    ) -> "CsvFiles":
        """Build from `with_file_ids` output, keeping files whose path relative to `base` is in `files_df.file_name`."""
        headers_df = select_header_lines(text_df).withColumn(
            "file_name", relative_file_path(text_df.sparkSession, base)
        )
        return cls(
            headers_df.join(files_df, "file_name", "left_semi"),
            select_data_lines(text_df),
            file_count,
        )

    def records(self, **per_file_cols: Column) -> DataFrame:
        """Parse each non-empty data line into `fields`, adding columns derived once per file from `header`."""
        derived_cols = [column.alias(name) for name, column in per_file_cols.items()]
        lookup_df = self.layouts().select("file_id", "file_name", *derived_cols)
        lookup_df = (
            broadcast(lookup_df)
            if self.file_count <= MAX_BROADCAST_FILES
            else materialize(lookup_df, "headers")
        )
        return (
            self.lines.filter(col("line") != "")
            .join(lookup_df, "file_id")
            .select(
                "file_name", csv_fields(col("line")).alias("fields"), *per_file_cols
            )
        )

    def layouts(self) -> DataFrame:
        """Return one (file_id, file_name, header) row per file that has a header."""
        layouts_df = self.headers.select(
            "file_id", "file_name", csv_fields(col("line")).alias("header")
        )
        if self.keep_repeats:
            return layouts_df.withColumn(
                "header", transform("header", _disambiguate_header)
            )
        return layouts_df

    def read(self, spec: TableSpec, surplus: str | None = None) -> DataFrame:
        """Read the declared columns by header name and cast them to their types, without rejecting any line.

        Missing columns, missing trailing fields and unparseable values become null. For duplicate headers, the first
        is used. Extra fields beyond the header are ignored unless `surplus` names an array column to hold them.
        """
        records_df = self.records(
            positions=_header_positions(spec), width=size("header")
        )
        field_exprs = [
            f"get(fields, positions[{index}]) AS text_{index}"
            for index in range(len(spec.fields))
        ]
        columns = [
            field.typed(f"text_{index}") for index, field in enumerate(spec.fields)
        ]
        if surplus:
            columns.append(
                expr("slice(fields, width + 1, size(fields))").alias(surplus)
            )
        return records_df.selectExpr("fields", "width", *field_exprs).select(*columns)


def _disambiguate_header(name: Column, index: Column) -> Column:
    prior_names = F.slice("header", 1, index)
    return concat(
        name,
        repeat(
            lit(DUPLICATE_HEADER_SUFFIX), index - size(array_remove(prior_names, name))
        ),
    )


def _header_positions(spec: TableSpec) -> Column:
    """Return the index of each declared column's first occurrence in the file's `header`, or -1 if absent."""
    declared_headers = from_json(lit(json.dumps(spec.csv_headers)), "array<string>")
    return transform(
        declared_headers, lambda name: (array_position("header", name) - 1).cast("int")
    )


class Delivery(ABC):
    """A batch of CSV files, with declared schemas and a `manifest` (file_name, table_name) mapping files to tables."""

    def __init__(self, manifest: DataFrame, specs: Mapping[str, TableSpec]):
        self.spark = manifest.sparkSession
        self.manifest = manifest
        self.specs = specs

    def read(self, table: str, columns: Collection[str] | None = None) -> DataFrame:
        """Read all files listed for a table using its declared schema, optionally limited to `columns`."""
        fields = tuple(
            field
            for field in self.specs[table].fields
            if columns is None or field.name in columns
        )
        return self.files(table).read(TableSpec(table, fields))

    def files(self, table: str | None = None) -> CsvFiles:
        """Return the files in the manifest, optionally filtered to one table."""
        files_df = (
            self.manifest.filter(col("table_name") == table) if table else self.manifest
        )
        stats = files_df.selectExpr(
            "count(*) AS files", "min(file_name) AS first", "max(file_name) AS last"
        ).first()
        return self._open(files_df.select("file_name"), stats)

    @abstractmethod
    def _open(self, files_df: DataFrame, stats: Row) -> CsvFiles:
        """Open the files named in `files_df`. `stats` holds the file count and the min and max file names."""


class FileDelivery(Delivery):
    """A delivery stored under a base path on any file system that Spark can read."""

    def __init__(self, base: str, manifest: DataFrame, specs: Mapping[str, TableSpec]):
        super().__init__(manifest, specs)
        self.base = base

    def _open(self, files_df: DataFrame, stats: Row) -> CsvFiles:
        paths = [
            escape_glob(f"{self.base}/{row.file_name}")
            for row in files_df.distinct().toLocalIterator()
        ]
        return CsvFiles.from_text(
            with_file_ids(self.spark.read.text(paths)), self.base, files_df, stats.files
        )


class ArchivedDelivery(Delivery):
    """A delivery stored in a table with one (file_name, line_no, line) row per line. `line_no` is 1-based."""

    def __init__(
        self, lines: DataFrame, manifest: DataFrame, specs: Mapping[str, TableSpec]
    ):
        super().__init__(manifest, specs)
        self.lines = lines

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "ArchivedDelivery":
        """Load a delivery from the Parquet tables `csv_lines`, `csv_manifest` and `field_specs`."""
        specs = read_specs(read_table(spark, folder, "field_specs"))
        return cls(
            read_table(spark, folder, "csv_lines"),
            read_table(spark, folder, "csv_manifest"),
            specs,
        )

    def _open(self, files_df: DataFrame, stats: Row) -> CsvFiles:
        # The range filter only lets the scan skip other tables' files; the manifest determines what is read.
        in_range = col("file_name").between(lit(stats.first), lit(stats.last))
        text_df = self.lines.filter(in_range).withColumn("file_id", col("file_name"))
        headers_df = text_df.filter("line_no = 1").join(
            files_df, "file_name", "left_semi"
        )
        return CsvFiles(
            headers_df,
            text_df.filter("line_no != 1").select("file_id", "line"),
            stats.files,
        )
