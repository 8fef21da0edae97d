"""Schema checks for a CSV delivery, reporting issues that ingestion would silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    size,
    zeroifnull,
)

from hashmark.functions import text
from hashmark.session import create_small_dataframe
from hashmark.sources.delivery import Delivery
from hashmark.sources.inference import infer_column_types


def detect_header_drift(delivery: Delivery) -> DataFrame:
    """Report missing, unknown and reordered headers, and lines with the wrong field count, per manifest file."""
    files = delivery.files()
    declared_headers = [
        (name, spec.csv_headers) for name, spec in delivery.specs.items()
    ]
    declared_headers_df = create_small_dataframe(
        delivery.spark, declared_headers, "table_name string, declared array<string>"
    )
    line_counts = (
        files.records(width=size("header"))
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            count_if(size("fields") != col("width")).alias("ragged_lines"),
        )
    )
    actual, declared = (
        coalesce(name, array().cast("array<string>")) for name in ("header", "declared")
    )
    return (
        delivery.manifest.join(declared_headers_df, "table_name", "left")
        .join(files.layouts(), "file_name", "left")
        .join(line_counts, "file_name", "left")
        .select(
            "file_name",
            "table_name",
            size(array_except(declared, actual))
            .cast("bigint")
            .alias("missing_headers"),
            size(array_except(actual, declared))
            .cast("bigint")
            .alias("unknown_headers"),
            (
                array_intersect(actual, declared) != array_intersect(declared, actual)
            ).alias("reordered"),
            zeroifnull("data_lines").alias("data_lines"),
            zeroifnull("ragged_lines").alias("ragged_lines"),
        )
    )


def infer_delivery_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type that fits all values per table and column, and return it with the declared type."""
    declared_types = [
        (name, field.csv_header, field.declared_type)
        for name, spec in delivery.specs.items()
        for field in spec.fields
    ]
    declared_types_df = create_small_dataframe(
        delivery.spark,
        declared_types,
        "table_name string, csv_header string, declared_type string",
    )
    inferred_types_df = infer_column_types(
        delivery.files(), delivery.manifest, text.narrowest_type
    )
    return inferred_types_df.join(
        declared_types_df, ["table_name", "csv_header"], "left"
    )
