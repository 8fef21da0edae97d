"""Schema inference for CSV deliveries, based on all values and including undeclared columns."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from hashmark.functions import text
from hashmark.sources.delivery import DUPLICATE_HEADER_SUFFIX, CsvFiles, Delivery
from hashmark.sources.specs import FieldSpec, TableSpec

# Maps each inferred type to the declared type used to parse it.
INFERRED_TO_DECLARED_TYPE = {
    "bigint": "INT64",
    "double": "FLOAT64",
    "boolean": "PADDED_BOOLEAN",
    "string": "STRING",
}


def infer_column_types(
    files: CsvFiles, manifest: DataFrame, infer_type: Callable[[str], Column]
) -> DataFrame:
    """Return the `value_count` and the common `inferred_type` of all values per `table_name` and `csv_header`.

    Values are pre-aggregated by file and position, so only the aggregates are shuffled and joined to the headers.
    """
    type_counts_df = (
        files.records()
        .select("file_name", posexplode_outer("fields").alias("position", "value"))
        .filter(~col("value").isin(*text.NULL_MARKERS))
        .groupBy("file_name", "position", infer_type("value").alias("type"))
        .count()
    )
    headers_df = (
        files.layouts()
        .select(
            "file_name", "header", posexplode("header").alias("position", "csv_header")
        )
        .filter(array_position("header", col("csv_header")) == col("position") + 1)
    )

    def has_only_types(*types: str) -> Column:
        return size(array_except(collect_set("type"), lit(list(types)))) == 0

    common_type = (
        when(count("type") == 0, "empty")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("bigint", text.WIDE_INTEGER), "bigint")
        .when(has_only_types("bigint", "double"), "double")
        .otherwise("string")
    )
    return (
        headers_df.join(type_counts_df, ["file_name", "position"], "left")
        .join(manifest, "file_name")
        .groupBy("table_name", "csv_header")
        .agg(
            zeroifnull(F.sum("count")).alias("value_count"),
            common_type.alias("inferred_type"),
        )
    )


def infer_table_spec(delivery: Delivery, table: str) -> TableSpec:
    """Infer a spec with one column per header in a table's files, choosing types so that no value is cast to null.

    Empty columns default to double. Columns with numbers too large for a double remain strings.
    """
    types = _infer_types_by_header(
        delivery, delivery.files(table), text.storable_type, when_empty="FLOAT64"
    )
    names = _resolve_column_names(delivery.specs[table], types)
    fields = tuple(
        FieldSpec(name, header, types[header])
        for header, name in names.items()
        if header in types
    )
    return TableSpec(table, fields)


def read_lossless(delivery: Delivery, table: str) -> DataFrame:
    """Read a table's files without data loss, keeping columns as strings unless numeric conversion is lossless.

    Declared columns come first, under their declared names, followed by undeclared columns named after their headers.
    Duplicate headers in a file get separate columns. The last column is an array of extra fields beyond the header.
    """
    files = replace(delivery.files(table), keep_repeats=True)
    types = _infer_types_by_header(
        delivery, files, text.lossless_type, when_empty="STRING"
    )
    names = _resolve_column_names(delivery.specs[table], types)
    fields = tuple(
        FieldSpec(name, header, types.get(header, "STRING"))
        for header, name in names.items()
    )
    return files.read(
        TableSpec(table, fields),
        surplus=_make_unique_name("surplus_fields", names.values()),
    )


def _infer_types_by_header(
    delivery: Delivery,
    files: CsvFiles,
    infer_type: Callable[[str], Column],
    when_empty: str,
) -> dict[str, str]:
    rows = (
        infer_column_types(files, delivery.manifest, infer_type)
        .select("csv_header", "inferred_type")
        .collect()
    )
    return {
        header: INFERRED_TO_DECLARED_TYPE.get(inferred_type, when_empty)
        for header, inferred_type in rows
    }


def _resolve_column_names(spec: TableSpec, headers: Iterable[str]) -> dict[str, str]:
    names = {field.csv_header: field.name for field in spec.fields}
    for header in sorted(set(headers) - names.keys()):
        names[header] = _make_unique_name(
            header.rstrip(DUPLICATE_HEADER_SUFFIX), names.values()
        )
    return names


def _make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    existing_names = {"", *map(str.lower, existing_names)}
    while name.lower() in existing_names:
        name += "_"
    return name
