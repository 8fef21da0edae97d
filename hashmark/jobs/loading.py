"""Create the raw tables and load a delivery into them."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, isnull, posexplode, zeroifnull
from pyspark.sql.types import StructType

from hashmark.conventions import FRAME, PLAY
from hashmark.operators.relational import quoted_name, union_with_source_label
from hashmark.session import run_concurrently, create_small_dataframe
from hashmark.sources.catalog import BucketSpec, Database
from hashmark.sources.delivery import Delivery
from hashmark.sources.folders import materialize
from hashmark.sources.inference import infer_table_spec
from hashmark.sources.specs import OPTIONAL, REQUIRED, TableSpec
from hashmark.sources.tables import RAW_TABLE_NAMES, SCHEMAS, RawTables


def create_tables(
    database: Database, specs: Mapping[str, TableSpec], tracking_buckets: int = 0
) -> list[str]:
    """Create any missing tables as empty tables and return their names. Existing tables are unchanged.

    If `tracking_buckets` is set, tracking data is bucketed by play at load time. Jobs whose shuffle partition count
    matches the bucket count can then build their datasets without shuffling the tracking data.
    """
    bucket_specs = (
        {"tracking": BucketSpec(tracking_buckets, PLAY)} if tracking_buckets else {}
    )
    return [
        name
        for name, spec in specs.items()
        if database.create_table(name, spec.schema, bucket_specs.get(name))
    ]


def describe_tables(
    database: Database, specs: Mapping[str, TableSpec], created: Collection[str] = ()
) -> DataFrame:
    """Return one row per catalog column of the tables in `specs`, including the table's row count."""
    tables = {name: database.table(name) for name in specs}
    columns = []
    for name, df in tables.items():
        for ordinal, field in enumerate(df.schema, start=1):
            # Externally created tables have no required/optional column comments, so fall back to the spec.
            comment = field.metadata.get("comment")
            required = (
                comment == REQUIRED
                if comment in (REQUIRED, OPTIONAL)
                else field.name in specs[name].required
            )
            columns.append(
                (
                    name,
                    field.name,
                    ordinal,
                    field.dataType.simpleString(),
                    required,
                    name in created,
                )
            )
    schema = """table_name string, column_name string, column_no bigint, spark_type string,
        is_required boolean, created boolean"""
    row_counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return create_small_dataframe(database.spark, columns, schema).join(
        union_with_source_label(row_counts, "table_name"), "table_name"
    )


def load_table(delivery: Delivery, database: Database, table: str) -> DataFrame:
    """Overwrite an existing table from its delivery files and return the written table."""
    return database.replace(table, delivery.read(table), delivery.specs[table].schema)


def load_all(
    delivery: Delivery, database: Database, tracking_buckets: int = 0
) -> RawTables:
    """Create any missing raw tables and overwrite all five. Safe to rerun after an interruption."""
    create_tables(database, delivery.specs, tracking_buckets)
    load_jobs = {
        name: partial(load_table, delivery, database, name) for name in RAW_TABLE_NAMES
    }
    return RawTables(**run_concurrently(database.spark, load_jobs))


def load_inferred(delivery: Delivery, database: Database) -> DataFrame:
    """Overwrite the five raw tables, which must exist, with all source columns using inferred types.

    Return one row per written column with its CSV header, type, counts and min/max, profiled from the written table.
    """

    def load_and_profile(table: str) -> DataFrame:
        spec = infer_table_spec(delivery, table)
        if not spec.fields:
            return _profile_columns(load_table(delivery, database, table), spec)
        return _profile_columns(
            database.replace(table, delivery.files(table).read(spec)), spec
        )

    profiles = run_concurrently(
        database.spark,
        {name: partial(load_and_profile, name) for name in RAW_TABLE_NAMES},
    )
    return union_with_source_label(profiles, "table_name")


def unpack(delivery: Delivery, all_columns: bool = False) -> RawTables:
    """Materialize the rows `load_all` would load to temporary storage, by default with only the columns jobs use."""

    def materialize_table(table: str) -> DataFrame:
        columns = None if all_columns else StructType.fromDDL(SCHEMAS[table]).names
        return materialize(delivery.read(table, columns), "delivered")

    return RawTables(
        **run_concurrently(
            delivery.spark,
            {name: partial(materialize_table, name) for name in RAW_TABLE_NAMES},
        )
    )


def build_load_report(delivery: Delivery, tables: RawTables) -> DataFrame:
    """Return per-table counts of files, rows, and rows with a null in a required column."""
    counts = {
        name: df.agg(
            count("*").alias("row_count"),
            count_if(any_null(delivery.specs[name].required)).alias("incomplete_rows"),
        )
        for name, df in tables.by_name().items()
    }
    return (
        union_with_source_label(counts, "table_name")
        .join(delivery.manifest.groupBy("table_name").count(), "table_name", "left")
        .select(
            "table_name",
            zeroifnull("count").alias("file_count"),
            "row_count",
            "incomplete_rows",
        )
    )


def drop_null_keys(tables: RawTables) -> RawTables:
    """Drop rows with a null game, play or frame id, since null join keys never match."""
    return RawTables(
        **{name: df.filter(~_has_null_key(df)) for name, df in tables.by_name().items()}
    )


def build_null_key_report(tables: RawTables) -> DataFrame:
    """Count the rows that `drop_null_keys` drops from each table."""
    counts = {
        name: df.agg(
            count("*").alias("row_count"),
            count_if(_has_null_key(df)).alias("set_aside_rows"),
        )
        for name, df in tables.by_name().items()
    }
    return union_with_source_label(counts, "table_name")


def any_null(columns: Collection[str]) -> Column:
    return expr(" OR ".join(["false", *(f"`{name}` IS NULL" for name in columns)]))


def _profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    def build_value_expr(name: str, dtype: str) -> str:
        number, text = (
            ("NULL", quoted_name(name))
            if dtype == "string"
            else (quoted_name(name), "NULL")
        )
        return f"named_struct('number', double({number}), 'text', string({text}))"

    dtypes = dict(df.dtypes)
    columns = [
        (pos, field.csv_header, field.name, dtypes[field.name])
        for pos, field in enumerate(spec.fields)
    ]
    values = expr(
        f"array({', '.join(build_value_expr(*column[2:]) for column in columns)})"
    )
    exploded_df = df.select(
        posexplode(values.cast("array<struct<number: double, text: string>>"))
    )
    stats_df = (
        exploded_df.select("pos", "col.*")
        .groupBy("pos")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("number") & isnull("text")).alias("null_count"),
            *[
                expr(f"{agg}({kind}) AS {agg}_{kind}")
                for kind in ("number", "text")
                for agg in ("min", "max")
            ],
        )
    )
    schema = "pos int, csv_header string, column_name string, spark_type string"
    columns_df = create_small_dataframe(df.sparkSession, columns, schema)
    return (
        columns_df.join(stats_df, "pos", "left")
        .drop("pos")
        .fillna(0, ["row_count", "null_count"])
    )


def _has_null_key(table: DataFrame) -> Column:
    return any_null([key for key in FRAME if key in table.columns])
