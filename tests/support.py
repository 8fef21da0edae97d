"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.session import create_small_dataframe
from hashmark.sources.tables import SCHEMAS


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling omitted columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_small_dataframe(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query with DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                *(
                    column.fill_null(math.inf).to_numpy()
                    for column in (actual_col, expected_col)
                ),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
                if actual_col != expected_col
                else [True]
            )
        row_index = int(np.argmin(matches)) if len(matches) else 0
        assert (
            matches.all()
        ), f"{name}: {actual_col[row_index]} != {expected_col[row_index]} in {actual.slice(row_index, 1).to_pylist()}"


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    scalar_cols = [
        column for column in arrow_table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    rounded_float_cols = [
        pc.round(column, 6)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = {
        str(index): column
        for index, column in enumerate(non_float_cols + rounded_float_cols)
    }
    return arrow_table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
