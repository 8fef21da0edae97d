"""Small helpers for wide tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct


def min_aggs(
    columns: Iterable[str], name: str = "{}", where: str = "true"
) -> list[Column]:
    """Build a `min` aggregate for each column over the rows matching `where`, aliased with the `name` template."""
    return _build_filtered_aggs("min", columns, name, where)


def max_aggs(
    columns: Iterable[str], name: str = "{}", where: str = "true"
) -> list[Column]:
    """Build a `max` aggregate for each column over the rows matching `where`, aliased with the `name` template."""
    return _build_filtered_aggs("max", columns, name, where)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in order. For wide tables, this builds the plan several times faster than `select`."""
    return df.selectExpr(*map(quoted_name, columns))


def quoted_name(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_keys_df = right_df.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return left_df.join(
        right_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def build_struct(**fields: Column | str | float) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per record, with the struct fields as columns."""
    return inline(array(*records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames, prepending a `source_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )


def preview(df: DataFrame, keys: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows in key order. Each task keeps only its own top rows, avoiding a global sort."""
    return df.orderBy(*keys).limit(num_rows)


def _build_filtered_aggs(
    agg_func: str, columns: Iterable[str], name: str, where: str
) -> list[Column]:
    return [
        expr(
            f"{agg_func}(`{column}`) FILTER (WHERE {where}) AS `{name.format(column)}`"
        )
        for column in columns
    ]
