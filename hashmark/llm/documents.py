"""The document schema that the operators expect, and shared helpers for working with it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hashmark.operators.relational import quoted_name


def select_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns` to avoid name collisions. Rows with a null ID are dropped."""
    columns = col("doc_id").cast("long"), col("text").cast("string")
    return docs.filter(col("doc_id").isNotNull()).select(*columns, *extra_columns)


def language_join_key() -> Column:
    """Return `lang` as a null-safe join key, so documents without a language form their own group."""
    return coalesce(col("lang").cast("string"), lit("")).alias("lang")


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted_name(name))
