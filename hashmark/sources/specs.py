"""The declared schemas of the raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hashmark.functions import text

# Maps each declared type to its Spark type and string parser. TIME values are stored as strings.
DECLARED_TYPES: dict[str, tuple[DataType, Callable[[str], Column]]] = {
    "STRING": (StringType(), text.read_string),
    "TIME": (StringType(), text.read_string),
    "INT64": (LongType(), text.read_integer),
    "FLOAT64": (DoubleType(), text.read_double),
    "BOOLEAN": (BooleanType(), text.read_boolean),
    "PADDED_BOOLEAN": (BooleanType(), text.read_padded_boolean),
    "TIMESTAMP": (TimestampNTZType(), text.read_timestamp),
    "DATE": (DateType(), text.read_date),
}

# Catalog column comments that record whether a field is declared as required.
REQUIRED, OPTIONAL = "required", "optional"


@dataclass(frozen=True)
class FieldSpec:
    """A declared column. `is_required` is recorded and audited, but never enforced."""

    name: str
    csv_header: str
    declared_type: str
    is_required: bool = False

    def struct_field(self) -> StructField:
        data_type, _ = DECLARED_TYPES[self.declared_type]
        return StructField(
            self.name,
            data_type,
            metadata={"comment": REQUIRED if self.is_required else OPTIONAL},
        )

    def typed(self, column: str) -> Column:
        """Parse a string column as this field's type. Null markers and unparseable values become null."""
        _, parser = DECLARED_TYPES[self.declared_type]
        return parser(column).alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """The declared columns of one table, in order."""

    name: str
    fields: tuple[FieldSpec, ...]

    @property
    def schema(self) -> StructType:
        return StructType([field.struct_field() for field in self.fields])

    @property
    def csv_headers(self) -> list[str]:
        return [field.csv_header for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.is_required]


def read_specs(field_specs_df: DataFrame) -> dict[str, TableSpec]:
    """Build table specs, keyed by table name, from a DataFrame with one row per declared column."""
    rows = field_specs_df.selectExpr(
        "table_name",
        "bigint(column_no)",
        "column_name",
        "csv_header",
        "declared_type",
        "boolean(is_required)",
    ).collect()
    return {
        table: TableSpec(table, tuple(FieldSpec(*row[2:]) for row in field_rows))
        for table, field_rows in groupby(sorted(rows), key=lambda row: row.table_name)
    }
