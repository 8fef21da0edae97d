"""CSV line splitting and strict parsing of strings into typed values.

Spark's casts are too permissive for source data (`1d`, `Infinity`, `yes`, `2024-1`), so each parser validates the
format first. Malformed values become null rather than failing the job. The parsers take a column name and are
written as SQL, because building hundreds of them with the Column API takes longer than loading a small table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)

# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

CSV_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^,]*+)),'
DIGITS = r"\A *[+-]?\d+ *\z"
WHOLE_NUMBER = r"\A *[+-]?\d+(?:\.0*)? *\z"
PLAIN_NUMBER = r"\A-?\d{1,18}+(?:\.\d++)?\z"
DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
LEADING_ZERO = r"\A *[+-]?0\d"
BOOLEAN = r"(?i)\A(?:true|false)\z"
DATE = r"\A\d{4}-\d\d-\d\d\z"
TIMESTAMP = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"

MAX_EXACT_DOUBLE_INT = 2.0**53
# Inferred type for values that fit in a bigint but would lose precision as a double.
WIDE_INTEGER = "wide integer"


def categorize(value: Column, categories: Mapping[str, Sequence[str]]) -> Column:
    """Return the name of the first category containing the value, or null if none matches."""
    return coalesce(
        *[when(value.isin(*members), name) for name, members in categories.items()]
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike `from_csv`, this preserves the line's actual field count."""
    # Records never span lines, so a newline is a safe replacement for the delimiter commas.
    delimited = regexp_replace(concat(line, lit(",")), CSV_FIELD, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def read_string(column: str) -> Column:
    """Return the string unchanged, or null if it is one of `NULL_MARKERS`."""
    return F.expr(f"CASE WHEN `{column}` NOT IN {NULL_MARKERS} THEN `{column}` END")


def read_double(column: str) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = f"try_cast(`{column}` AS double)"
    return F.expr(
        f"""
        CASE WHEN `{column}` RLIKE r'{PLAIN_NUMBER}' THEN {number}
            WHEN `{column}` RLIKE r'{DECIMAL_NUMBER}' AND abs({number}) < double('Infinity') THEN {number} END"""
    )


def read_integer(column: str) -> Column:
    """Parse an integer such as `12`, `12.0` or `1e5` without casting through double, so long IDs stay exact."""
    bigint_sql = f"try_cast(try_cast(`{column}` AS decimal(38, 0)) AS bigint)"
    return F.expr(
        f"""
        CASE WHEN `{column}` RLIKE r'{WHOLE_NUMBER}' THEN try_cast(substring_index(`{column}`, '.', 1) AS bigint)
            WHEN `{column}` RLIKE r'{DECIMAL_NUMBER}' AND {_preserves_precision_sql(column, bigint_sql)} THEN {bigint_sql} END"""
    )


def read_boolean(column: str) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{BOOLEAN}' THEN boolean(`{column}`) END"
    )


def read_padded_boolean(column: str) -> Column:
    """Parse a boolean like `read_boolean`, ignoring leading and trailing spaces."""
    return F.expr(
        f"CASE WHEN trim(`{column}`) RLIKE r'{BOOLEAN}' THEN boolean(trim(`{column}`)) END"
    )


def read_date(column: str) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{DATE}' THEN try_cast(`{column}` AS date) END"
    )


def read_timestamp(column: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds, without time zone conversion."""
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{TIMESTAMP}' THEN try_cast(`{column}` AS timestamp_ntz) END"
    )


def narrowest_type(column: str) -> Column:
    """Infer the first matching type of `bigint` (digits only), `double`, `boolean` and `string`, ignoring padding."""
    return (
        when(
            F.expr(
                f"`{column}` RLIKE r'{DIGITS}' AND try_cast(`{column}` AS bigint) IS NOT NULL"
            ),
            "bigint",
        )
        .when(read_double(column).isNotNull(), "double")
        .when(trim(column).rlike(BOOLEAN), "boolean")
        .otherwise("string")
    )


def storable_type(column: str) -> Column:
    """Infer like `narrowest_type`, but type numbers beyond a double's exact integer range as wide integer or string."""
    inferred_type = narrowest_type(column)
    is_large = F.abs(read_double(column)) >= MAX_EXACT_DOUBLE_INT
    return when(
        is_large, when(inferred_type == "bigint", WIDE_INTEGER).otherwise("string")
    ).otherwise(inferred_type)


def lossless_type(column: str) -> Column:
    """Infer like `storable_type`, but `12.0` is an integer and numbers with leading zeros or excess digits are strings."""
    integer_value = read_integer(column)
    fits_double = F.expr(
        _preserves_precision_sql(column, f"try_cast(`{column}` AS double)")
    )
    return (
        when(F.expr(f"`{column}` RLIKE r'{LEADING_ZERO}'"), "string")
        .when(
            integer_value.isNotNull(),
            when(fits_double, "bigint").otherwise(WIDE_INTEGER),
        )
        .when(read_double(column).isNotNull() & fits_double, "double")
        .when(read_padded_boolean(column).isNotNull(), "boolean")
        .otherwise("string")
    )


def _preserves_precision_sql(column: str, number: str) -> str:
    """Build a SQL predicate that checks whether a parsed number retains all significant digits of the source string."""

    def significant_digits_sql(expr: str) -> str:
        return f"btrim(regexp_replace({expr}, '[eE].*|[^0-9]', ''), '0')"

    return f"{significant_digits_sql(f'`{column}`')} = {significant_digits_sql(f'string({number})')}"
