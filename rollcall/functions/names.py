"""Helpers for safely using schema-derived or caller-supplied identifiers and strings in SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def quote(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Format a string as a SQL constant, hex-encoded so it cannot be parsed as SQL syntax."""
    return f"string(X'{text.encode().hex()}')"


def is_in_sql(expr: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over string values that never evaluates to null."""
    return f"(({expr} IN ({', '.join(map(sql_text, values)) or 'NULL'})) IS TRUE)"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL list."""
    return ", ".join(map(quote, names))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    return df.selectExpr(
        *(
            f"{quote(name)}.*" if name == struct_col else quote(name)
            for name in df.columns
        )
    )


def get_leaf_paths(field: StructField) -> list[str]:
    """Return the quoted paths of a column's leaf fields, recursing into nested structs."""
    if not isinstance(field.dataType, StructType):
        return [quote(field.name)]
    return [
        f"{quote(field.name)}.{path}"
        for child in field.dataType
        for path in get_leaf_paths(child)
    ]
