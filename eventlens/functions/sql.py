"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Sql = str


def literal(value: str | float | date | datetime | None) -> Sql:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    match value:
        case None:
            return "NULL"
        case str():
            # Escape ${...} because Spark applies variable substitution even inside string literals.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value!r}D"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def literals(values: Iterable[str | float | date]) -> Sql:
    """Format values as literals for an IN list or array. Empty input yields NULL, which matches nothing."""
    return ", ".join(map(literal, values)) or "NULL"


def columns(*expressions: Sql) -> list[Column]:
    """Convert SQL expressions to Columns for methods such as `agg` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def with_columns(df: DataFrame, expressions: Mapping[str, Sql]) -> DataFrame:
    """Apply `withColumns` with SQL strings. Replaced columns keep their position and new columns are appended."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind `value` to `name` in `body`, evaluating it once regardless of how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(value: Sql) -> Sql:
    """Block predicate pushdown through an expensive expression, such as a parse, that is filtered on later.

    Spark pushes a filter below a projection by inlining the expression, which would parse every row twice.
    It cannot push a filter on a generator's output, so wrap the value in a generator that yields exactly one row.
    """
    return f"explode(array({value}))"
