"""Helpers for composing Spark SQL expressions.

Expressions in this library are SQL strings. Catalyst treats them exactly like ``Column`` trees, but
a wide projection takes a single JVM call instead of one call per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

INFINITY = "double('Infinity')"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_placeholder_rows(rows: DataFrame, /, **keys: str) -> DataFrame:
    """Append a null-filled placeholder row so that an empty group still appears in aggregations.

    ``keys`` sets selected columns of the row; a generator expression produces multiple rows.
    """
    placeholder_df = rows.sparkSession.range(0, 1, 1, 1).select(
        *aliased_columns(**keys)
    )
    return rows.unionByName(placeholder_df, allowMissingColumns=True)


def double(value: float) -> str:
    """Return an exact double literal; Spark would parse a bare ``0.3`` as a decimal."""
    return f"double('{float(value)!r}')"


def is_finite(number: str) -> str:
    """Build a predicate that excludes infinities and NaN, which Spark orders above infinity."""
    return f"({number} > -{INFINITY} AND {number} < {INFINITY})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinity with null, since they represent unknown values in this data."""
    return f"if(abs({number}) < {INFINITY}, {number}, NULL)"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def total(number: str, where: str = "true") -> str:
    """Build a conditional sum over rows matching ``where``, defaulting to 0 if none match."""
    return f"coalesce(sum(if({where}, {number}, NULL)), 0)"


def over(keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause. With no partition keys, the window spans all rows."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def struct(**fields: str) -> str:
    """Build a ``named_struct`` expression from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def inline_structs(*structs: str) -> str:
    """Build a generator expression that emits one row per struct, with its fields as columns.

    Also useful for a single expensive struct: Catalyst duplicates projected expressions during
    predicate pushdown, but evaluates a generator only once.
    """
    return f"inline(array({', '.join(structs)}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
