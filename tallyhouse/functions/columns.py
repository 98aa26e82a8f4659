"""Helpers for aliasing and reusing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `agg` and `select`."""
    return [column.alias(name) for name, column in columns.items()]


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row. Use this as the top-level expression in `withColumn`.

    The optimizer inlines a regular column's expression into every filter and lambda that references
    the column, but it cannot inline the output of a generator.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `expr`, evaluating `expr` once however often it is used. Unlike `evaluate_once`, this can be nested."""
    return F.transform(F.array(expr), lambda value: body(value))[0]
