"""Helpers for building Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text``, such as a regular expression, as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive column in a single-row generator so that filters do not re-evaluate it.

    With a plain projection, Spark would push the filter down and duplicate the expression.
    """
    return explode(array(column))
