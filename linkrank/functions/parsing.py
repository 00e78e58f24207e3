"""Strict string-to-number parsers that return null for invalid input.

Spark's casts trim whitespace and accept ``NaN``, ``Infinity`` or ``1d``. In a graph file these
indicate corrupt data, so every cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_INTEGER_LIST_PATTERN = r"\A[0-9,+-]*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_finite_double(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double, returning null on overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def to_integer_list(text: Column) -> Column:
    """Parse comma-separated integers into an array, preserving order and skipping empty items.

    An invalid item yields a null element or a null array. :func:`is_complete_list` detects both.
    """
    values = F.array_remove(F.split(text, ","), "").try_cast("array<bigint>")
    return F.when(text.rlike(_INTEGER_LIST_PATTERN), values)


def is_complete_list(values: Column) -> Column:
    """Check that the array is not null and contains no null elements."""
    smallest = F.get(F.sort_array(F.array_append(values, 0)), 0)
    return smallest.isNotNull()


def format_id_and_rank() -> tuple[Column, Column]:
    """Format ``id`` and ``rank`` for text output, failing the job on values that readers reject."""
    is_writable = F.col("id").isNotNull() & (F.abs("rank") < float("inf"))
    error_expr = F.raise_error(
        F.format_string("cannot write id %s with rank %s", "id", "rank")
    )
    rank_text = F.when(is_writable, F.col("rank").cast("string")).otherwise(error_expr)
    return F.col("id").cast("string"), rank_text


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named ``columns`` in a single select expression that blocks predicate pushdown.

    Otherwise the optimizer would inline the full parsing expression into every downstream filter on
    its result, and each line would be split and matched many times.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
