"""Batch a computation over many named vertex sets, using one column per set."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import checkpoint
from linkrank.session import empty_frame

COLUMNS_PER_PASS = 16
"""Number of computations batched into one pass over a graph. Wider rows give no further benefit."""


def unpivot_columns(
    wide_df: DataFrame, columns: Mapping[Any, str], label: str, value_column: str
) -> DataFrame:
    """Unpivot one column per label into ``<label>, id, <value_column>`` rows, dropping nulls."""
    pairs = [
        F.struct(F.lit(key).alias(label), F.col(column).alias(value_column))
        for key, column in columns.items()
    ]
    long_df = wide_df.select("id", F.inline(F.array(*pairs)))
    return long_df.filter(F.col(value_column).isNotNull()).select(
        label, "id", value_column
    )


def compute_per_set(
    members: DataFrame,
    compute: Callable[[DataFrame, list[str]], DataFrame],
    value_column: str,
    value_type: str,
) -> DataFrame:
    """Compute ``set_name, id, <value_column>`` for all sets, in batches of ``COLUMNS_PER_PASS``.

    Args:
        members: ``set_name, id`` without nulls.
        compute: Takes a DataFrame of ``id`` and one membership flag per set, and the flag column
            names. Returns ``id`` and each set's value under the same column names.
    """
    result = empty_frame(
        members.sparkSession, f"set_name STRING, id BIGINT, {value_column} {value_type}"
    )
    members = remaining = checkpoint(members)
    while True:
        pending_sets = remaining.select("set_name").distinct().orderBy("set_name")
        set_names = [row.set_name for row in pending_sets.take(COLUMNS_PER_PASS)]
        if set_names:
            columns = {name: f"set_{index}" for index, name in enumerate(set_names)}
            flags = [
                F.max(F.col("set_name") == name).alias(flag)
                for name, flag in columns.items()
            ]
            membership = (
                members.filter(F.col("set_name").isin(set_names))
                .groupBy("id")
                .agg(*flags)
            )
            values = compute(membership, list(columns.values()))
            result = result.union(
                unpivot_columns(values, columns, "set_name", value_column)
            )
        if len(set_names) < COLUMNS_PER_PASS:
            return result
        remaining = members.filter(F.col("set_name") > set_names[-1])
