"""Helpers for applying vectorized Python functions to text columns in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linkrank.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 2 << 20
"""Target size of the text chunks that a task processes. A larger text gets its own chunk."""

ROW_BYTES = 2048
"""Overhead added to the size of each text, which bounds the row count in chunks of short texts."""

TextFunction = Callable[..., Mapping[str, Any]]
"""Takes Arrow arrays of non-null texts and returns result columns of the same length, by name."""


def slice_by_bytes(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class _PickleByValue:
    """Wrapper that unpickles as ``value``, even where its class cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all of its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def text_of(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def map_texts(
    spark: SparkSession, func: TextFunction, schema: str, *columns: str
) -> Column:
    """Apply ``func`` to the text ``columns`` and return a struct column with the given ``schema``."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))
    broadcast_func = share(spark, func)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_arrays = batch.flatten()
            sizes = sum(
                pc.binary_length(column).to_numpy() + ROW_BYTES
                for column in text_arrays
            )
            for chunk in slice_by_bytes(sizes):
                results = broadcast_func.value(
                    *(column[chunk] for column in text_arrays)
                )
                arrays = [pa.array(results[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused across tasks, so release memory before this one goes idle.
        pa.default_memory_pool().release_unused()

    return process_batches(F.struct(*map(text_of, columns)))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return ``candidate``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any of the same name."""
    temp_name = get_unused_column_name(df, "results")
    staged_df = df.withColumn(temp_name, struct_col)
    fields = staged_df.schema[temp_name].dataType.names
    return staged_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
