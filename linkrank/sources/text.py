"""Read and write directories of text files as ``file_name, line`` DataFrames.

A file too large for one task to write is stored as part files in a ``source=<name>`` partition
directory. Readers report that name for all of its part files, and the base name for any other file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage

_PARTS_COLUMN = "source"


class MalformedInputError(ValueError):
    """Raised when a strict read encounters input that a lenient read would drop."""


def _load_lines_with_file_name(spark: SparkSession, reader, path: str) -> DataFrame:
    if storage.find(spark, path, f"{_PARTS_COLUMN}=*"):
        reader = reader.schema(f"value STRING, {_PARTS_COLUMN} STRING")
        file_name = F.url_decode(F.coalesce(_PARTS_COLUMN, F.lit("")))
    else:
        # The file name is URI-encoded, so escape "+" to stop url_decode turning it into a space.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    return reader.text(path).select(
        file_name.alias("file_name"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a text file or a directory of text files."""
    return _load_lines_with_file_name(spark, spark.read, path)


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_lines_with_file_name(spark, reader, path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``file_name, line`` rows as text files partitioned by file name, without a shuffle."""
    output_df = lines.select(F.url_encode("file_name").alias(_PARTS_COLUMN), "line")
    # Readers strip a byte order mark at the start of a part file, so sort such lines last.
    output_df = output_df.sortWithinPartitions(
        _PARTS_COLUMN, F.col("line").startswith("\ufeff")
    )
    output_df.write.partitionBy(_PARTS_COLUMN).text(path)
