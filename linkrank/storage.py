"""Utilities for any Hadoop-compatible file system, such as local disk, HDFS or S3."""

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast with ``FileExistsError`` if any output path exists. ``None`` values are skipped."""
    for path in paths:
        if path is not None and exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``base_dir`` that match the glob ``pattern``."""
    escaped_dir = "".join(f"\\{c}" if c in _GLOB_CHARACTERS else c for c in base_dir)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller named and created in this run.

    Never call this with a user-supplied path.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
