"""I/O helpers for corpus tables, saved models and tokenizer files."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of ``<table_name>.parquet``, or all columns if none are given.

    ================  ===========================================
    ``documents``     ``doc_id, text, lang, source, n_chars``
    ``labels``        ``doc_id, quality, toxic``, for some documents
    ``benchmark``     ``item_id, text``
    ``pages``         ``page_id, url, html``
    ``embeddings``    ``vec_id, embedding, label``
    ================  ===========================================
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        *columns or "*"
    )


def write_model(spark: SparkSession, path: str, **parameters: float | list) -> None:
    """Write model parameters to a new directory as a single Parquet row."""
    spark.createDataFrame(pa.Table.from_pylist([parameters])).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> Row:
    """Read the model parameters saved by :func:`write_model`."""
    return spark.read.parquet(path).first()


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
