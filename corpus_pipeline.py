"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory containing the ``labels`` and ``benchmark`` tables. The first four
stages only filter rows, so they preserve the schema of ``docs`` regardless of its column names.
Empty input produces empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.bpe import ByteLevelBpe, round_trip
from linkrank.llm.decontamination import Benchmark, drop_contaminated
from linkrank.llm.near_duplicates import drop_near_duplicates
from linkrank.llm.quality import drop_low_quality, fit_quality
from linkrank.llm.queries import BPE_RANKS, token_digests, read_training_labels
from linkrank.llm.tables import read_corpus_table, get_tokenizer_path
from linkrank.llm.toxicity import drop_toxic, fit_toxicity
from linkrank.plans.checkpoints import new_work_dir
from linkrank.sources.tables import write_table
from linkrank.storage import delete_owned_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null or empty texts and duplicate rows are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, null texts and texts with no words. Duplicates are kept."""
    return drop_low_quality(docs, fit_quality(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the lowest id, nulls last."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents containing a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the round-trip digests and ``packed_ids`` for every row.

    Null text is treated as empty.
    """
    encoded = round_trip(docs, ByteLevelBpe.from_file(get_tokenizer_path(BPE_RANKS)))
    return encoded.select("doc_id", *token_digests(), "packed_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    only reruns tasks of the current stage. Each intermediate table is deleted once the next one has
    been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_work_dir(spark, name)
        docs = write_table(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir is not None:
            delete_owned_dir(spark, previous_dir)
        previous_dir = stage_dir
    return docs
