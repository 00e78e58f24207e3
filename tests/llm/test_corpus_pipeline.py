"""Corpus pipeline tests. All documents, including the toxic and corrupted ones, are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CLEAN_DOCS = {doc_id: generate_prose(doc_id) for doc_id in range(40)} | {
    40: generate_prose(40, 400_000),
    None: generate_prose(41),
}
BENCHMARK_QUESTION = generate_prose(99, 30)
REMOVED_DOCS_BY_STAGE = {
    "toxicity": {100: generate_prose(100) + " You are a worthless idiot."},
    "quality": {101: generate_prose(101).replace(" ", " ### "), 102: None, 103: ""},
    "near_duplicates": {
        104: CLEAN_DOCS[1],
        105: CLEAN_DOCS[2] + " The end.",
        3: CLEAN_DOCS[3],
    },
    "decontamination": {106: f"{generate_prose(106)} {BENCHMARK_QUESTION}"},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_rows = [
        row
        for docs in (CLEAN_DOCS, *REMOVED_DOCS_BY_STAGE.values())
        for row in docs.items()
    ]
    documents = table(
        spark, [(*row, None, "web", None) for row in doc_rows], DOCUMENTS_SCHEMA
    )
    tables = {
        "documents": with_conflicting_columns(
            documents, "score", "toxic", "kept", "spans", "packed_ids"
        ),
        "labels": table(spark, [], "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": table(
            spark, [(1, BENCHMARK_QUESTION)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir, monkeypatch):
    snapshots = [spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    write_table = corpus_pipeline.write_table

    def write_table_spy(df, path):
        written_df = write_table(df, path)
        snapshots.append(written_df.collect())
        return written_df

    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    tokenized_docs = corpus_pipeline.run(spark, data_dir).collect()
    for (name, _), before, after in zip(
        corpus_pipeline.STAGES[:-1], snapshots, snapshots[1:]
    ):
        for row in after:
            before.remove(row)
        assert {row.doc_id: row.text for row in before} == REMOVED_DOCS_BY_STAGE[name]
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in CLEAN_DOCS.items()
    }
    assert len(tokenized_docs) == len(CLEAN_DOCS)
    assert {
        row.doc_id: row.decoded_sha256 for row in tokenized_docs
    } == expected_digests


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), data_dir).collect() == []
