import pytest

from linkrank.llm.__main__ import main
from linkrank.llm.tables import read_corpus_table


def test_writes_query_result_and_rejects_existing_output(spark, small_data, tmp_path):
    args = ["license_findings", small_data, str(tmp_path / "out")]
    main(args)
    documents = read_corpus_table(spark, small_data, "documents")
    assert spark.read.parquet(args[-1]).count() == documents.count()
    with pytest.raises(FileExistsError):
        main(args)
