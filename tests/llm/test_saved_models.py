"""All insults and low-quality text in this module are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from linkrank.llm.quality import QualityModel, fit_quality
from linkrank.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import document_table, generate_prose
from tests.support import table

TEXTS = [generate_prose(n, 60) + " Zork, quax." * (n % 4 == 0) for n in range(80)]
TEXTS += [generate_prose(n).replace(" ", " ### ") for n in range(80, 90)]


def scores(model):
    return model.score(pa.array(TEXTS))["score"].tolist()


def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path):
    labels_df = table(
        spark, [(n, int(n % 4 == 0)) for n in range(80)], "doc_id BIGINT, toxic INT"
    )
    model = fit_toxicity(document_table(spark, TEXTS), labels_df)
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = ToxicityModel.load(spark, path)
    assert "zork" in loaded.learned_insults()
    assert scores(loaded) == scores(model)


def test_quality_model_round_trip_preserves_scores_and_rejects_overwrite(
    spark, tmp_path
):
    model = fit_quality(document_table(spark, TEXTS))
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = QualityModel.load(spark, path)
    assert scores(loaded) == scores(model)
    assert (loaded.label_model.objections == model.label_model.objections).all()
    with pytest.raises(AnalysisException):
        model.save(spark, path)
