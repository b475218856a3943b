import pytest

from lumen.plans import descriptors, vision
from tests.conftest import data_dir


def _check(spark, report, out, label):
    predictions = spark.read.parquet(f"{out}/predictions").collect()
    hits = sum(r[label] == r.prediction for r in predictions)
    assert report["n"] == len(predictions) > 0
    assert report["accuracy"] == pytest.approx(hits / len(predictions))
    cells = {(r[label], r.prediction): r.n for r in spark.read.parquet(f"{out}/confusion").collect()}
    classes = {c for cell in cells for c in cell}
    assert cells == {(a, b): sum((r[label], r.prediction) == (a, b) for r in predictions) for a in classes for b in classes}


def test_word_histogram_job_saves_model_and_evaluation(spark, scratch):
    report = descriptors.run_classify_words_naive_bayes(spark, data_dir(), scratch)
    _check(spark, report, scratch, "label_id")
    assert {len(r.theta) for r in spark.read.parquet(f"{scratch}/model").collect()} == {400}


def test_vote_job_saves_evaluation(spark, scratch):
    _check(spark, descriptors.run_classify_by_vote(spark, data_dir(), scratch), scratch, "label_id")


@pytest.mark.parametrize("classifier", ["bayes", "tree", "forest"])
def test_photo_job_saves_model_and_evaluation(spark, scratch, classifier):
    report = vision.run_classify_by_words(spark, data_dir(), scratch, classifier, k=20)
    _check(spark, report, scratch, "label")
    assert spark.read.parquet(f"{scratch}/model/vocabulary").count() <= 20
