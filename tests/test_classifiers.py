"""Trees and forests on any class ids, the model store, and the forest search."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector

from conftest import data_dir
from lumen.operators import model_store, models
from lumen.operators.forest_search import errors_by_size
from lumen.plans import descriptors as dp

IDS = [3, 150, 70_000]


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(6)
    made = [(k, IDS[k % 3], [float(v) for v in np.abs(draw.normal(0, 1, 3)) + 4 * np.eye(3)[k % 3]]) for k in range(240)]
    return spark.createDataFrame([*made, (240, None, [1.0, 1.0, 1.0])], "name int, label_id int, features array<double>").cache()


@pytest.fixture(scope="module")
def fitted(rows):
    known = rows.where("label_id is not null")
    return [models.naive_bayes_head(models.fit_naive_bayes(known)), models.fit_tree(rows), models.fit_forest(rows, num_trees=3)]


@pytest.mark.parametrize("which", range(3))
def test_ids_with_gaps_survive_the_store(spark, rows, fitted, scratch, which):
    labels = spark.createDataFrame([(k, f"class {k}") for k in IDS], "class_id int, label string")
    model_store.save_model(spark, fitted[which], labels, f"{scratch}/m", version="7")
    stored = model_store.load_model(spark.newSession(), f"{scratch}/m")
    first, again = (sorted(map(tuple, model_store.classify(m, rows, ["name", "label_id"]).collect())) for m in (fitted[which], stored.model))
    assert first == again and stored.version == "7" and stored.labels.count() == 3
    assert {p for _, _, p in first} == set(IDS)
    assert sum(y == p for _, y, p in first) > 200


def test_store_keeps_other_models(spark, rows, scratch):
    data = rows.where("label_id = 3 or label_id = 150").selectExpr("cast(label_id = 3 as double) as label", "features")
    model = NaiveBayes().fit(data.withColumn("features", array_to_vector("features")))
    model_store.save_model(spark, model, spark.createDataFrame([(0, "no")], "class_id int, label string"), f"{scratch}/m", "1")
    assert np.allclose(model_store.load_model(spark, f"{scratch}/m").model.pi.toArray(), model.pi.toArray())


def test_smaller_forests_are_scored_as_parts_of_a_grown_one(rows):
    noisy = rows.where("label_id is not null").selectExpr("name", "label_id", "transform(features, (v, i) -> v + (hash(name, i) & 1023) / 250.0) as features").cache()
    forest = models.fit_forest(noisy, num_trees=4, max_depth=4)
    errors = errors_by_size(forest, noisy, 4)
    whole = models.tree_predict(forest, noisy, ["label_id"]).selectExpr("avg(cast(label_id != prediction as double))").first()[0]
    assert errors.shape == (4, 5) and math.isclose(errors[3, 4], whole)
    most = noisy.groupBy("label_id").count().agg({"count": "max"}).first()[0] / noisy.count()
    assert errors[:, 0].min() >= 1 - most - 1e-9 and errors[3, 4] < errors[3, 0]
    assert errors_by_size(forest, noisy.limit(0), 4) is None


def test_saved_word_classifiers(spark):
    found = dp.classify_with_saved_models(spark, data_dir("sf0.1")).toPandas()
    assert (found.fitted == found.loaded).all()
    right = (found.loaded == found.label_id).groupby(found.classifier).mean()
    assert right["tree"] >= 0.25 and right["forest"] >= 0.25, right
    known = {(r.file_name, r.prediction) for r in dp.classify_words_naive_bayes(spark, data_dir("sf0.1")).collect()}
    assert {(r.file_name, r.loaded) for r in found.itertuples() if r.classifier == "naive_bayes"} == known


def test_evaluation_adds_up(spark):
    table = dp.evaluate_word_models(spark, data_dir()).toPandas()
    assert set(table.classifier) == set(dp.WORD_CLASSIFIERS)
    for _, own in table.groupby("classifier"):
        right = own.n[own.label_id == own.prediction].sum()
        assert len(own) == own.label_id.nunique() ** 2 and own.accuracy.nunique() == 1
        assert math.isclose(own.accuracy.iloc[0], right / own.n.sum())
    none = spark.createDataFrame([], "classifier string, label_id int, prediction int")
    empty = dp.evaluate_classifiers(none, spark.createDataFrame([(3,), (9,)], "class_id int"), ["tree"]).collect()
    assert [(r.n, r.accuracy) for r in empty] == [(0, None)] * 4
