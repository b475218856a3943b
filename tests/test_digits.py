import math

import numpy as np
import pytest

from lumen.functions.png import decode_png
from lumen.plans import digits
from tests.conftest import data_dir


def _brute(spark, d):
    files = spark.read.parquet(f"{d}/image_files.parquet").where("path like 'corpus/digits/%'").collect()
    w = {r.class_id: (r.bias, np.asarray(r.weights, dtype=np.float64))
         for r in spark.read.parquet(f"{d}/model_weights.parquet").where("model_id = 'digits-sm'").collect()}
    names = {r.line_no: r.label for r in spark.read.parquet(f"{d}/label_lists.parquet").where("list_id = 'digits-sm'").collect()}
    classes = sorted(w)
    out = {}
    for r in files:
        parts = r.path.split("/")
        if len(parts) != 4:
            continue
        got = decode_png(r.content)
        if got is None or got[:3] != (28, 28, 1):
            continue
        x = np.frombuffer(got[3], dtype=np.uint8).astype(np.float32) / np.float32(255)
        z = np.array([w[c][0] + float(np.dot(x.astype(np.float64), w[c][1])) for c in classes])
        p = np.exp(z - z.max()); p /= p.sum()
        best = classes[int(np.argmax(p))]
        label = int(parts[2]) if parts[2].isdigit() else None
        out[r.path] = (label, best, names.get(best), float(p.max()), z)
    return out, classes


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scores_match_brute_force(spark, sf):
    d = data_dir(sf)
    want, classes = _brute(spark, d)
    got = {r.path: r for r in digits.score_digit_images(spark, d).collect()}
    assert set(got) == set(want)
    for p, r in got.items():
        lab, best, name, score, _ = want[p]
        assert (r.label_id, r.prediction, r.predicted_label) == (lab, best, name)
        assert math.isclose(r.score, score, rel_tol=1e-9)
    ce = digits.digit_cross_entropy(spark, d).first()
    used = [(v[0], v[4], v[1]) for v in want.values() if v[0] in classes]
    losses = [np.log(np.exp(z - z.max()).sum()) + z.max() - z[classes.index(lab)] for lab, z, _ in used]
    assert ce.n == len(used)
    assert math.isclose(ce.loss, float(np.mean(losses)), rel_tol=1e-9)
    assert math.isclose(ce.accuracy, np.mean([b == lab for lab, _, b in used]), rel_tol=1e-12)
    wrong = {r.path for r in digits.misclassified_digits(spark, d).collect()}
    assert wrong == {p for p, v in want.items() if v[1] != v[0]}


def test_softmax_quality_and_repeatable(spark):
    d = data_dir("sf0.1")
    rows = digits.train_digit_softmax(spark, d).collect()
    assert len(rows) > 0
    acc = sum(r.prediction == r.label_id for r in rows) / len(rows)
    assert acc >= 0.9
    again = {r.path: r.prediction for r in digits.train_digit_softmax(spark, d).collect()}
    assert again == {r.path: r.prediction for r in rows}


def test_metric_log_shape(spark, scratch):
    d = data_dir("sf0.01")
    log = digits.run_training_metric_log(spark, d, f"{scratch}/log", steps=12, run_id="t").collect()
    steps = sorted({r.step for r in log})
    assert steps == [0, 10, 11]
    assert len(log) == 3 * 2 * 2
    for r in log:
        if r.metric == "accuracy":
            assert 0 <= r.value <= 1
        else:
            assert r.value >= 0
    assert spark.read.parquet(f"{scratch}/log").count() == len(log)
