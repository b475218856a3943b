import numpy as np
from lumen.plans import digits
from tests.conftest import data_dir


def test_cnn_quality(spark):
    rows = digits.train_digit_cnn(spark, data_dir("sf0.1")).collect()
    assert rows
    acc = sum(r.prediction == r.label_id for r in rows) / len(rows)
    assert acc >= 0.85, acc
