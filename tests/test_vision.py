import numpy as np

from lumen.operators.augment import distort
from lumen.plans import vision
from tests.conftest import data_dir


def test_augment_shapes_and_determinism(spark):
    d = data_dir("sf0.01")
    a = vision.augment_images(spark, d, copies=3, size=16).collect()
    b = {(r.path, r.copy_no): r.pixels for r in vision.augment_images(spark, d, copies=3, size=16).collect()}
    train = vision._photos(spark, d).where("split = 'training'").count()
    assert len(a) == 3 * train
    for r in a:
        assert r.height == r.width == 16 and len(r.pixels) == 16 * 16 * r.n_channels
        assert b[(r.path, r.copy_no)] == r.pixels


def test_distort_brightness_unclipped():
    px = np.full((8, 8, 1), 250, dtype=np.uint8)
    rng = np.random.default_rng(0)
    out = distort(px, rng, 8, 0.0, 0.0, 50.0, False)
    assert out.shape == (8, 8, 1) and np.allclose(out, out[0, 0, 0])
    factor = out[0, 0, 0] / 250.0
    assert 0.5 <= factor <= 1.5 and factor != 1.0


def test_keypoints_table(spark):
    kp = vision.extract_keypoints(spark, data_dir("sf0.01")).collect()
    assert kp
    for r in kp[:50]:
        assert len(r.descriptor) == 128 and 0 <= min(r.descriptor) and max(r.descriptor) <= 255


def test_classify_by_words_beats_chance(spark):
    d = data_dir("sf0.1")
    rows = vision.classify_by_words(spark, d).collect()
    assert rows
    labels = {r.label for r in rows}
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc > 1.5 / len(labels)


def test_model_store_roundtrip(spark):
    rows = vision.model_store_roundtrip(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)
    assert all(r.version == "1" for r in rows)


def test_stage_reuse(spark):
    rows = vision.reuse_stage_outputs(spark, data_dir("sf0.01")).collect()
    assert rows and list(rows[0].reused_by_run) == [False, True, False]
