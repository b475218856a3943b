"""Labelling jobs against plain NumPy versions, and appearances of objects."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lumen.functions.png import decode_png, encode_png
from lumen.operators.embedding import to_input
from lumen.plans import labelling, recognition, scenes, serving
from lumen.session import read_table
from oracle import assert_same

LABELS = [(0, "dark"), (1, "grey"), (2, "grey")]


def two_layers():
    """A made-up network with a hidden layer: how near the mean brightness is to 0, a half and 1."""

    class TwoLayers:  # a local class travels to Python workers by value
        model_id = "made-up"
        input_shape = (2, 2, 1)

        def __call__(self, batch):
            hidden = np.tanh(batch.reshape(len(batch), -1).mean(axis=1, keepdims=True))
            return -np.abs(hidden - np.tanh([0.0, 0.5, 1.0]))

    return TwoLayers()


def flat(value):
    return encode_png(np.full((3, 5, 1), value, np.uint8))


def table(spark, name, folder="sf0.001"):
    return read_table(spark, data_dir(folder), name)


def camera(spark, folder):
    rows = sorted(table(spark, "model_weights", folder).where("model_id = 'cam-sm'").collect(), key=lambda r: r.class_id)
    return np.array([r.weights for r in rows], float), np.array([r.bias for r in rows])


def probabilities(x, weights, bias):
    z = weights @ x + bias
    return np.exp(z - z.max()) / np.exp(z - z.max()).sum()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_photos_equal_plain_scores(spark, folder):
    weights, bias = camera(spark, folder)
    want = {}
    for r in table(spark, "image_files", folder).where("path like 'corpus/photos/%'").collect():
        if (image := decode_png(r.content)) is not None:
            h, w, c, data = image
            x = to_input(np.frombuffer(data, np.uint8).reshape(h, w, c), (16, 16, 3), float)
            p = probabilities(x.reshape(-1), weights, bias)
            for rank, k in enumerate(np.lexsort((np.arange(len(p)), -p)), 1):
                want[r.path, rank] = (k, p[k])
    found = {(r.path, r["rank"]): (r.class_id, r.score) for r in labelling.label_photos(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys() and want
    assert all(found[k][0] == want[k][0] and abs(found[k][1] - want[k][1]) < 1e-9 for k in want)


def test_any_network_and_equal_names(spark):
    files = spark.createDataFrame([("a", flat(0)), ("b", flat(250)), ("c", b"broken")], "path string, content binary")
    rows = labelling.label_images(files, two_layers(), spark.createDataFrame(LABELS, "class_id int, label string")).collect()
    assert sorted((r.path, r["rank"], r.class_id, r.label) for r in rows) == [
        ("a", 1, 0, "dark"), ("a", 2, 1, "grey"), ("a", 3, 2, "grey"), ("b", 1, 2, "grey"), ("b", 2, 1, "grey"), ("b", 3, 0, "dark")
    ]


def test_spans_of_footage(spark, monkeypatch):
    """Spans run on over buckets, gaps and broken frames, and end where the class changes, not the name."""
    monkeypatch.setattr(labelling, "BUCKET_MS", 50)
    shown = [0, 0, 1, None, 1, 2, 2, 0]
    made = [(f"footage/v/{40 * k}.png", b"broken" if c is None else flat(c * 125)) for k, c in enumerate(shown)]
    made += [("footage/w/9000.png", flat(0)), ("footage/v/007.png", flat(0)), ("footage/v/x/1.png", flat(0)), ("other/v/1.png", flat(0)), ("footage/v/99999999999999999999.png", flat(0))]
    files = spark.createDataFrame(made, "path string, content binary")
    rows = labelling.annotate_frames(files, two_layers(), spark.createDataFrame(LABELS, "class_id int, label string")).collect()
    assert sorted((r.video_id, r.span, r.start_ms, r.end_ms, r.n_frames, r.class_id) for r in rows) == [
        ("v", 0, 0, 40, 2, 0), ("v", 1, 80, 160, 2, 1), ("v", 2, 200, 240, 2, 2), ("v", 3, 280, 280, 1, 0), ("w", 0, 9000, 9000, 1, 0)
    ]


def test_every_valid_frame_is_in_one_span(spark):
    files = table(spark, "frame_files", "sf0.01").where("path like 'footage/%.png'").select("content").collect()
    spans = labelling.annotate_footage(spark, data_dir()).collect()
    assert sum(s.n_frames for s in spans) == sum(decode_png(r.content) is not None for r in files)
    last = {(s.video_id, s.span): s.class_id for s in spans}
    assert all(last.get((v, k + 1)) != c for (v, k), c in last.items())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_appearances_equal_sql(spark, folder):
    assert_same(scenes.object_appearances(spark, data_dir(folder)), data_dir(folder), scenes.OBJECT_APPEARANCES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_scores_equal_plain_comparison(spark, folder):
    weights, bias = camera(spark, folder)
    copies, want = {}, {}
    for r in table(spark, "camera_frames", folder).collect():
        want.setdefault(r.device_id, [])
        if r.captured_at is not None:
            copies.setdefault((r.device_id, r.frame_seq), []).append(r)
    for (device, _), rows in copies.items():
        first = min(r.captured_at for r in rows)
        same = {(r.width, r.height, None if r.pixels is None else tuple(r.pixels), bytes(r.device_scores or b"")) for r in rows if r.captured_at == first}
        w, h, pixels, phone = next(iter(same))
        if len(same) > 1 or pixels is None or None in pixels or w * h != 256 or len(pixels) != 256 or len(phone) != 12:
            continue
        x = np.array([[p >> 16 & 255, p >> 8 & 255, p & 255] for p in pixels]).reshape(-1) / 255
        server, phone = probabilities(x, weights, bias), np.frombuffer(phone, np.uint8) / 255
        want[device].append((server.argmax() == phone.argmax(), np.abs(server - phone).mean()))
    found = {r.device_id: r for r in serving.compare_device_scores(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys()
    for device, frames in want.items():
        r = found[device]
        assert (r.n_frames, r.n_agree) == (len(frames), sum(a for a, _ in frames))
        if frames:
            assert np.allclose((r.agreement, r.mean_abs_diff), np.mean(frames, axis=0))
        else:
            assert r.agreement is None and r.mean_abs_diff is None


def test_frames_whose_first_copies_differ_are_left_out(spark):
    rows = [("a", 1, 5, 1), ("a", 1, 5, 2), ("a", 2, 5, 1), ("a", 2, 5, 1), ("a", 2, 6, 2), ("a", 3, 5, None)]
    frames = spark.createDataFrame(rows, "device_id string, frame_seq int, t int, v int").withColumn("captured_at", F.timestamp_seconds("t"))
    assert sorted(map(tuple, serving.settled_frames(frames, ["v"]).collect())) == [("a", 2, 1), ("a", 3, None)]


def test_objects_are_recognised_from_video(spark, scratch):
    rows = recognition.recognize_objects_from_video(spark, data_dir(), f"{scratch}/out").collect()
    templates = table(spark, "template_keypoints").select("template_id", "kp_id").distinct().groupBy("template_id").count().collect()
    assert {r.template_id: r.n for r in rows} == {r.template_id: r["count"] for r in templates}
    assert all(0 < r.pct <= 100 for r in rows)
    assert spark.read.parquet(f"{scratch}/out/shares").groupBy("template_id").agg(F.sum("pct").alias("s")).where("abs(s - 100) > 1e-9").isEmpty()
    nothing = spark.createDataFrame([], "label_id int, features array<double>")
    none = recognition.recognize_by_vote(nothing, table(spark, "template_keypoints"), f"{scratch}/none").collect()
    assert {(r.template_id, r.n, r.prediction, r.pct) for r in none} == {(r.template_id, r["count"], None, None) for r in templates}
