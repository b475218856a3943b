"""Vectors shared by file, searched in blocks; all rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumen.operators import matching, nearest
from lumen.operators.geometry import project
from lumen.operators.shared_rows import share_rows
from lumen.plans import geometry, serving


def test_tasks_read_the_same_rows_in_order(spark):
    rows = spark.createDataFrame([(k, [float(k), 0.5]) for k in range(500)], "k int, v array<float>").repartition(7)
    shared = share_rows(rows, "v", ["k"])
    assert (len(shared), shared.size) == (500, 2)
    add = F.udf(lambda k: float(shared.values[k, 0] + shared.values[k, 1]), "double")
    assert [r[0] for r in spark.range(500).select(add("id")).collect()] == [k + 0.5 for k in range(500)]


def test_odd_vectors(spark):
    none = share_rows(spark.createDataFrame([], "k int, v array<float>"), "v", ["k"])
    assert len(none) == 0 and none.values.shape == (0, 0)
    with pytest.raises(Exception, match="disagree on their length"):
        share_rows(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "k int, v array<double>"), "v", ["k"])
    with pytest.raises(ValueError, match="words must be"):
        nearest.share_centers(spark.createDataFrame([(0, [1.0]), (2, [1.0])], "word int, center array<double>"))


@pytest.mark.parametrize("search", [nearest.nearest_exact, nearest.nearest_approx])
def test_nearest_word_over_blocks(monkeypatch, search):
    draw = np.random.default_rng(7)
    x, centers = draw.normal(size=(60, 5)), draw.normal(size=(50, 5))
    centers[40] = centers[3]
    whole = nearest.nearest_exact(x, centers)
    monkeypatch.setattr(nearest, "_BLOCK", 8)
    word, d2 = nearest.nearest_in_blocks(x, centers, search)
    assert np.allclose(d2, whole[1]) and (word == whole[0]).all() and 40 not in word


def test_more_words_than_a_block_holds(spark):
    many = 5000
    words = spark.range(many).select(F.col("id").cast("int").alias("word"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("center"))
    rows = spark.range(0, many, 97).select("id", F.array(F.col("id") + 0.4, F.lit(1.0)).alias("features"))
    found = nearest.assign_words(rows, nearest.share_centers(words), keep=["id"]).collect()
    assert found and all(r.word == r.id for r in found)


def keypoints(spark, rows, names):
    return spark.createDataFrame(rows, f"{names}, kp_id int, x double, y double, descriptor array<float>")


def test_templates_share_one_file(spark):
    corners = [(0.0, 0.0), (90.0, 0.0), (90.0, 60.0), (0.0, 60.0), (30.0, 20.0)]
    described = lambda tid, k: [float(200 * (i == 5 * tid + k)) for i in range(10)]
    t = keypoints(spark, [(tid, k, *xy, described(tid, k)) for tid in (0, 1) for k, xy in enumerate(corners)] * 2, "template_id int")
    shared = matching.share_templates(t)
    assert {tid: shared[tid][0].tolist() for tid in shared} == {0: [list(c) for c in corners], 1: [list(c) for c in corners]}
    seen = project(np.array([[1.0, 0.1, 7.0], [0.0, 1.2, 3.0], [0.0, 0.0, 1.0]]), np.array(corners))
    frames = [("v", 0, k, *map(float, xy), described(1, k)) for k, xy in enumerate(seen)] + [("v", 1, 0, 1.0, 1.0, [100.0] * 10)]
    fits = {(r.frame_no, r.template_id): (r.n_matches, r.n_inliers) for r in geometry.homography_fits(keypoints(spark, frames, "video_id string, frame_no int"), t).collect()}
    assert fits == {(0, 0): (0, 0), (0, 1): (5, 5), (1, 0): (0, 0), (1, 1): (0, 0)}


def test_thin_outline_is_convex_before_it_is_truncated(spark):
    fit = spark.createDataFrame([("v", 0, 1, True, [1.0, 0.0, 0.2, 0.0, 0.5, 0.2, 0.0, 0.0, 1.0])], "video_id string, frame_no int, template_id int, reached boolean, h array<double>")
    found = geometry.outlines(fit, spark.createDataFrame([(1, 50, 1)], "template_id int, width int, height int")).collect()
    assert [r.quad for r in found] == [[[0, 0], [50, 0], [50, 0], [0, 0]]]


def test_equal_times_choose_the_smallest_copy(spark):
    asked = spark.createDataFrame([("r", 5, "b"), ("r", 5, "a"), ("r", 6, "0")], "request_id string, received_at int, body string")
    assert [tuple(r) for r in serving.earliest_per_request(asked).collect()] == [("r", 5, "a")]
    sent = spark.createDataFrame([("d", 1, [9], 5), ("d", 1, [3], 5), ("d", 1, [0], 6)], "device_id string, frame_seq int, pixels array<int>, captured_at int")
    assert [r.pixels for r in serving.first_frames(sent).collect()] == [[3]]
