import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from lumen.operators.geometry import is_convex, project, ransac
from lumen.plans import geometry
from tests.conftest import data_dir


def test_affine_recovered_with_outliers():
    rng = np.random.default_rng(1)
    src = rng.uniform(0, 300, size=(60, 2))
    a = np.array([[0.9, -0.2, 12.0], [0.15, 1.1, -7.0]])
    dst = src @ a[:, :2].T + a[:, 2]
    dst[:15] = rng.uniform(0, 300, size=(15, 2))
    fit, n_in, mask = ransac(src, dst, "affine", threshold=5.0, max_trials=1500, stop_share=0.5, seed=3)
    assert n_in >= 45 and mask[15:].all()
    assert np.allclose(fit, a, atol=1e-6)


def test_homography_recovered_with_outliers():
    rng = np.random.default_rng(2)
    h = np.array([[1.1, 0.05, 20.0], [-0.03, 0.95, 10.0], [0.0005, -0.0002, 1.0]])
    src = rng.uniform(0, 100, size=(40, 2))
    dst = project(h, src)
    dst[:8] += rng.uniform(20, 40, size=(8, 2))
    fit, n_in, _ = ransac(src, dst, "homography", threshold=0.5, max_trials=1500, stop_share=0.6, seed=4)
    assert n_in >= 32
    assert np.allclose(fit, h, atol=1e-6)


def test_too_few_matches_gives_no_fit():
    fit, n_in, _ = ransac(np.zeros((2, 2)), np.zeros((2, 2)), "affine", 5.0, 100, 0.5, 0)
    assert fit is None and n_in == 0


def test_inside_worked_example(spark):
    quad = [[0, 0], [4, 0], [4, 4], [0, 4]]
    pts = [(2.0, 2.0), (0.0, 2.0), (4.0, 2.0), (2.0, 4.0)]
    df = spark.createDataFrame([Row(x=x, y=y, quad=quad) for x, y in pts])
    got = [r[0] for r in df.select(geometry.inside(F.col("quad"), F.col("x"), F.col("y"))).collect()]
    assert got == [True, True, False, False]
    assert is_convex(np.array(quad)) and not is_convex(np.array([[0, 0], [4, 0], [1, 1], [0, 4]]))


def test_video_jobs_consistent(spark):
    d = data_dir("sf0.1")
    fits = geometry.verify_affine(spark, d).collect()
    assert fits and all(0 <= r.n_inliers <= r.n_matches for r in fits)
    assert any(r.n_inliers >= 3 for r in fits)
    keys = geometry.detect_key_frames(spark, d).collect()
    assert keys
    bounds = geometry.project_bounds(spark, d).collect()
    assert bounds, "perspective views of the reference objects should be found"
    assert all(r.cond < 1e6 for r in bounds)
    harvest = geometry.harvest_template_descriptors(spark, d).collect()
    assert harvest and all(len(r.descriptor) == 128 for r in harvest)
    per = {}
    for r in harvest:
        per.setdefault((r.video_id, r.template_id), set()).add(r.frame_no)
    assert all(len(v) <= 11 for v in per.values())
    labels = {r.template_id: r.label_id for r in spark.read.parquet(f"{d}/template_keypoints.parquet").collect()}
    assert all(labels[r.template_id] == r.label_id for r in harvest)


def test_fits_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    kp = spark.read.parquet(f"{d}/frame_keypoints.parquet")
    a = {(r.video_id, r.frame_no): (r.n_inliers, r.transform) for r in geometry.affine_fits(kp).collect()}
    b = {(r.video_id, r.frame_no): (r.n_inliers, r.transform) for r in geometry.affine_fits(kp.repartition(7).sortWithinPartitions("kp_id", ascending=False)).collect()}
    assert a == b
