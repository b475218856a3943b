import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lumen.operators.matching import consecutive_pairs, two_nearest
from lumen.plans import lines, matching
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL_CASES = [
    (matching.match_keypoints, matching.MATCH_KEYPOINTS_SQL),
    (matching.consecutive_frame_matches, matching.CONSECUTIVE_FRAME_MATCHES_SQL),
    (matching.key_frames_by_match_ratio, matching.KEY_FRAMES_BY_MATCH_RATIO_SQL),
    (matching.match_frames_to_templates, matching.MATCH_FRAMES_TO_TEMPLATES_SQL),
    (matching.first_detections, matching.FIRST_DETECTIONS_SQL),
    (lines.fit_line, lines.FIT_LINE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[f.__name__ for f, _ in SQL_CASES])
def test_matching_queries_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def test_consecutive_pairs_cross_buckets(spark):
    frames = [0, 1, 2, 5, 9, 10, 11, 30, 31]
    df = spark.createDataFrame([Row(video_id="v", frame_no=f) for f in frames] + [Row(video_id="w", frame_no=3)])
    got = sorted((r.frame_no, r.next_frame_no) for r in consecutive_pairs(df, bucket=4).collect())
    assert got == list(zip(frames[:-1], frames[1:]))


def test_ratio_test_boundary():
    models = np.array([[0.0], [10.0]])
    _, d1, d2 = two_nearest(np.array([[3.0]]), models)
    assert (d1[0], d2[0]) == (9.0, 49.0)
    # nearest distances 4 and 5 on the original scale: 100*16 < 64*25 is false
    models = np.array([[0.0], [9.0]])
    _, d1, d2 = two_nearest(np.array([[4.0]]), models)
    assert not (100 * d1[0] < 64 * d2[0])


def test_key_frame_examples(spark):
    rows = [Row(video_id="a", frame_no=i, next_frame_no=i + 1, n_matches=n) for i, n in enumerate([500, 400, 4, 5, 0])]
    rows += [Row(video_id="b", frame_no=i, next_frame_no=i + 1, n_matches=0) for i in range(2)]
    got = sorted((r.video_id, r.frame_no, r.ratio) for r in matching.key_frames(spark.createDataFrame(rows)).collect())
    assert got == [("a", 1, 1.0), ("a", 3, 0.008), ("a", 5, 0.0), ("b", 1, None)]


def test_first_detections_keeps_eleven(spark):
    rows = [Row(video_id="v", template_id=1, frame_no=f, n_matches=5) for f in range(15)]
    got = matching.first_accepted(spark.createDataFrame(rows)).collect()
    assert sorted(r.frame_no for r in got) == list(range(11))
    assert sorted(r.seq for r in got) == list(range(11))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tag_frames_match_sql(spark, sf):
    assert_same(matching.tag_frames(spark, data_dir(sf)), data_dir(sf), matching.TAG_FRAMES_SQL)


def test_bucketed_matching_equals_small_buckets(spark):
    from lumen.operators.matching import match_pairs

    d = data_dir("sf0.01")
    kp = spark.read.parquet(f"{d}/frame_keypoints.parquet")
    pairs = consecutive_pairs(kp.select("video_id", "frame_no"))
    cols = ["video_id", "frame_no", "next_frame_no", "kp_id", "model_kp_id", "dist2"]
    a = sorted(tuple(r[c] for c in cols) for r in match_pairs(kp, pairs, bucket=1).collect())
    b = sorted(tuple(r[c] for c in cols) for r in match_pairs(kp, pairs, bucket=5).collect())
    c = sorted(tuple(r[c] for c in cols) for r in match_pairs(kp, pairs, bucket=1000).collect())
    assert a == b == c and a


def test_two_nearest_equals_whole_search():
    rng = np.random.default_rng(1)
    targets, models = rng.integers(0, 9, (300, 8)).astype(float), rng.integers(0, 9, (700, 8)).astype(float)
    d = ((targets[:, None] - models[None]) ** 2).sum(2)
    nearest, d1, d2 = two_nearest(targets, models)
    assert np.array_equal(nearest, d.argmin(1))
    assert np.array_equal(np.stack([d1, d2], 1), np.sort(d, 1)[:, :2])


def test_only_frames_at_bucket_edges_are_looked_up(spark):
    """Keypoints of all other frames are sorted out before the join that finds their second bucket."""
    from lumen.operators.matching import consecutive_pairs, route_to_frame_buckets

    kp = spark.range(400).select(F.lit("v").alias("video_id"), F.col("id").cast("int").alias("frame_no"), F.lit(0).alias("kp_id"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        routed = route_to_frame_buckets(kp, consecutive_pairs(kp), ["kp_id"], 16)
        plan = routed._jdf.queryExecution().executedPlan().toString()
        copied = {(r.frame_no, r._bucket) for r in routed.collect() if r.frame_no // 16 != r._bucket}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan
    assert copied == {(k, k // 16 - 1) for k in range(16, 400, 16)}


def test_replies_are_chosen_without_a_join(spark):
    from lumen.plans.serving import chosen_replies

    # Made up for the test: repeated replies, a tie in time, and frames or times that are missing.
    rows = [("v", 1, 5, "b", 0, "old"), ("v", 1, 7, "b", 0, "late"), ("v", 1, 7, "a", 0, "x"), ("v", 1, 7, "a", 1, "y"), ("v", 1, 7, "a", 1, "y"), ("v", 2, None, "a", 0, "z"), ("v", None, 3, "a", 0, "z"), (None, 3, 3, "a", 0, "z"), ("v", 4, None, "a", 0, "z"), ("v", 4, 1, "b", 0, "w")]
    chosen = chosen_replies(spark.createDataFrame(rows, "video_id string, frame_no int, requested_at long, body string, pos int, name string"))
    assert "Join" not in chosen._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.frame_no, r.pos, r.name) for r in chosen.collect()) == [(1, 0, "x"), (1, 1, "y"), (4, 0, "w")]
