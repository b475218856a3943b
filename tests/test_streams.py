import os

import pytest
from pyspark.sql import functions as F

from lumen.operators.matching import share_templates
from lumen.plans import matching, serving, streams
from lumen.plans.digits import labels_of
from lumen.streaming.jobs import first_detections_stream, latest_detections, read_stream, run_to_parquet, serve_requests
from tests.conftest import data_dir


def _rows(df, cols):
    def norm(v):
        return float(f"{v:.10g}") if isinstance(v, float) else v

    return sorted(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_request_stream_equals_batch(spark, sf):
    d = data_dir(sf)
    cols = ["request_id", "status", "label_id", "label", "score"]
    assert _rows(streams.serve_score_requests(spark, d), cols) == _rows(serving.score_requests_batch(spark, d), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_camera_stream_equals_batch(spark, sf):
    d = data_dir(sf)
    cols = ["device_id", "frame_seq", "rank", "class_id", "label", "score"]
    assert _rows(streams.classify_camera_stream(spark, d), cols) == _rows(serving.classify_camera_frames(spark, d), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_detection_stream_equals_batch(spark, sf):
    d = data_dir(sf)
    cols = ["video_id", "template_id", "frame_no", "seq", "n_matches"]
    assert _rows(streams.stream_first_detections(spark, d), cols) == _rows(matching.first_detections(spark, d), cols)


def test_request_stream_restart_answers_once(spark, scratch):
    d = data_dir("sf0.01")
    req = spark.read.parquet(f"{d}/score_requests.parquet")
    landing = os.path.join(scratch, "landing")
    ordered = req.orderBy("received_at").collect()
    half = len(ordered) // 2
    first, second = ordered[:half], ordered[half:] + ordered[:5]  # the last five are retries
    spark.createDataFrame(first, req.schema).coalesce(1).write.parquet(f"{landing}/part=1")
    head = serving.digit_head(spark, d)
    labels = labels_of(spark, d, serving.DIGIT_MODEL)
    sink, cp = f"{scratch}/sink", f"{scratch}/cp"

    def run():
        stream = read_stream(spark, f"{landing}/*/*.parquet", req.schema, files_per_trigger=1)
        run_to_parquet(serve_requests(stream, head, labels), sink, cp)

    run()
    n_first = spark.read.parquet(sink).count()
    spark.createDataFrame(second, req.schema).coalesce(1).write.parquet(f"{landing}/part=2")
    run()
    out = spark.read.parquet(sink)
    ids = [r.request_id for r in out.collect()]
    assert len(ids) == len(set(ids)) == req.select("request_id").distinct().count()
    assert n_first == len({r.request_id for r in first})


def test_detection_stream_restart_in_frame_order(spark, scratch):
    d = data_dir("sf0.01")
    kp = spark.read.parquet(f"{d}/frame_keypoints.parquet")
    landing = os.path.join(scratch, "kp")
    cut = kp.agg(F.percentile_approx("frame_no", 0.5)).first()[0]
    kp.where(F.col("frame_no") <= cut).coalesce(1).write.parquet(f"{landing}/b=1")
    templates = share_templates(spark.read.parquet(f"{d}/template_keypoints.parquet"))
    sink, cp = f"{scratch}/sink", f"{scratch}/cp"

    def run():
        stream = read_stream(spark, f"{landing}/*/*.parquet", kp.schema, files_per_trigger=1)
        run_to_parquet(first_detections_stream(stream, templates), sink, cp)

    run()
    kp.where(F.col("frame_no") > cut).coalesce(1).write.parquet(f"{landing}/b=2")
    run()
    cols = ["video_id", "template_id", "frame_no", "seq", "n_matches"]
    assert _rows(spark.read.parquet(sink), cols) == _rows(matching.first_detections(spark, d), cols)


def test_frames_split_between_micro_batches(spark, scratch):
    d = data_dir("sf0.01")
    kp = spark.read.parquet(f"{d}/frame_keypoints.parquet")
    rows = sorted(kp.collect(), key=lambda r: r.frame_no)
    size = len(rows) // 7 + 1
    for k in range(7):
        spark.createDataFrame(rows[k * size : (k + 1) * size], kp.schema).coalesce(1).write.parquet(f"{scratch}/cut/b={k}")
    templates = share_templates(spark.read.parquet(f"{d}/template_keypoints.parquet"))
    for k in range(7):
        stream = read_stream(spark, f"{scratch}/cut/b=[0-{k}]/*.parquet", kp.schema)
        run_to_parquet(first_detections_stream(stream, templates), f"{scratch}/cut-sink", f"{scratch}/cut-cp")
    cols = ["video_id", "template_id", "frame_no", "seq", "n_matches"]
    assert _rows(latest_detections(spark.read.parquet(f"{scratch}/cut-sink")), cols) == _rows(matching.first_detections(spark, d), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_sql(spark, sf):
    from tests.oracle import assert_same

    d = data_dir(sf)
    assert_same(streams.classify_camera_stream(spark, d), d, streams.CLASSIFY_CAMERA_STREAM_SQL)
    assert_same(streams.stream_first_detections(spark, d), d, streams.STREAM_FIRST_DETECTIONS_SQL)
