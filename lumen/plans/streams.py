"""Streaming jobs run over a table folder: each reads one table as a stream,
writes its answers to a checkpointed Parquet sink, and returns the sink.

The sink and checkpoint go to fresh folders under the session's shared
checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.operators.matching import share_templates
from lumen.plans.matching import FIRST_DETECTIONS_SQL
from lumen.plans.digits import labels_of
from lumen.plans.serving import CAMERA_MODEL, DIGIT_MODEL, camera_head, digit_head
from lumen.session import fresh_dir, read_table
from lumen.streaming.jobs import (
    classify_camera,
    first_detections_stream,
    latest_detections,
    read_stream,
    run_to_parquet,
    serve_requests,
)


def table_source(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table's Parquet file, usable as a
    file-stream source (a stream source must be a folder or a pattern)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    base = fresh_dir(spark, purpose)
    run_to_parquet(stream, f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def serve_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every scoring request once with the best digit label and its score."""
    schema = read_table(spark, data_dir, "score_requests").schema
    stream = read_stream(spark, table_source(data_dir, "score_requests"), schema)
    answers = serve_requests(stream, digit_head(spark, data_dir), labels_of(spark, data_dir, DIGIT_MODEL))
    out = _run(spark, answers, "serve-score-requests")
    return out.select("request_id", "status", "label_id", "label", "score")


def classify_camera_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three labels of every distinct camera frame under the camera head."""
    schema = read_table(spark, data_dir, "camera_frames").schema
    stream = read_stream(spark, table_source(data_dir, "camera_frames"), schema)
    ranked = classify_camera(stream, camera_head(spark, data_dir), labels_of(spark, data_dir, CAMERA_MODEL))
    out = _run(spark, ranked, "classify-camera-stream")
    return out.select("device_id", "frame_seq", "rank", "class_id", "label", "score")


def stream_first_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eleven accepted frames per video and reference object, from a keypoint stream."""
    templates = share_templates(read_table(spark, data_dir, "template_keypoints"))
    schema = read_table(spark, data_dir, "frame_keypoints").schema
    stream = read_stream(spark, table_source(data_dir, "frame_keypoints"), schema)
    detections = first_detections_stream(stream, templates)
    return latest_detections(_run(spark, detections, "stream-first-detections"))


CLASSIFY_CAMERA_STREAM_SQL = """
WITH f AS (
  SELECT device_id, frame_seq, arg_min(struct_pack(w := width, h := height, p := pixels), captured_at) AS r
  FROM camera_frames GROUP BY device_id, frame_seq
), ok AS (
  SELECT device_id, frame_seq, r.p AS pixels FROM f WHERE r.w * r.h = 256 AND r.p IS NOT NULL AND len(r.p) = 256
), x AS (
  SELECT device_id, frame_seq,
    flatten(list_transform(pixels, lambda p: [((p >> 16) & 255) / 255.0, ((p >> 8) & 255) / 255.0, (p & 255) / 255.0])) AS x
  FROM ok
), z AS (
  SELECT x.device_id, x.frame_seq, w.class_id,
    w.bias + list_sum(list_transform(x.x, lambda v, i: v * w.weights[i])) AS z
  FROM x, model_weights w WHERE w.model_id = 'cam-sm'
), p AS (
  SELECT *, exp(z - max(z) OVER (PARTITION BY device_id, frame_seq)) AS e FROM z
), q AS (
  SELECT device_id, frame_seq, class_id, e / sum(e) OVER (PARTITION BY device_id, frame_seq) AS score FROM p
), r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, frame_seq ORDER BY score DESC, class_id) AS rank FROM q
)
SELECT r.device_id, r.frame_seq, r.rank::INTEGER AS rank, r.class_id, l.label, r.score
FROM r LEFT JOIN label_lists l ON l.list_id = 'cam-sm' AND l.line_no = r.class_id
WHERE rank <= 3
"""

STREAM_FIRST_DETECTIONS_SQL = FIRST_DETECTIONS_SQL
