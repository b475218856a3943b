"""Structured Streaming forms of the scoring and detection jobs.

* ``serve_requests``: each request id is answered once across micro-batches
  and restarts.  A keyed state (``applyInPandasWithState``) keeps one flag per
  answered id; within a micro-batch the earliest received copy is used.
  Decoding and scoring are stateless steps after it.
* ``classify_camera``: the same once-per-key rule for (device, sequence),
  then the linear camera head's top three classes.
* ``first_detections_stream``: a counter per (video, template) in keyed state
  keeps the first eleven accepted frames across micro-batches and restarts.

All sinks are Parquet folders written in append mode with a checkpoint, so a
restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lumen.operators.matching import Templates, template_matched_keypoints
from lumen.operators.models import LinearHead
from lumen.plans.serving import answer_requests, classify_frames


def first_per_key(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Pass on one row per key over the whole stream: the first in ``order``
    among the rows of the micro-batch in which the key first appears."""
    schema = stream.schema
    state_schema = T.StructType([T.StructField("seen", T.BooleanType())])
    order = list(order)

    def pick(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = list(pdfs)
        if state.exists or not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(order, kind="mergesort").head(1)
        state.update((True,))
        yield rows

    return stream.groupBy(*keys).applyInPandasWithState(
        pick, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def serve_requests(requests: DataFrame, head: LinearHead, labels: DataFrame) -> DataFrame:
    """Answers (``request_id, status, reason, label_id, label, score``) of a request stream."""
    first = first_per_key(requests.select("request_id", "received_at", "body"), ["request_id"], ["received_at", "body"])
    return answer_requests(first, head, labels).drop("p")


def classify_camera(frames: DataFrame, head: LinearHead, labels: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` classes of each distinct camera frame of a frame stream."""
    first = first_per_key(
        frames.select("device_id", "frame_seq", "captured_at", "width", "height", "pixels"),
        ["device_id", "frame_seq"],
        ["captured_at"],
    )
    return classify_frames(first, head, labels, k)


DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("template_id", T.IntegerType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("n_matches", T.LongType()),
    ]
)


def first_detections_stream(
    keypoints: DataFrame,
    templates: Templates,
    n: int = 11,
    min_matches: int = 4,
) -> DataFrame:
    """First ``n`` accepted frames per (video, template) of a keypoint stream
    whose frames arrive in frame order; older frames than the last processed
    one of a (video, template) are ignored.

    A frame may be split between micro-batches.  The state holds the matched
    keypoints of the last frame, and when more of them arrive the frame is
    written again with its new count; ``latest_detections`` keeps the last
    count of each frame."""
    matched = template_matched_keypoints(keypoints, templates)
    state_schema = T.StructType(
        [
            T.StructField("count", T.IntegerType()),
            T.StructField("last", T.IntegerType()),
            T.StructField("seq", T.IntegerType()),
            T.StructField("kp_ids", T.StringType()),
        ]
    )

    def count(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        video_id, template_id = key
        done, last, seq, held = state.get if state.exists else (0, None, None, "[]")
        held = set(json.loads(held))
        frames: dict[int, set[int]] = {}
        for pdf in pdfs:
            for frame_no, ids in pdf.groupby("frame_no")["kp_id"]:
                frames.setdefault(int(frame_no), set()).update(ids.tolist())
        out = []
        for frame_no in sorted(frames):
            if last is not None and frame_no < last:
                continue
            if frame_no != last:
                last, seq, held = frame_no, None, set()
            before = len(held)
            held |= frames[frame_no]
            if len(held) == before or len(held) < min_matches:
                continue
            if seq is None:
                if done >= n:
                    continue
                seq, done = done, done + 1
            out.append((video_id, int(template_id), frame_no, seq, len(held)))
        state.update((done, last, seq, json.dumps(sorted(held))))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in DETECTION_SCHEMA.fields])

    return matched.groupBy("video_id", "template_id").applyInPandasWithState(
        count, DETECTION_SCHEMA, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def latest_detections(detections: DataFrame) -> DataFrame:
    """One row per detected frame of a detection sink, with its final count of matches."""
    return detections.groupBy("video_id", "template_id", "frame_no", "seq").agg(F.max("n_matches").alias("n_matches"))


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> None:
    """Run a stream into a Parquet folder with a checkpoint and wait for it.

    With ``available_now`` the query processes what has arrived and stops; a
    later run with the same checkpoint continues where it stopped.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)
