"""Keypoint matching: consecutive frames, ratio-test matches, template matches.

* ``consecutive_pairs`` pairs each frame with the next frame of its video.
  Frames are numbered inside fixed-size buckets of ``frame_no`` and only the
  bucket boundaries are fixed up per video, so a video with a huge number of
  frames is spread over many tasks.
* ``match_pairs`` brings the two frames of every pair together (one group per
  pair, bounded by two frames' keypoints) and runs an exact two-nearest-
  neighbour search with the distance-ratio test in NumPy.
* ``match_templates`` scores frame keypoints in Arrow batches, without any
  shuffle of the keypoint table.  Tasks read the reference objects' keypoints
  in blocks from a file that each executor has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.key_filter import likely_in
from lumen.operators.partitioning import spread
from lumen.operators.shared_rows import SharedRows, share_rows
from lumen.operators.slices import slices

_CHUNK = 128

# Ratio test on squared distances: d1 < 0.8 · d2 on distances is
# 100 · d1² < 64 · d2² on squares, an exact comparison.
RATIO_NUM = 64
RATIO_DEN = 100


def distinct_keypoints(kp: DataFrame) -> DataFrame:
    """One row per (video_id, frame_no, kp_id); exact copies count once."""
    return kp.dropDuplicates(["video_id", "frame_no", "kp_id"])


def consecutive_pairs(
    frames: DataFrame, key: Sequence[str] = ("video_id",), order: str = "frame_no", bucket: int = 4096
) -> DataFrame:
    """``*key, frame_no, next_frame_no``: each frame with the next larger one."""
    key = list(key)
    f = frames.select(*key, order).distinct().withColumn("_b", F.floor(F.col(order) / bucket))
    inner = f.withColumn("_next", F.lead(order).over(Window.partitionBy(*key, "_b").orderBy(order)))
    firsts = f.groupBy(*key, "_b").agg(F.min(order).alias("_first"))
    after = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(*key).orderBy("_b"))
    ).select(*key, "_b", "_next_first")
    joined = inner.join(after, [*key, "_b"])
    nxt = F.coalesce(F.col("_next"), F.col("_next_first"))
    return joined.where(nxt.isNotNull()).select(*key, F.col(order), nxt.alias("next_" + order))


def _sq_dist(targets: np.ndarray, models: np.ndarray) -> np.ndarray:
    out = np.empty((targets.shape[0], models.shape[0]), dtype=np.float64)
    for s in range(0, targets.shape[0], _CHUNK):
        diff = targets[s : s + _CHUNK, None, :] - models[None, :, :]
        out[s : s + _CHUNK] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def two_nearest(targets: np.ndarray, models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest model row, and the smallest and second smallest
    squared distances, for each target row (needs at least two model rows).

    Distances are computed for blocks of both sides, so memory does not grow
    with the number of rows.
    """
    nearest = np.zeros(len(targets), dtype=np.int64)
    d1, d2 = np.full(len(targets), np.inf), np.full(len(targets), np.inf)
    for m in range(0, len(models), _CHUNK):
        block = np.asarray(models[m : m + _CHUNK])
        for s in range(0, len(targets), _CHUNK):
            part = slice(s, s + _CHUNK)
            d = _sq_dist(targets[part], block)
            rows, k = np.arange(len(d)), np.argmin(d, axis=1)
            low = d[rows, k]
            d[rows, k] = np.inf
            closer = low < d1[part]
            d2[part] = np.where(closer, np.minimum(d1[part], d.min(axis=1)), np.minimum(d2[part], low))
            nearest[part] = np.where(closer, m + k, nearest[part])
            d1[part] = np.minimum(d1[part], low)
    return nearest, d1, d2


def ratio_ok(d1: np.ndarray, d2: np.ndarray) -> np.ndarray:
    return RATIO_DEN * d1 < RATIO_NUM * d2


MATCH_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("next_frame_no", T.IntegerType()),
        T.StructField("kp_id", T.IntegerType()),
        T.StructField("model_kp_id", T.IntegerType()),
        T.StructField("dist2", T.DoubleType()),
    ]
)


_PANDAS_TYPES = {
    T.StringType: "object",
    T.IntegerType: "int32",
    T.LongType: "int64",
    T.DoubleType: "float64",
    T.BooleanType: "bool",
}


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row pandas frame whose column types match ``schema``."""
    return pd.DataFrame(
        {f.name: pd.Series([], dtype=_PANDAS_TYPES.get(type(f.dataType), "object")) for f in schema.fields}
    )


def route_to_frame_buckets(keypoints: DataFrame, pairs: DataFrame, cols: Sequence[str], bucket: int) -> DataFrame:
    """Keypoint rows keyed by ``(video_id, _bucket)`` so that every consecutive
    pair lies inside one group.

    A frame goes to its own bucket of ``bucket`` frame numbers; the first frame
    after a bucket is also copied into that bucket.  Each keypoint is shuffled
    about ``1 + 1/bucket`` times instead of twice (once per pair it is in), and
    only keypoints of frames to be copied are shuffled to find their other bucket.
    """
    kp = keypoints.select("video_id", "frame_no", *cols)
    home = kp.withColumn("_bucket", F.floor(F.col("frame_no") / bucket))
    crossing = pairs.where(
        F.floor(F.col("next_frame_no") / bucket) != F.floor(F.col("frame_no") / bucket)
    ).select("video_id", F.col("next_frame_no").alias("frame_no"), F.floor(F.col("frame_no") / bucket).alias("_bucket"))
    frame = F.xxhash64("video_id", F.col("frame_no").cast("long")).alias("_frame")
    edges = likely_in(kp.select("*", frame), "_frame", crossing.select(frame)).drop("_frame")
    extra = edges.join(crossing, ["video_id", "frame_no"])
    return home.unionByName(extra)


def per_consecutive_pair(pdf: pd.DataFrame, bucket: int, fn) -> list[pd.DataFrame]:
    """Call ``fn(video_id, frame_no, next_frame_no, model_rows, target_rows)`` for
    each consecutive pair of frames in one bucket group (copies dropped, rows
    sorted so results do not depend on arrival order)."""
    own = int(pdf["_bucket"].iloc[0])
    video = pdf["video_id"].iloc[0]
    pdf = pdf.drop_duplicates(["frame_no", "kp_id"]).sort_values(["frame_no", "kp_id"])
    frames = sorted(int(f) for f in pdf["frame_no"].unique())
    by_frame = {f: g for f, g in pdf.groupby("frame_no", sort=False)}
    out = []
    for a, b in zip(frames, frames[1:]):
        if a // bucket != own:
            continue
        got = fn(video, a, b, by_frame[a], by_frame[b])
        if got is not None and len(got):
            out.append(got)
    return out


def _match_rows(video, frame, nxt, model: pd.DataFrame, target: pd.DataFrame) -> pd.DataFrame | None:
    if len(model) < 2 or target.empty:
        return None
    m = np.stack(model["descriptor"].to_numpy()).astype(np.float64)
    t = np.stack(target["descriptor"].to_numpy()).astype(np.float64)
    nearest, d1, d2 = two_nearest(t, m)
    ok = ratio_ok(d1, d2)
    n = int(ok.sum())
    return pd.DataFrame(
        {
            "video_id": [video] * n,
            "frame_no": [frame] * n,
            "next_frame_no": [nxt] * n,
            "kp_id": target["kp_id"].to_numpy()[ok],
            "model_kp_id": model["kp_id"].to_numpy()[nearest[ok]],
            "dist2": d1[ok],
        }
    )


def match_pairs(keypoints: DataFrame, pairs: DataFrame, bucket: int = 16) -> DataFrame:
    """Accepted matches of every consecutive pair: each later-frame keypoint with
    its nearest earlier-frame keypoint when it passes the ratio test.

    Keypoints are routed to buckets of consecutive frames (see
    :func:`route_to_frame_buckets`); a group holds at most ``bucket + 1``
    frames.  Exact copies of a keypoint are dropped inside the group.
    """
    routed = route_to_frame_buckets(keypoints, pairs, ["kp_id", "descriptor"], bucket)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = per_consecutive_pair(pdf, bucket, _match_rows)
        if not parts:
            return empty_frame(MATCH_SCHEMA)
        return pd.concat(parts, ignore_index=True).astype(empty_frame(MATCH_SCHEMA).dtypes.to_dict())

    return routed.groupBy("video_id", "_bucket").applyInPandas(run, MATCH_SCHEMA)


@dataclass(frozen=True)
class Templates:
    """Keypoints of reference objects for use in tasks: which of the shared rows belong to each template id."""

    rows: SharedRows
    ranges: dict[int, tuple[int, int]]

    def __iter__(self) -> Iterator[int]:
        return iter(sorted(self.ranges))

    def __getitem__(self, template_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (x, y) and descriptors, in order of ``kp_id``."""
        own = self.rows.values[slice(*self.ranges[template_id])]
        return own[:, :2], own[:, 2:]


def share_templates(templates: DataFrame) -> Templates:
    """The keypoints of all templates; exact copies count once."""
    t = templates.dropDuplicates(["template_id", "kp_id"])
    with_place = t.select("template_id", "kp_id", F.concat(F.array("x", "y"), F.col("descriptor").cast("array<double>")).alias("v"))
    ranges, end = {}, 0
    for row in t.groupBy("template_id").count().orderBy("template_id").collect():
        ranges[int(row[0])] = (end, end + row[1])
        end += row[1]
    return Templates(share_rows(with_place, "v", ["template_id", "kp_id"]), ranges)


MATCHED_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("template_id", T.IntegerType()),
        T.StructField("kp_id", T.IntegerType()),
    ]
)


def template_matched_keypoints(keypoints: DataFrame, templates: Templates) -> DataFrame:
    """``video_id, frame_no, template_id, kp_id`` of every frame keypoint row that
    passes the ratio test against a template (a narrow map over the scan)."""
    ids = list(templates)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (part for batch in batches for part in slices(batch, 1024)):
            x = np.stack(pdf["descriptor"].to_numpy()).astype(np.float64)
            for tid in ids:
                _, desc = templates[tid]
                if len(desc) < 2:
                    continue
                _, d1, d2 = two_nearest(x, desc)
                ok = ratio_ok(d1, d2)
                if ok.any():
                    hit = pdf.loc[ok, ["video_id", "frame_no", "kp_id"]].copy()
                    hit["template_id"] = tid
                    yield hit[["video_id", "frame_no", "template_id", "kp_id"]]

    return spread(keypoints.select("video_id", "frame_no", "kp_id", "descriptor")).mapInPandas(run, MATCHED_SCHEMA)


def match_templates(keypoints: DataFrame, templates: Templates) -> DataFrame:
    """``video_id, frame_no, template_id, n_matches`` for every frame and template, zeros included.

    Matching runs on the raw keypoint rows; exact copies are removed afterwards
    by counting distinct matched keypoint ids, so only small id tuples are
    shuffled, never descriptors.
    """
    counts = (
        template_matched_keypoints(keypoints, templates)
        .distinct()
        .groupBy("video_id", "frame_no", "template_id")
        .agg(F.count(F.lit(1)).alias("n_matches"))
    )
    ids = F.array(*[F.lit(int(t)) for t in templates])
    grid = keypoints.select("video_id", "frame_no").distinct().select(
        "video_id", "frame_no", F.explode(ids).alias("template_id")
    )
    return grid.join(counts, ["video_id", "frame_no", "template_id"], "left").select(
        "video_id", "frame_no", "template_id", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")
    )
