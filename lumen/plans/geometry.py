"""Geometric verification of keypoint matches and object harvesting from video.

* ``verify_affine``: per consecutive frame pair, the affine map most ratio-test
  matches agree with (5 px, up to 1,500 trials, stop at half the matches).
* ``detect_key_frames``: key frames from the affine-consistent match counts.
* ``verify_homography``: per frame and reference object, the projective map
  most matches agree with (0.5 px, up to 1,500 trials, stop at 60%).
* ``project_bounds``: the object's outline in the frame, kept when the map is
  well conditioned and the outline convex (an accepted detection).
* ``points_in_polygon`` / ``harvest_template_descriptors``: keypoints inside
  accepted outlines take the object's class label.

Affine fits run inside groups of consecutive frames (at most 17 frames'
keypoints); projective fits in one group per frame and object; the inside
test is a column expression after an equi-join on the frame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.geometry import condition_number, is_convex, project, ransac, seed_of
from lumen.operators.matching import (
    Templates,
    consecutive_pairs,
    empty_frame,
    per_consecutive_pair,
    ratio_ok,
    route_to_frame_buckets,
    share_templates,
    two_nearest,
)
from lumen.operators.partitioning import spread
from lumen.operators.slices import slices
from lumen.plans.matching import FIRST_DETECTIONS, first_accepted, key_frames
from lumen.session import read_table

AFFINE = dict(threshold=5.0, max_trials=1500, stop_share=0.5)
HOMOGRAPHY = dict(threshold=0.5, max_trials=1500, stop_share=0.6)
MAX_CONDITION = 1e6

_PAIR_FIT = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("next_frame_no", T.IntegerType()),
        T.StructField("n_matches", T.LongType()),
        T.StructField("n_inliers", T.LongType()),
        T.StructField("transform", T.ArrayType(T.DoubleType())),
    ]
)


def _fit_rows(video, frame, nxt, model: pd.DataFrame, target: pd.DataFrame) -> pd.DataFrame:
    n_match, n_in, tr = 0, 0, None
    if len(model) >= 2 and not target.empty:
        m = np.stack(model["descriptor"].to_numpy()).astype(np.float64)
        t = np.stack(target["descriptor"].to_numpy()).astype(np.float64)
        nearest, d1, d2 = two_nearest(t, m)
        ok = ratio_ok(d1, d2)
        n_match = int(ok.sum())
        src = model[["x", "y"]].to_numpy()[nearest[ok]]
        dst = target[["x", "y"]].to_numpy()[ok]
        fit, n_in, _ = ransac(src, dst, "affine", seed=seed_of(video, frame), **AFFINE)
        tr = None if fit is None else fit.reshape(-1).tolist()
    return pd.DataFrame(
        {"video_id": [video], "frame_no": [frame], "next_frame_no": [nxt], "n_matches": [n_match],
         "n_inliers": [n_in], "transform": [tr]}
    )


def affine_fits(keypoints: DataFrame, bucket: int = 16) -> DataFrame:
    """One row per consecutive frame pair with its match and inlier counts."""
    pairs = consecutive_pairs(keypoints.select("video_id", "frame_no"))
    routed = route_to_frame_buckets(keypoints, pairs, ["kp_id", "x", "y", "descriptor"], bucket)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = per_consecutive_pair(pdf, bucket, _fit_rows)
        if not parts:
            return empty_frame(_PAIR_FIT)
        return pd.concat(parts, ignore_index=True)

    return routed.groupBy("video_id", "_bucket").applyInPandas(run, _PAIR_FIT)


def verify_affine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affine map and inlier count of every consecutive frame pair."""
    return affine_fits(read_table(spark, data_dir, "frame_keypoints"))


def detect_key_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key frames where the affine-consistent match count collapses."""
    fits = verify_affine(spark, data_dir)
    return key_frames(fits.select("video_id", "frame_no", "next_frame_no", F.col("n_inliers").alias("n_matches")))


# ---------------------------------------------------------------- templates

def template_info(templates: DataFrame) -> DataFrame:
    return templates.select("template_id", "label_id", "label", "width", "height").dropDuplicates(["template_id"])


_TEMPLATE_MATCH = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("template_id", T.IntegerType()),
        T.StructField("kp_id", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("tx", T.DoubleType()),
        T.StructField("ty", T.DoubleType()),
    ]
)


def template_matches(keypoints: DataFrame, templates: Templates) -> DataFrame:
    """Ratio-test matches of frame keypoints to template keypoints with both positions."""
    ids = list(templates)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (part for batch in batches for part in slices(batch, 1024)):
            x = np.stack(pdf["descriptor"].to_numpy()).astype(np.float64)
            for tid in ids:
                pts, desc = templates[tid]
                if len(desc) < 2:
                    continue
                nearest, d1, d2 = two_nearest(x, desc)
                ok = ratio_ok(d1, d2)
                if ok.any():
                    hit = pdf.loc[ok, ["video_id", "frame_no", "kp_id", "x", "y"]].copy()
                    hit["template_id"] = tid
                    hit["tx"] = pts[nearest[ok], 0]
                    hit["ty"] = pts[nearest[ok], 1]
                    yield hit[[f.name for f in _TEMPLATE_MATCH.fields]]

    return spread(keypoints.select("video_id", "frame_no", "kp_id", "x", "y", "descriptor")).mapInPandas(
        run, _TEMPLATE_MATCH
    )


_FRAME_FIT = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("template_id", T.IntegerType()),
        T.StructField("n_matches", T.LongType()),
        T.StructField("n_inliers", T.LongType()),
        T.StructField("h", T.ArrayType(T.DoubleType())),
        T.StructField("reached", T.BooleanType()),
    ]
)


def _fit_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.drop_duplicates(["kp_id"]).sort_values("kp_id")
    video, frame, tid = pdf["video_id"].iloc[0], int(pdf["frame_no"].iloc[0]), int(pdf["template_id"].iloc[0])
    src = pdf[["tx", "ty"]].to_numpy()
    dst = pdf[["x", "y"]].to_numpy()
    fit, n_in, _ = ransac(src, dst, "homography", seed=seed_of(video, frame, tid), **HOMOGRAPHY)
    reached = fit is not None and n_in >= HOMOGRAPHY["stop_share"] * len(pdf)
    return pd.DataFrame(
        {"video_id": [video], "frame_no": [frame], "template_id": [tid], "n_matches": [len(pdf)],
         "n_inliers": [n_in], "h": [None if fit is None else fit.reshape(-1).tolist()], "reached": [bool(reached)]}
    )


def homography_fits(keypoints: DataFrame, templates: DataFrame) -> DataFrame:
    """One row for each frame and reference object; those without matches have counts of 0 and no map."""
    shared = share_templates(templates)
    keys = ["video_id", "frame_no", "template_id"]
    fits = template_matches(keypoints, shared).groupBy(*keys).applyInPandas(_fit_frame, _FRAME_FIT)
    ids = F.array(*[F.lit(t) for t in shared]).cast("array<int>")
    grid = keypoints.select("video_id", "frame_no").distinct().withColumn("template_id", F.explode(ids))
    none = {"n_matches": 0, "n_inliers": 0, "reached": False}
    return grid.join(fits, keys, "left").fillna(none).select(*[f.name for f in _FRAME_FIT.fields])


def verify_homography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projective map and inlier count for each frame and reference object."""
    kp = read_table(spark, data_dir, "frame_keypoints")
    fits = homography_fits(kp, read_table(spark, data_dir, "template_keypoints"))
    return fits.select("video_id", "frame_no", "template_id", "n_matches", "n_inliers", "h")


_OUTLINE = T.StructType(
    [
        T.StructField("cond", T.DoubleType()),
        T.StructField("convex", T.BooleanType()),
        T.StructField("quad", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)


@F.pandas_udf(_OUTLINE)
def _outline(h: pd.Series, width: pd.Series, height: pd.Series) -> pd.DataFrame:
    rows = []
    for hh, w, ht in zip(h, width, height):
        if hh is None:
            rows.append((None, None, None))
            continue
        m = np.asarray(hh, dtype=np.float64).reshape(3, 3)
        corners = np.array([[0.0, 0.0], [w, 0.0], [w, ht], [0.0, ht]])
        with np.errstate(divide="ignore", invalid="ignore"):
            q = project(m, corners)
        if not np.all(np.isfinite(q)):
            rows.append((condition_number(m), False, None))
            continue
        rows.append((condition_number(m), bool(is_convex(q)), np.trunc(q).astype(np.int64).tolist()))
    return pd.DataFrame(rows, columns=["cond", "convex", "quad"])


def outlines(fits: DataFrame, info: DataFrame) -> DataFrame:
    """Accepted detections with the object outline in frame pixels (vertices
    truncated toward zero)."""
    j = fits.where("reached").join(info, "template_id")
    o = j.select("*", _outline("h", "width", "height").alias("_o")).select("*", "_o.*").drop("_o")
    return o.where((F.col("cond") < MAX_CONDITION) & F.col("convex"))


def project_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlines of accepted detections: well-conditioned maps with convex outlines."""
    kp = read_table(spark, data_dir, "frame_keypoints")
    t = read_table(spark, data_dir, "template_keypoints")
    o = outlines(homography_fits(kp, t), template_info(t))
    return o.select("video_id", "frame_no", "template_id", "label_id", "n_inliers", "cond", "quad")


def inside(quad: Column, x: Column, y: Column) -> Column:
    """Crossing-number test against a 4-vertex outline (odd crossings = inside)."""
    crossings = F.lit(0)
    for i in range(4):
        j = (i + 1) % 4
        xi, yi = quad[i][0].cast("double"), quad[i][1].cast("double")
        xj, yj = quad[j][0].cast("double"), quad[j][1].cast("double")
        straddles = (yi > y) != (yj > y)
        edge_x = xi + F.try_divide((y - yi) * (xj - xi), yj - yi)
        crossings = crossings + F.when(straddles & (x < edge_x), 1).otherwise(0)
    return crossings % 2 == 1


def keypoints_in_outlines(keypoints: DataFrame, detections: DataFrame) -> DataFrame:
    """Keypoints inside each detected outline, under the outline's class label."""
    d = detections.select("video_id", "frame_no", "template_id", "label_id", "quad")
    j = keypoints.select("video_id", "frame_no", "kp_id", "x", "y", "descriptor").join(d, ["video_id", "frame_no"])
    return (
        j.where(inside(F.col("quad"), F.col("x"), F.col("y")))
        .select("video_id", "frame_no", "template_id", "kp_id", "label_id", "descriptor")
        .dropDuplicates(["video_id", "frame_no", "template_id", "kp_id"])
    )


def points_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame keypoints inside every accepted object outline, labelled with its class."""
    kp = read_table(spark, data_dir, "frame_keypoints")
    return keypoints_in_outlines(kp, project_bounds(spark, data_dir))


def harvest_template_descriptors(spark: SparkSession, data_dir: str, n: int = FIRST_DETECTIONS) -> DataFrame:
    """Labelled descriptors inside found objects, first ``n`` accepted frames per object."""
    kp = read_table(spark, data_dir, "frame_keypoints")
    bounds = project_bounds(spark, data_dir)
    firsts = first_accepted(bounds.withColumnRenamed("n_inliers", "n_matches"), n).select(
        "video_id", "template_id", "frame_no"
    )
    chosen = bounds.join(firsts, ["video_id", "template_id", "frame_no"], "left_semi")
    return keypoints_in_outlines(kp, chosen)
