"""Video keypoint jobs: consecutive-frame matches, key frames, template detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.operators.matching import (
    share_templates,
    consecutive_pairs,
    match_pairs,
    match_templates,
)
from lumen.plans.serving import CHOSEN_REPLY_CONCEPTS_SQL, chosen_replies, parse_concepts, top_concepts
from lumen.session import read_table

KEY_FRAME_THRESHOLD = 0.01
MIN_TEMPLATE_MATCHES = 4
FIRST_DETECTIONS = 11


def _keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    # Exact copies are dropped by the matching operators themselves.
    return read_table(spark, data_dir, "frame_keypoints")


def _pairs(kp: DataFrame) -> DataFrame:
    return consecutive_pairs(kp.select("video_id", "frame_no"))


def match_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted matches between consecutive frames (later-frame keypoint to its
    nearest earlier-frame keypoint under the 0.8 distance-ratio test)."""
    kp = _keypoints(spark, data_dir)
    return match_pairs(kp, _pairs(kp))


def pair_match_counts(kp: DataFrame) -> DataFrame:
    pairs = _pairs(kp)
    counts = match_pairs(kp, pairs).groupBy("video_id", "frame_no").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(counts, ["video_id", "frame_no"], "left").select(
        "video_id", "frame_no", "next_frame_no", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_matches")
    )


def consecutive_frame_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching keypoint count of every pair of consecutive frames, zeros included."""
    return pair_match_counts(_keypoints(spark, data_dir))


def key_frames(pair_counts: DataFrame, threshold: float = KEY_FRAME_THRESHOLD) -> DataFrame:
    """Later frames of pairs whose count is under ``threshold`` of the video's
    largest count; the later frame of a video's first pair is always kept."""
    per_video = pair_counts.groupBy("video_id").agg(
        F.max("n_matches").alias("_m"), F.min("frame_no").alias("_first")
    )
    j = pair_counts.join(per_video, "video_id")
    ratio = F.when(F.col("_m") > 0, F.col("n_matches") / F.col("_m"))
    keep = (F.col("frame_no") == F.col("_first")) | ((F.col("_m") > 0) & (ratio < F.lit(threshold)))
    return j.where(keep).select("video_id", F.col("next_frame_no").alias("frame_no"), ratio.alias("ratio"))


def key_frames_by_match_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scene changes: frames whose match count with the previous frame collapses."""
    return key_frames(consecutive_frame_matches(spark, data_dir))


def match_frames_to_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame keypoints matching each reference object's keypoints, per frame."""
    templates = share_templates(read_table(spark, data_dir, "template_keypoints"))
    return match_templates(_keypoints(spark, data_dir), templates)


def first_accepted(detections: DataFrame, n: int = FIRST_DETECTIONS) -> DataFrame:
    """The first ``n`` accepted frames of each (video, template), numbered from 0.

    Spark plans ``row_number() … <= n`` with a group limit applied before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy("video_id", "template_id").orderBy("frame_no")
    return (
        detections.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("video_id", "template_id", "frame_no", (F.col("_rn") - 1).cast("int").alias("seq"), "n_matches")
    )


def first_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eleven frames of each video in which each reference object is found."""
    m = match_frames_to_templates(spark, data_dir)
    return first_accepted(m.where(F.col("n_matches") >= MIN_TEMPLATE_MATCHES))


def tag_frames(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top concepts of the latest usable tagging reply of every key frame."""
    frames = key_frames_by_match_ratio(spark, data_dir).select("video_id", "frame_no")
    concepts = parse_concepts(read_table(spark, data_dir, "tag_responses"))
    on_key_frames = concepts.join(frames, ["video_id", "frame_no"], "left_semi")
    return top_concepts(chosen_replies(on_key_frames), k)


_KP_SQL = """
WITH k AS (SELECT DISTINCT ON (video_id, frame_no, kp_id) video_id, frame_no, kp_id, descriptor FROM frame_keypoints),
fr AS (SELECT DISTINCT video_id, frame_no FROM k),
p AS (SELECT video_id, frame_no, lead(frame_no) OVER (PARTITION BY video_id ORDER BY frame_no) AS next_frame_no FROM fr),
pp AS (SELECT * FROM p WHERE next_frame_no IS NOT NULL),
d AS (
  SELECT pp.video_id, pp.frame_no, pp.next_frame_no, t.kp_id, m.kp_id AS model_kp_id,
    list_sum(list_transform(t.descriptor, lambda x, i: (x::DOUBLE - m.descriptor[i]::DOUBLE) * (x::DOUBLE - m.descriptor[i]::DOUBLE))) AS d
  FROM pp JOIN k t ON t.video_id = pp.video_id AND t.frame_no = pp.next_frame_no
          JOIN k m ON m.video_id = pp.video_id AND m.frame_no = pp.frame_no
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, frame_no, kp_id ORDER BY d, model_kp_id) AS rn,
    count(*) OVER (PARTITION BY video_id, frame_no, kp_id) AS nm
  FROM d
),
best AS (
  SELECT video_id, frame_no, next_frame_no, kp_id,
    max(CASE WHEN rn = 1 THEN d END) AS d1, max(CASE WHEN rn = 2 THEN d END) AS d2,
    max(CASE WHEN rn = 1 THEN model_kp_id END) AS model_kp_id, max(nm) AS nm
  FROM r WHERE rn <= 2 GROUP BY video_id, frame_no, next_frame_no, kp_id
),
matches AS (SELECT * FROM best WHERE nm >= 2 AND 100 * d1 < 64 * d2)
"""

MATCH_KEYPOINTS_SQL = _KP_SQL + """
SELECT video_id, frame_no, next_frame_no, kp_id, model_kp_id, d1 AS dist2 FROM matches
"""

CONSECUTIVE_FRAME_MATCHES_SQL = _KP_SQL + """
SELECT pp.video_id, pp.frame_no, pp.next_frame_no, count(matches.kp_id)::BIGINT AS n_matches
FROM pp LEFT JOIN matches USING (video_id, frame_no, next_frame_no)
GROUP BY pp.video_id, pp.frame_no, pp.next_frame_no
"""

KEY_FRAMES_BY_MATCH_RATIO_SQL = f"""
WITH c AS ({CONSECUTIVE_FRAME_MATCHES_SQL}),
v AS (SELECT video_id, max(n_matches) AS m, min(frame_no) AS first FROM c GROUP BY video_id)
SELECT c.video_id, c.next_frame_no AS frame_no, CASE WHEN v.m > 0 THEN c.n_matches / v.m END AS ratio
FROM c JOIN v USING (video_id)
WHERE c.frame_no = v.first OR (v.m > 0 AND c.n_matches / v.m < 0.01)
"""

_TEMPLATE_SQL = """
WITH k AS (SELECT DISTINCT ON (video_id, frame_no, kp_id) video_id, frame_no, kp_id, descriptor FROM frame_keypoints),
t AS (SELECT DISTINCT ON (template_id, kp_id) template_id, kp_id, descriptor FROM template_keypoints),
d AS (
  SELECT k.video_id, k.frame_no, k.kp_id, t.template_id,
    list_sum(list_transform(k.descriptor, lambda x, i: (x::DOUBLE - t.descriptor[i]::DOUBLE) * (x::DOUBLE - t.descriptor[i]::DOUBLE))) AS d
  FROM k, t
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, frame_no, kp_id, template_id ORDER BY d) AS rn,
    count(*) OVER (PARTITION BY video_id, frame_no, kp_id, template_id) AS nm
  FROM d
),
best AS (
  SELECT video_id, frame_no, kp_id, template_id, max(CASE WHEN rn = 1 THEN d END) AS d1,
    max(CASE WHEN rn = 2 THEN d END) AS d2, max(nm) AS nm
  FROM r WHERE rn <= 2 GROUP BY video_id, frame_no, kp_id, template_id
),
cnt AS (
  SELECT video_id, frame_no, template_id, count(*) FILTER (WHERE nm >= 2 AND 100 * d1 < 64 * d2) AS n
  FROM best GROUP BY video_id, frame_no, template_id
),
grid AS (SELECT DISTINCT k.video_id, k.frame_no, t.template_id FROM k, (SELECT DISTINCT template_id FROM t) t)
SELECT g.video_id, g.frame_no, g.template_id, coalesce(cnt.n, 0)::BIGINT AS n_matches
FROM grid g LEFT JOIN cnt USING (video_id, frame_no, template_id)
"""

MATCH_FRAMES_TO_TEMPLATES_SQL = _TEMPLATE_SQL

FIRST_DETECTIONS_SQL = f"""
WITH m AS ({_TEMPLATE_SQL}),
a AS (SELECT *, row_number() OVER (PARTITION BY video_id, template_id ORDER BY frame_no) AS rn FROM m WHERE n_matches >= 4)
SELECT video_id, template_id, frame_no, (rn - 1)::INTEGER AS seq, n_matches FROM a WHERE rn <= 11
"""

TAG_FRAMES_SQL = f"""
WITH kf AS ({KEY_FRAMES_BY_MATCH_RATIO_SQL}),
ch AS ({CHOSEN_REPLY_CONCEPTS_SQL}),
r AS (
  SELECT ch.*, row_number() OVER (PARTITION BY ch.video_id, ch.frame_no ORDER BY ch.value DESC, ch.pos) AS rank
  FROM ch JOIN kf ON kf.video_id = ch.video_id AND kf.frame_no = ch.frame_no
)
SELECT video_id, frame_no, rank::INTEGER AS rank, name, value FROM r WHERE rank <= 3
"""
