"""Jobs over the scenes of a video and the concepts that a tagging service found in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.matching import consecutive_pairs
from lumen.operators.numbering import running_count
from lumen.plans.matching import (
    KEY_FRAME_THRESHOLD,
    KEY_FRAMES_BY_MATCH_RATIO_SQL,
    MATCH_FRAMES_TO_TEMPLATES_SQL,
    MIN_TEMPLATE_MATCHES,
    key_frames_by_match_ratio,
    match_frames_to_templates,
)
from lumen.plans.serving import CHOSEN_REPLY_CONCEPTS_SQL, chosen_replies, clean_concept, parse_concepts
from lumen.session import fresh_dir, read_table


def frames_in_scenes(frames: DataFrame, changes: DataFrame) -> DataFrame:
    """``frames`` (one row for each ``video_id, frame_no``) with ``scene``, 0-based in order.

    A scene begins at each of ``changes``, and with a video's first frame.
    """
    marked = frames.join(changes.select("video_id", "frame_no", F.lit(True).alias("_starts")), ["video_id", "frame_no"], "left")
    counted = running_count(marked, ["video_id"], "frame_no", F.col("_starts"), "_changes")
    return counted.withColumn("scene", F.col("_changes").cast("int")).drop("_starts", "_changes")


def leading_concepts(scenes: DataFrame, concepts: DataFrame) -> DataFrame:
    """``video_id, scene, concept, n_tagged``: what most frames of a scene show.

    On a tie the concept with the highest value leads, then the first by name.
    """
    per_frame = concepts.groupBy("video_id", "frame_no", clean_concept(F.col("name")).alias("concept")).agg(F.max("value").alias("value"))
    tagged = per_frame.join(scenes.select("video_id", "frame_no", "scene"), ["video_id", "frame_no"])
    counted = tagged.groupBy("video_id", "scene", "concept").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
    best = F.min(F.struct((-F.col("n")).alias("n"), (-F.col("value")).alias("value"), "concept")).alias("best")
    return counted.groupBy("video_id", "scene").agg(best).select("video_id", "scene", "best.concept", (-F.col("best.n")).alias("n_tagged"))


def index_scenes(keypoints: DataFrame, changes: DataFrame, replies: DataFrame) -> DataFrame:
    """One row for each scene: its frames, time span and leading concept (null if no frame was tagged)."""
    frames = keypoints.groupBy("video_id", "frame_no").agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"))
    scenes = frames_in_scenes(frames, changes)
    spans = scenes.groupBy("video_id", "scene").agg(
        F.min("frame_no").alias("first_frame"),
        F.max("frame_no").alias("last_frame"),
        F.count(F.lit(1)).alias("n_frames"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    )
    leading = leading_concepts(scenes, chosen_replies(parse_concepts(replies)))
    return spans.join(leading, ["video_id", "scene"], "left").withColumn("n_tagged", F.coalesce("n_tagged", F.lit(0)).cast("bigint"))


def scene_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video cut into scenes at its scene changes."""
    changes = key_frames_by_match_ratio(spark, data_dir).where(F.col("ratio") < KEY_FRAME_THRESHOLD)
    return index_scenes(read_table(spark, data_dir, "frame_keypoints"), changes, read_table(spark, data_dir, "tag_responses"))


def untagged_frames(frames: DataFrame, replies: DataFrame) -> DataFrame:
    """The ``frames`` (``video_id, frame_no``) without a usable tagging reply: how often they were sent, and the reason.

    The reason is that of the latest reply: the service was busy (``rate_limited``), its reply names nothing
    (``unusable``) or it ``failed``; ``never_sent`` if there is none.
    """
    keys = ["video_id", "frame_no"]
    code = F.col("last.status_code")
    reason = F.when(code == 429, "rate_limited").when(code == 200, "unusable").otherwise("failed")
    sent = replies.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.max(F.struct("requested_at", "status_code")).alias("last"))
    open_frames = frames.select(*keys).join(parse_concepts(replies).select(*keys), keys, "left_anti")
    return open_frames.join(sent, keys, "left").select(
        *keys,
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.when(F.col("attempts").isNull(), "never_sent").otherwise(reason).alias("reason"),
    )


def frames_to_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key frames that have to go to the tagging service again."""
    return untagged_frames(key_frames_by_match_ratio(spark, data_dir), read_table(spark, data_dir, "tag_responses"))


def appearances(detections: DataFrame, keypoints: DataFrame, templates: DataFrame) -> DataFrame:
    """Each unbroken run of frames that show an object: its place in the video (``seq``), its frames and time span.

    ``detections`` are the frames (``video_id, frame_no, template_id``) that show an object, ``keypoints`` all frames
    of the videos.  A frame goes on with a run if the video's frame before it shows the object too.
    """
    keys = ["video_id", "template_id"]
    before = consecutive_pairs(keypoints).select("video_id", F.col("frame_no").alias("_last"), F.col("next_frame_no").alias("frame_no"))
    earlier = detections.select(*keys, F.col("frame_no").alias("_last"), F.lit(True).alias("_goes_on"))
    marked = detections.join(before, ["video_id", "frame_no"], "left").join(earlier, [*keys, "_last"], "left")
    runs = running_count(marked, keys, "frame_no", F.col("_goes_on").isNull(), "_run")
    times = keypoints.groupBy("video_id", "frame_no").agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"))
    spans = runs.join(times, ["video_id", "frame_no"]).groupBy(*keys, (F.col("_run") - 1).cast("int").alias("seq")).agg(
        F.min("frame_no").alias("first_frame"),
        F.max("frame_no").alias("last_frame"),
        F.count(F.lit(1)).alias("n_frames"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    )
    names = templates.groupBy("template_id").agg(F.min("label").alias("label"))
    return spans.join(names, "template_id").select(*keys, "seq", "label", "first_frame", "last_frame", "n_frames", "start_ms", "end_ms")


def object_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each reference object is in view in each video."""
    found = match_frames_to_templates(spark, data_dir).where(F.col("n_matches") >= MIN_TEMPLATE_MATCHES).drop("n_matches")
    # The matches are needed on both sides of a join, so they are computed once.
    path = fresh_dir(spark, "detections")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    return appearances(found, *(read_table(spark, data_dir, name) for name in ("frame_keypoints", "template_keypoints")))


OBJECT_APPEARANCES_SQL = f"""
WITH m AS ({MATCH_FRAMES_TO_TEMPLATES_SQL}),
s AS (SELECT *, n_matches >= 4 AS seen, row_number() OVER (PARTITION BY video_id, template_id ORDER BY frame_no) AS place FROM m),
r AS (SELECT *, place - row_number() OVER (PARTITION BY video_id, template_id ORDER BY frame_no) AS run FROM s WHERE seen),
t AS (SELECT video_id, frame_no, min(ts_ms) AS s, max(ts_ms) AS e FROM frame_keypoints GROUP BY ALL),
l AS (SELECT template_id, min(label) AS label FROM template_keypoints GROUP BY template_id)
SELECT video_id, template_id, (row_number() OVER (PARTITION BY video_id, template_id ORDER BY run) - 1)::INTEGER AS seq,
  any_value(label) AS label, min(frame_no) AS first_frame, max(frame_no) AS last_frame, count(*)::BIGINT AS n_frames,
  min(t.s) AS start_ms, max(t.e) AS end_ms
FROM r JOIN t USING (video_id, frame_no) JOIN l USING (template_id)
GROUP BY video_id, template_id, run
"""

SCENE_INDEX_SQL = rf"""
WITH f AS (SELECT video_id, frame_no, min(ts_ms) AS s, max(ts_ms) AS e FROM frame_keypoints GROUP BY ALL),
kf AS (SELECT video_id, frame_no FROM ({KEY_FRAMES_BY_MATCH_RATIO_SQL}) WHERE ratio < 0.01),
sc AS (
  SELECT f.*, (count(kf.frame_no) OVER (PARTITION BY f.video_id ORDER BY f.frame_no))::INTEGER AS scene
  FROM f LEFT JOIN kf USING (video_id, frame_no)
),
t AS (
  SELECT video_id, frame_no, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS concept, max(value) AS v
  FROM ({CHOSEN_REPLY_CONCEPTS_SQL}) GROUP BY ALL
),
n AS (SELECT video_id, scene, concept, count(*) AS n, max(v) AS v FROM sc JOIN t USING (video_id, frame_no) GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY video_id, scene ORDER BY n DESC, v DESC, concept) AS rn FROM n),
spans AS (
  SELECT video_id, scene, min(frame_no) AS first_frame, max(frame_no) AS last_frame, count(*)::BIGINT AS n_frames,
    min(s) AS start_ms, max(e) AS end_ms
  FROM sc GROUP BY video_id, scene
)
SELECT spans.*, best.concept, coalesce(best.n, 0)::BIGINT AS n_tagged
FROM spans LEFT JOIN best ON best.video_id = spans.video_id AND best.scene = spans.scene AND best.rn = 1
"""

FRAMES_TO_RETAG_SQL = f"""
WITH kf AS ({KEY_FRAMES_BY_MATCH_RATIO_SQL}),
usable AS (SELECT DISTINCT video_id, frame_no FROM ({CHOSEN_REPLY_CONCEPTS_SQL})),
todo AS (SELECT video_id, frame_no FROM kf ANTI JOIN usable USING (video_id, frame_no)),
r AS (
  SELECT video_id, frame_no, status_code, count(*) OVER w AS attempts,
    row_number() OVER (PARTITION BY video_id, frame_no ORDER BY requested_at DESC, status_code DESC) AS rn
  FROM tag_responses WINDOW w AS (PARTITION BY video_id, frame_no)
)
SELECT todo.video_id, todo.frame_no, coalesce(r.attempts, 0)::BIGINT AS attempts,
  CASE WHEN r.status_code IS NULL THEN 'never_sent' WHEN r.status_code = 429 THEN 'rate_limited'
    WHEN r.status_code = 200 THEN 'unusable' ELSE 'failed' END AS reason
FROM todo LEFT JOIN r ON r.video_id = todo.video_id AND r.frame_no = todo.frame_no AND r.rn = 1
"""
