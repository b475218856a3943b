"""Label photos and video footage with a network that gives class scores.

Any network works that :func:`lumen.operators.embedding.class_scores` takes.  The registered jobs use the camera head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.vectors import argmax
from lumen.operators.embedding import SoftmaxNetwork, class_scores
from lumen.operators.images import decoded
from lumen.operators.matching import consecutive_pairs
from lumen.operators.numbering import running_count
from lumen.plans.corpus import PHOTO_ROOT
from lumen.plans.digits import labels_of
from lumen.plans.footage import FRAME_PATH
from lumen.plans.serving import CAMERA_MODEL, camera_head, ranked_labels
from lumen.session import fresh_dir, read_table

CAMERA_INPUT = (16, 16, 3)
FOOTAGE_ROOT = "footage"

#: Frames of about three minutes are put in order by one task.
BUCKET_MS = 200_000


def camera_network(spark: SparkSession, data_dir: str) -> SoftmaxNetwork:
    return SoftmaxNetwork(camera_head(spark, data_dir), CAMERA_MODEL, CAMERA_INPUT)


def label_images(files: DataFrame, network, labels: DataFrame) -> DataFrame:
    """Every class of the network for each decodable image in ``files`` (``path``, ``content``), best first.

    Class ids are positions in the network's output.  ``labels`` (``class_id``, ``label``) may name two classes alike.
    """
    scored = decoded(files).where("is_valid").select("path", class_scores(network).alias("_scores"))
    return ranked_labels(scored, ["path"], F.col("_scores"), F.size("_scores"), labels, "score").select("path", "rank", "class_id", "label", "score")


def label_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all camera classes for every photo."""
    photos = read_table(spark, data_dir, "image_files").where(F.col("path").startswith(f"{PHOTO_ROOT}/"))
    return label_images(photos, camera_network(spark, data_dir), labels_of(spark, data_dir, CAMERA_MODEL))


def annotate_frames(files: DataFrame, network, labels: DataFrame, root: str = FOOTAGE_ROOT) -> DataFrame:
    """Which class each video in ``files`` shows from when to when.

    Frames are ``<root>/<video_id>/<ms>.png``.  A span is a longest run of frames with the same best class; broken
    frames and gaps in time don't end it.  ``score`` is the mean score of that class.

    Frames' classes are saved first, so each frame is scored once.  Neighbours and spans are found in buckets of time,
    so one long video is spread over many tasks.
    """
    spark = files.sparkSession
    part = lambda k: F.regexp_extract("path", FRAME_PATH, k)
    named = files.where(F.col("path").rlike(rf"^{root}/[^/]+/[0-9]+\.png\z"))
    frames = named.select("content", part(1).alias("video_id"), part(2).try_cast("bigint").alias("ms")).where("ms is not null")
    scored = decoded(frames, keep=("video_id", "ms")).where("is_valid").select("video_id", "ms", class_scores(network).alias("_scores"))
    best = scored.select("video_id", "ms", argmax(F.col("_scores")).alias("class_id"), F.array_max("_scores").alias("score"))
    path = fresh_dir(spark, "frame-classes")
    best.write.parquet(path)
    best = spark.read.schema(best.schema).parquet(path)

    pairs = consecutive_pairs(best, order="ms", bucket=BUCKET_MS).select("video_id", F.col("ms").alias("_last"), F.col("next_ms").alias("ms"))
    earlier = best.select("video_id", F.col("ms").alias("_last"), F.col("class_id").alias("_class_before"))
    marked = best.join(pairs.join(earlier, ["video_id", "_last"]), ["video_id", "ms"], "left")
    spans = running_count(marked, ["video_id"], "ms", F.col("class_id") != F.col("_class_before"), "span", bucket=BUCKET_MS)
    found = spans.groupBy("video_id", F.col("span").cast("int").alias("span"), "class_id").agg(
        F.min("ms").alias("start_ms"), F.max("ms").alias("end_ms"), F.count(F.lit(1)).alias("n_frames"), F.avg("score").alias("score")
    )
    return found.join(labels, "class_id", "left").select("video_id", "span", "start_ms", "end_ms", "n_frames", "class_id", "label", "score")


def annotate_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every video shows over time, by the camera head."""
    return annotate_frames(read_table(spark, data_dir, "frame_files"), camera_network(spark, data_dir), labels_of(spark, data_dir, CAMERA_MODEL))
