"""Jobs over footage saved as one image file for each video frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.images import decoded
from lumen.operators.keypoints import Extractor, extract, gradient_histogram_keypoints
from lumen.operators.numbering import number_rows
from lumen.plans.geometry import affine_fits
from lumen.plans.matching import key_frames
from lumen.session import fresh_dir, read_table
from lumen.sources.binary_files import write_files

FRAME_PATH = r"(?:^|/)([^/]+)/(0|[1-9][0-9]*)\.png$"

#: Small frames have some twenty keypoints. Across a cut, a few still match by chance; within a scene, most do.
SCENE_CHANGE = 0.2


def frame_list(files: DataFrame) -> DataFrame:
    """``path, video_id, frame_no, ts_ms`` of the files that are frames, ``…/<video_id>/<ts_ms>.png``.

    ``frame_no`` is the frame's 0-based place in its video.  Only paths are read.
    """
    part = lambda k: F.regexp_extract("path", FRAME_PATH, k)
    listed = files.select("path", part(1).alias("video_id"), part(2).try_cast("bigint").alias("ts_ms")).where("ts_ms is not null")
    numbered = number_rows(listed, ["video_id"], ["ts_ms", "path"], out="frame_no")
    return numbered.select("path", "video_id", F.col("frame_no").cast("int").alias("frame_no"), "ts_ms")


def video_frames(files: DataFrame) -> DataFrame:
    """All frames in ``files`` (``path``, ``content``) with their place, time and pixels.

    Broken frames stay, with ``is_valid`` false and without pixels; other files are left out.
    """
    keys = ("video_id", "frame_no", "ts_ms", "path")
    return decoded(files.select("path", "content").join(frame_list(files), "path"), keep=keys)


def read_video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's frames in order, decoded and timed."""
    return video_frames(read_table(spark, data_dir, "frame_files"))


def frame_keypoints(frames: DataFrame, extractor: Extractor = gradient_histogram_keypoints) -> DataFrame:
    """Keypoints of decoded frames, in the form that the matching jobs read."""
    points = extract(frames.where("is_valid"), extractor)
    return points.join(frames.select("path", "video_id", "frame_no", "ts_ms"), "path").drop("path")


def footage_key_frames(frames: DataFrame, threshold: float = SCENE_CHANGE, extractor: Extractor = gradient_histogram_keypoints) -> DataFrame:
    """``video_id, frame_no, ratio`` of the frames that begin a scene, and of each video's second frame.

    A scene begins where the matches that agree on one affine motion fall below ``threshold`` of the video's most.
    Frames without keypoints are passed over.
    """
    fits = affine_fits(frame_keypoints(frames, extractor))
    return key_frames(fits.select("video_id", "frame_no", "next_frame_no", F.col("n_inliers").alias("n_matches")), threshold)


def run_save_key_frames(files: DataFrame, out_dir: str, threshold: float = SCENE_CHANGE, extractor: Extractor = gradient_histogram_keypoints) -> DataFrame:
    """Save each key frame of the footage as ``<out_dir>/images/<video_id>/<ts_ms>.png``.

    Returns the saved frames (``video_id, frame_no, ts_ms, ratio, file``), a table that is kept in ``out_dir`` too.
    """
    spark = files.sparkSession
    listed = frame_list(files).select("path", "video_id", "frame_no", "ts_ms")
    frames = decoded(files.select("path", "content").join(listed, "path"), keep=("path", "video_id", "frame_no", "ts_ms"))
    found = footage_key_frames(frames, threshold, extractor).join(listed, ["video_id", "frame_no"])
    name = F.concat_ws("/", "video_id", F.concat(F.col("ts_ms").cast("string"), F.lit(".png")))
    found.select("video_id", "frame_no", "ts_ms", "ratio", name.alias("file"), "path").write.parquet(f"{out_dir}/frames")
    saved = spark.read.parquet(f"{out_dir}/frames")
    write_files(files.select("path", "content").join(saved, "path").select(F.col("file").alias("name"), "content"), f"{out_dir}/images")
    return saved.drop("path")


def save_key_frame_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scene changes of all footage and save their frames as image files in the shared folder."""
    return run_save_key_frames(read_table(spark, data_dir, "frame_files"), fresh_dir(spark, "key-frames"))
