"""Readers for raw files on shared storage.

The jobs in ``lumen.plans`` start from Parquet tables; these readers produce the
same tables from the original file layouts: delimited records, vector and
labelled-vector text files, label files (one name per line) and folders of
video frames.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.images import decoded
from lumen.sources.descriptors import parse_vector_text, with_parsed_descriptor


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Records with named, typed columns.  A line that does not fit the schema
    stands whole in ``_corrupt_record``, which is null for the others."""
    full = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    return spark.read.schema(full).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def read_vectors(spark: SparkSession, path: str, dim: int, sep: str = " ") -> DataFrame:
    """Lines of ``dim`` numbers (trailing separators allowed): ``source, features``.

    Lines that are not ``dim`` finite numbers give a null ``features``.
    """
    text = F.col("value") if sep == " " else F.regexp_replace(F.col("value"), re.escape(sep), " ")
    return spark.read.text(path).select(
        F.input_file_name().alias("source"), parse_vector_text(F.trim(text), dim).alias("features")
    )


def read_labeled_vectors(spark: SparkSession, path: str, dim: int = 128) -> DataFrame:
    """``label,v1 v2 …`` lines: ``source, label_id, features, is_valid``.

    The split column of descriptor tables is not used here; every file under
    ``path`` is read.
    """
    lines = spark.read.text(path).select(
        F.concat(F.lit("train/"), F.input_file_name()).alias("file_name"),
        F.lit(0).alias("line_no"),
        F.col("value").alias("line"),
    )
    parsed = with_parsed_descriptor(lines, dim)
    return parsed.select(
        F.expr("substring(file_name, 7)").alias("source"), "label_id", "features", "is_valid"
    )


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """A label file as ``label_id`` (0-based line position) and ``label``.

    Each file is read whole (``wholetext``): a label list is a small file and
    the line position must be known, which a line-split read does not keep.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace(F.col("value"), "\n\\z", ""), "\n", -1)
    return whole.select(F.posexplode(lines).alias("label_id", "label")).select(
        F.col("label_id").cast("int"), F.regexp_replace("label", "\r\\z", "").alias("label")
    )


def read_frame_folders(spark: SparkSession, root: str, fps: float, pattern: str = "*.png") -> DataFrame:
    """Frames stored as ``root/<video_id>/<frame_no>.png``: ``video_id, frame_no,
    ts_ms`` and the decoded image, ordered within each video by ``frame_no``.

    ``ts_ms`` is ``frame_no * 1000 / fps`` rounded down.  Only paths are listed
    first; the bytes are read by the same scan and decoded in Arrow batches.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    frame = F.regexp_extract("path", r"/([^/]+)/([0-9]+)\.[A-Za-z]+$", 2)
    video = F.regexp_extract("path", r"/([^/]+)/([0-9]+)\.[A-Za-z]+$", 1)
    keyed = files.select(
        "path",
        "content",
        video.alias("video_id"),
        frame.try_cast("int").alias("frame_no"),
    ).where(F.col("frame_no").isNotNull() & (F.col("video_id") != ""))
    img = decoded(keyed, keep=("video_id", "frame_no"))
    return img.select(
        "video_id",
        "frame_no",
        F.floor(F.col("frame_no") * F.lit(1000.0 / fps)).cast("bigint").alias("ts_ms"),
        "is_valid",
        "height",
        "width",
        "n_channels",
        "data",
    )
