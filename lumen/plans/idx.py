"""Digit dataset export to IDX shards, and reading the shards back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.images import decoded, gray_bytes, image_cols
from lumen.operators.numbering import number_rows
from lumen.plans.corpus import digit_label
from lumen.session import fresh_dir, read_table
from lumen.sources.idx import read_idx, write_shards


def _digit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "image_files").where(F.col("path").rlike(r"^corpus/digits/[^/]+/[^/]+\.png$"))
    img = decoded(files.select("path", "content")).where("is_valid")
    return img.select(
        "path",
        digit_label(F.col("path")).alias("label_id"),
        "height",
        "width",
        gray_bytes(*image_cols()).alias("pixels"),
    ).where(F.col("label_id").isNotNull())


def plan_export(spark: SparkSession, data_dir: str, shards: int = 1, seed: int = 7) -> tuple[DataFrame, int, int, int]:
    """Rows chosen for export with their shard and position, the common image
    size, and the number of images left out for another size."""
    rows = _digit_rows(spark, data_dir).persist()
    sizes = rows.groupBy("height", "width").agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return rows.limit(0).withColumn("shard", F.lit(0)).withColumn("position", F.lit(0).cast("bigint")), 0, 0, 0
    common = max(sizes, key=lambda r: (r["n"], -r["height"], -r["width"]))
    height, width = int(common["height"]), int(common["width"])
    left_out = sum(r["n"] for r in sizes) - common["n"]
    kept = rows.where((F.col("height") == height) & (F.col("width") == width)).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("path"))
    )
    numbered = number_rows(kept, [], ["_h", "path"], out="_pos")
    dealt = numbered.select(
        "path",
        "label_id",
        (F.col("_pos") % shards).cast("int").alias("shard"),
        (F.col("_pos") / shards).cast("bigint").alias("position"),
        "height",
        "width",
        "pixels",
    )
    return dealt, height, width, left_out


def export_digits_idx(spark: SparkSession, data_dir: str, shards: int = 1, seed: int = 7) -> DataFrame:
    """Which digit image goes to which shard and position of a shuffled IDX export."""
    dealt, _, _, _ = plan_export(spark, data_dir, shards, seed)
    return dealt.select("path", "label_id", "shard", "position", "height", "width")


def run_export_digits_idx(
    spark: SparkSession, data_dir: str, out_dir: str, shards: int = 1, seed: int = 7
) -> dict:
    """Write the gzipped IDX label and image files of every shard; report counts."""
    dealt, height, width, left_out = plan_export(spark, data_dir, shards, seed)
    dealt = dealt.persist()
    counts = {r["shard"]: r["n"] for r in dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    written = write_shards(dealt, out_dir, counts, height, width).collect() if counts else []
    dealt.unpersist()
    return {"written": {r["shard"]: r["n"] for r in written}, "left_out": left_out, "height": height, "width": width}


def read_idx_shards(spark: SparkSession, data_dir: str, shards: int = 1, seed: int = 7) -> DataFrame:
    """Export the digit images to IDX shards, then read the shards back as rows."""
    out = fresh_dir(spark, "idx-export")
    run_export_digits_idx(spark, data_dir, out, shards, seed)
    return read_idx(spark, out)
