"""IDX (MNIST-format) shards: gzipped, big-endian label and image files.

Labels: ``00 00 08 01``, a 4-byte count, one byte per label.
Images: ``00 00 08 03``, the count, rows, columns, one byte per pixel row-major.

Writing runs one task per shard (a shard is one pair of files with one count
in its header); rows arrive sorted by position and are streamed into gzip
files, so a task holds one batch at a time.  Files are written under a
temporary name and renamed when complete, so a retried task leaves no partial
shard.  The path's scheme chooses the storage.  Spark reads the files, and a
task unpacks each in chunks.
"""

from __future__ import annotations

import gzip
import io
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL_MAGIC = 0x00000801
IMAGE_MAGIC = 0x00000803
_READ_CHUNK = 4096


def label_file(shard: int) -> str:
    return f"shard-{shard:05d}-labels-idx1-ubyte.gz"


def image_file(shard: int) -> str:
    return f"shard-{shard:05d}-images-idx3-ubyte.gz"


def label_header(count: int) -> bytes:
    return struct.pack(">II", LABEL_MAGIC, count)


def image_header(count: int, rows: int, cols: int) -> bytes:
    return struct.pack(">IIII", IMAGE_MAGIC, count, rows, cols)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark would use for it; fails if there is no such storage."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(place).toUri().toString()


class _ShardWriter:
    """The two files of one shard, which get their names when both are complete."""

    def __init__(self, folder: str, shard: int, count: int, height: int, width: int):
        self.storage, root = fs.FileSystem.from_uri(folder)
        self.shard, self.written, attempt = shard, 0, uuid.uuid4().hex
        self.names = [(f"{root}/{name}.{attempt}.tmp", f"{root}/{name}") for name in (label_file(shard), image_file(shard))]
        self.streams = [self.storage.open_output_stream(tmp, compression=None) for tmp, _ in self.names]
        self.labels, self.images = (gzip.GzipFile(fileobj=out, mode="wb") for out in self.streams)
        self.labels.write(label_header(count))
        self.images.write(image_header(count, height, width))

    def add(self, part: pd.DataFrame) -> None:
        self.labels.write(bytes(part["label_id"].astype(np.uint8).to_numpy()))
        self.images.write(b"".join(bytes(p) for p in part["pixels"]))
        self.written += len(part)

    def close(self) -> pd.DataFrame:
        for out in (self.labels, self.images, *self.streams):
            out.close()
        for tmp, final in self.names:
            self.storage.move(tmp, final)
        return pd.DataFrame({"shard": [self.shard], "n": [self.written]})


_WRITTEN = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("n", T.LongType())])


def write_shards(
    rows: DataFrame, out_dir: str, counts: dict[int, int], height: int, width: int
) -> DataFrame:
    """Write ``shard, position, label_id, pixels (binary)`` rows as IDX files.

    ``counts`` gives the row count of every shard (it goes into the headers).
    Returns one row per shard with the number of images written.
    """
    folder = qualified(rows.sparkSession, out_dir)
    storage, root = fs.FileSystem.from_uri(folder)
    storage.create_dir(root, recursive=True)
    n_shards = max(counts) + 1 if counts else 1

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_shard = None
        for pdf in batches:
            for s, part in pdf.groupby("shard", sort=True):
                if open_shard is None or s != open_shard.shard:
                    if open_shard is not None:
                        yield open_shard.close()
                    open_shard = _ShardWriter(folder, int(s), counts[int(s)], height, width)
                open_shard.add(part.sort_values("position"))
        if open_shard is not None:
            yield open_shard.close()

    ordered = rows.repartition(n_shards, "shard").sortWithinPartitions("shard", "position")
    return ordered.select("shard", "position", "label_id", "pixels").mapInPandas(write, _WRITTEN)


_LABELS = T.StructType(
    [T.StructField("shard", T.IntegerType()), T.StructField("idx", T.LongType()), T.StructField("label_id", T.IntegerType())]
)
_IMAGES = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("idx", T.LongType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
    ]
)


def _shard_of(path: str) -> int:
    name = os.path.basename(path)
    return int(name.split("-")[1])


def read_labels(files: DataFrame) -> DataFrame:
    """``shard, idx, label_id`` of every label file in ``files`` (``path``, ``content``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"], strict=True):
                shard = _shard_of(path)
                with gzip.GzipFile(fileobj=io.BytesIO(content)) as fh:
                    magic, count = struct.unpack(">II", fh.read(8))
                    if magic != LABEL_MAGIC:
                        raise ValueError(f"{path}: not an IDX label file")
                    start = 0
                    while start < count:
                        chunk = fh.read(min(_READ_CHUNK, count - start))
                        if not chunk:
                            break
                        labels = np.frombuffer(chunk, dtype=np.uint8).astype(np.int32)
                        yield pd.DataFrame(
                            {"shard": shard, "idx": np.arange(start, start + len(labels), dtype=np.int64), "label_id": labels}
                        )
                        start += len(labels)

    return files.where(F.col("path").endswith("labels-idx1-ubyte.gz")).select("path", "content").mapInPandas(run, _LABELS)


def read_images(files: DataFrame) -> DataFrame:
    """``shard, idx, pixels`` (each byte / 255) of every image file in ``files`` (``path``, ``content``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"], strict=True):
                shard = _shard_of(path)
                with gzip.GzipFile(fileobj=io.BytesIO(content)) as fh:
                    magic, count, rows, cols = struct.unpack(">IIII", fh.read(16))
                    if magic != IMAGE_MAGIC:
                        raise ValueError(f"{path}: not an IDX image file")
                    size = rows * cols
                    start = 0
                    while start < count:
                        n = min(_READ_CHUNK, count - start)
                        data = fh.read(n * size)
                        n = len(data) // size if size else 0
                        if n == 0:
                            break
                        px = np.frombuffer(data[: n * size], dtype=np.uint8).reshape(n, size).astype(np.float32) / np.float32(255)
                        yield pd.DataFrame(
                            {"shard": shard, "idx": np.arange(start, start + n, dtype=np.int64), "pixels": list(px)}
                        )
                        start += n

    return files.where(F.col("path").endswith("images-idx3-ubyte.gz")).select("path", "content").mapInPandas(run, _IMAGES)


def read_idx(spark, folder: str) -> DataFrame:
    """Rows of all IDX shards in ``folder``: ``shard, idx, label_id, pixels``.

    Shards whose label and image files disagree in row count are rejected.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    labels = read_labels(files)
    images = read_images(files)
    lc = labels.groupBy("shard").agg(F.count(F.lit(1)).alias("nl"))
    ic = images.groupBy("shard").agg(F.count(F.lit(1)).alias("ni"))
    good = lc.join(ic, "shard").where(F.col("nl") == F.col("ni")).select("shard")
    return labels.join(images, ["shard", "idx"]).join(good, "shard", "left_semi").select(
        "shard", "idx", "label_id", "pixels"
    )
