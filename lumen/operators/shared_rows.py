"""Vectors that every task can read, however many there are.

One task writes them to a file in the shared folder and Spark hands the file to each executor.  Tasks map it into
memory and go through it in blocks, so neither the driver nor a task ever holds all of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.session import fresh_dir, ship_package
from lumen.sources.idx import qualified


@dataclass(frozen=True)
class SharedRows:
    """``count`` vectors of ``size`` values in the file ``name``."""

    name: str
    count: int
    size: int

    def __len__(self) -> int:
        return self.count

    @property
    def values(self) -> np.ndarray:
        """All vectors as a matrix that stays on disk."""
        if not self.count:
            return np.zeros((0, self.size))
        return np.memmap(SparkFiles.get(self.name), np.float64, "r", shape=(self.count, self.size))


def share_rows(rows: DataFrame, vector: str, order: list[str]) -> SharedRows:
    """The arrays in ``vector``, sorted by ``order``, for use in tasks.  They must have one length."""
    spark = rows.sparkSession
    ship_package(spark)
    folder = qualified(spark, fresh_dir(spark, "vectors"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        name, count, sizes = f"{uuid.uuid4().hex}.f64", 0, set()
        with storage.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                sizes |= {len(v) for v in batch["v"]}
                if len(sizes) > 1:
                    raise ValueError(f"vectors disagree on their length: {sorted(sizes)}")
                for v in batch["v"]:
                    out.write(np.asarray(v, np.float64).tobytes())
                count += len(batch)
        yield pd.DataFrame({"name": [name], "count": [count], "size": [max(sizes, default=0)]})

    ordered = rows.select(F.col(vector).cast("array<double>").alias("v"), *order).repartition(1).sortWithinPartitions(*order)
    written = ordered.select("v").mapInPandas(write, "name string, count bigint, size int").first()
    shared = SharedRows(*written) if written else SharedRows("", 0, 0)
    if shared.count:
        spark.sparkContext.addFile(f"{folder}/{shared.name}")
    return shared
