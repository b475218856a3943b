"""Spreading narrow inputs before CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` over ``partitions`` tasks, or as it is stored if none are given.

    A table in one file with one row group is read by one task; a caller who
    knows that can ask for more before steps that do much work per row.
    """
    return df.repartition(partitions) if partitions else df
