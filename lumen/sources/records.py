"""Text sinks: ``(key,value)`` part files and one-record-per-line outputs.

Writers run on the executors (``DataFrame.write.text``); nothing is gathered on
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value_line(key: str | Column, value: str | Column) -> Column:
    """``(key,value)`` as one text line."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), k.cast("string"), F.lit(","), v.cast("string"), F.lit(")"))


def write_key_value_records(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Save each row as the text line ``(key,value)`` into part files under ``path``."""
    df.select(key_value_line(key, value).alias("value")).write.mode(mode).text(path)


def write_lines(
    df: DataFrame, line: str | Column, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Save one text line per row, optionally one sub-folder per partition value."""
    col = F.col(line) if isinstance(line, str) else line
    out = df.select(*partition_by, col.alias("value"))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_lines(spark, path: str) -> DataFrame:
    """One row per text line under ``path`` with the file it came from."""
    return spark.read.text(path).select(
        F.input_file_name().alias("source"), F.col("value").alias("line")
    )
