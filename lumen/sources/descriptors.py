"""Labelled descriptor text and visual-word centre files.

Descriptor files hold lines ``label,v1 v2 … vd `` (a space after every value);
centre files hold ``v1 v2 … vd`` with no label.  Parsing is done with column
expressions: one regular expression validates the whole value list, a cast
turns the split pieces into ``array<double>``, and ``array_min``/``array_max``
reject NaN and infinities, so the scan and parse stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  'nan', 'inf' and empty pieces do not match.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

DESCRIPTOR_SPLITS = ("train", "test")


def _values_regex(dim: int) -> str:
    return rf"^(?:{NUMBER} ){{{dim - 1}}}{NUMBER}\z"


def _finite(arr: Column) -> Column:
    return (F.array_max(arr) < F.lit(float("inf"))) & (F.array_min(arr) > F.lit(float("-inf")))


def parse_vector_text(text: Column, dim: int) -> Column:
    """``array<double>`` of ``dim`` finite numbers separated by single spaces, else null."""
    values = F.split(text, " ", -1).cast("array<double>")
    return F.when(text.rlike(_values_regex(dim)) & _finite(values), values)


def with_parsed_descriptor(lines: DataFrame, dim: int = 128) -> DataFrame:
    """Parse ``label,values`` lines of ``train/`` and ``test/`` files.

    Adds ``split``, ``label_id``, ``features`` and ``is_valid``.  Trailing
    spaces are dropped first and lines left empty are removed.  The label is a
    decimal with an integral value in 0..2147483647 ('3' and '3.0' give 3).
    """
    s = F.rtrim(F.col("line"))
    comma = F.instr(s, ",")
    label_txt = F.when(comma > 0, F.substring_index(s, ",", 1))
    values_txt = F.when(comma > 0, F.expr("substr(rtrim(line), instr(rtrim(line), ',') + 1)"))
    label_num = F.when(label_txt.rlike(rf"^{NUMBER}\z"), label_txt.try_cast("double"))
    label_ok = (
        label_num.isNotNull()
        & (label_num == F.floor(label_num))
        & (label_num >= 0)
        & (label_num <= 2147483647)
    )
    features = parse_vector_text(values_txt, dim)
    split = F.substring_index(F.col("file_name"), "/", 1)
    return (
        lines.where(F.col("file_name").startswith("train/") | F.col("file_name").startswith("test/"))
        .where(s != "")
        .select(
            "file_name",
            "line_no",
            "line",
            split.alias("split"),
            F.when(label_ok, label_num.cast("int")).alias("label_id"),
            F.when(label_ok, features).alias("features"),
        )
        .withColumn("is_valid", F.col("features").isNotNull())
    )


def parse_labeled_descriptors(lines: DataFrame, dim: int = 128) -> DataFrame:
    """Valid descriptor rows: ``file_name, line_no, split, label_id, features``."""
    return (
        with_parsed_descriptor(lines, dim)
        .where("is_valid")
        .select("file_name", "line_no", "split", "label_id", "features")
    )


def rejected_descriptor_lines(lines: DataFrame, dim: int = 128) -> DataFrame:
    """Non-blank lines that do not parse, kept apart with file name and line number."""
    return (
        with_parsed_descriptor(lines, dim)
        .where(~F.col("is_valid"))
        .select("file_name", "line_no", "line")
    )


def parse_vocabulary(lines: DataFrame, file_name: str, dim: int = 128) -> DataFrame:
    """Centre lines of one file: ``word = line_no``, ``center`` (null when invalid)."""
    s = F.trim(F.col("line"))
    return lines.where(F.col("file_name") == file_name).select(
        F.col("line_no").alias("word"), parse_vector_text(s, dim).alias("center")
    )


def read_vocabulary(lines: DataFrame, file_name: str, dim: int = 128) -> DataFrame:
    """Centres of a vocabulary file; fails unless every line gives ``dim``
    finite numbers and line numbers run 0..k-1.

    The check is one small aggregate (a single row reaches the driver).
    """
    vocab = parse_vocabulary(lines, file_name, dim)
    stats = vocab.agg(
        F.count(F.lit(1)).alias("k"),
        F.count_distinct("word").alias("k_distinct"),
        F.min("word").alias("lo"),
        F.max("word").alias("hi"),
        F.count_if(F.col("center").isNull()).alias("bad"),
    ).first()
    if stats["k"] == 0:
        raise ValueError(f"vocabulary {file_name!r} has no lines")
    if stats["bad"]:
        raise ValueError(f"vocabulary {file_name!r}: {stats['bad']} lines are not {dim} finite numbers")
    if not (stats["lo"] == 0 and stats["hi"] == stats["k"] - 1 and stats["k_distinct"] == stats["k"]):
        raise ValueError(f"vocabulary {file_name!r}: line numbers are not 0..k-1")
    return vocab


def format_vector_line(label: Column | None, features: Column) -> Column:
    """``label,v1 v2 … vd `` (or ``v1 … vd `` without a label), a space after
    every value.  Doubles are written in their shortest round-tripping form."""
    values = F.concat(F.array_join(F.transform(features, lambda x: x.cast("string")), " "), F.lit(" "))
    if label is None:
        return values
    return F.concat(label.cast("string"), F.lit(","), values)
