"""Ratings export read as text lines and typed under a declared schema.

A record is ``user \\t item \\t rating \\t epoch_seconds``.  Parsing is done
with column expressions only (no Python per row), so the scan, the parse and
the later partial aggregation sit in one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)

# A valid record: four tab-separated runs of ASCII digits, each with optional
# surrounding spaces, and at most one trailing carriage return.  One anchored
# match decides validity; the groups are then cast to the declared types.
RECORD = r"^ *([0-9]+) *\t *([0-9]+) *\t *([0-9]+) *\t *([0-9]+) *\r?\z"


def _field_count(line: Column) -> Column:
    # Drop exactly one trailing carriage return (\z is the true end of input;
    # '$' would also match before a final line terminator), then split on tab.
    return F.size(F.split(F.regexp_replace(line, r"\r\z", ""), "\t", -1))


def _typed(line: Column) -> list[Column]:
    shaped = line.rlike(RECORD)
    return [
        F.when(shaped, F.regexp_extract(line, RECORD, i + 1).try_cast(f.dataType)).alias(f.name)
        for i, f in enumerate(RATING_SCHEMA.fields)
    ]


def with_parsed_rating(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed fields and ``reason`` (null for a valid record).

    ``reason`` is the first that applies: ``blank`` when nothing but spaces and
    carriage returns remain, ``field_count`` unless a tab split gives exactly
    four fields, otherwise ``not_integer`` when a field is not a run of ASCII
    digits that fits its type.
    """
    line = F.col(line_col)
    out = df.select("*", *_typed(line))
    all_ok = F.lit(True)
    for f in RATING_SCHEMA.fields:
        all_ok = all_ok & F.col(f.name).isNotNull()
    reason = (
        F.when(all_ok, F.lit(None).cast("string"))
        .when(F.regexp_replace(line, r"[ \r]", "") == "", F.lit("blank"))
        .when(_field_count(line) != 4, F.lit("field_count"))
        .otherwise(F.lit("not_integer"))
    )
    return out.withColumn("reason", reason)


def parse_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid records only, as ``user_id int, item_id int, rating int, ts bigint``."""
    typed = lines.select(*_typed(F.col(line_col)))
    cond = F.lit(True)
    for f in RATING_SCHEMA.fields:
        cond = cond & F.col(f.name).isNotNull()
    return typed.where(cond)


def reject_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines with their columns unchanged plus ``reason``."""
    parsed = with_parsed_rating(lines, line_col)
    keep = [c for c in lines.columns]
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
