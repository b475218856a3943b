"""Word jobs over free text lines: tokens, counts per word, groups by initial."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.text import group_by_initial, tokenize, word_counts_by_initial
from lumen.session import read_table
from lumen.sources.records import write_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("source", "line")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with the file it came from."""
    return tokenize(_lines(spark, data_dir))


def word_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word under its initial (long form)."""
    return word_counts_by_initial(tokenize(_lines(spark, data_dir), keep=()))


def word_initial_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence collected under its first code point, sorted."""
    return group_by_initial(tokenize(_lines(spark, data_dir), keep=()))


def run_word_grouping_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Group words by initial and save one text record ``(initial,w1 w2 …)`` per group."""
    groups = word_initial_groups(spark, data_dir)
    record = F.concat(F.lit("("), F.col("initial"), F.lit(","), F.array_join("words", " "), F.lit(")"))
    write_lines(groups, record, out_dir)
    return groups


_TOKENS_SQL = """
SELECT source, word FROM (
  SELECT source, unnest(string_split(line, ' ')) AS word FROM text_lines
) WHERE word <> ''
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL

WORD_INITIAL_COUNTS_SQL = f"""
SELECT substring(word, 1, 1) AS initial, word, count(*)::BIGINT AS n
FROM ({_TOKENS_SQL}) GROUP BY word
"""

WORD_INITIAL_GROUPS_SQL = f"""
SELECT substring(word, 1, 1) AS initial, list_sort(list(word)) AS words, count(*)::BIGINT AS n
FROM ({_TOKENS_SQL}) GROUP BY substring(word, 1, 1)
"""
