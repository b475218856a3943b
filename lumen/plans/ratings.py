"""Ratings jobs: counts per user, frequent raters, quarantine, previews.

The ratings export is read as text lines and typed with a declared four-column
schema (``user_id int, item_id int, rating int, ts bigint``).  Counting is a
``groupBy().count()``, which Spark plans as a partial aggregate before the
shuffle; a user holding a tenth of all lines therefore adds one combined row
per task to the shuffle, not one row per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.aggregates import count_by_key, frequent_keys, preview
from lumen.session import read_table
from lumen.sources.ratings import parse_ratings, reject_ratings
from lumen.sources.records import write_key_value_records


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(read_table(spark, data_dir, "rating_lines").select("line"))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per user: ``user_id int, n bigint``."""
    return count_by_key(_ratings(spark, data_dir), "user_id")


def frequent_raters(spark: SparkSession, data_dir: str, more_than: int = 25) -> DataFrame:
    """Users with strictly more than ``more_than`` valid ratings."""
    return frequent_keys(_ratings(spark, data_dir), "user_id", more_than)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid records, each with its first failing reason."""
    return reject_ratings(read_table(spark, data_dir, "rating_lines").select("line", "source"))


def rating_pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings plus ``sum = user_id + item_id`` computed as a bigint."""
    r = _ratings(spark, data_dir)
    return r.withColumn("sum", F.col("user_id").cast("bigint") + F.col("item_id"))


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The first ``n`` typed records ordered by user, item, time and rating."""
    return preview(_ratings(spark, data_dir), ["user_id", "item_id", "ts", "rating"], n)


def run_rating_counts_job(
    spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """The whole ratings job: count per user and save ``(user_id,n)`` text lines.

    Invalid lines go to ``quarantine_dir`` (Parquet, with their reason) when
    given.  Returns the counts.
    """
    counts = user_rating_counts(spark, data_dir)
    write_key_value_records(counts, "user_id", "n", out_dir)
    if quarantine_dir:
        rejected_rating_lines(spark, data_dir).write.parquet(quarantine_dir)
    return counts


# Reference SQL (DuckDB) for the typed records; the queries above build on it.
VALID_RATINGS_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p FROM rating_lines
), t AS (
  SELECT len(p) AS nf,
    CASE WHEN regexp_full_match(trim(p[1]), '[0-9]+') THEN TRY_CAST(trim(p[1]) AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(trim(p[2]), '[0-9]+') THEN TRY_CAST(trim(p[2]) AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(trim(p[3]), '[0-9]+') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS rating,
    CASE WHEN regexp_full_match(trim(p[4]), '[0-9]+') THEN TRY_CAST(trim(p[4]) AS BIGINT) END AS ts
  FROM f
)
SELECT user_id, item_id, rating, ts FROM t
WHERE nf = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""

USER_RATING_COUNTS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n FROM ({VALID_RATINGS_SQL}) GROUP BY user_id
"""

FREQUENT_RATERS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n FROM ({VALID_RATINGS_SQL}) GROUP BY user_id HAVING count(*) > 25
"""

RATING_PAIR_SUMS_SQL = f"""
SELECT user_id, item_id, rating, ts, user_id::BIGINT + item_id AS sum FROM ({VALID_RATINGS_SQL})
"""

PREVIEW_RATINGS_SQL = f"""
SELECT * FROM ({VALID_RATINGS_SQL}) ORDER BY user_id, item_id, ts, rating LIMIT 4
"""

REJECTED_RATING_LINES_SQL = r"""
WITH f AS (
  SELECT line, source, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p FROM rating_lines
), t AS (
  SELECT line, source, len(p) AS nf,
    regexp_full_match(trim(p[1]), '[0-9]+') AND TRY_CAST(trim(p[1]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(p[2]), '[0-9]+') AND TRY_CAST(trim(p[2]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(p[3]), '[0-9]+') AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(p[4]), '[0-9]+') AND TRY_CAST(trim(p[4]) AS BIGINT) IS NOT NULL AS ok
  FROM f
)
SELECT line, source,
  CASE WHEN regexp_replace(line, '[ \r]', '', 'g') = '' THEN 'blank'
       WHEN nf <> 4 THEN 'field_count'
       ELSE 'not_integer' END AS reason
FROM t
WHERE regexp_replace(line, '[ \r]', '', 'g') = '' OR nf <> 4 OR NOT coalesce(ok, false)
"""
