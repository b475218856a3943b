import pytest
from pyspark.sql import Row

from lumen.plans import ratings
from lumen.sources.ratings import with_parsed_rating
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (ratings.user_rating_counts, ratings.USER_RATING_COUNTS_SQL),
        (ratings.frequent_raters, ratings.FREQUENT_RATERS_SQL),
        (ratings.rating_pair_sums, ratings.RATING_PAIR_SUMS_SQL),
        (ratings.preview_ratings, ratings.PREVIEW_RATINGS_SQL),
        (ratings.rejected_rating_lines, ratings.REJECTED_RATING_LINES_SQL),
    ],
)
def test_ratings_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def test_parse_reasons(spark):
    lines = [
        "1\t2\t3\t4",
        "1\t2\t3\t4\r",
        "1\t2\t3\t4\r\r",
        " 7 \t 8\t5\t99 ",
        "",
        " \r",
        "1,2,3,4",
        "1\t2",
        "1\t2\t3\t4\t5",
        "1\t2\t4.5\t4",
        "user\titem\trating\ttimestamp",
        "99999999999\t1\t1\t1",
        "-1\t2\t3\t4",
    ]
    df = spark.createDataFrame([Row(line=x) for x in lines])
    got = [r.reason for r in with_parsed_rating(df).collect()]
    assert got == [
        None, None, "not_integer", None, "blank", "blank", "field_count",
        "field_count", "field_count", "not_integer", "not_integer", "not_integer", "not_integer",
    ]


def test_counts_sum_to_valid_lines_and_threshold(spark):
    d = data_dir("sf0.01")
    counts = ratings.user_rating_counts(spark, d)
    n_valid = ratings.rating_pair_sums(spark, d).count()
    assert counts.agg({"n": "sum"}).first()[0] == n_valid
    n_lines = spark.read.parquet(f"{d}/rating_lines.parquet").count()
    assert n_valid + ratings.rejected_rating_lines(spark, d).count() == n_lines
    frequent = ratings.frequent_raters(spark, d)
    assert frequent.where("n <= 25").count() == 0
    assert frequent.count() == counts.where("n > 25").count()


def test_job_writes_key_value_records(spark, scratch):
    d = data_dir("sf0.001")
    out = f"{scratch}/counts"
    counts = ratings.run_rating_counts_job(spark, d, out, f"{scratch}/rejected")
    lines = {r.value for r in spark.read.text(out).collect()}
    assert lines == {f"({r.user_id},{r.n})" for r in counts.collect()}
    assert spark.read.parquet(f"{scratch}/rejected").count() > 0
