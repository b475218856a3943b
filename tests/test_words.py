import pytest
from pyspark.sql import Row

from lumen.operators.text import group_by_initial, tokenize
from lumen.plans import words
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
        (words.word_initial_counts, words.WORD_INITIAL_COUNTS_SQL),
        (words.word_initial_groups, words.WORD_INITIAL_GROUPS_SQL),
    ],
)
def test_words_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def test_group_by_initial_example(spark):
    df = spark.createDataFrame([Row(source="s", line="Pear plum fig plum"), Row(source="s", line="  \tx  Émile 🙂ok ")])
    got = {r.initial: (r.words, r.n) for r in group_by_initial(tokenize(df, keep=())).collect()}
    assert got["P"] == (["Pear"], 1)
    assert got["f"] == (["fig"], 1)
    assert got["p"] == (["plum", "plum"], 2)
    assert got["\t"] == (["\tx"], 1)
    assert got["É"] == (["Émile"], 1)
    assert got["🙂"] == (["🙂ok"], 1)


def test_job_writes_one_record_per_group(spark, scratch):
    out = f"{scratch}/groups"
    groups = words.run_word_grouping_job(spark, data_dir("sf0.001"), out)
    assert spark.read.text(out).count() == groups.count()
