import pytest
from pyspark.sql import Row

from lumen.plans import descriptors as dp
from lumen.sources.descriptors import parse_labeled_descriptors, rejected_descriptor_lines
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL_CASES = [
    (dp.parse_labeled_descriptors, dp.PARSE_LABELED_DESCRIPTORS_SQL),
    (dp.read_vocabulary, dp.READ_VOCABULARY_SQL),
    (dp.abs_features, dp.ABS_FEATURES_SQL),
    (dp.descriptor_values_long, dp.DESCRIPTOR_VALUES_LONG_SQL),
    (dp.pool_descriptors, dp.POOL_DESCRIPTORS_SQL),
    (dp.assign_words, dp.ASSIGN_WORDS_SQL),
    (dp.clustering_cost, dp.CLUSTERING_COST_SQL),
    (dp.word_histograms, dp.WORD_HISTOGRAMS_SQL),
    (dp.fit_naive_bayes, dp.FIT_NAIVE_BAYES_SQL),
    (dp.vote_classify_naive_bayes, dp.VOTE_CLASSIFY_NAIVE_BAYES_SQL),
    (dp.vote_accuracy, dp.VOTE_ACCURACY_SQL),
    (dp.vote_shares, dp.VOTE_SHARES_SQL),
    (dp.vote_confusion_matrix, dp.VOTE_CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[f.__name__ for f, _ in SQL_CASES])
def test_descriptor_queries_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def _lines(spark, texts):
    return spark.createDataFrame(
        [Row(file_name=f, line_no=i, line=t) for i, (f, t) in enumerate(texts)]
    )


def test_parse_rules(spark):
    vals = " ".join(["1"] * 127)
    lines = _lines(
        spark,
        [
            ("train/a.txt", f"2,0.5 {vals} "),
            ("train/a.txt", f"3.0,-1.0 {vals}"),
            ("test/b.txt", "   "),
            ("test/b.txt", f"4,nan {vals} "),
            ("test/b.txt", f"4,1  {vals} "),
            ("test/b.txt", f"2.5,1 {vals} "),
            ("test/b.txt", "no comma"),
            ("test/b.txt", f"5,{vals} "),
            ("vocab/x.txt", f"1,1 {vals}"),
        ],
    )
    good = {(r.line_no, r.label_id, r.features[0], r.split) for r in parse_labeled_descriptors(lines).collect()}
    assert good == {(0, 2, 0.5, "train"), (1, 3, -1.0, "train")}
    bad = sorted(r.line_no for r in rejected_descriptor_lines(lines).collect())
    assert bad == [3, 4, 5, 6, 7]


def test_written_lines_read_back(spark, scratch):
    d = data_dir("sf0.01")
    out = f"{scratch}/desc"
    dp.run_write_descriptor_files(spark, d, out)
    back = spark.read.text(out).selectExpr("'train/x' AS file_name", "0 AS line_no", "value AS line")
    got = sorted((r.label_id, tuple(r.features)) for r in parse_labeled_descriptors(back).collect())
    src = dp.parse_labeled_descriptors(spark, d).where("split = 'train'")
    want = sorted((r.label_id, tuple(r.features)) for r in src.collect())
    assert got == want
    sample = dp.write_descriptor_files(spark, d).first().line
    assert sample.endswith(" ") and "," in sample


def test_histograms_sum_to_one(spark):
    h = dp.word_histograms(spark, data_dir("sf0.01")).collect()
    for r in h:
        if r.n_descriptors > 0:
            assert abs(sum(r.features) - 1.0) < 1e-9
        else:
            assert sum(r.features) == 0


def test_approx_within_bound(spark):
    d = data_dir("sf0.01")
    exact = {(r.file_name, r.line_no): r.dist2 for r in dp.assign_words(spark, d).collect()}
    approx = dp.approx_assign_words(spark, d).collect()
    assert len(approx) == len(exact)
    ok = sum(1 for r in approx if r.dist2 <= 1.05 * exact[(r.file_name, r.line_no)] + 1e-9)
    assert ok >= 0.99 * len(approx)
    assert all(0 <= r.word < 400 for r in approx)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (dp.descriptor_quarantine, dp.DESCRIPTOR_QUARANTINE_SQL),
        (dp.classify_words_naive_bayes, dp.CLASSIFY_WORDS_NAIVE_BAYES_SQL),
    ],
    ids=["descriptor_quarantine", "classify_words_naive_bayes"],
)
def test_more_descriptor_queries_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def test_grid_search_marks_one_best(spark, scratch):
    grid = [(4, "sqrt", "gini", 3), (5, "all", "entropy", 4), (4, "log2", "gini", 5)]
    rows = dp.tune_random_forest(spark, data_dir("sf0.01"), model_dir=f"{scratch}/best", grid=grid).collect()
    assert [r.grid_pos for r in sorted(rows, key=lambda r: r.grid_pos)] == [0, 1, 2]
    assert sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.error, r.grid_pos))
    assert best.chosen and all(0 <= r.error <= 1 for r in rows)
    assert len(dp.FOREST_GRID) == 224 and dp.FOREST_GRID[0] == (4, "all", "gini", 3)


def test_vocabulary_rejects_bad_lines(spark):
    from lumen.sources.descriptors import read_vocabulary

    good = " ".join(["1.5"] * 128)
    ok = _lines(spark, [("v.txt", good), ("v.txt", good)])
    assert read_vocabulary(ok, "v.txt").count() == 2
    bad = _lines(spark, [("v.txt", good), ("v.txt", " ".join(["nan"] * 128))])
    with pytest.raises(ValueError):
        read_vocabulary(bad, "v.txt")
    gap = spark.createDataFrame([Row(file_name="v.txt", line_no=i, line=good) for i in (0, 2)])
    with pytest.raises(ValueError):
        read_vocabulary(gap, "v.txt")


@pytest.mark.parametrize("fn", [dp.fit_decision_tree, dp.fit_random_forest], ids=["tree", "forest"])
def test_vote_classifiers_beat_bound(spark, fn):
    rows = fn(spark, data_dir("sf0.1")).collect()
    assert rows
    train_labels = {r.label_id for r in dp.parse_labeled_descriptors(spark, data_dir("sf0.1")).where("split = 'train'").collect()}
    assert {r.prediction for r in rows} <= train_labels
    acc = sum(r.prediction == r.label_id for r in rows) / len(rows)
    assert acc >= 0.4, acc
