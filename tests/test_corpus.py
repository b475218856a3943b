import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from lumen.operators.numbering import number_rows
from lumen.plans import corpus
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL_CASES = [
    (corpus.list_image_corpus, corpus.LIST_IMAGE_CORPUS_SQL),
    (corpus.normalize_class_labels, corpus.NORMALIZE_CLASS_LABELS_SQL),
    (corpus.class_census, corpus.CLASS_CENSUS_SQL),
    (corpus.stable_split, corpus.STABLE_SPLIT_SQL),
    (corpus.number_within_class, corpus.NUMBER_WITHIN_CLASS_SQL),
    (corpus.holdout_split, corpus.HOLDOUT_SPLIT_SQL),
    (corpus.one_hot_labels, corpus.ONE_HOT_LABELS_SQL),
    (corpus.build_tag_requests, corpus.BUILD_TAG_REQUESTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[f.__name__ for f, _ in SQL_CASES])
def test_corpus_queries_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def test_label_examples(spark):
    df = spark.createDataFrame([Row(d="Kites!!"), Row(d="café_signs"), Row(d="Hot_Dogs!!"), Row(d="TEA CUPS")])
    got = [r[0] for r in df.select(corpus.class_label(F.col("d"))).collect()]
    assert got == ["kites ", "caf signs", "hot dogs ", "tea cups"]


def test_number_rows_with_hot_group(spark):
    rows = [Row(g="hot", k=f"{i:05d}") for i in range(3000)] + [Row(g=f"c{i % 7}", k=f"x{i}") for i in range(200)]
    df = spark.createDataFrame(rows)
    got = number_rows(df, ["g"], ["k"], out="seq", size_col="size", partitions=6).collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append((r.k, r.seq, r.size))
    for g, items in by.items():
        items.sort()
        assert [s for _, s, _ in items] == list(range(len(items)))
        assert {z for _, _, z in items} == {len(items)}


def test_shuffle_batches_laws(spark):
    d = data_dir("sf0.1")
    rows = corpus.shuffle_batches(spark, d, size=100).collect()
    n = len(rows)
    assert sorted(r.pos for r in rows) == list(range(n))
    sizes = {}
    for r in rows:
        if r.batch_no is not None:
            sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert len(sizes) == n // 100 and set(sizes.values()) <= {100}
    other = {r.path: r.pos for r in corpus.shuffle_batches(spark, d, size=100, epoch=1).collect()}
    assert other != {r.path: r.pos for r in rows}


def test_balanced_sample_bounds(spark):
    d = data_dir("sf0.1")
    n = 1000
    rows = corpus.balanced_sample(spark, d, n=n).collect()
    assert sorted(r.draw_no for r in rows) == list(range(n))
    labels = {}
    for r in rows:
        labels[r.label] = labels.get(r.label, 0) + 1
    c = len(labels)
    for v in labels.values():
        assert abs(v - n / c) <= 4 * math.sqrt(n / c)
    pool = corpus.stable_split(spark, d).where("split = 'training'")
    sizes = {}
    for r in pool.collect():
        sizes[r.label] = sizes.get(r.label, 0) + 1
    per_file = {}
    for r in rows:
        per_file[(r.label, r.path)] = per_file.get((r.label, r.path), 0) + 1
    for (label, _), k in per_file.items():
        assert k <= 6 + 4 * (n / c) / sizes[label]
    everything = corpus.sample_balanced(pool, -1, 5).collect()
    assert sorted(r.draw_no for r in everything) == list(range(pool.count()))
    assert [r.path for r in sorted(everything, key=lambda r: r.draw_no)] == sorted(r.path for r in pool.collect())


def test_census_requires_two_labels(spark):
    df = spark.createDataFrame([Row(path="a", label="only")])
    with pytest.raises(ValueError):
        corpus.census(df)


def test_number_rows_is_exact_on_many_rows_without_exchange_reuse(spark):
    """Positions stay unique when Spark computes numbering and offsets apart."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(2_000_000).select(F.sha1(F.col("id").cast("string")).alias("k"), (F.col("id") * 3).alias("extra"))
        got = number_rows(df, [], ["k"], out="seq").agg(F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()
        assert tuple(got) == (2_000_000, 0, 1_999_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
