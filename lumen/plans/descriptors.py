"""Labelled-descriptor jobs: parsing, visual words, naive Bayes, trees and votes.

Descriptor files (``train/…``, ``test/…``) hold one 128-value descriptor per
line with the object's class label; ``vocab/centres-400.txt`` holds the visual
vocabulary.  Classification by vote labels each test descriptor and then lets
the descriptors of one test image vote for the image's class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.vectors import abs_elements
from lumen.operators.aggregates import accuracy, confusion_matrix
from lumen.operators.forest_search import errors_by_size
from lumen.operators.model_store import classify, load_model, save_model
from lumen.operators.models import (
    TreeClassifier,
    fit_forest,
    fit_naive_bayes as fit_nb,
    fit_tree,
    forest_hard_vote,
    linear_scores,
    naive_bayes_head,
    predict_class,
    tree_predict,
)
from lumen.operators.nearest import assign_words as assign_nearest, share_centers
from lumen.operators.partitioning import spread
from lumen.operators.votes import majority, vote_counts, vote_shares as shares
from lumen.session import fresh_dir, read_table
from lumen.sources.descriptors import (
    format_vector_line,
    parse_labeled_descriptors as parse_descriptors,
    read_vocabulary as read_vocab,
    rejected_descriptor_lines,
)
from lumen.sources.records import write_lines

VOCAB_FILE = "vocab/centres-400.txt"
DIM = 128
VOCAB_SIZE = 400

TREE = {"impurity": "gini", "max_depth": 5, "max_bins": 32}
FOREST = {**TREE, "num_trees": 5, "subset": "auto", "seed": 7}
WORD_CLASSIFIERS = ("naive_bayes", "tree", "forest")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "descriptor_lines")


def parse_labeled_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``label,v1 … v128`` lines as ``file_name, line_no, split, label_id, features``."""
    return parse_descriptors(_lines(spark, data_dir), DIM)


def descriptor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank descriptor lines that do not parse."""
    return rejected_descriptor_lines(_lines(spark, data_dir), DIM)


def read_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visual-word centres: ``word`` (0-based line number), ``center``."""
    return read_vocab(_lines(spark, data_dir), VOCAB_FILE, DIM)


def abs_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptors with every element replaced by its absolute value."""
    d = parse_labeled_descriptors(spark, data_dir)
    return d.select("file_name", "line_no", "label_id", abs_elements(F.col("features")).alias("features"))


def descriptor_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per descriptor element with its 0-based position."""
    d = parse_labeled_descriptors(spark, data_dir)
    return d.select("file_name", "line_no", F.posexplode("features").alias("pos", "value"))


def pool_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of object-image and template descriptors, duplicates kept."""
    files = parse_labeled_descriptors(spark, data_dir).select(
        F.lit("file").alias("origin"), F.col("file_name").alias("item"), "features"
    )
    templates = read_table(spark, data_dir, "template_keypoints").select(
        F.lit("template").alias("origin"),
        F.col("template_id").cast("string").alias("item"),
        F.col("descriptor").cast("array<double>").alias("features"),
    )
    return files.unionByName(templates)


def write_descriptor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training descriptors as ``label,v1 v2 … `` lines (``label_id, line``)."""
    d = parse_labeled_descriptors(spark, data_dir).where(F.col("split") == "train")
    return d.select("label_id", format_vector_line(F.col("label_id"), F.col("features")).alias("line"))


def run_write_descriptor_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the training descriptor lines into one folder per label."""
    lines = write_descriptor_files(spark, data_dir)
    write_lines(lines, "line", out_dir, partition_by=["label_id"])
    return lines


def _assigned(spark: SparkSession, data_dir: str, approximate: bool, keep=("file_name", "line_no")) -> DataFrame:
    centers = share_centers(read_vocabulary(spark, data_dir))
    d = parse_labeled_descriptors(spark, data_dir)
    return assign_nearest(d, centers, keep=list(keep), approximate=approximate)


def assign_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest visual word of every descriptor by exact squared distance."""
    return _assigned(spark, data_dir, approximate=False)


def approx_assign_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest visual word from a shortlist found in single precision, then
    re-ranked exactly; ``dist2`` is the exact distance to the chosen word."""
    return _assigned(spark, data_dir, approximate=True)


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of descriptors and their summed squared distance to the nearest centre."""
    a = assign_words(spark, data_dir)
    return a.agg(F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("wssse"))


def histograms_from_words(assigned: DataFrame, files: DataFrame, k: int) -> DataFrame:
    """Word shares per file: ``file_name, split, label_id, n_descriptors, features``.

    ``files`` lists every file (``file_name``); files without descriptors get
    a zero vector.  Counts are combined per (file, word) first, so the per-file
    step gathers at most ``k`` entries.
    """
    per_word = assigned.groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("c"), F.min("label_id").alias("lab")
    )
    per_file = per_word.groupBy("file_name").agg(
        F.sum("c").alias("n"),
        F.min("lab").alias("label_id"),
        F.map_from_entries(F.collect_list(F.struct("word", "c"))).alias("m"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    feats = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: F.when(n > 0, F.coalesce(F.col("m")[j], F.lit(0)) / n).otherwise(F.lit(0.0)),
    )
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        F.substring_index("file_name", "/", 1).alias("split"),
        "label_id",
        n.alias("n_descriptors"),
        feats.alias("features"),
    )


def _descriptor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _lines(spark, data_dir)
        .where(F.col("file_name").startswith("train/") | F.col("file_name").startswith("test/"))
        .select("file_name")
        .distinct()
    )


def word_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-of-visual-words histogram of every object image file."""
    assigned = _assigned(spark, data_dir, approximate=False, keep=("file_name", "label_id"))
    return histograms_from_words(assigned, _descriptor_files(spark, data_dir), VOCAB_SIZE)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes (λ = 1) on absolute training descriptors: ``label_id, prior, theta``."""
    train = abs_features_with_split(spark, data_dir).where(F.col("split") == "train")
    return fit_nb(train)


def abs_features_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    d = parse_labeled_descriptors(spark, data_dir)
    return d.withColumn("features", abs_elements(F.col("features")))


def _nb_descriptor_predictions(spark: SparkSession, data_dir: str):
    d = abs_features_with_split(spark, data_dir)
    head = naive_bayes_head(fit_nb(d.where(F.col("split") == "train")))
    test = d.where(F.col("split") == "test")
    preds = test.select(
        "file_name", "label_id", predict_class(head, linear_scores(head, F.col("features"))).alias("prediction")
    )
    return preds, [int(c) for c in head.classes]


def _voted(preds: DataFrame, classes: list[int]) -> DataFrame:
    counted = vote_counts(preds, "file_name", classes)
    return counted.select("file_name", "label_id", "n", majority(F.col("votes"), classes).alias("prediction"))


def vote_classify_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test image takes the class most of its descriptors are predicted as."""
    preds, classes = _nb_descriptor_predictions(spark, data_dir)
    return _voted(preds, classes)


def vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each test image's descriptor predictions in each class."""
    preds, classes = _nb_descriptor_predictions(spark, data_dir)
    return shares(vote_counts(preds, "file_name", classes), "file_name", classes)


def vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test images whose vote equals their label, and the error rate."""
    return accuracy(vote_classify_naive_bayes(spark, data_dir))


def vote_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test images by actual and voted class, zero cells included."""
    preds, classes = _nb_descriptor_predictions(spark, data_dir)
    voted = _voted(preds, classes)
    spark_classes = spark.createDataFrame([(c,) for c in classes], "class_id int")
    all_classes = spark_classes.unionByName(voted.select(F.col("label_id").alias("class_id")))
    return confusion_matrix(voted, all_classes)


def classify_words_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes over word histograms: fit on training images, predict test images."""
    h = word_histograms(spark, data_dir).where(F.col("n_descriptors") > 0)
    return _classify_histograms(h, fit_nb(h.where(F.col("split") == "train")))


def _classify_histograms(histograms: DataFrame, model: DataFrame) -> DataFrame:
    head = naive_bayes_head(model)
    test = histograms.where(F.col("split") == "test")
    return test.select(
        "file_name", "label_id", predict_class(head, linear_scores(head, F.col("features"))).alias("prediction")
    )


def run_classify_words_naive_bayes(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Save the naive Bayes model, the predictions and their confusion matrix; report accuracy."""
    h = word_histograms(spark, data_dir).where(F.col("n_descriptors") > 0)
    fit_nb(h.where(F.col("split") == "train")).write.parquet(f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")
    _classify_histograms(h, model).write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    classes = model.select("label_id").union(predictions.select("label_id")).toDF("class_id")
    confusion_matrix(predictions, classes).write.parquet(f"{out_dir}/confusion")
    return accuracy(predictions).first().asDict()


def _save_classifier(spark: SparkSession, model, root: str) -> None:
    """Save a classifier of descriptor files, whose labels are the class numbers in the files."""
    labels = spark.createDataFrame([(int(c), str(c)) for c in model.classes], "class_id int, label string")
    save_model(spark, model, labels, root, version="1")


def fit_decision_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Decision tree (gini, depth 5, 32 bins) on raw descriptors, then a vote per test image.

    The tree is saved in ``model_dir``, by default a new folder in the shared one.
    """
    d = parse_labeled_descriptors(spark, data_dir)
    train = d.where(F.col("split") == "train")
    model = fit_tree(train, **TREE)
    _save_classifier(spark, model, model_dir or fresh_dir(spark, "tree"))
    preds = tree_predict(model, d.where(F.col("split") == "test"), keep=["file_name", "label_id"])
    return _voted(preds, model.classes).select("file_name", "label_id", "prediction")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-tree forest on absolute descriptors with a hard vote across trees,
    then a vote per test image."""
    d = abs_features_with_split(spark, data_dir)
    model = fit_forest(d.where(F.col("split") == "train"), **FOREST)
    preds = forest_hard_vote(model, d.where(F.col("split") == "test"), keep=["file_name", "label_id"])
    return _voted(preds, model.classes).select("file_name", "label_id", "prediction")


def classify_with_saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit naive Bayes, a tree and a forest on word histograms, save them, and classify the test images with the
    fitted and with the loaded models.

    The models lie below ``model_dir``, by default a new folder in the shared one, and are loaded by another session.
    """
    h = word_histograms(spark, data_dir).where(F.col("n_descriptors") > 0).persist()
    train, test = (h.where(F.col("split") == split).select("file_name", "label_id", "features") for split in ("train", "test"))
    root = model_dir or fresh_dir(spark, "classifiers")
    models = naive_bayes_head(fit_nb(train)), fit_tree(train, **TREE), fit_forest(train, **FOREST)
    found = []
    for name, model in zip(WORD_CLASSIFIERS, models, strict=True):
        _save_classifier(spark, model, f"{root}/{name}")
        loaded = load_model(spark.newSession(), f"{root}/{name}").model
        first = classify(model, test, ["file_name", "label_id", "features"]).withColumnRenamed("prediction", "fitted")
        both = classify(loaded, first, ["file_name", "label_id", "fitted"]).withColumnRenamed("prediction", "loaded")
        found.append(both.select(F.lit(name).alias("classifier"), "file_name", "label_id", "fitted", "loaded"))
    return reduce(DataFrame.unionByName, found)


def evaluate_classifiers(predictions: DataFrame, classes: DataFrame, names: Sequence[str], label: str = "label_id") -> DataFrame:
    """Confusion matrix over ``classes`` (``class_id``) and accuracy of each classifier in ``names``.

    ``predictions`` holds ``classifier``, the actual ``label`` and ``prediction``; accuracy is null without any.
    """
    matrices = [confusion_matrix(predictions.where(F.col("classifier") == name), classes, label).withColumn("classifier", F.lit(name)) for name in names]
    own = Window.partitionBy("classifier")
    right = F.sum(F.when(F.col("label_id") == F.col("prediction"), F.col("n")).otherwise(0)).over(own)
    return reduce(DataFrame.unionByName, matrices).select(
        "classifier", "label_id", "prediction", "n", F.try_divide(right.cast("double"), F.sum("n").over(own)).alias("accuracy")
    )


def evaluate_word_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the saved naive Bayes, tree and forest tell the test images apart by their visual words."""
    found = classify_with_saved_models(spark, data_dir).persist()
    used = word_histograms(spark, data_dir).where(F.col("n_descriptors") > 0)
    predictions = found.withColumnRenamed("loaded", "prediction")
    return evaluate_classifiers(predictions, used.select(F.col("label_id").alias("class_id")), WORD_CLASSIFIERS)


FOREST_GRID = [
    (trees, subset, impurity, depth)
    for trees in range(4, 11)
    for subset in ("all", "sqrt", "log2", "onethird")
    for impurity in ("gini", "entropy")
    for depth in range(3, 7)
]


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rows_per_partition: int = 50_000,
    grid: list[tuple[int, str, str, int]] | None = None,
) -> DataFrame:
    """Test error of every forest setting on word histograms, the best marked
    ``chosen`` (lowest error, then lowest grid position).

    The chosen setting is fitted again on the training rows and saved in ``model_dir``, by default a new folder in the
    shared one.  Settings that differ in their number of trees or depth only share one fit.
    """
    grid = grid or FOREST_GRID
    h = word_histograms(spark, data_dir).where(F.col("n_descriptors") > 0)
    # One histogram row per image: size the partitions by row count so that
    # small fits are not dominated by near-empty tasks.
    h = h.repartition(max(1, math.ceil(h.count() / rows_per_partition))).persist()
    train = h.where(F.col("split") == "train")
    test = h.where(F.col("split") == "test")
    trees, deepest = max(g[0] for g in grid), max(g[3] for g in grid)

    def fit(num_trees: int, subset: str, impurity: str, depth: int) -> TreeClassifier:
        return fit_forest(train, num_trees=num_trees, subset=subset, impurity=impurity, max_depth=depth, max_bins=100, seed=1)

    errors = {kind: errors_by_size(fit(trees, *kind, deepest), test, deepest) for kind in dict.fromkeys(g[1:3] for g in grid)}
    rows = [(k, *g, None if errors[g[1:3]] is None else float(errors[g[1:3]][g[0] - 1, g[3]])) for k, g in enumerate(grid)]
    best = min((r for r in rows if r[5] is not None), key=lambda r: (r[5], r[0]), default=None)
    if best is not None:
        _save_classifier(spark, fit(*best[1:5]), model_dir or fresh_dir(spark, "forest"))
    h.unpersist()
    return spark.createDataFrame(
        [(*r, r == best) for r in rows],
        "grid_pos int, num_trees int, subset string, impurity string, max_depth int, error double, chosen boolean",
    )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, k: int = VOCAB_SIZE, max_iter: int = 20, seed: int = 1
) -> DataFrame:
    """K-means vocabulary over all pooled descriptors: ``word, center``.

    With fewer distinct descriptors than ``k``, k-means returns fewer centres.
    """
    pool = spread(pool_descriptors(spark, data_dir).select(array_to_vector("features").alias("fv"))).persist()
    km = KMeans(featuresCol="fv", k=k, maxIter=max_iter, seed=seed)
    model = km.fit(pool)
    pool.unpersist()
    centers = model.clusterCenters()
    return spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "word int, center array<double>"
    )


def run_classify_by_vote(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The whole vote job with naive Bayes: predictions, accuracy, confusion matrix."""
    preds, classes = _nb_descriptor_predictions(spark, data_dir)
    _voted(preds, classes).write.parquet(f"{out_dir}/predictions")
    voted = spark.read.parquet(f"{out_dir}/predictions")
    known = spark.createDataFrame([(c,) for c in classes], "class_id int")
    confusion_matrix(voted, known.union(voted.select("label_id"))).write.parquet(f"{out_dir}/confusion")
    return accuracy(voted).first().asDict()


# Reference SQL (DuckDB).  NUMBER mirrors the parser's decimal-number pattern.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

VALID_DESCRIPTORS_SQL = rf"""
WITH l AS (
  SELECT file_name, line_no, rtrim(line) AS s FROM descriptor_lines
  WHERE starts_with(file_name, 'train/') OR starts_with(file_name, 'test/')
), p AS (
  SELECT file_name, line_no, split_part(file_name, '/', 1) AS split,
    CASE WHEN strpos(s, ',') > 0 THEN substr(s, 1, strpos(s, ',') - 1) END AS lab,
    CASE WHEN strpos(s, ',') > 0 THEN substr(s, strpos(s, ',') + 1) END AS vals
  FROM l WHERE s <> ''
), q AS (
  SELECT *, TRY_CAST(lab AS DOUBLE) AS labd,
    list_transform(string_split(vals, ' '), lambda x: TRY_CAST(x AS DOUBLE)) AS f
  FROM p
)
SELECT file_name, line_no, split, labd::INTEGER AS label_id, f AS features FROM q
WHERE regexp_full_match(lab, '{_NUMBER}') AND labd = floor(labd) AND labd BETWEEN 0 AND 2147483647
  AND regexp_full_match(vals, '(?:{_NUMBER} ){{127}}{_NUMBER}')
  AND list_bool_and(list_transform(f, lambda x: isfinite(x)))
"""

PARSE_LABELED_DESCRIPTORS_SQL = VALID_DESCRIPTORS_SQL

READ_VOCABULARY_SQL = f"""
SELECT line_no AS word, list_transform(string_split(trim(line), ' '), lambda x: x::DOUBLE) AS center
FROM descriptor_lines WHERE file_name = '{VOCAB_FILE}'
"""

ABS_FEATURES_SQL = f"""
SELECT file_name, line_no, label_id, list_transform(features, lambda x: abs(x) + 0.0) AS features
FROM ({VALID_DESCRIPTORS_SQL})
"""

DESCRIPTOR_VALUES_LONG_SQL = f"""
SELECT file_name, line_no, (generate_subscripts(features, 1) - 1)::INTEGER AS pos, unnest(features) AS value
FROM ({VALID_DESCRIPTORS_SQL})
"""

POOL_DESCRIPTORS_SQL = f"""
SELECT 'file' AS origin, file_name AS item, features FROM ({VALID_DESCRIPTORS_SQL})
UNION ALL
SELECT 'template' AS origin, template_id::VARCHAR AS item, descriptor::DOUBLE[] AS features FROM template_keypoints
"""

_DIST_SQL = f"""
WITH d AS ({VALID_DESCRIPTORS_SQL}), c AS ({READ_VOCABULARY_SQL}),
dist AS (
  SELECT d.file_name, d.line_no, d.label_id, c.word,
    list_sum(list_transform(d.features, lambda x, i: (x - c.center[i]) * (x - c.center[i]))) AS dist2
  FROM d, c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY dist2, word) AS rn FROM dist
)
SELECT file_name, line_no, label_id, word, dist2 FROM ranked WHERE rn = 1
"""

ASSIGN_WORDS_SQL = f"SELECT file_name, line_no, word, dist2 FROM ({_DIST_SQL})"

CLUSTERING_COST_SQL = f"SELECT count(*)::BIGINT AS n, sum(dist2) AS wssse FROM ({_DIST_SQL})"

WORD_HISTOGRAMS_SQL = f"""
WITH a AS ({_DIST_SQL}),
files AS (
  SELECT DISTINCT file_name FROM descriptor_lines
  WHERE starts_with(file_name, 'train/') OR starts_with(file_name, 'test/')
),
per AS (SELECT file_name, count(*) AS n, min(label_id) AS label_id FROM a GROUP BY file_name),
grid AS (SELECT f.file_name, w.word FROM files f, range(0, {VOCAB_SIZE}) w(word)),
cnt AS (SELECT file_name, word, count(*) AS c FROM a GROUP BY file_name, word)
SELECT g.file_name, split_part(g.file_name, '/', 1) AS split, any_value(per.label_id) AS label_id,
  coalesce(any_value(per.n), 0)::BIGINT AS n_descriptors,
  list(CASE WHEN coalesce(per.n, 0) > 0 THEN coalesce(cnt.c, 0) / per.n ELSE 0.0 END ORDER BY g.word) AS features
FROM grid g LEFT JOIN per USING (file_name) LEFT JOIN cnt USING (file_name, word)
GROUP BY g.file_name
"""

_ABS_TRAIN_SQL = f"""
SELECT file_name, line_no, split, label_id, list_transform(features, lambda x: abs(x) + 0.0) AS features
FROM ({VALID_DESCRIPTORS_SQL})
"""

FIT_NAIVE_BAYES_SQL = f"""
WITH t AS (SELECT * FROM ({_ABS_TRAIN_SQL}) WHERE split = 'train'),
e AS (SELECT label_id, generate_subscripts(features, 1) AS j, unnest(features) AS v FROM t),
s AS (SELECT label_id, j, sum(v) AS s FROM e GROUP BY label_id, j),
tot AS (SELECT label_id, sum(s) AS total, count(*) AS d FROM s GROUP BY label_id),
nc AS (SELECT label_id, count(*) AS n_c FROM t GROUP BY label_id),
g AS (SELECT sum(n_c) AS n_all, count(*) AS k FROM nc)
SELECT nc.label_id, ln(nc.n_c + 1.0) - ln(g.n_all + g.k * 1.0) AS prior,
  (SELECT list(ln(s.s + 1.0) - ln(tot.total + tot.d * 1.0) ORDER BY s.j) FROM s, tot
   WHERE s.label_id = nc.label_id AND tot.label_id = nc.label_id) AS theta
FROM nc, g
"""

_NB_PRED_SQL = f"""
WITH m AS ({FIT_NAIVE_BAYES_SQL}),
t AS (SELECT * FROM ({_ABS_TRAIN_SQL}) WHERE split = 'test'),
sc AS (SELECT t.file_name, t.line_no, t.label_id, m.label_id AS c,
         m.prior + list_sum(list_transform(t.features, lambda x, i: x * m.theta[i])) AS score
       FROM t, m),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY score DESC, c) AS rn FROM sc)
SELECT file_name, line_no, label_id, c AS prediction FROM r WHERE rn = 1
"""

_VOTES_SQL = f"""
WITH p AS ({_NB_PRED_SQL}),
v AS (SELECT file_name, prediction, count(*) AS votes FROM p GROUP BY file_name, prediction),
f AS (SELECT file_name, min(label_id) AS label_id, count(*) AS n FROM p GROUP BY file_name),
w AS (SELECT file_name, prediction, row_number() OVER (PARTITION BY file_name ORDER BY votes DESC, prediction DESC) AS rn FROM v)
SELECT f.file_name, f.label_id, f.n::BIGINT AS n, w.prediction FROM f JOIN w USING (file_name) WHERE w.rn = 1
"""

VOTE_CLASSIFY_NAIVE_BAYES_SQL = _VOTES_SQL

VOTE_ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS n, avg(CASE WHEN prediction = label_id THEN 1.0 ELSE 0.0 END) AS accuracy,
  1.0 - avg(CASE WHEN prediction = label_id THEN 1.0 ELSE 0.0 END) AS error
FROM ({_VOTES_SQL})
"""

VOTE_SHARES_SQL = f"""
WITH p AS ({_NB_PRED_SQL}),
cls AS (SELECT DISTINCT label_id AS class_id FROM ({_ABS_TRAIN_SQL}) WHERE split = 'train'),
f AS (SELECT file_name, count(*) AS n FROM p GROUP BY file_name),
v AS (SELECT file_name, prediction, count(*) AS votes FROM p GROUP BY file_name, prediction)
SELECT f.file_name, cls.class_id, coalesce(v.votes, 0)::BIGINT AS votes, coalesce(v.votes, 0) * 100.0 / f.n AS pct
FROM f CROSS JOIN cls LEFT JOIN v ON v.file_name = f.file_name AND v.prediction = cls.class_id
"""

VOTE_CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_VOTES_SQL}),
cls AS (
  SELECT DISTINCT label_id AS c FROM ({_ABS_TRAIN_SQL}) WHERE split = 'train'
  UNION SELECT label_id FROM r
),
cnt AS (SELECT label_id, prediction, count(*) AS n FROM r GROUP BY label_id, prediction)
SELECT a.c AS label_id, b.c AS prediction, coalesce(cnt.n, 0)::BIGINT AS n
FROM cls a CROSS JOIN cls b LEFT JOIN cnt ON cnt.label_id = a.c AND cnt.prediction = b.c
"""

DESCRIPTOR_QUARANTINE_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line FROM descriptor_lines
  WHERE (starts_with(file_name, 'train/') OR starts_with(file_name, 'test/')) AND rtrim(line) <> ''
)
SELECT l.file_name, l.line_no, l.line FROM l
ANTI JOIN ({VALID_DESCRIPTORS_SQL}) v ON v.file_name = l.file_name AND v.line_no = l.line_no
"""

CLASSIFY_WORDS_NAIVE_BAYES_SQL = f"""
WITH hh AS (SELECT * FROM ({WORD_HISTOGRAMS_SQL}) WHERE n_descriptors > 0),
t AS (SELECT * FROM hh WHERE split = 'train'),
e AS (SELECT label_id, generate_subscripts(features, 1) AS j, unnest(features) AS v FROM t),
s AS (SELECT label_id, j, sum(v) AS s FROM e GROUP BY label_id, j),
tot AS (SELECT label_id, sum(s) AS total FROM s GROUP BY label_id),
nc AS (SELECT label_id, count(*) AS n_c FROM t GROUP BY label_id),
g AS (SELECT sum(n_c) AS n_all, count(*) AS k FROM nc),
th AS (
  SELECT s.label_id, list(ln(s.s + 1.0) - ln(tot.total + {VOCAB_SIZE}.0) ORDER BY s.j) AS theta
  FROM s JOIN tot USING (label_id) GROUP BY s.label_id
),
m AS (SELECT nc.label_id, ln(nc.n_c + 1.0) - ln(g.n_all + g.k * 1.0) AS prior, th.theta FROM nc, g, th WHERE th.label_id = nc.label_id),
sc AS (
  SELECT x.file_name, x.label_id, m.label_id AS c,
    m.prior + list_sum(list_transform(x.features, lambda v, i: v * m.theta[i])) AS score
  FROM hh x, m WHERE x.split = 'test'
),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, c) AS rn FROM sc)
SELECT file_name, label_id, c AS prediction FROM r WHERE rn = 1
"""
