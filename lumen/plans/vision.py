"""Whole image jobs: augmentation, keypoint tables, bag-of-visual-words
classification from images, model store round trip and reusable stages."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lumen.functions.hashing import stable_split_of
from lumen.operators.aggregates import accuracy, confusion_matrix
from lumen.operators.augment import augment
from lumen.operators.images import decoded
from lumen.operators.keypoints import dense_keypoints, extract
from lumen.operators.model_store import classify, load_model, save_model
from lumen.operators.models import fit_forest, fit_naive_bayes, fit_tree, naive_bayes_head, tree_predict
from lumen.operators.nearest import assign_words, share_centers
from lumen.operators.partitioning import spread
from lumen.plans.corpus import labelled_corpus
from lumen.plans.descriptors import histograms_from_words
from lumen.plans.digits import MODEL_ID as DIGIT_MODEL, _split_digits, labels_of
from lumen.session import fresh_dir, read_table


def _photos(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "image_files")
    img = decoded(labelled_corpus(files, keep=("content",)), keep=("path", "label"))
    return img.where("is_valid").withColumn("split", stable_split_of(F.col("path"), 10.0, 10.0))


def augment_images(spark: SparkSession, data_dir: str, copies: int = 2, size: int = 24, seed: int = 17) -> DataFrame:
    """Distorted copies (scale, crop, flip, brightness) of every training photo."""
    train = _photos(spark, data_dir).where(F.col("split") == "training")
    return augment(train, copies=copies, size=size, seed=seed)


def extract_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keypoint table (corner peaks with orientation-histogram descriptors) of every decodable image."""
    files = read_table(spark, data_dir, "image_files").select("path", "content")
    return extract(decoded(files).where("is_valid"))


def classify_by_words(
    spark: SparkSession,
    data_dir: str,
    classifier: str = "bayes",
    k: int = 400,
    max_iter: int = 20,
    seed: int = 1,
    model_dir: str | None = None,
) -> DataFrame:
    """Bag-of-visual-words classification of the photo corpus from its pixels.

    Dense descriptors of every photo; a k-means vocabulary fitted on the
    training photos' descriptors; word histograms; a naive Bayes model, a tree
    or a forest fitted on training photos; predictions for testing photos.
    ``model_dir`` gets the vocabulary, the class names and the classifier.
    """
    photos = _photos(spark, data_dir).persist()
    # Spark takes descriptors for small and would send all of them through the driver to join them.
    about = photos.select("path", "label", "split").hint("merge")
    kp = extract(photos, lambda g: dense_keypoints(g)).join(about, "path")
    kp = kp.select("path", "label", "split", F.col("descriptor").cast("array<double>").alias("features")).persist()
    train_kp = spread(kp.where(F.col("split") == "training").select(array_to_vector("features").alias("fv")))
    model = KMeans(featuresCol="fv", k=k, maxIter=max_iter, seed=seed).fit(train_kp)
    vocab = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "word int, center array<double>"
    )
    centers = share_centers(vocab)
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc").fit(photos)
    ids = indexer.transform(photos.select("path", "label", "split")).select("path", "split", F.col("y").cast("int").alias("label_id"))
    words = assign_words(kp.join(ids.select("path", "label_id").hint("merge"), "path").withColumnRenamed("path", "file_name"),
                         centers, keep=["file_name", "label_id"])
    files = ids.select(F.col("path").alias("file_name"))
    hist = histograms_from_words(words, files, len(centers)).drop("split").join(
        ids.select(F.col("path").alias("file_name"), "split"), "file_name"
    ).where(F.col("n_descriptors") > 0)
    train = hist.where(F.col("split") == "training")
    test = hist.where(F.col("split") == "testing")
    if classifier == "bayes":
        fitted = naive_bayes_head(fit_naive_bayes(train))
        pred = classify(fitted, test, ["file_name"])
    elif classifier == "tree":
        fitted = fit_tree(train, max_depth=5, max_bins=32)
        pred = tree_predict(fitted, test, keep=["file_name"])
    else:
        fitted = fit_forest(train, num_trees=10, max_depth=6, max_bins=100)
        pred = tree_predict(fitted, test, keep=["file_name"])
    if model_dir:
        vocab.write.parquet(f"{model_dir}/vocabulary")
        labels = spark.createDataFrame(list(enumerate(indexer.labels)), "class_id int, label string")
        save_model(spark, fitted, labels, f"{model_dir}/classifier", version="1")
    back = IndexToString(inputCol="_p", outputCol="prediction", labels=indexer.labels)
    pred = back.transform(pred.withColumn("_p", F.col("prediction").cast("double")).drop("prediction"))
    return pred.join(photos.select(F.col("path").alias("file_name"), "label"), "file_name").select(
        F.col("file_name").alias("path"), "label", "prediction"
    )


def run_classify_by_words(spark: SparkSession, data_dir: str, out_dir: str, classifier: str = "bayes", k: int = 400) -> dict:
    """Save the model, the predictions and their confusion matrix by class name; report accuracy."""
    classify_by_words(spark, data_dir, classifier, k, model_dir=f"{out_dir}/model").write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    classes = load_model(spark, f"{out_dir}/model/classifier").labels.select(F.col("label").alias("class_id"))
    matrix = confusion_matrix(predictions, classes, label="label")
    matrix.withColumnRenamed("label_id", "label").write.parquet(f"{out_dir}/confusion")
    return accuracy(predictions, label="label").first().asDict()


def model_store_roundtrip(spark: SparkSession, data_dir: str, version: str = "1") -> DataFrame:
    """Fit a digit softmax model, save it with its label list and version,
    reload everything and score the testing images with both copies."""
    d = _split_digits(spark, data_dir).where(F.col("label_id").isNotNull())
    train = d.where(F.col("split") == "training").select(
        F.col("label_id").cast("double").alias("label"), array_to_vector("x").alias("features")
    )
    model = LogisticRegression(family="multinomial", regParam=0.0, maxIter=100, tol=1e-9).fit(train)
    root = fresh_dir(spark, "model-store")
    save_model(spark, model, labels_of(spark, data_dir, DIGIT_MODEL), root, version)
    stored = load_model(spark, root)
    test = d.where(F.col("split") == "testing").select("path", array_to_vector("x").alias("features"))
    a = model.setPredictionCol("p1").transform(test).select("path", "features", F.col("p1").cast("int").alias("prediction"))
    b = stored.model.setPredictionCol("p2").transform(a).select(
        "path", "prediction", F.col("p2").cast("int").alias("reloaded_prediction")
    )
    names = stored.labels.select(F.col("class_id").alias("prediction"), F.col("label").alias("predicted_label"))
    return b.join(names, "prediction", "left").select(
        "path", "prediction", "reloaded_prediction", "predicted_label", F.lit(stored.version).alias("version")
    )


# ---------------------------------------------------------------- reusable stages

def fingerprint(name: str, params: dict) -> str:
    return hashlib.sha1(json.dumps({"stage": name, "params": params}, sort_keys=True, default=str).encode()).hexdigest()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def materialize(spark: SparkSession, path: str, name: str, params: dict, build) -> tuple[DataFrame, bool]:
    """Reuse the table under ``path`` that was built from the same stage name and
    parameters; otherwise build and save it.

    Returns the table and whether it was reused.  Each build gets a folder of
    its own.  A note with the stage's fingerprint, written after the table,
    names that folder, so a half-written table is never mistaken for a
    finished one and nothing is overwritten.
    """
    note = f"{path}/_stage-{fingerprint(name, params)}"
    if _exists(spark, f"{note}/_SUCCESS"):
        return spark.read.parquet(spark.read.json(note).first()["folder"]), True
    folder = f"{path}/{uuid.uuid4().hex[:12]}"
    build().write.parquet(folder)
    spark.createDataFrame([(folder,)], "folder string").write.json(note)
    return spark.read.parquet(folder), False


def reuse_stage_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the descriptor files as a saved stage, then show that a rerun with
    the same parameters reuses it and a changed parameter rebuilds it."""
    from lumen.plans.descriptors import parse_labeled_descriptors as parse

    path = f"{fresh_dir(spark, 'stage')}/descriptors"
    params = {"data_dir": data_dir, "dim": 128}
    _, first = materialize(spark, path, "parse_labeled_descriptors", params, lambda: parse(spark, data_dir))
    _, second = materialize(spark, path, "parse_labeled_descriptors", params, lambda: parse(spark, data_dir))
    table, third = materialize(
        spark, path, "parse_labeled_descriptors", {**params, "revision": 2}, lambda: parse(spark, data_dir)
    )
    runs = F.array(F.lit(first), F.lit(second), F.lit(third))
    return table.withColumn("reused_by_run", runs)
