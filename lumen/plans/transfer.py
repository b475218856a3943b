"""Transfer learning followed step by step: a softmax head on embeddings, with its metrics as it learns."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.hashing import stable_split_of
from lumen.operators.augment import augment
from lumen.operators.embedding import embed, embed_pixels
from lumen.operators.images import decoded
from lumen.operators.model_store import classify, save_model
from lumen.operators.models import LinearHead
from lumen.operators.training import evaluate, train_softmax
from lumen.plans.corpus import census, labelled_corpus
from lumen.plans.embeddings import usable_embeddings
from lumen.session import fresh_dir, read_table

STEPS = 100
EVERY = 10
METRICS = ("cross_entropy", "accuracy")
LOG = "run_id string, split string, step int, metric string, n bigint, value double"


@dataclass
class TrainedHead:
    """A softmax head over ``labels``, and its metrics by ``(split, step, metric)`` with the rows of each split."""

    head: LinearHead
    labels: list[str]
    log: dict[tuple[str, int, str], float]
    sizes: dict[str, int]
    steps: int

    def rows(self, run_id: str) -> list[tuple]:
        """One row for each split, step and metric that is due; the value is null for a split without rows."""
        last = self.steps - 1
        due = [(split, step) for split in ("training", "validation") for step in sorted({*range(0, last, EVERY), last})]
        value = lambda *key: self.log.get(key) if self.sizes[key[0]] else None
        return [(run_id, split, step, m, self.sizes[split], value(split, step, m)) for split, step in [*due, ("testing", last)] for m in METRICS]


def train_head(rows: DataFrame, steps: int = STEPS) -> TrainedHead:
    """Fit a head on the 'training' rows of ``label, split, embedding`` by full gradient steps.

    Training and validation rows are measured at every tenth step and the last, testing rows at the last.  Rows whose
    label never occurs in training take no part.
    """
    labels = sorted(r[0] for r in rows.where("split = 'training'").select("label").distinct().collect())
    mean, scale = np.zeros(0), 1.0
    if labels:
        vectors = rows.where("split = 'training'").select(array_to_vector("embedding").alias("v"))
        about = vectors.agg(Summarizer.metrics("mean", "variance").summary(F.col("v")).alias("s")).first().s
        # Centred and scaled to a mean square of 1, embeddings of any network learn well at one rate.
        mean, scale = about["mean"].toArray(), float(np.sqrt(about["variance"].toArray().sum())) or 1.0
    y = F.array_position(F.array(*[F.lit(x) for x in labels]).cast("array<string>"), F.col("label")) - 1
    centred = F.transform(F.arrays_zip(F.col("embedding").alias("e"), F.lit(mean.tolist()).cast("array<double>").alias("m")), lambda p: ((p["e"] - p["m"]) / scale).cast("float"))
    known = rows.select("split", centred.alias("x"), y.cast("int").alias("y")).where("y >= 0").persist()
    sizes = {split: known.where(F.col("split") == split).count() for split in ("training", "validation", "testing")}
    frames = {split: known.where(F.col("split") == split).select("x", "y") for split in sizes}
    run = train_softmax(frames["training"], len(labels), len(mean), steps, rate=4.0, evaluate_on={s: frames[s] for s in ("training", "validation")}, every=EVERY)
    log = {(split, step, metric): value for split, step, metric, value in run.log}
    for metric, value in zip(METRICS, evaluate(frames["testing"], run.weights, run.bias), strict=False):
        log["testing", steps - 1, metric] = value
    known.unpersist()
    weights = run.weights / scale
    head = LinearHead(np.arange(len(labels)), weights, run.bias - weights @ mean)
    return TrainedHead(head, labels, log, sizes, steps)


def run_transfer_report(rows: DataFrame, log_dir: str, run_id: str | None = None, steps: int = STEPS) -> DataFrame:
    """Train a head on ``rows`` and append its metrics to the log table in ``log_dir``."""
    spark = rows.sparkSession
    report = spark.createDataFrame(train_head(rows, steps).rows(run_id or uuid.uuid4().hex), LOG)
    report.write.mode("append").parquet(log_dir)
    return report


def transfer_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a head on the cached embeddings of the photo corpus learns, by step."""
    return run_transfer_report(usable_embeddings(spark, data_dir), fresh_dir(spark, "training-log"))


def embedded_copies(photos: DataFrame, network, copies: int = 2, seed: int = 17) -> DataFrame:
    """``path, label, split, embedding`` of distorted copies of the training photos and of all other photos as they are."""
    # Spark takes embeddings for small and would send all of them through the driver to join them.
    about = photos.select("path", "label", "split").hint("merge")
    distorted = augment(photos.where("split = 'training'"), copies=copies, size=network.input_shape[0], seed=seed)
    learned = embed_pixels(distorted, network).join(about, "path").select("path", "label", "split", "embedding")
    untouched = embed(photos.where("split != 'training'"), network).join(about, "path").select(*learned.columns)
    return learned.unionByName(untouched)


def learn_from_copies(spark: SparkSession, data_dir: str, network, out_dir: str, copies: int = 2, seed: int = 17) -> DataFrame:
    """Train a head on distorted copies of the training photos and predict the untouched test photos.

    ``network`` embeds copies and photos (see :mod:`lumen.operators.embedding`); the cache is not used.  ``out_dir``
    gets the head with its labels and the metrics by step.  Returns ``path, label, prediction``.
    """
    files = read_table(spark, data_dir, "image_files")
    census(labelled_corpus(files))
    photos = decoded(labelled_corpus(files, keep=("content",)), keep=("path", "label")).where("is_valid")
    photos = photos.withColumn("split", stable_split_of(F.col("path"), 10.0, 10.0))
    embedded_copies(photos, network, copies, seed).write.parquet(f"{out_dir}/embeddings")
    rows = spark.read.parquet(f"{out_dir}/embeddings")
    trained = train_head(rows)
    spark.createDataFrame(trained.rows("distorted"), LOG).write.parquet(f"{out_dir}/log")
    names = spark.createDataFrame(list(enumerate(trained.labels)), "class_id int, label string")
    save_model(spark, trained.head, names, f"{out_dir}/head", version="1")
    found = classify(trained.head, rows.where("split = 'testing'"), ["path", "label"], "embedding")
    return found.select("path", "label", F.element_at(F.array(*[F.lit(x) for x in trained.labels]), F.col("prediction") + 1).alias("prediction"))
