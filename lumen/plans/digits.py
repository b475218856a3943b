"""Handwritten-digit jobs: scoring with a fixed head, evaluation and training.

Digit images are ``corpus/digits/<d>/<file>`` (the folder is the class).  A
usable image decodes to one gray channel of 28 x 28; its input vector is the
784 samples in row-major order divided by 255.
"""

from __future__ import annotations


from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.hashing import stable_split_of
from lumen.operators.images import decoded, image_cols, scaled_gray
from lumen.operators.models import LinearHead, collect_head, linear_scores
from lumen.operators.training import train_softmax
from lumen.plans.corpus import digit_label
from lumen.session import read_table

MODEL_ID = "digits-sm"
SIDE = 28


def softmax(logits: Column) -> Column:
    """Softmax of a logit array, computed after subtracting the maximum."""
    m = F.array_max(logits)
    e = F.transform(logits, lambda v: F.exp(v - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / s)


def log_sum_exp(logits: Column) -> Column:
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable digit images: ``path, label_id, x`` (784 values in 0–1)."""
    files = read_table(spark, data_dir, "image_files").where(
        F.col("path").rlike(r"^corpus/digits/[^/]+/[^/]+$")
    )
    img = decoded(files.select("path", "content"))
    ok = img.where(
        F.col("is_valid") & (F.col("n_channels") == 1) & (F.col("height") == SIDE) & (F.col("width") == SIDE)
    )
    return ok.select("path", digit_label(F.col("path")).alias("label_id"), scaled_gray(*image_cols()).alias("x"))


def head_of(spark: SparkSession, data_dir: str, model_id: str = MODEL_ID) -> LinearHead:
    w = read_table(spark, data_dir, "model_weights").where(F.col("model_id") == model_id)
    return collect_head(w, "class_id", "bias", "weights")


def labels_of(spark: SparkSession, data_dir: str, list_id: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "label_lists")
        .where(F.col("list_id") == list_id)
        .select(F.col("line_no").alias("class_id"), "label")
    )


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LinearHead]:
    head = head_of(spark, data_dir)
    imgs = digit_images(spark, data_dir)
    z = linear_scores(head, F.col("x"))
    classes = F.array(*[F.lit(int(c)) for c in head.classes])
    scored = imgs.select("path", "label_id", z.alias("z")).select(
        "path", "label_id", "z", softmax(F.col("z")).alias("p")
    )
    best = F.array_position(F.col("p"), F.array_max("p")).cast("int")
    scored = scored.select(
        "path",
        "label_id",
        "z",
        F.element_at(classes, best).alias("prediction"),
        F.array_max("p").alias("score"),
        F.array_position(classes, F.col("label_id")).cast("int").alias("_label_pos"),
    )
    return scored, head


def score_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best class, its probability and its name for every usable digit image."""
    scored, _ = _scored(spark, data_dir)
    names = labels_of(spark, data_dir, MODEL_ID)
    return scored.join(names, scored["prediction"] == names["class_id"], "left").select(
        "path", "label_id", "prediction", F.col("label").alias("predicted_label"), "score"
    )


def digit_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy, accuracy and error of the fixed head over digit images."""
    scored, _ = _scored(spark, data_dir)
    used = scored.where(F.col("_label_pos") > 0)
    loss = log_sum_exp(F.col("z")) - F.element_at("z", F.col("_label_pos"))
    return used.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(loss).alias("loss"),
        F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("accuracy"),
    ).withColumn("error", F.lit(1.0) - F.col("accuracy"))


def misclassified_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit images the head predicts wrongly, with the predicted class name."""
    s = score_digit_images(spark, data_dir)
    return s.where(~F.col("prediction").eqNullSafe(F.col("label_id"))).select(
        "path", "label_id", "prediction", "predicted_label"
    )


def _split_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return digit_images(spark, data_dir).withColumn("split", stable_split_of(F.col("path"), 10.0, 10.0))


def fit_digit_softmax(spark: SparkSession, data_dir: str, max_iter: int = 100):
    """Unregularised multinomial logistic regression on training digit images."""
    d = _split_digits(spark, data_dir).where(F.col("label_id").isNotNull())
    train = d.where(F.col("split") == "training").select(
        F.col("label_id").cast("double").alias("label"), array_to_vector("x").alias("features")
    )
    lr = LogisticRegression(family="multinomial", regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=1e-9)
    return lr.fit(train), d


def train_digit_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted softmax model for every 'testing' digit image."""
    model, d = fit_digit_softmax(spark, data_dir)
    test = d.where(F.col("split") == "testing").select("path", "label_id", array_to_vector("x").alias("features"))
    return model.setPredictionCol("_p").transform(test).select(
        "path", "label_id", F.col("_p").cast("int").alias("prediction")
    )


def run_train_digit_softmax(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fit, report validation and testing accuracy, log the training loss by
    iteration, and save the model with its label list."""
    model, d = fit_digit_softmax(spark, data_dir)
    feats = d.select("path", "label_id", "split", array_to_vector("x").alias("features"))
    pred = model.setPredictionCol("_p").transform(feats)
    acc = {
        r["split"]: r["acc"]
        for r in pred.groupBy("split")
        .agg(F.avg((F.col("_p") == F.col("label_id")).cast("double")).alias("acc"))
        .collect()
    }
    model.save(f"{out_dir}/model")
    history = model.summary.objectiveHistory
    spark.createDataFrame(
        [("train", i, "cross_entropy", float(v)) for i, v in enumerate(history)],
        "split string, step int, metric string, value double",
    ).write.parquet(f"{out_dir}/log")
    write_label_list(labels_of(spark, data_dir, MODEL_ID), f"{out_dir}/labels.txt")
    return {"validation": acc.get("validation"), "testing": acc.get("testing")}


def write_label_list(labels: DataFrame, path: str) -> None:
    """One label per line in id order, as the single text file of folder ``path`` on any storage Spark can write to."""
    labels.orderBy("class_id").select("label").coalesce(1).write.text(path)


def _xy(df: DataFrame) -> DataFrame:
    return df.select(F.col("x"), F.col("label_id").cast("int").alias("y"))


def training_metric_log(spark: SparkSession, data_dir: str, steps: int = 100, run_id: str = "digits-softmax") -> DataFrame:
    """Train/validation cross-entropy and accuracy every tenth step and the last."""
    d = _split_digits(spark, data_dir).where(F.col("label_id").between(0, 9))
    train = _xy(d.where(F.col("split") == "training")).persist()
    val = _xy(d.where(F.col("split") == "validation")).persist()
    run = train_softmax(train, 10, SIDE * SIDE, steps, rate=0.5, evaluate_on={"train": train, "validation": val})
    train.unpersist()
    val.unpersist()
    return spark.createDataFrame(
        [(run_id, s, st, m, v) for s, st, m, v in run.log],
        "run_id string, split string, step int, metric string, value double",
    )


def run_training_metric_log(spark: SparkSession, data_dir: str, log_dir: str, steps: int = 100, run_id: str = "run") -> DataFrame:
    """Train and append the metrics to a log table partitioned by run and split."""
    log = training_metric_log(spark, data_dir, steps, run_id)
    log.write.mode("append").partitionBy("run_id", "split").parquet(log_dir)
    return log


def _cnn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_digits(spark, data_dir).where(F.col("label_id").between(0, 9))


def train_digit_cnn(
    spark: SparkSession, data_dir: str, steps: int = 100, batch_size: int = 128, seed: int = 0
) -> DataFrame:
    """Two-block CNN trained data-parallel on training digits; predictions for testing digits.

    Only 28 x 28 one-channel images reach the network; others are rejected
    when the image table is read.
    """
    from lumen.operators.convnet import predictions, train

    rows = _cnn_rows(spark, data_dir)
    training = rows.where(F.col("split") == "training").select(
        "path", "x", F.col("label_id").alias("y")
    ).persist()
    params, _ = train(training, steps=steps, batch_size=batch_size, seed=seed)
    training.unpersist()
    return predictions(rows.where(F.col("split") == "testing"), params, keep=["path", "label_id"])


def run_train_digit_cnn(
    spark: SparkSession, data_dir: str, out_dir: str, steps: int = 100, batch_size: int = 128, seed: int = 0
) -> dict:
    """Train, log loss by step, save the weights and report accuracy and rejected images."""
    from lumen.operators.convnet import predictions, train

    files = read_table(spark, data_dir, "image_files").where(F.col("path").rlike(r"^corpus/digits/[^/]+/[^/]+$"))
    rejected = files.count() - digit_images(spark, data_dir).count()
    rows = _cnn_rows(spark, data_dir)
    training = rows.where(F.col("split") == "training").select("path", "x", F.col("label_id").alias("y")).persist()
    params, log = train(training, steps=steps, batch_size=batch_size, seed=seed)
    training.unpersist()
    spark.createDataFrame(log, "step int, cross_entropy double").write.parquet(f"{out_dir}/log")
    spark.createDataFrame(
        [(k, list(v.shape), v.reshape(-1).astype(float).tolist()) for k, v in params.items()],
        "name string, shape array<int>, values array<double>",
    ).write.parquet(f"{out_dir}/weights")
    pred = predictions(rows.where(F.col("split").isin("testing", "validation")), params, keep=["path", "label_id", "split"])
    acc = {
        r["split"]: r["acc"]
        for r in pred.groupBy("split").agg(F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("acc")).collect()
    }
    return {"testing": acc.get("testing"), "validation": acc.get("validation"), "rejected": rejected}
