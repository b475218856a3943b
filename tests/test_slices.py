"""Wide values are worked on a few rows at a time, with the same results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.functions.png import encode_png
from lumen.operators.augment import augment
from lumen.operators.embedding import embed
from lumen.operators.images import decoded
from lumen.operators.keypoints import extract
from lumen.operators.slices import ROWS_AT_ONCE, sliced_udf
from lumen.operators.training import train_softmax
from lumen.plans.transfer import embedded_copies
from lumen.session import ship_package

N = 3 * ROWS_AT_ONCE + 5


def photos(spark):
    """Made-up photos of 12 x 12 pixels, all in one task."""
    ship_package(spark)
    draw = np.random.default_rng(1)
    rows = [(f"p{k:04}", bytearray(encode_png(draw.integers(0, 256, (12, 12, 3))))) for k in range(N)]
    return decoded(spark.createDataFrame(rows, "path string, content binary").coalesce(1)).where("is_valid")


def test_rows_keep_their_places_and_come_in_slices(spark):
    ship_package(spark)

    @sliced_udf(T.StringType())
    def seen(a: pd.Series, b: pd.Series) -> pd.Series:
        return a.astype(str) + f"/{len(b)}"

    rows = spark.range(0, N, 1, 1).select("id", seen("id", F.col("id") + 1).alias("s")).collect()
    assert [r.s.split("/")[0] for r in rows] == [str(k) for k in range(N)]
    assert max(int(r.s.split("/")[1]) for r in rows) == ROWS_AT_ONCE


def test_networks_get_a_few_images_at_once(spark):
    class Count:
        model_id, input_shape = "count", (4, 4, 1)

        def __call__(self, batch):
            return np.full((len(batch), 1), len(batch))

    found = embed(photos(spark), Count()).collect()
    assert len(found) == N and max(r.embedding[0] for r in found) <= ROWS_AT_ONCE


def test_every_image_gets_its_copies_and_keypoints(spark):
    images = photos(spark)
    assert augment(images, copies=2, size=8).select("path", "copy_no").distinct().count() == 2 * N
    one = lambda gray: (np.zeros((1, 2)), gray[:1, :1].repeat(128, axis=1))
    assert extract(images, one).select("path").distinct().count() == N


def test_gradient_steps_equal_plain_ones(spark):
    ship_package(spark)
    draw = np.random.default_rng(3)
    x, y = draw.random((700, 5)).astype(np.float32), draw.integers(0, 3, 700)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y, strict=True)], "x array<float>, y int")
    run = train_softmax(rows, 3, 5, steps=4, rate=0.5, evaluate_on={"train": rows}, every=3)
    w, b, hot = np.zeros((3, 5)), np.zeros(3), np.eye(3)[y]
    for _ in range(4):
        p = np.exp(x @ w.T + b)
        p = p / p.sum(axis=1, keepdims=True) - hot
        w, b = w - 0.5 * p.T @ x / 700, b - 0.5 * p.mean(axis=0)
    assert np.allclose(run.weights, w) and np.allclose(run.bias, b)
    assert [r[:3] for r in run.log] == [("train", s, m) for s in (0, 3) for m in ("cross_entropy", "accuracy")]


def test_embeddings_are_not_sent_through_the_driver(spark):
    class Flat:
        model_id, input_shape = "flat", (8, 8, 3)

        def __call__(self, batch):
            return batch.reshape(len(batch), -1)

    split = F.when(F.col("path") < "p0100", "training").otherwise("testing")
    found = embedded_copies(photos(spark).withColumn("label", F.lit("a")).withColumn("split", split), Flat())
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("split").count().orderBy("split").collect() == [("testing", N - 100), ("training", 200)]
