"""Data-parallel softmax regression trained step by step.

The rows are packed into blocks once and kept, as every step reads all of them.
Each step is one Spark job: tasks compute the cross-entropy gradient of their
blocks against the current weights (NumPy), ``Summarizer.sum`` adds the
partial gradients with a partial aggregate, and a single summed gradient
reaches the driver, which takes the step.  Only the weights (classes x
features) and one gradient of the same size travel per step, whatever the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.slices import slices

BLOCK_ROWS = 256

_PARTIAL = T.StructType(
    [
        T.StructField("g", T.ArrayType(T.DoubleType())),
        T.StructField("loss", T.DoubleType()),
        T.StructField("correct", T.DoubleType()),
        T.StructField("n", T.DoubleType()),
    ]
)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def packed(rows: DataFrame) -> DataFrame:
    """``(x, y)`` rows as blocks of some hundred: the values of ``x`` and of ``y`` in one binary each."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in slices(batch, BLOCK_ROWS)):
            x = np.stack(part["x"].to_numpy()).astype(np.float32)
            yield pd.DataFrame({"x": [x.tobytes()], "y": [part["y"].to_numpy().astype(np.int64).tobytes()]})

    return rows.select("x", "y").mapInPandas(pack, "x binary, y binary")


def _partials(blocks: DataFrame, w: np.ndarray, b: np.ndarray, with_grad: bool) -> DataFrame:
    k, d = w.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g, loss, correct, n = np.zeros(k * d + k if with_grad else 1), 0.0, 0.0, 0
        for xs, ys in (block for pdf in batches for block in zip(pdf["x"], pdf["y"], strict=True)):
            y = np.frombuffer(ys, np.int64)
            x = np.frombuffer(xs, np.float32).reshape(len(y), d).astype(np.float64)
            z = x @ w.T + b
            p = _softmax(z)
            rows = np.arange(len(y))
            m = z.max(axis=1)
            lse = m + np.log(np.exp(z - m[:, None]).sum(axis=1))
            loss += float((lse - z[rows, y]).sum())
            correct += float((np.argmax(p, axis=1) == y).sum())
            n += len(y)
            if with_grad:
                p[rows, y] -= 1.0
                g += np.concatenate([(p.T @ x).reshape(-1), p.sum(axis=0)])
        if n:
            yield pd.DataFrame({"g": [g], "loss": [loss], "correct": [correct], "n": [float(n)]})

    return blocks.mapInPandas(run, _PARTIAL)


def _reduce(partials: DataFrame) -> tuple[np.ndarray, float, float, float]:
    # Grouped, so that there is no sum to form without rows.
    row = partials.groupBy(F.lit("all")).agg(
        Summarizer.sum(array_to_vector("g")).alias("g"),
        F.sum("loss").alias("loss"),
        F.sum("correct").alias("correct"),
        F.sum("n").alias("n"),
    ).select(vector_to_array("g").alias("g"), "loss", "correct", "n").first()
    if row is None or row["n"] is None:
        return np.zeros(0), 0.0, 0.0, 0.0
    return np.asarray(row["g"]), row["loss"], row["correct"], row["n"]


@dataclass
class SoftmaxRun:
    weights: np.ndarray
    bias: np.ndarray
    log: list[tuple[str, int, str, float]] = field(default_factory=list)


def evaluate(df: DataFrame, w: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Mean cross-entropy, accuracy and row count of ``(x, y)`` rows."""
    return _evaluate(packed(df), w, b)


def _evaluate(blocks: DataFrame, w: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    _, loss, correct, n = _reduce(_partials(blocks, w, b, with_grad=False))
    if n == 0:
        return float("nan"), float("nan"), 0.0
    return loss / n, correct / n, n


def train_softmax(
    train: DataFrame,
    k: int,
    d: int,
    steps: int,
    rate: float = 0.5,
    evaluate_on: dict[str, DataFrame] | None = None,
    every: int = 10,
) -> SoftmaxRun:
    """Full-batch gradient descent on mean cross-entropy from zero weights.

    ``train`` and the frames in ``evaluate_on`` have ``x array<float>`` and
    ``y int``.  Metrics are logged after steps 0, every, 2·every, … and the last.
    """
    w = np.zeros((k, d))
    b = np.zeros(k)
    run = SoftmaxRun(w, b)
    blocks = packed(train).persist()
    frames = {split: blocks if frame is train else packed(frame).persist() for split, frame in (evaluate_on or {}).items()}
    for step in range(steps):
        g, _, _, n = _reduce(_partials(blocks, w, b, with_grad=True))
        if n == 0:
            break
        gw = g[: k * d].reshape(k, d) / n
        gb = g[k * d :] / n
        w = w - rate * gw
        b = b - rate * gb
        if step % every == 0 or step == steps - 1:
            for split, frame in frames.items():
                loss, acc, _ = _evaluate(frame, w, b)
                run.log.append((split, step, "cross_entropy", float(loss)))
                run.log.append((split, step, "accuracy", float(acc)))
    for kept in (blocks, *frames.values()):
        kept.unpersist()
    run.weights, run.bias = w, b
    return run
