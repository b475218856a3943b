"""Model fitting and scoring on labelled vector tables.

* Multinomial naive Bayes is fitted with one grouped aggregate
  (``Summarizer.sum`` per label, partial-aggregated before the shuffle).
* Linear heads (naive Bayes, softmax) score Arrow batches with one NumPy
  matrix product per batch; the weights are a bounded ``K x d`` matrix.
* Trees and forests use ``pyspark.ml``, which numbers classes from 0 on; a
  fitted model keeps the class id behind each number, so ids may have gaps.  A
  forest's hard vote is taken over the trees' predictions with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.slices import sliced_udf

MAX_MODEL_VALUES = 50_000_000


@dataclass
class LinearHead:
    """Scores ``x @ weights.T + bias`` for classes ``classes`` (ascending ids)."""

    classes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def dim(self) -> int:
        return int(self.weights.shape[1])


def collect_head(
    model: DataFrame, class_col: str, bias_col: str, weights_col: str
) -> LinearHead:
    """Gather a small per-class model table into a :class:`LinearHead`.

    The table is kept while its size is checked, so a model that is fitted here is fitted once.
    """
    model = model.select(class_col, bias_col, weights_col).persist()
    stats = model.agg(F.count(F.lit(1)).alias("k"), F.max(F.size(weights_col)).alias("d")).first()
    if (stats["k"] or 0) * (stats["d"] or 0) > MAX_MODEL_VALUES:
        raise ValueError("model too large to send to tasks")
    rows = model.orderBy(class_col).collect()
    model.unpersist()
    dims = {len(r[2]) for r in rows}
    if len(dims) != 1:
        raise ValueError(f"model rows disagree on their dimension: {sorted(dims)}")
    return LinearHead(
        classes=np.asarray([r[0] for r in rows], dtype=np.int64),
        weights=np.asarray([r[2] for r in rows], dtype=np.float64),
        bias=np.asarray([r[1] for r in rows], dtype=np.float64),
    )


def linear_scores(head: LinearHead, features: Column, softmax: bool = False) -> Column:
    """``array<double>`` of per-class scores (logits, or softmax probabilities).

    Rows whose features are null or of another length give null.
    """
    w = head.weights
    b = head.bias
    d = head.dim

    @sliced_udf(T.ArrayType(T.DoubleType()), size=1024)
    def score(col: pd.Series) -> pd.Series:
        out = [None] * len(col)
        ok = [i for i, v in enumerate(col) if v is not None and len(v) == d]
        if ok:
            x = np.stack([np.asarray(col.iloc[i], dtype=np.float64) for i in ok])
            z = x @ w.T + b
            if softmax:
                z = z - z.max(axis=1, keepdims=True)
                e = np.exp(z)
                z = e / e.sum(axis=1, keepdims=True)
            for j, i in enumerate(ok):
                out[i] = z[j]
        return pd.Series(out, dtype=object)

    return score(features)


def predict_class(head: LinearHead, scores: Column) -> Column:
    """Class id with the highest score; the lowest id on a tie."""
    classes = F.array(*[F.lit(int(c)) for c in head.classes])
    return F.element_at(classes, F.array_position(scores, F.array_max(scores)).cast("int"))


def fit_naive_bayes(
    train: DataFrame, label: str = "label_id", features: str = "features", smoothing: float = 1.0
) -> DataFrame:
    """Multinomial naive Bayes: ``label_id, prior, theta array<double>``.

    ``prior = ln(n_c + λ) − ln(N + K·λ)`` and
    ``theta_j = ln(s_cj + λ) − ln(Σ_j s_cj + d·λ)``.
    """
    lam = float(smoothing)
    per_class = train.groupBy(F.col(label).alias("label_id")).agg(
        F.count(F.lit(1)).alias("n_c"),
        Summarizer.sum(array_to_vector(F.col(features))).alias("s"),
    )
    from pyspark.ml.functions import vector_to_array

    everything = Window.partitionBy(F.lit(0))
    sums = vector_to_array(F.col("s"))
    return (
        per_class.select(
            "label_id",
            "n_c",
            sums.alias("s"),
            F.sum("n_c").over(everything).alias("N"),
            F.count(F.lit(1)).over(everything).alias("K"),
        )
        .select(
            "label_id",
            (F.log(F.col("n_c") + lam) - F.log(F.col("N") + F.col("K") * lam)).alias("prior"),
            F.transform(
                "s",
                lambda v: F.log(v + lam)
                - F.log(F.aggregate("s", F.lit(0.0), lambda acc, x: acc + x) + F.size("s") * lam),
            ).alias("theta"),
        )
    )


def naive_bayes_head(model: DataFrame) -> LinearHead:
    return collect_head(model, "label_id", "prior", "theta")


@dataclass
class TreeClassifier:
    """A fitted tree or forest with the class ids (ascending) behind the numbers that it predicts."""

    model: DecisionTreeClassificationModel | RandomForestClassificationModel
    classes: list[int]

    def class_of(self, number: Column) -> Column:
        return F.element_at(F.array(*[F.lit(c) for c in self.classes]), number.cast("int") + 1)


def _fit(estimator: DecisionTreeClassifier | RandomForestClassifier, train: DataFrame, label: str, features: str) -> TreeClassifier:
    classes = sorted(int(r[0]) for r in train.select(label).distinct().collect() if r[0] is not None)
    number = F.array_position(F.array(*[F.lit(c) for c in classes]).cast("array<int>"), F.col(label).cast("int")) - 1
    # The number of classes goes with the column, so that the learner sets no limit to it.
    about = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": len(classes)}}
    data = train.where(F.col(label).isNotNull()).select(number.cast("double").alias("label", metadata=about), array_to_vector(features).alias("fv"))
    return TreeClassifier(estimator.setLabelCol("label").setFeaturesCol("fv").fit(data), classes)


def fit_tree(
    train: DataFrame,
    label: str = "label_id",
    features: str = "features",
    impurity: str = "gini",
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> TreeClassifier:
    """A ``pyspark.ml`` decision tree on array features."""
    return _fit(DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed), train, label, features)


def fit_forest(
    train: DataFrame,
    label: str = "label_id",
    features: str = "features",
    num_trees: int = 5,
    subset: str = "auto",
    impurity: str = "gini",
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> TreeClassifier:
    """A ``pyspark.ml`` random forest on array features."""
    forest = RandomForestClassifier(
        numTrees=num_trees, featureSubsetStrategy=subset, impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    return _fit(forest, train, label, features)


def tree_predict(fitted: TreeClassifier, df: DataFrame, keep: Sequence[str], features: str = "features") -> DataFrame:
    """``*keep, prediction int`` from a fitted tree (or forest, by its own rule)."""
    data = df.select(*keep, array_to_vector(features).alias("fv"))
    model = fitted.model.copy().setFeaturesCol("fv").setPredictionCol("_p")
    for p in ("rawPredictionCol", "probabilityCol"):
        if model.hasParam(p):
            model = model.copy({model.getParam(p): ""})
    return model.transform(data).select(*keep, fitted.class_of(F.col("_p")).alias("prediction"))


def forest_hard_vote(fitted: TreeClassifier, df: DataFrame, keep: Sequence[str], features: str = "features") -> DataFrame:
    """Each tree votes for one class; the class most trees pick wins, the lowest
    id on a tie (not the forest's averaged probabilities)."""
    data = df.select(*keep, array_to_vector(features).alias("fv"))
    cols = []
    for i, tree in enumerate(fitted.model.trees):
        t = tree.copy().setFeaturesCol("fv").setPredictionCol(f"_t{i}")
        t = t.copy({t.getParam("rawPredictionCol"): "", t.getParam("probabilityCol"): ""})
        data = t.transform(data)
        cols.append(F.col(f"_t{i}").cast("int"))
    votes = F.array(
        *[
            sum((F.when(c == F.lit(k), 1).otherwise(0) for c in cols), F.lit(0))
            for k in range(len(fitted.classes))
        ]
    )
    winner = F.array_position(votes, F.array_max(votes)) - 1
    return data.select(*keep, fitted.class_of(winner).alias("prediction"))
