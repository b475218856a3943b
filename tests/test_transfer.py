"""Heads trained step by step, on made-up embeddings of three classes."""

import numpy as np

from lumen.operators.model_store import classify
from lumen.plans import transfer

ROWS = "path string, label string, split string, embedding array<float>"


def embeddings(spark, splits):
    draw = np.random.default_rng(8)
    made = []
    for k in range(90):
        label, split = ["kite", "boat", "tea"][k % 3], splits[k // 3 % len(splits)]
        made.append((f"p{k}", label, split, [float(v) for v in 50 + draw.normal(0, 1, 6) + 5 * np.eye(6)[k % 3]]))
    return spark.createDataFrame([*made, ("new", "unseen", "testing", [0.0] * 6)], ROWS)


def test_head_learns_and_is_measured_by_step(spark, scratch):
    rows = embeddings(spark, ["training", "validation", "testing"])
    report = transfer.run_transfer_report(rows, f"{scratch}/log", "one", steps=25).collect()
    steps = [(s, k) for s in ("training", "validation") for k in (0, 10, 20, 24)] + [("testing", 24)]
    assert sorted((r.split, r.step, r.metric) for r in report) == sorted((s, k, m) for s, k in steps for m in transfer.METRICS)
    last = {(r.split, r.metric): r.value for r in report if r.step == 24}
    assert all(last[s, "accuracy"] == 1 and 0 <= last[s, "cross_entropy"] < 0.5 for s in ("training", "validation", "testing"))
    assert {r.n for r in report} == {30}
    transfer.run_transfer_report(rows, f"{scratch}/log", "two", steps=1)
    assert {r.run_id for r in spark.read.parquet(f"{scratch}/log").select("run_id").distinct().collect()} == {"one", "two"}


def test_splits_without_rows_have_no_value(spark):
    report = transfer.train_head(embeddings(spark, ["training"]), steps=2).rows("r")
    assert {(split, value is None) for _, split, _, _, _, value in report} == {("training", False), ("validation", True), ("testing", True)}
    none = transfer.train_head(embeddings(spark, ["validation"]), steps=2).rows("r")
    assert len(none) == len(report) and all(n == 0 and value is None for *_, n, value in none)


def test_head_takes_embeddings_as_they_are(spark):
    rows = embeddings(spark, ["training"])
    trained = transfer.train_head(rows, steps=25)
    found = classify(trained.head, rows.where("label != 'unseen'"), ["label"], "embedding").collect()
    assert all(trained.labels[r.prediction] == r.label for r in found)
