"""Recognise reference objects by what videos show of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.aggregates import accuracy, confusion_matrix
from lumen.operators.models import fit_tree, tree_predict
from lumen.operators.votes import majority, vote_counts, vote_shares
from lumen.plans.descriptors import TREE
from lumen.plans.geometry import harvest_template_descriptors
from lumen.session import fresh_dir, read_table
from lumen.sources.descriptors import format_vector_line
from lumen.sources.files import read_labeled_vectors
from lumen.sources.records import write_lines


def save_descriptors(harvested: DataFrame, path: str) -> None:
    """Write ``label_id`` and ``descriptor`` as lines that :func:`read_labeled_vectors` reads."""
    values = F.col("descriptor").cast("array<double>")
    write_lines(harvested.select(format_vector_line(F.col("label_id"), values).alias("line")), "line", path)


def recognize_by_vote(training: DataFrame, templates: DataFrame, out_dir: str) -> DataFrame:
    """Class that most keypoints of each template are given by a tree fitted on ``training`` (``label_id``, ``features``).

    Returns ``template_id, label_id, n, prediction, pct``, where ``pct`` is the share of the winning votes; the higher
    class id wins a tie.  Both are null if there is nothing to learn from.  The vote shares of all classes, the
    accuracy and the confusion matrix are written to ``out_dir``.
    """
    # A template may be stored twice, and then counts once.
    one = F.min(F.struct("label_id", "descriptor")).alias("t")
    points = templates.groupBy("template_id", "kp_id").agg(one).select("template_id", "t.label_id", F.col("t.descriptor").cast("array<double>").alias("features"))
    if training.isEmpty():
        return points.groupBy("template_id").agg(
            F.min("label_id").alias("label_id"), F.count(F.lit(1)).alias("n"), F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("pct")
        )
    tree = fit_tree(training, **TREE)
    counted = vote_counts(tree_predict(tree, points, keep=["template_id", "label_id"]), "template_id", tree.classes)
    counted.write.parquet(f"{out_dir}/votes")
    counted = points.sparkSession.read.parquet(f"{out_dir}/votes")
    vote_shares(counted, "template_id", tree.classes).write.parquet(f"{out_dir}/shares")
    winner = majority(F.col("votes"), tree.classes).cast("int").alias("prediction")
    found = counted.select("template_id", "label_id", "n", winner, (F.array_max("votes") * F.lit(100.0) / F.col("n")).alias("pct"))
    known = points.sparkSession.createDataFrame([(c,) for c in tree.classes], "class_id int")
    accuracy(found).write.parquet(f"{out_dir}/accuracy")
    confusion_matrix(found, known.union(found.select("label_id"))).write.parquet(f"{out_dir}/confusion")
    return found


def recognize_objects_from_video(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest descriptors of the reference objects from all videos, learn from them and recognise the reference images.

    The descriptors are saved as text, and the tree learns from what is read back.  All outputs lie in ``out_dir``, by
    default a new folder in the shared one.
    """
    out_dir = out_dir or fresh_dir(spark, "recognition")
    save_descriptors(harvest_template_descriptors(spark, data_dir), f"{out_dir}/descriptors")
    training = read_labeled_vectors(spark, f"{out_dir}/descriptors").where("is_valid")
    return recognize_by_vote(training, read_table(spark, data_dir, "template_keypoints"), out_dir)
