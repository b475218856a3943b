"""The physical plans have the intended shape: built-in expressions only where
no pixels or matrices are involved, pruned scans, partial aggregates and group
limits before shuffles."""

import pytest

from lumen.plans import corpus, descriptors, matching, ratings, serving, words
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        ratings.user_rating_counts,
        ratings.rejected_rating_lines,
        words.word_initial_groups,
        descriptors.parse_labeled_descriptors,
        descriptors.abs_features,
        corpus.stable_split,
        corpus.number_within_class,
        serving.decode_request_payloads,
        serving.device_top_labels,
        serving.parse_tag_concepts,
        serving.unpack_camera_pixels,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_expression_jobs(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("fn", [corpus.list_image_corpus, corpus.stable_split, corpus.class_census], ids=lambda f: f.__name__)
def test_listing_jobs_never_read_image_bytes(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("content" not in line for line in scans), scans


def test_counts_are_partially_aggregated(spark):
    plan = _plan(ratings.user_rating_counts(spark, data_dir("sf0.01")))
    assert "partial_count" in plan


def test_first_detections_limit_before_shuffle(spark):
    plan = _plan(matching.first_detections(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
