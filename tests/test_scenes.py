import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lumen.operators.numbering import running_count
from lumen.plans import matching, scenes
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(("job", "sql"), [(scenes.scene_index, scenes.SCENE_INDEX_SQL), (scenes.frames_to_retag, scenes.FRAMES_TO_RETAG_SQL)])
def test_scene_jobs_equal_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_key_frames_are_either_tagged_or_listed_again(spark):
    key = matching.key_frames_by_match_ratio(spark, data_dir()).select("video_id", "frame_no")
    tagged = matching.tag_frames(spark, data_dir()).select("video_id", "frame_no").distinct()
    again = scenes.frames_to_retag(spark, data_dir()).select("video_id", "frame_no")
    assert sorted(key.collect()) == sorted(tagged.unionAll(again).collect())


def test_scenes_of_a_long_video(spark):
    """Scenes run on over the buckets in which frames are counted; a frame may be missing anywhere."""
    frames = [(v, k) for v, many in (("long", 500), ("one", 1)) for k in range(many) if k % 7 != 3]
    starts = {k for k in range(1, 500) if k % 41 == 0 and k % 7 != 3}
    changes = spark.createDataFrame([("long", k) for k in starts], "video_id string, frame_no int")
    rows = scenes.frames_in_scenes(spark.createDataFrame(frames, "video_id string, frame_no int"), changes).collect()
    assert {(r.video_id, r.frame_no): r.scene for r in rows} == {(v, k): sum(s <= k for s in starts) if v == "long" else 0 for v, k in frames}


def test_running_count_over_buckets(spark):
    rows = spark.range(100).select(F.lit("a").alias("g"), F.col("id").alias("k"))
    found = running_count(rows, ["g"], "k", F.col("k") % 3 == 0, "n", bucket=8).collect()
    assert {r.k: r.n for r in found} == {k: k // 3 + 1 for k in range(100)}


def test_leading_concept_ties(spark):
    scene = spark.createDataFrame([("v", k, 0) for k in range(4)], "video_id string, frame_no int, scene int")
    said = [("v", 0, "Sea ", 0.5), ("v", 1, "sea", 0.6), ("v", 0, "b", 0.6), ("v", 1, "b", 0.1), ("v", 1, "B", 0.2), ("v", 2, "once", 0.9), ("x", 0, "sea", 1.0)]
    concepts = spark.createDataFrame(said, "video_id string, frame_no int, name string, value double")
    assert [tuple(r) for r in scenes.leading_concepts(scene, concepts).collect()] == [("v", 0, "b", 2)]
