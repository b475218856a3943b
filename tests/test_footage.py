"""Footage jobs on made-up frames: a bright pattern on noise that drifts, and another one after a cut."""

import os

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from lumen.functions.png import encode_png
from lumen.plans import footage
from lumen.session import read_table
from lumen.sources.binary_files import BinaryFileWriter, write_files

FILES = "path string, content binary"


def view(seed, shift):
    pattern = np.kron(np.random.default_rng(seed).integers(0, 255, (14, 20)), np.ones((6, 6)))
    return encode_png(pattern[shift : shift + 64, shift : shift + 96].astype(np.uint8)[:, :, None])


@pytest.fixture(scope="module")
def files(spark):
    made = [(f"footage/a/{40 * k}.png", view(1 + (k >= 6), k % 6)) for k in range(12)]
    made += [("footage/a/100.png", b"broken"), ("footage/b/7.png", view(3, 0)), ("footage/a/notes.txt", b"x"), ("footage/a/040.png", b"")]
    return spark.createDataFrame(made, FILES).repartition(3)


def found_files(root):
    return {os.path.relpath(os.path.join(at, name), root): open(os.path.join(at, name), "rb").read() for at, _, names in os.walk(root) for name in names if not name.endswith(".crc")}


def test_frames_are_numbered_by_time(files):
    rows = sorted((r.video_id, r.frame_no, r.ts_ms, r.is_valid) for r in footage.video_frames(files).collect())
    times = sorted([40 * k for k in range(12)] + [100])
    assert rows == [("a", k, ms, ms != 100) for k, ms in enumerate(times)] + [("b", 0, 7, True)]


def test_key_frames_are_saved_as_they_were(files, scratch):
    saved = footage.run_save_key_frames(files, scratch).collect()
    assert sorted((r.video_id, r.ts_ms) for r in saved) == [("a", 40), ("a", 240)]
    content = {r.path: bytes(r.content) for r in files.collect()}
    assert found_files(f"{scratch}/images") == {"a/40.png": content["footage/a/40.png"], "a/240.png": content["footage/a/240.png"], "_SUCCESS": b""}


def test_footage_table(spark):
    frames = footage.read_video_frames(spark, data_dir())
    listed = read_table(spark, data_dir(), "frame_files").where("path like '%.png'")
    assert frames.count() == listed.count()


def test_task_that_runs_again_leaves_no_other_file(scratch):
    batch = pa.record_batch([pa.array(["a/1", "b/c/2", "3"]), pa.array([b"one", b"two", None], pa.binary())], ["name", "content"])
    writer = BinaryFileWriter(f"file://{scratch}")
    with pytest.raises(ConnectionError):
        writer.write(lost_after(batch.slice(0, 2)))
    message = writer.write(iter([batch]))
    writer.commit([message, writer.write(iter([])), None])
    assert message.count == 3
    assert found_files(scratch) == {"a/1": b"one", "b/c/2": b"two", "3": b"", "_SUCCESS": b""}
    assert not [name for name in os.listdir(scratch) if "temporary" in name]


def lost_after(batch):
    yield batch
    raise ConnectionError("made up for the test")


def test_files_stay_below_a_new_folder(spark, scratch):
    names = spark.createDataFrame([("../up", b"x")], "name string, content binary")
    with pytest.raises(Exception, match="not a file name"):
        write_files(names, f"{scratch}/one")
    write_files(names.limit(0), f"{scratch}/two")
    with pytest.raises(FileExistsError):
        write_files(names.limit(0), f"{scratch}/two")
