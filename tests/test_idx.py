import gzip
import os

import numpy as np
import pytest

from lumen.functions.png import decode_png
from lumen.plans import idx
from lumen.sources.idx import read_idx, write_shards
from tests.conftest import data_dir


def test_literal_bytes(spark, scratch):
    rows = spark.createDataFrame(
        [(0, 0, 7, bytearray(bytes([1, 2, 3, 4])))], "shard int, position bigint, label_id int, pixels binary"
    )
    write_shards(rows, f"{scratch}/o", {0: 1}, 2, 2).collect()
    with gzip.open(os.path.join(scratch, "o", "shard-00000-labels-idx1-ubyte.gz")) as fh:
        assert fh.read().hex() == "00000801" + "00000001" + "07"
    with gzip.open(os.path.join(scratch, "o", "shard-00000-images-idx3-ubyte.gz")) as fh:
        assert fh.read().hex() == "00000803" + "00000001" + "00000002" + "00000002" + "01020304"
    back = read_idx(spark, f"{scratch}/o").collect()
    assert [(r.shard, r.idx, r.label_id, [round(v * 255) for v in r.pixels]) for r in back] == [(0, 0, 7, [1, 2, 3, 4])]


def test_unknown_storage_fails_at_once(spark):
    rows = spark.createDataFrame([(0, 0, 7, bytearray(b"\x01"))], "shard int, position bigint, label_id int, pixels binary")
    with pytest.raises(Exception, match="nowhere"):
        write_shards(rows, "nowhere://host/idx", {0: 1}, 1, 1)
    assert not os.path.exists("nowhere:")


def test_round_trip_law(spark, scratch):
    d = data_dir("sf0.1")
    report = idx.run_export_digits_idx(spark, d, f"{scratch}/x", shards=3, seed=5)
    manifest = idx.export_digits_idx(spark, d, shards=3, seed=5).collect()
    for s in range(3):
        pos = sorted(r.position for r in manifest if r.shard == s)
        assert pos == list(range(len(pos)))
        assert report["written"][s] == len(pos)
    back = read_idx(spark, f"{scratch}/x").collect()
    got = sorted((r.label_id, tuple(int(round(v * 255)) for v in r.pixels)) for r in back)
    files = spark.read.parquet(f"{d}/image_files.parquet").where("path like 'corpus/digits/%.png'").collect()
    want = []
    for f in files:
        parts = f.path.split("/")
        dec = decode_png(f.content)
        if len(parts) != 4 or dec is None or not parts[2].isdigit():
            continue
        h, w, c, data = dec
        if (h, w) != (report["height"], report["width"]):
            continue
        px = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c).astype(np.float64)
        if c > 1:
            px = np.trunc(0.299 * px[:, :, 2] + 0.587 * px[:, :, 1] + 0.114 * px[:, :, 0])
        else:
            px = px[:, :, 0]
        want.append((int(parts[2]), tuple(int(v) for v in px.reshape(-1))))
    assert got == sorted(want)


def test_mismatched_shard_is_rejected(spark, scratch):
    rows = spark.createDataFrame(
        [(0, 0, 1, bytearray(b"\x01")), (1, 0, 2, bytearray(b"\x02"))], "shard int, position bigint, label_id int, pixels binary"
    )
    write_shards(rows, f"{scratch}/m", {0: 1, 1: 1}, 1, 1).collect()
    with gzip.open(os.path.join(scratch, "m", "shard-00001-labels-idx1-ubyte.gz"), "wb") as fh:
        fh.write(bytes.fromhex("00000801" + "00000002" + "0202"))
    back = read_idx(spark, f"{scratch}/m").collect()
    assert {r.shard for r in back} == {0}
