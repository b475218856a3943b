import os

import numpy as np
from pyspark.sql import types as T

from lumen.functions.png import encode_png
from lumen.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_delimited_and_vectors(spark, scratch):
    _write(f"{scratch}/r/u.data", "1\t2\t3\t4\n5\t6\t7\t8\nbad\tline\n")
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in ("user_id", "item_id", "rating", "ts")])
    rows = files.read_delimited(spark, f"{scratch}/r", schema).collect()
    assert sorted(tuple(r)[:4] for r in rows if r._corrupt_record is None) == [(1, 2, 3, 4), (5, 6, 7, 8)]
    assert [r._corrupt_record for r in rows if r._corrupt_record] == ["bad\tline"]
    _write(f"{scratch}/v/c.txt", "1.5 2 3\n4 5 6 \nnan 1 2\n")
    vecs = [r.features for r in files.read_vectors(spark, f"{scratch}/v", 3).collect()]
    assert sorted(v for v in vecs if v) == [[1.5, 2.0, 3.0], [4.0, 5.0, 6.0]] and None in vecs
    _write(f"{scratch}/w/c.txt", "1,2,3\n")
    assert files.read_vectors(spark, f"{scratch}/w", 3, sep=",").first().features == [1.0, 2.0, 3.0]


def test_labeled_vectors_and_labels(spark, scratch):
    _write(f"{scratch}/d/a.txt", "2,0.5 -1.0 \n3.0,1 2\nx,1 2\n")
    rows = files.read_labeled_vectors(spark, f"{scratch}/d", 2).collect()
    good = sorted((r.label_id, r.features) for r in rows if r.is_valid)
    assert good == [(2, [0.5, -1.0]), (3, [1.0, 2.0])]
    assert sum(not r.is_valid for r in rows) == 1
    _write(f"{scratch}/l/labels.txt", "zebra\napple\napple\r\n")
    labels = sorted((r.label_id, r.label) for r in files.read_label_file(spark, f"{scratch}/l/labels.txt").collect())
    assert labels == [(0, "zebra"), (1, "apple"), (2, "apple")]


def test_frame_folders(spark, scratch):
    for video in ("v1", "v2"):
        for f in range(3):
            path = f"{scratch}/frames/{video}/{f}.png"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as fh:
                fh.write(encode_png(np.full((4, 5), f * 10, dtype=np.uint8)))
    rows = files.read_frame_folders(spark, f"{scratch}/frames", fps=25).collect()
    got = sorted((r.video_id, r.frame_no, r.ts_ms, r.height, r.width, bytes(r.data)[0]) for r in rows)
    assert got == [(v, f, f * 40, 4, 5, f * 10) for v in ("v1", "v2") for f in range(3)]
