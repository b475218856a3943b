import base64
import math

import numpy as np
import pytest
from pyspark.sql import Row

from lumen.functions.png import decode_png, encode_png
from lumen.plans import serving
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL_CASES = [
    (serving.decode_request_payloads, serving.DECODE_REQUEST_PAYLOADS_SQL),
    (serving.unpack_camera_pixels, serving.UNPACK_CAMERA_PIXELS_SQL),
    (serving.device_top_labels, serving.DEVICE_TOP_LABELS_SQL),
    (serving.read_label_list, serving.READ_LABEL_LIST_SQL),
    (serving.parse_tag_concepts, serving.PARSE_TAG_CONCEPTS_SQL),
    (serving.concept_label_ids, serving.CONCEPT_LABEL_IDS_SQL),
    (serving.video_concept_summary, serving.VIDEO_CONCEPT_SUMMARY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[f.__name__ for f, _ in SQL_CASES])
def test_serving_queries_match_sql(spark, fn, sql, sf):
    assert_same(fn(spark, data_dir(sf)), data_dir(sf), sql)


def test_payload_rules(spark):
    img = base64.b64encode(b"\x89PNG-bytes").decode()
    wrapped = "\r\n".join(img[i:i + 4] for i in range(0, len(img), 4))
    bodies = [
        '{"imageBase64":"data:image/png;base64,' + img + '"}',
        '{"imageBase64":"' + wrapped.replace("\r\n", "\\r\\n") + '"}',
        '{"imageBase64":"data:image/PNG;base64,' + img + '"}',
        '{"imageBase64":""}',
        '{"image":"' + img + '"}',
        '{"imageBase64":12}',
        '{"imageBase64":"abc"}',
        '{"imageBase64":"' + img[:10],
        '["' + img + '"]',
    ]
    df = spark.createDataFrame([Row(request_id=str(i), received_at=None, body=b) for i, b in enumerate(bodies)], "request_id string, received_at timestamp, body string")
    got = [(r.is_valid, None if r.content is None else bytes(r.content)) for r in serving.decode_payloads(df).orderBy("request_id").collect()]
    assert got[0] == (True, b"\x89PNG-bytes")
    assert got[1] == (True, b"\x89PNG-bytes")
    assert [g[0] for g in got[2:]] == [False] * 7


def test_batch_answers_and_ranks(spark):
    d = data_dir("sf0.01")
    head = serving.digit_head(spark, d)
    answers = serving.score_requests_batch(spark, d).collect()
    ids = {r.request_id for r in spark.read.parquet(f"{d}/score_requests.parquet").collect()}
    assert {a.request_id for a in answers} == ids
    ranks = serving.rank_request_labels(spark, d).collect()
    ok = {a.request_id: a for a in answers if a.status == "ok"}
    assert ok
    for a in answers:
        if a.status == "rejected":
            assert a.label_id is None and a.score is None
    by = {}
    for r in ranks:
        by.setdefault(r.request_id, []).append(r)
    assert set(by) == set(ok)
    for rid, rows in by.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(head.classes) + 1))
        assert rows[0].label_id == ok[rid].label_id
        assert math.isclose(rows[0].score, ok[rid].score)
        assert all(rows[i].score >= rows[i + 1].score for i in range(len(rows) - 1))


def test_camera_classifier_brute_force(spark):
    d = data_dir("sf0.01")
    w = {r.class_id: (r.bias, np.asarray(r.weights, dtype=np.float64))
         for r in spark.read.parquet(f"{d}/model_weights.parquet").where("model_id = 'cam-sm'").collect()}
    classes = sorted(w)
    frames = {}
    for r in spark.read.parquet(f"{d}/camera_frames.parquet").collect():
        key = (r.device_id, r.frame_seq)
        if key not in frames or r.captured_at < frames[key].captured_at:
            frames[key] = r
    want = {}
    for key, r in frames.items():
        if r.pixels is None or r.width * r.height != 256 or len(r.pixels) != 256:
            continue
        v = np.asarray(r.pixels, dtype=np.int64) & 0xFFFFFFFF
        x = np.stack([(v >> 16) & 255, (v >> 8) & 255, v & 255], axis=1).reshape(-1) / 255.0
        z = np.array([w[c][0] + x @ w[c][1] for c in classes])
        p = np.exp(z - z.max()); p /= p.sum()
        order = sorted(range(len(classes)), key=lambda i: (-p[i], classes[i]))[:3]
        want[key] = [(classes[i], p[i]) for i in order]
    got = {}
    for r in serving.classify_camera_frames(spark, d).collect():
        got.setdefault((r.device_id, r.frame_seq), []).append((r.rank, r.class_id, r.score))
    assert set(got) == set(want)
    for key, rows in got.items():
        rows.sort()
        assert [c for _, c, _ in rows] == [c for c, _ in want[key]]
        assert all(math.isclose(s, ws, rel_tol=1e-9) for (_, _, s), (_, ws) in zip(rows, want[key]))


def test_label_list_written_in_id_order(spark, scratch):
    d = data_dir("sf0.01")
    serving.write_label_list(spark, d, "wide", f"{scratch}/labels.txt")
    names = [r.value for r in spark.read.text(f"{scratch}/labels.txt").collect()]
    want = [r.label for r in spark.read.parquet(f"{d}/label_lists.parquet").where("list_id = 'wide'").orderBy("line_no").collect()]
    assert names == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tensor_problems_agree_with_scoring(spark, sf):
    d = data_dir(sf)
    problems = serving.tensor_problems(spark, d).collect()
    rejected = {r.request_id for r in serving.score_requests_batch(spark, d).collect() if r.status == "rejected"}
    assert {p.item for p in problems if p.source == "request"} == rejected
    scored = {f"{r.device_id}/{r.frame_seq}" for r in serving.classify_camera_frames(spark, d).collect()}
    frames = {f"{r.device_id}/{r.frame_seq}" for r in spark.read.parquet(f"{d}/camera_frames.parquet").collect()}
    assert {p.item for p in problems if p.source == "camera"} == frames - scored
