"""Scoring requests, camera frames, label lists and tagging replies.

* Scoring requests carry a base64 PNG in a JSON body; they are validated and
  decoded with built-in JSON (``VARIANT``) and base64 functions.
* Camera frames carry packed ARGB pixels and the phone's own quantised scores.
* Label lists map a 0-based line position to a class name (names repeat).
* Tagging replies are JSON documents with ranked concepts per video frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.vectors import argmax, top_k
from lumen.operators.images import decoded, image_cols, scaled_gray
from lumen.operators.models import LinearHead, collect_head, linear_scores
from lumen.plans.digits import SIDE, labels_of, softmax
from lumen.session import read_table

DIGIT_MODEL = "digits-sm"
CAMERA_MODEL = "cam-sm"

# The data-URL prefixes accepted in front of a base64 image, exact case.
DATA_URL_PREFIXES = ("data:image/png;base64,", "data:image/jpg;base64,", "data:image/jpeg;base64,")
# JSON parsers refuse strings over 20 million characters unless told otherwise; this is the longest string there is.
LONGEST_STRING = 2**31 - 1
BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


# ---------------------------------------------------------------- requests

def image_payload(body: Column) -> Column:
    """The ``imageBase64`` string of a JSON object body, or null."""
    v = F.from_json(body, "imageBase64 variant", {"maxStringLen": str(LONGEST_STRING)})["imageBase64"]
    is_obj = F.ltrim(body).startswith("{")
    return F.when(is_obj & (F.schema_of_variant(v) == "STRING"), F.try_variant_get(v, "$", "string"))


def strip_payload(payload: Column) -> Column:
    """Drop one leading data-URL prefix, then every carriage return and line feed."""
    prefix = "^(?:" + "|".join(DATA_URL_PREFIXES) + ")"
    return F.regexp_replace(F.regexp_replace(payload, prefix, ""), "[\r\n]", "")


def decode_payloads(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """``*keep, is_valid, content``: decoded bytes of a well-formed base64 payload."""
    s = strip_payload(image_payload(F.col("body")))
    ok = s.isNotNull() & (F.length(s) > 0) & s.rlike(BASE64)
    return requests.select(*keep, F.coalesce(ok, F.lit(False)).alias("is_valid"), F.when(ok, F.unbase64(s)).alias("content"))


def decode_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request with its decoded image bytes, or flagged unusable."""
    return decode_payloads(read_table(spark, data_dir, "score_requests"))


def digit_head(spark: SparkSession, data_dir: str) -> LinearHead:
    w = read_table(spark, data_dir, "model_weights").where(F.col("model_id") == DIGIT_MODEL)
    return collect_head(w, "class_id", "bias", "weights")


def rejection(has_payload: Column) -> Column:
    """Why a decoded request image can't be scored, or null."""
    return (
        F.when(~has_payload, F.lit("unusable_payload"))
        .when(~F.col("is_valid"), F.lit("undecodable"))
        .when((F.col("n_channels") != 1) | (F.col("height") != SIDE) | (F.col("width") != SIDE), F.lit("wrong_shape"))
    )


def answer_requests(requests: DataFrame, head: LinearHead, labels: DataFrame) -> DataFrame:
    """Score one row per request: ``request_id, status, reason, label_id, label, score, p``.

    ``status`` is 'ok' when the payload decodes to one 28 x 28 gray image and
    'rejected' otherwise, with the ``reason``.  ``p`` holds every class probability (for ranking).
    """
    payloads = decode_payloads(requests, keep=("request_id",)).withColumnRenamed("is_valid", "_payload")
    img = decoded(payloads, content="content", keep=("request_id", "_payload")).withColumn("reason", rejection(F.col("_payload")))
    usable = F.col("reason").isNull()
    x = F.when(usable, scaled_gray(*image_cols()))
    scored = img.select("request_id", "reason", usable.alias("_ok"), x.alias("x"))
    scored = scored.select("request_id", "reason", "_ok", linear_scores(head, F.col("x")).alias("_z"))
    classes = F.array(*[F.lit(int(c)) for c in head.classes])
    scored = scored.select("request_id", "reason", "_ok", F.when(F.col("_ok"), softmax(F.col("_z"))).alias("p"))
    best = F.array_position("p", F.array_max("p")).cast("int")
    out = scored.select(
        "request_id",
        F.when(F.col("_ok"), "ok").otherwise("rejected").alias("status"),
        "reason",
        F.when(F.col("_ok"), F.element_at(classes, best)).alias("label_id"),
        F.when(F.col("_ok"), F.array_max("p")).alias("score"),
        "p",
    )
    return out.join(labels, out["label_id"] == labels["class_id"], "left").select(
        "request_id", "status", "reason", "label_id", F.col("label"), "score", "p"
    )


def earliest_per_request(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: the one received first, the smallest body on a tie (a partial aggregate)."""
    return requests.groupBy("request_id").agg(F.min(F.struct("received_at", "body")).alias("_r")).select("request_id", "_r.received_at", "_r.body")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the scoring service: one answer per distinct request."""
    req = earliest_per_request(read_table(spark, data_dir, "score_requests"))
    ans = answer_requests(req, digit_head(spark, data_dir), labels_of(spark, data_dir, DIGIT_MODEL))
    return ans.drop("p", "reason")


def rank_labels(answers: DataFrame, head: LinearHead, labels: DataFrame) -> DataFrame:
    """Every class of each 'ok' answer ranked by score (ties to the lower id)."""
    ok = answers.where(F.col("status") == "ok")
    ids = F.array(*[F.lit(int(c)) for c in head.classes])
    r = ok.select("request_id", F.posexplode(top_k(F.col("p"), len(head.classes))).alias("pos", "t"))
    r = r.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(ids, F.col("t.class_id") + 1).alias("label_id"),
        F.col("t.score").alias("score"),
    )
    return r.join(labels, r["label_id"] == labels["class_id"], "left").select(
        "request_id", "rank", "label_id", "label", "score"
    )


def rank_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten digit classes of each usable request, ranked by score."""
    head = digit_head(spark, data_dir)
    labels = labels_of(spark, data_dir, DIGIT_MODEL)
    req = earliest_per_request(read_table(spark, data_dir, "score_requests"))
    return rank_labels(answer_requests(req, head, labels), head, labels)


# ---------------------------------------------------------------- camera

def unpack_rgb(pixels: Column) -> Column:
    """Packed ARGB to interleaved red, green, blue bytes (alpha dropped)."""
    return F.flatten(
        F.transform(
            pixels,
            lambda p: F.array(
                F.shiftright(p, 16).bitwiseAND(255), F.shiftright(p, 8).bitwiseAND(255), p.bitwiseAND(255)
            ),
        )
    )


def unpack_camera_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """RGB bytes of every camera frame whose pixel array is complete."""
    f = read_table(spark, data_dir, "camera_frames")
    ok = f.where(F.col("pixels").isNotNull() & (F.size("pixels") == F.col("width") * F.col("height")))
    return ok.select("device_id", "frame_seq", "captured_at", unpack_rgb(F.col("pixels")).alias("rgb"))


def first_frames(frames: DataFrame) -> DataFrame:
    """One row per (device, sequence): the earliest captured copy, the smallest in its other columns on a tie."""
    cols = ["captured_at", *(c for c in frames.columns if c not in ("device_id", "frame_seq", "captured_at"))]
    return frames.groupBy("device_id", "frame_seq").agg(F.min(F.struct(*cols)).alias("_f")).select("device_id", "frame_seq", "_f.*")


def byte_scores(data: Column) -> Column:
    """Unsigned bytes of a binary value divided by 255."""
    return F.transform(
        F.sequence(F.lit(1), F.length(data)),
        lambda i: F.conv(F.hex(F.substring(data, i, 1)), 16, 10).cast("int") / F.lit(255.0),
    )


def ranked_labels(df: DataFrame, keys: list[str], scores: Column, k: int | Column, labels: DataFrame, value: str) -> DataFrame:
    """The ``k`` best classes of each row, from 1, with their names; the lower class id goes first on a tie."""
    r = df.select(*keys, F.posexplode(top_k(scores, k)).alias("pos", "t")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.class_id").cast("int").alias("class_id"),
        F.col("t.score").alias(value),
    )
    return r.join(labels, "class_id", "left").select(*keys, "rank", "class_id", "label", value)


def device_top_labels(spark: SparkSession, data_dir: str, k: int = 3, n_classes: int = 12) -> DataFrame:
    """Top classes of each frame from the phone's own quantised scores."""
    f = first_frames(read_table(spark, data_dir, "camera_frames").select(
        "device_id", "frame_seq", "captured_at", "device_scores"))
    f = f.where(F.length("device_scores") == n_classes)
    labels = labels_of(spark, data_dir, CAMERA_MODEL)
    return ranked_labels(f, ["device_id", "frame_seq"], byte_scores(F.col("device_scores")), k, labels, "prob")


def camera_head(spark: SparkSession, data_dir: str) -> LinearHead:
    w = read_table(spark, data_dir, "model_weights").where(F.col("model_id") == CAMERA_MODEL)
    return collect_head(w, "class_id", "bias", "weights")


def classify_frames(frames: DataFrame, head: LinearHead, labels: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` classes of usable frames under a linear softmax head on RGB / 255."""
    n_px = head.dim // 3
    ok = frames.where(
        (F.col("width") * F.col("height") == n_px) & F.col("pixels").isNotNull() & (F.size("pixels") == n_px)
    )
    x = F.transform(unpack_rgb(F.col("pixels")), lambda v: v / F.lit(255.0))
    logits = ok.select("device_id", "frame_seq", x.alias("_x")).select(
        "device_id", "frame_seq", linear_scores(head, F.col("_x")).alias("_z")
    )
    scored = logits.select("device_id", "frame_seq", softmax(F.col("_z")).alias("p"))
    ids = F.array(*[F.lit(int(c)) for c in head.classes])
    r = scored.select("device_id", "frame_seq", F.posexplode(top_k(F.col("p"), k)).alias("pos", "t")).select(
        "device_id",
        "frame_seq",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(ids, F.col("t.class_id") + 1).alias("class_id"),
        F.col("t.score").alias("score"),
    )
    return r.join(labels, "class_id", "left").select("device_id", "frame_seq", "rank", "class_id", "label", "score")


def classify_camera_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the camera classifier over the whole frame table."""
    f = first_frames(read_table(spark, data_dir, "camera_frames"))
    return classify_frames(f, camera_head(spark, data_dir), labels_of(spark, data_dir, CAMERA_MODEL))


def settled_frames(frames: DataFrame, columns: list[str]) -> DataFrame:
    """``device_id, frame_seq`` and ``columns`` of each frame's earliest copy; frames whose earliest copies differ are left out."""
    epoch = F.lit("1970-01-01").cast(frames.schema["captured_at"].dataType)
    low = F.min(F.struct("captured_at", *columns)).alias("low")
    high = F.max(F.struct((epoch - F.col("captured_at")).alias("before"), *columns)).alias("high")
    ends = frames.where("captured_at is not null").groupBy("device_id", "frame_seq").agg(low, high)
    same = reduce(Column.__and__, (F.col(f"low.{c}").eqNullSafe(F.col(f"high.{c}")) for c in columns))
    return ends.where(same).select("device_id", "frame_seq", *(f"low.{c}" for c in columns))


def compare_scores(frames: DataFrame, head: LinearHead) -> DataFrame:
    """How far the scores that phones computed lie from those of ``head``, for each device.

    Only frames count that have all pixels and one score for each class; a device without any has null figures.
    """
    n_px, many = head.dim // 3, len(head.classes)
    whole = (F.col("width") * F.col("height") == n_px) & (F.size("pixels") == n_px) & ~F.exists("pixels", lambda p: p.isNull())
    usable = F.coalesce(whole & (F.length("device_scores") == many), F.lit(False))
    x = F.transform(unpack_rgb(F.col("pixels")), lambda v: v / F.lit(255.0))
    settled = settled_frames(frames, ["width", "height", "pixels", "device_scores"]).where(usable)
    scored = settled.select("device_id", byte_scores(F.col("device_scores")).alias("phone"), linear_scores(head, x, softmax=True).alias("server"))
    apart = F.aggregate(F.zip_with("phone", "server", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, v: total + v) / many
    agree = (argmax(F.col("phone")) == argmax(F.col("server"))).cast("bigint")
    found = scored.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_frames"), F.sum(agree).alias("n_agree"), F.avg(apart).alias("mean_abs_diff"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return frames.select("device_id").distinct().join(found, "device_id", "left").select(
        "device_id", count("n_frames"), count("n_agree"), (F.col("n_agree") / F.col("n_frames")).alias("agreement"), "mean_abs_diff"
    )


def compare_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each phone's quantised model against the server's on the frames that it sent."""
    return compare_scores(read_table(spark, data_dir, "camera_frames"), camera_head(spark, data_dir))


# ---------------------------------------------------------------- label lists

def read_label_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label files: id = 0-based line, with how often the same name occurs in its list."""
    ll = read_table(spark, data_dir, "label_lists")
    same = ll.groupBy("list_id", "label").agg(F.count(F.lit(1)).alias("n_same"))
    return ll.join(same, ["list_id", "label"]).select(
        "list_id", F.col("line_no").alias("label_id"), "label", "n_same"
    )


def write_label_list(spark: SparkSession, data_dir: str, list_id: str, path: str) -> None:
    """Write one list back as one file in folder ``path``, one name per line in id order."""
    names = read_table(spark, data_dir, "label_lists").where(F.col("list_id") == list_id)
    names.orderBy("line_no").select("label").coalesce(1).write.text(path)


# ---------------------------------------------------------------- tagging replies

_CONCEPTS = "struct<outputs: array<struct<data: struct<concepts: array<struct<name: string, value: double>>>>>>"


def parse_concepts(replies: DataFrame) -> DataFrame:
    """One row per concept of each successful reply: ``…, pos, name, value``."""
    keys = ["video_id", "frame_no", "requested_at"]
    v = F.try_parse_json(F.col("body"))
    concepts = F.variant_get(v, "$.outputs[0].data.concepts", "variant")
    is_list = (
        F.schema_of_variant(v).startswith("OBJECT")
        & F.schema_of_variant(F.variant_get(v, "$.outputs", "variant")).startswith("ARRAY")
        & F.schema_of_variant(concepts).startswith("ARRAY")
    )
    items = F.from_json(F.to_json(concepts), "array<variant>")
    ok = replies.where(F.col("status_code") == 200).select(*keys, "body", v.alias("_v"), is_list.alias("_ok"), items.alias("_items"))
    ok = ok.where(F.coalesce(F.col("_ok"), F.lit(False)))
    e = ok.select(*keys, "body", F.posexplode("_items").alias("pos", "c"))
    name = F.variant_get(F.col("c"), "$.name", "variant")
    value = F.variant_get(F.col("c"), "$.value", "variant")
    name_ok = F.schema_of_variant(name) == "STRING"
    value_ok = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|INT|SMALLINT|TINYINT|DECIMAL.*)$")
    return e.where(name_ok & value_ok).select(
        *keys,
        "body",
        F.col("pos").cast("int").alias("pos"),
        F.variant_get(F.col("c"), "$.name", "string").alias("name"),
        F.variant_get(F.col("c"), "$.value", "double").alias("value"),
    )


def parse_tag_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts of every successful tagging reply with their positions."""
    return parse_concepts(read_table(spark, data_dir, "tag_responses")).drop("body")


def concept_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each concept name mapped to the lowest camera class id with that exact name, else −1."""
    names = parse_tag_concepts(spark, data_dir).select("name").distinct()
    ids = labels_of(spark, data_dir, CAMERA_MODEL).groupBy("label").agg(F.min("class_id").alias("label_id"))
    return names.join(ids, names["name"] == ids["label"], "left").select(
        "name", F.coalesce("label_id", F.lit(-1)).cast("int").alias("label_id")
    )


def chosen_replies(concepts: DataFrame) -> DataFrame:
    """Concept rows of the reply chosen for each frame: the latest usable one,
    the smallest body on a tie.  A reply that was stored twice counts once."""
    w = Window.partitionBy("video_id", "frame_no").orderBy(F.col("requested_at").desc(), F.col("body").asc())
    best = concepts.withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")
    return best.dropna(subset=["video_id", "frame_no", "requested_at"]).dropDuplicates(["video_id", "frame_no", "pos"])


def top_concepts(chosen: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best concepts of each chosen reply: value descending, then position."""
    w = Window.partitionBy("video_id", "frame_no").orderBy(F.col("value").desc(), F.col("pos").asc())
    return (
        chosen.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("video_id", "frame_no", "rank", "name", "value")
    )


def clean_concept(name: Column) -> Column:
    """The form in which concept names are compared: without white space around, in lower case."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def video_concept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and normalised concept: frames tagged with it and its top confidence."""
    chosen = chosen_replies(parse_concepts(read_table(spark, data_dir, "tag_responses")))
    per_frame = chosen.groupBy("video_id", "frame_no", clean_concept(F.col("name")).alias("concept")).agg(F.max("value").alias("v"))
    return per_frame.groupBy("video_id", "concept").agg(
        F.count(F.lit(1)).alias("n_frames"), F.max("v").alias("max_value")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAYLOAD_SQL = r"""
SELECT request_id, received_at, body,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.imageBase64') = 'VARCHAR'
       THEN regexp_replace(regexp_replace(json_extract_string(body, '$.imageBase64'),
              '^(?:data:image/png;base64,|data:image/jpg;base64,|data:image/jpeg;base64,)', ''), '[\r\n]', '', 'g')
  END AS s
FROM score_requests
"""

DECODE_REQUEST_PAYLOADS_SQL = f"""
WITH p AS ({_PAYLOAD_SQL})
SELECT request_id, received_at,
  coalesce(length(s) > 0 AND regexp_full_match(s, '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'), false) AS is_valid,
  CASE WHEN coalesce(length(s) > 0 AND regexp_full_match(s, '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'), false)
       THEN from_base64(s) END AS content
FROM p
"""

UNPACK_CAMERA_PIXELS_SQL = """
SELECT device_id, frame_seq, captured_at,
  flatten(list_transform(pixels, lambda p: [(p >> 16) & 255, (p >> 8) & 255, p & 255])) AS rgb
FROM camera_frames WHERE pixels IS NOT NULL AND len(pixels) = width * height
"""

DEVICE_TOP_LABELS_SQL = """
WITH f AS (
  SELECT device_id, frame_seq, arg_min(device_scores, captured_at) AS s FROM camera_frames GROUP BY device_id, frame_seq
), ok AS (SELECT device_id, frame_seq, hex(s) AS h FROM f WHERE octet_length(s) = 12),
e AS (
  SELECT device_id, frame_seq, i AS class_id, ('0x' || substr(h, (2 * i + 1)::INTEGER, 2))::INTEGER / 255.0 AS prob
  FROM ok, range(0, 12) r(i)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, frame_seq ORDER BY prob DESC, class_id) AS rank FROM e
)
SELECT device_id, frame_seq, rank::INTEGER AS rank, class_id::INTEGER AS class_id, l.label, prob
FROM r LEFT JOIN label_lists l ON l.list_id = 'cam-sm' AND l.line_no = r.class_id
WHERE rank <= 3
"""

READ_LABEL_LIST_SQL = """
SELECT list_id, line_no AS label_id, label, (count(*) OVER (PARTITION BY list_id, label))::BIGINT AS n_same
FROM label_lists
"""

_CONCEPTS_SQL = """
WITH r AS (
  SELECT video_id, frame_no, requested_at, body FROM tag_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.outputs') = 'ARRAY' AND json_array_length(body, '$.outputs') > 0
    AND json_type(body, '$.outputs[0].data.concepts') = 'ARRAY'
), e AS (
  SELECT video_id, frame_no, requested_at, body,
    unnest(range(json_array_length(body, '$.outputs[0].data.concepts')::BIGINT)) AS pos
  FROM r
)
SELECT video_id, frame_no, requested_at, body, pos::INTEGER AS pos,
  json_extract_string(body, '$.outputs[0].data.concepts[' || pos || '].name') AS name,
  json_extract(body, '$.outputs[0].data.concepts[' || pos || '].value')::DOUBLE AS value
FROM e
WHERE json_type(body, '$.outputs[0].data.concepts[' || pos || '].name') = 'VARCHAR'
  AND json_type(body, '$.outputs[0].data.concepts[' || pos || '].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
"""

PARSE_TAG_CONCEPTS_SQL = f"SELECT video_id, frame_no, requested_at, pos, name, value FROM ({_CONCEPTS_SQL})"

CONCEPT_LABEL_IDS_SQL = f"""
WITH n AS (SELECT DISTINCT name FROM ({_CONCEPTS_SQL})),
l AS (SELECT label, min(line_no) AS id FROM label_lists WHERE list_id = 'cam-sm' GROUP BY label)
SELECT n.name, coalesce(l.id, -1)::INTEGER AS label_id FROM n LEFT JOIN l ON l.label = n.name
"""

CHOSEN_REPLY_CONCEPTS_SQL = f"""
WITH c AS ({_CONCEPTS_SQL}),
rep AS (SELECT DISTINCT video_id, frame_no, requested_at, body FROM c),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, frame_no ORDER BY requested_at DESC, body ASC) AS rn FROM rep
  ) WHERE rn = 1
)
SELECT c.* FROM c JOIN best USING (video_id, frame_no, requested_at, body)
"""

VIDEO_CONCEPT_SUMMARY_SQL = rf"""
WITH ch AS ({CHOSEN_REPLY_CONCEPTS_SQL}),
pf AS (
  SELECT video_id, frame_no, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS concept, max(value) AS v
  FROM ch GROUP BY ALL
)
SELECT video_id, concept, count(*)::BIGINT AS n_frames, max(v) AS max_value FROM pf GROUP BY video_id, concept
"""


def tensor_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera frames and decoded request images that do not fit their model's
    input, with the reason: ``source, item, reason``.

    Camera frames must hold ``width x height`` packed pixels matching the camera
    head (256 pixels); request images must decode to one 28 x 28 gray channel.
    """
    from lumen.operators.columns import tensor_problem

    n_px = camera_head(spark, data_dir).dim // 3
    frames = first_frames(read_table(spark, data_dir, "camera_frames").select(
        "device_id", "frame_seq", "captured_at", "width", "height", "pixels"))
    side = int(round(n_px ** 0.5))
    cam_reason = F.coalesce(
        F.when(F.col("width") * F.col("height") != n_px, F.lit("wrong_shape")),
        tensor_problem(F.col("pixels"), [side, side]),
    )
    cams = frames.select(
        F.lit("camera").alias("source"),
        F.concat_ws("/", "device_id", F.col("frame_seq").cast("string")).alias("item"),
        cam_reason.alias("reason"),
    )
    req = earliest_per_request(read_table(spark, data_dir, "score_requests"))
    payloads = decode_payloads(req, keep=("request_id",)).withColumnRenamed("is_valid", "_payload")
    reqs = decoded(payloads, content="content", keep=("request_id", "_payload")).select(
        F.lit("request").alias("source"), F.col("request_id").alias("item"), rejection(F.col("_payload")).alias("reason")
    )
    return cams.unionByName(reqs).where(F.col("reason").isNotNull())
