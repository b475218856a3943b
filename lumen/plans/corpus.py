"""Labelled image corpus: listing, class labels, census, splits and sampling.

The corpus is a listing of an image folder tree (``path, modification_time,
length, content``), the shape ``spark.read.format("binaryFile")`` produces.
Listing and splitting read only ``path`` (and ``length``), so column pruning
keeps the image bytes out of these jobs entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.hashing import stable_split_of, unit_uniform, weighted_choice
from lumen.functions.vectors import one_hot
from lumen.operators.numbering import number_rows
from lumen.session import read_table

PHOTO_ROOT = "corpus/photos"
DIGIT_ROOT = "corpus/digits"
PHOTO_EXTENSIONS = ("jpg", "jpeg", "JPG", "JPEG")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def list_corpus(
    files: DataFrame, root: str = PHOTO_ROOT, extensions: Sequence[str] = PHOTO_EXTENSIONS, keep: Sequence[str] = ()
) -> DataFrame:
    """Files exactly one folder below ``root`` whose extension (text after the
    last '.') is one of ``extensions``, case-sensitive.  The folder names the
    class.  Content is not inspected; ``keep`` names further columns to carry along."""
    prefix = root.rstrip("/") + "/"
    rel = F.expr(f"substring(path, {len(prefix) + 1})")
    parts = F.split(rel, "/", -1)
    file_name = F.element_at(parts, 2)
    ext = F.substring_index(file_name, ".", -1)
    return (
        files.where(F.col("path").startswith(prefix))
        .select("path", "length", *keep, parts.alias("_p"))
        .where((F.size("_p") == 2) & (F.element_at("_p", 1) != "") & (F.element_at("_p", 2) != ""))
        .select(
            "path",
            F.element_at("_p", 1).alias("class_dir"),
            F.element_at("_p", 2).alias("file_name"),
            "length",
            *keep,
        )
        .where(F.instr("file_name", ".") > 0)
        .where(F.substring_index("file_name", ".", -1).isin(*extensions))
    )


def class_label(class_dir) -> "F.Column":
    """Lower-case, then each run outside a–z and 0–9 becomes one space; no trim."""
    return F.regexp_replace(F.lower(class_dir), "[^a-z0-9]+", " ")


def labelled_corpus(
    files: DataFrame, root: str = PHOTO_ROOT, extensions=PHOTO_EXTENSIONS, keep: Sequence[str] = ()
) -> DataFrame:
    return list_corpus(files, root, extensions, keep).withColumn("label", class_label(F.col("class_dir")))


def list_image_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed photo files: ``path, class_dir, file_name, length``."""
    return list_corpus(_files(spark, data_dir))


def normalize_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per class folder with its label; folders sharing a label merge."""
    c = labelled_corpus(_files(spark, data_dir))
    per_dir = c.groupBy("class_dir", "label").agg(F.count(F.lit(1)).alias("n_files"))
    by_label = Window.partitionBy("label")
    return per_dir.select(
        "class_dir",
        "label",
        "n_files",
        F.sum("n_files").over(by_label).cast("bigint").alias("label_files"),
        F.count(F.lit(1)).over(by_label).cast("int").alias("n_folders"),
    )


def census(corpus: DataFrame, low: int = 20, high: int = 134217727, min_classes: int = 2) -> DataFrame:
    """Images per label with ``status``; raises when fewer than ``min_classes`` labels exist."""
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n")).persist()
    n_labels = counts.count()
    if n_labels < min_classes:
        counts.unpersist()
        raise ValueError(f"found {n_labels} class label(s); at least {min_classes} are needed")
    status = F.when(F.col("n") < low, "too_few").when(F.col("n") > high, "too_many").otherwise("ok")
    return counts.select("label", "n", status.alias("status"))


def class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per merged class label with a warning status."""
    return census(labelled_corpus(_files(spark, data_dir)))


def stable_split(spark: SparkSession, data_dir: str, testing: float = 10.0, validation: float = 10.0) -> DataFrame:
    """Training, testing or validation from the SHA-1 of each path's base key."""
    c = labelled_corpus(_files(spark, data_dir))
    return c.select("path", "label", stable_split_of(F.col("path"), testing, validation).alias("split"))


def random_split(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 11
) -> DataFrame:
    """Seeded train/test split of every image file from a hash of (seed, path)."""
    u = unit_uniform(seed, F.col("path"))
    return _files(spark, data_dir).select("path", weighted_choice(u, ["train", "test"], weights).alias("split"))


def number_within_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of each label numbered in path order, with the label's size."""
    c = labelled_corpus(_files(spark, data_dir)).select("path", "label")
    return number_rows(c, ["label"], ["path"], out="seq", size_col="class_size").select(
        "path", "label", "seq", "class_size"
    )


def sample_balanced(pool: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` draws with replacement: a label uniformly, then one of its files
    uniformly.  With ``n < 0`` every pool row is returned once in path order.

    The label list (one entry per class) is the only thing gathered; draws are
    generated with ``spark.range`` and joined to the numbered pool.
    """
    spark = pool.sparkSession
    numbered = number_rows(pool.select("path", "label"), ["label"], ["path"], out="seq", size_col="size")
    if n < 0:
        everything = number_rows(pool.select("path", "label"), [], ["path"], out="draw_no")
        return everything.select("draw_no", "path", "label")
    sizes = pool.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    labels = sorted(r[0] for r in sizes.select("label").collect())
    if not labels:
        return spark.createDataFrame([], "draw_no bigint, path string, label string")
    label_arr = F.array(*[F.lit(x) for x in labels])
    draws = spark.range(n).select(F.col("id").alias("draw_no"))
    u_label = unit_uniform(seed, F.col("draw_no"), F.lit("label"))
    u_file = unit_uniform(seed, F.col("draw_no"), F.lit("file"))
    draws = draws.select(
        "draw_no",
        F.element_at(label_arr, (F.floor(u_label * len(labels)) + 1).cast("int")).alias("label"),
        u_file.alias("_u"),
    )
    picked = draws.join(sizes, "label").select(
        "draw_no", "label", F.floor(F.col("_u") * F.col("size")).cast("bigint").alias("seq")
    )
    return picked.join(numbered.select("label", "seq", "path"), ["label", "seq"]).select("draw_no", "path", "label")


def balanced_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 5) -> DataFrame:
    """Class-balanced sample of the training split, drawn with replacement."""
    pool = stable_split(spark, data_dir).where(F.col("split") == "training")
    return sample_balanced(pool, n, seed)


def _digit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).where(F.col("path").startswith(DIGIT_ROOT + "/")).select("path")


def shuffle_batches(spark: SparkSession, data_dir: str, size: int = 100, epoch: int = 0, seed: int = 3) -> DataFrame:
    """A seeded permutation of the digit images cut into full batches of ``size``."""
    paths = _digit_paths(spark, data_dir).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.lit(epoch), F.col("path"))
    )
    numbered = number_rows(paths, [], ["_h", "path"], out="pos")
    total = paths.count()
    full = (total // size) * size
    return numbered.select(
        "path",
        "pos",
        F.when(F.col("pos") < F.lit(full), F.floor(F.col("pos") / F.lit(size))).cast("bigint").alias("batch_no"),
    )


def holdout_split(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The first ``n`` digit paths in ascending order are 'validation', the rest 'train'."""
    paths = _digit_paths(spark, data_dir)
    first = paths.orderBy("path").limit(n).select("path", F.lit(True).alias("_v"))
    return paths.join(F.broadcast(first), "path", "left").select(
        "path", F.when(F.col("_v"), "validation").otherwise("train").alias("split")
    )


def digit_label(path) -> "F.Column":
    """The class folder ``<d>`` of ``corpus/digits/<d>/<file>`` as an integer."""
    return F.regexp_extract(path, r"^corpus/digits/([^/]+)/[^/]+$", 1).try_cast("int")


def one_hot_labels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Digit class ids as one-hot target vectors."""
    p = _digit_paths(spark, data_dir).where(F.col("path").rlike(r"^corpus/digits/[^/]+/[^/]+$"))
    lab = digit_label(F.col("path"))
    return p.select("path", lab.alias("label_id"), one_hot(lab, k).alias("target"))


def build_tag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested JSON request body of the hosted tagging service for each photo."""
    f = _files(spark, data_dir).where(F.col("path").startswith(PHOTO_ROOT + "/") & (F.col("length") > 0))
    b64 = F.regexp_replace(F.base64("content"), "[\r\n]", "")
    body = F.to_json(
        F.struct(F.array(F.struct(F.struct(F.struct(b64.alias("base64")).alias("image")).alias("data"))).alias("inputs"))
    )
    return f.select("path", body.alias("body"))


_LISTED_SQL = """
SELECT path, split_part(substr(path, 15), '/', 1) AS class_dir, split_part(substr(path, 15), '/', 2) AS file_name, length
FROM image_files
WHERE starts_with(path, 'corpus/photos/')
  AND len(string_split(substr(path, 15), '/')) = 2
  AND split_part(substr(path, 15), '/', 1) <> '' AND split_part(substr(path, 15), '/', 2) <> ''
  AND strpos(split_part(substr(path, 15), '/', 2), '.') > 0
  AND regexp_extract(split_part(substr(path, 15), '/', 2), '\\.([^.]*)$', 1) IN ('jpg', 'jpeg', 'JPG', 'JPEG')
"""

LIST_IMAGE_CORPUS_SQL = _LISTED_SQL

_LABELLED_SQL = f"""
SELECT *, regexp_replace(lower(class_dir), '[^a-z0-9]+', ' ', 'g') AS label FROM ({_LISTED_SQL})
"""

NORMALIZE_CLASS_LABELS_SQL = f"""
WITH d AS (SELECT class_dir, label, count(*) AS n_files FROM ({_LABELLED_SQL}) GROUP BY class_dir, label)
SELECT class_dir, label, n_files::BIGINT AS n_files,
  (sum(n_files) OVER (PARTITION BY label))::BIGINT AS label_files,
  (count(*) OVER (PARTITION BY label))::INTEGER AS n_folders
FROM d
"""

CLASS_CENSUS_SQL = f"""
SELECT label, count(*)::BIGINT AS n,
  CASE WHEN count(*) < 20 THEN 'too_few' WHEN count(*) > 134217727 THEN 'too_many' ELSE 'ok' END AS status
FROM ({_LABELLED_SQL}) GROUP BY label
"""

STABLE_SPLIT_SQL = f"""
WITH k AS (
  SELECT path, label,
    CASE WHEN strpos(path, '_nohash_') > 0 THEN left(path, strpos(path, '_nohash_') - 1) ELSE path END AS key
  FROM ({_LABELLED_SQL})
), p AS (
  SELECT path, label,
    (('0x' || right(sha1(key), 7))::BIGINT % 134217728)::DOUBLE * (100.0 / 134217727.0) AS pct
  FROM k
)
SELECT path, label,
  CASE WHEN pct < 10.0 THEN 'validation' WHEN pct < 20.0 THEN 'testing' ELSE 'training' END AS split
FROM p
"""

NUMBER_WITHIN_CLASS_SQL = f"""
SELECT path, label, (row_number() OVER (PARTITION BY label ORDER BY path) - 1)::BIGINT AS seq,
  (count(*) OVER (PARTITION BY label))::BIGINT AS class_size
FROM ({_LABELLED_SQL})
"""

HOLDOUT_SPLIT_SQL = """
SELECT path, CASE WHEN row_number() OVER (ORDER BY path) <= 200 THEN 'validation' ELSE 'train' END AS split
FROM image_files WHERE starts_with(path, 'corpus/digits/')
"""

ONE_HOT_LABELS_SQL = """
WITH d AS (
  SELECT path, TRY_CAST(regexp_extract(path, '^corpus/digits/([^/]+)/[^/]+$', 1) AS INTEGER) AS label_id
  FROM image_files WHERE regexp_full_match(path, 'corpus/digits/[^/]+/[^/]+')
)
SELECT path, label_id,
  CASE WHEN label_id BETWEEN 0 AND 9
       THEN list_transform(range(0, 10), lambda i: CASE WHEN i = label_id THEN 1.0 ELSE 0.0 END) END AS target
FROM d
"""

BUILD_TAG_REQUESTS_SQL = """
SELECT path, '{"inputs":[{"data":{"image":{"base64":"' || to_base64(content) || '"}}}]}' AS body
FROM image_files WHERE starts_with(path, 'corpus/photos/') AND length > 0
"""
