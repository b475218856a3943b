"""Least-squares line fit with a train/test split and the halved squared cost.

The slope and intercept come from one aggregate (``regr_slope`` and
``regr_intercept``, numerically stable co-moments); the per-split costs from
a second pass with the fitted values as literals.  Both passes are partial
aggregates: the scan is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.session import read_table


def split_rows(lineitem: DataFrame) -> DataFrame:
    """``x = l_quantity``, ``y = l_extendedprice`` and the split by order key."""
    return (
        lineitem.select("l_orderkey", F.col("l_quantity").alias("x"), F.col("l_extendedprice").alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("x", "y", F.when(F.pmod("l_orderkey", F.lit(10)) < 7, "train").otherwise("test").alias("split"))
    )


def fit_line_on(rows: DataFrame) -> DataFrame:
    """``w, b, n_train, n_test, train_cost, test_cost, gap`` for ``x, y, split`` rows."""
    train = rows.where(F.col("split") == "train")
    fit = train.agg(F.regr_slope("y", "x").alias("w"), F.regr_intercept("y", "x").alias("b")).first()
    w, b = fit["w"], fit["b"]
    if w is None:
        w_lit, b_lit = F.lit(None).cast("double"), F.lit(None).cast("double")
    else:
        w_lit, b_lit = F.lit(float(w)), F.lit(float(b))
    sq = F.pow(w_lit * F.col("x") + b_lit - F.col("y"), 2)
    is_train = F.col("split") == "train"
    agg = rows.agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.sum(F.when(is_train, sq)).alias("_s_train"),
        F.sum(F.when(~is_train, sq)).alias("_s_test"),
    )
    train_cost = F.when(F.col("n_train") > 0, F.col("_s_train") / (2 * F.col("n_train")))
    test_cost = F.when(F.col("n_test") > 0, F.col("_s_test") / (2 * F.col("n_test")))
    return agg.select(
        w_lit.alias("w"),
        b_lit.alias("b"),
        "n_train",
        "n_test",
        train_cost.alias("train_cost"),
        test_cost.alias("test_cost"),
        F.abs(train_cost - test_cost).alias("gap"),
    )


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ``l_extendedprice ≈ w · l_quantity + b`` fitted on the training orders."""
    return fit_line_on(split_rows(read_table(spark, data_dir, "lineitem")))


FIT_LINE_SQL = """
WITH r AS (
  SELECT l_quantity AS x, l_extendedprice AS y, CASE WHEN l_orderkey % 10 < 7 THEN 'train' ELSE 'test' END AS split
  FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL
), f AS (SELECT regr_slope(y, x) AS w, regr_intercept(y, x) AS b FROM r WHERE split = 'train'),
c AS (
  SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
    sum(CASE WHEN split = 'train' THEN (f.w * x + f.b - y) ^ 2 END) AS st,
    sum(CASE WHEN split = 'test' THEN (f.w * x + f.b - y) ^ 2 END) AS se
  FROM r, f
)
SELECT f.w, f.b, n_train::BIGINT AS n_train, n_test::BIGINT AS n_test,
  CASE WHEN n_train > 0 THEN st / (2 * n_train) END AS train_cost,
  CASE WHEN n_test > 0 THEN se / (2 * n_test) END AS test_cost,
  abs(CASE WHEN n_train > 0 THEN st / (2 * n_train) END - CASE WHEN n_test > 0 THEN se / (2 * n_test) END) AS gap
FROM c, f
"""
