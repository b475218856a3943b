import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.columns import (
    long_to_rows,
    ragged_problem,
    rows_to_long,
    tensor_problem,
    to_array,
    to_vector,
    with_function,
)
from lumen.plans import descriptors
from tests.conftest import data_dir


def test_tensor_problems(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0, 4.0],), ([],), (None,), ([1.0, None, 3.0, 4.0],), ([1.0, 2.0],)], "v array<double>"
    )
    got = [r[0] for r in df.select(tensor_problem(F.col("v"), [2, 2])).collect()]
    assert got == [None, "empty", "null", "null_element", "wrong_shape"]
    m = spark.createDataFrame([([[1, 2], [3, 4]],), ([[1, 2], [3]],), ([[1, 2, 3]],)], "m array<array<int>>")
    assert [r[0] for r in m.select(ragged_problem(F.col("m"), 2)).collect()] == [None, "ragged", "wrong_shape"]


def test_caller_function_and_sum(spark):
    df = spark.createDataFrame([Row(a=2147483647, b=1), Row(a=3, b=4)])

    def add(a: pd.Series, b: pd.Series) -> pd.Series:
        return a.astype("int64") + b

    got = [r.sum for r in with_function(df, "sum", add, T.LongType(), "a", "b").collect()]
    assert got == [2147483648, 7]


def test_vector_and_long_round_trips(spark):
    d = descriptors.parse_labeled_descriptors(spark, data_dir("sf0.01"))
    back = d.select("file_name", "line_no", to_array(to_vector(F.col("features"))).alias("f2"), "features")
    assert back.where(F.col("f2") != F.col("features")).count() == 0
    long = rows_to_long(d, ["file_name", "line_no"], "features")
    rebuilt = long_to_rows(long, ["file_name", "line_no"], out="rebuilt").join(d, ["file_name", "line_no"])
    assert rebuilt.count() == d.count()
    assert rebuilt.where(F.col("rebuilt") != F.col("features")).count() == 0
