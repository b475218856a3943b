"""Column helpers: tensor validation, caller functions, vector conversions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tensor_problem(values: Column, shape: Sequence[int]) -> Column:
    """Why a flat tensor does not fit ``shape``: 'null', 'empty', 'null_element',
    'wrong_shape', or null when it fits.  Nested (ragged) inputs are checked
    with :func:`ragged_problem`."""
    size = 1
    for s in shape:
        size *= int(s)
    return (
        F.when(values.isNull(), F.lit("null"))
        .when(F.size(values) == 0, F.lit("empty"))
        .when(F.exists(values, lambda v: v.isNull()), F.lit("null_element"))
        .when(F.size(values) != size, F.lit("wrong_shape"))
    )


def ragged_problem(rows: Column, width: int) -> Column:
    """Why a nested array is not a ``n x width`` matrix: 'null', 'empty',
    'ragged' (rows of different lengths or a null row), 'wrong_shape', or null."""
    return (
        F.when(rows.isNull(), F.lit("null"))
        .when(F.size(rows) == 0, F.lit("empty"))
        .when(F.exists(rows, lambda r: r.isNull() | (F.size(r) != F.size(F.element_at(rows, 1)))), F.lit("ragged"))
        .when(F.size(F.element_at(rows, 1)) != width, F.lit("wrong_shape"))
    )


def with_function(
    df: DataFrame, name: str, fn: Callable[..., pd.Series], return_type: T.DataType, *cols: str
) -> DataFrame:
    """Append column ``name`` computed by the caller's vectorised function.

    ``fn`` receives one pandas Series per input column (an Arrow batch) and
    returns a Series; built-in expressions are preferable when they exist,
    since Catalyst cannot see inside ``fn``.
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def to_vector(arr: Column) -> Column:
    """``array<double>`` to an ML dense vector."""
    return array_to_vector(arr)


def to_array(vec: Column) -> Column:
    """ML vector to ``array<double>``."""
    return vector_to_array(vec)


def rows_to_long(df: DataFrame, key: Sequence[str], col: str, pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per element of an array column with its 0-based position."""
    return df.select(*key, F.posexplode(col).alias(pos, value))


def long_to_rows(df: DataFrame, key: Sequence[str], pos: str = "pos", value: str = "value", out: str = "features") -> DataFrame:
    """Back from long form: elements gathered per key in position order.

    Each key's elements are one row's vector, so the gathered list is bounded
    by the vector length.
    """
    return df.groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(pos, value))), lambda s: s[value]).alias(out)
    )
