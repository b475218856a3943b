"""Pandas UDFs for wide values, such as pixels, which work on a few rows at a time.

Spark hands a task thousands of rows at once.  Their results would fill the task's memory, so each slice of rows goes
back to Spark before the next one is worked on.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 64


def slices(rows: pd.DataFrame, size: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """``rows`` in order, at most ``size`` at a time."""
    for k in range(0, len(rows), size):
        yield rows.iloc[k : k + size]


def sliced_udf(returns: T.DataType, size: int = ROWS_AT_ONCE) -> Callable:
    """A pandas UDF from a function of series that never gets more than ``size`` rows."""

    def wrap(work: Callable) -> Callable:
        def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for k in range(0, len(columns[0]), size):
                    yield work(*(c.iloc[k : k + size] for c in columns))

        return functools.update_wrapper(F.pandas_udf(run, returns), work, assigned=("__doc__",), updated=())

    return wrap
