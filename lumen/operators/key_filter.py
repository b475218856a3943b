"""A filter of fixed size that keeps rows without a partner from being shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter is a table of at most one row for 64 bits, so it may be broadcast however many keys there are.
FILTER_BITS = 1 << 25


def likely_in(rows: DataFrame, name: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``name`` is in the one column of ``keys``, and a few others, without a shuffle of ``rows``.

    Both are 64-bit hashes.  Each key sets one bit, so the more keys there are, the more other rows stay; a join
    with ``keys`` sorts them out.
    """
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_place").bitwiseAND(F.lit(63)).cast("int"))
    held = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    own = F.col(name).bitwiseAND(F.lit(FILTER_BITS - 1))
    near = rows.join(F.broadcast(held), F.shiftright(own, 6) == F.col("_word"))
    return near.where(F.getbit("_bits", own.bitwiseAND(F.lit(63)).cast("int")) == 1).select(*rows.columns)
