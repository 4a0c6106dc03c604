"""Surrogate keys for dimension members.

New members get consecutive keys above the highest key already issued, in
business-key order. The numbering uses :func:`ordered_positions`, so it is
exact, independent of partitioning and never funnels the new members through
one task. The only value that reaches the driver is the current maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.positions import ordered_positions


def max_key_frame(dim: DataFrame | None, key_col: str) -> DataFrame:
    """One row, ``max_key``: the largest key issued, 0 when the dimension is empty or absent."""
    if dim is None:
        raise ValueError("max_key_frame needs a dimension; use max_key for an absent one")
    return dim.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("max_key"))


def max_key(dim: DataFrame | None, key_col: str) -> int:
    """The largest key issued as a Python int; 0 when there is no dimension or it is empty."""
    if dim is None:
        return 0
    return int(max_key_frame(dim, key_col).first()["max_key"])


def assign_surrogate_keys(members: DataFrame, key_col: str, order_by: Sequence[str],
                          start_after: int = 0) -> DataFrame:
    """Give each row ``start_after + position`` in ``order_by`` order as ``key_col``.

    ``order_by`` should identify rows uniquely (business keys do); rows tied on
    it are numbered in an arbitrary order.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = ordered_positions(members, order, position_col="_position")
    return (numbered.withColumn(key_col, (F.col("_position") + F.lit(start_after)).cast("long"))
            .drop("_position"))
