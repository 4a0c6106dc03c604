"""Keyed merges composed from joins, for storage without a row-level MERGE.

Every merge returns the new table as one DataFrame, so a caller writes it once
(see :mod:`strata.sources.store`). Source keys must be unique; that is checked
with an aggregation whose only driver-bound output is whether a duplicate
exists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_by_key


class DuplicateKeyError(ValueError):
    """The merge source holds one key more than once."""


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = part if cond is None else cond & part
    return cond


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (NULL equal to NULL)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source holds key {dup[0].asDict()} more than once")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False,
           check_unique: bool = True) -> DataFrame:
    """Replace target rows matched by a source row, insert the rest, keep target-only rows.

    With ``null_safe`` a NULL key part matches NULL. Without it a source row
    with a NULL key never matches and is inserted, as plain SQL equality does.
    Columns are matched by name.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    t, s = target.alias("t"), source.alias("s")
    kept = t.join(s, _key_condition(t, s, keys, null_safe), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   set_values: Mapping[str, Column], condition: Column | None = None,
                   source_cols: Sequence[str] = ()) -> DataFrame:
    """Set columns on target rows that match a source row and pass ``condition``; insert nothing.

    ``condition`` and ``set_values`` may refer to target columns as ``t.<col>``
    and to the source columns listed in ``source_cols`` (and the keys) as
    ``s_<col>``.
    Unmatched target rows are returned unchanged.
    """
    assert_unique_keys(source, keys)
    src_cols = list(dict.fromkeys([*keys, *source_cols]))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in src_cols], F.lit(True).alias("_hit"))
    t = target.alias("t")
    cond = None
    for k in keys:
        part = F.col(f"t.{k}") == s[f"s_{k}"]
        cond = part if cond is None else cond & part
    joined = t.join(s, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    out = []
    for c in target.columns:
        if c in set_values:
            out.append(F.when(hit, set_values[c]).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def merge_latest(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Merge where a source row replaces a target row only when its ``order`` tuple is greater.

    Equivalent to keeping the latest row per key over target and source
    together, so merging the same batch twice changes nothing.
    """
    return latest_by_key(target.unionByName(source.select(*target.columns)), keys, order)
