"""Slowly changing dimensions as DataFrame merges.

Type 1: one row per business key, overwritten in place, with a surrogate key
and a create date that never change once issued. Type 2: one row per version,
``[start_date, end_date)``, NULL ``end_date`` meaning active; a change closes
the active version and opens a new one in the same write, stamped with one
``batch_ts``.

Both take a source that already holds one row per business key (see
:mod:`strata.operators.dedup`) and return the complete new dimension, which a
caller commits as one version (:class:`strata.sources.store.TableStore`).
Replaying a load with the same ``batch_ts`` gives the same dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import any_differs, timestamp_literal, typed_null
from strata.operators.keys import assign_surrogate_keys, max_key
from strata.operators.merge import update_matched
from strata.session import stored

CREATE, UPDATE = "create_date", "update_date"
LOAD_TS, START, END = "load_ts", "start_date", "end_date"


def batch_timestamp(batch_ts: str | dt.datetime) -> Column:
    """A load's timestamp as a TIMESTAMP literal in the session time zone."""
    return timestamp_literal(batch_ts, "timestamp")


# -- type 1 ------------------------------------------------------------------------------

def scd1_initial(source: DataFrame, keys: Sequence[str], key_col: str,
                 batch_ts: str | dt.datetime) -> DataFrame:
    """First load: keys 1, 2, ... in business-key order; both audit dates set to ``batch_ts``."""
    ts = batch_timestamp(batch_ts)
    keyed = assign_surrogate_keys(source, key_col, keys, start_after=0)
    return keyed.select(*source.columns, key_col, ts.alias(CREATE), ts.alias(UPDATE))


def scd1_merge(dim: DataFrame | None, source: DataFrame, keys: Sequence[str], key_col: str,
               batch_ts: str | dt.datetime) -> DataFrame:
    """Overwrite known members keeping key and create date; add new members above the maximum key.

    Every member present in ``source`` gets ``update_date = batch_ts``, changed
    or not; members absent from it are kept as they are.
    """
    if dim is None:
        return scd1_initial(source, keys, key_col, batch_ts)
    ts = batch_timestamp(batch_ts)
    keys = list(keys)
    cols = [*source.columns, key_col, CREATE, UPDATE]
    issued = dim.select(*keys, key_col, CREATE)
    # Materialized once: it feeds the known rows, the new rows and their count.
    joined = stored(source.join(issued, keys, "left"), "members")
    known = joined.filter(F.col(key_col).isNotNull()).withColumn(UPDATE, ts).select(*cols)
    new = joined.filter(F.col(key_col).isNull()).drop(key_col, CREATE)
    new_keyed = assign_surrogate_keys(new, key_col, keys, start_after=max_key(dim, key_col))
    new_rows = new_keyed.withColumns({CREATE: ts, UPDATE: ts}).select(*cols)
    absent = dim.join(source.select(*keys), keys, "left_anti").select(*cols)
    return known.unionByName(new_rows).unionByName(absent)


# -- type 2 ------------------------------------------------------------------------------

def _new_version(prefix: str, cols: Sequence[str], ts: Column) -> Column:
    return F.struct(*[F.col(f"{prefix}.{c}").alias(c) for c in cols],
                    ts.alias(LOAD_TS), ts.alias(START), typed_null("timestamp").alias(END))


def scd2_initial(source: DataFrame, batch_ts: str | dt.datetime) -> DataFrame:
    """First load: every source row becomes an active version."""
    ts = batch_timestamp(batch_ts)
    return source.withColumns({LOAD_TS: ts, START: ts, END: typed_null("timestamp")})


def scd2_merge(dim: DataFrame | None, source: DataFrame, keys: Sequence[str],
               tracked: Sequence[str], batch_ts: str | dt.datetime) -> DataFrame:
    """Close changed versions and open new ones in one pass.

    Active versions are full-outer joined to the source once; each joined row
    emits its (possibly closed) old version and, when the key is new or a
    tracked column differs NULL-safely, a new version. Closed history passes
    through untouched.
    """
    if dim is None:
        return scd2_initial(source, batch_ts)
    ts = batch_timestamp(batch_ts)
    keys = list(keys)
    src_cols = list(source.columns)
    dim_cols = list(dim.columns)
    history = dim.filter(F.col(END).isNotNull())
    active = dim.filter(F.col(END).isNull()).withColumn("_d", F.lit(True))
    incoming = source.withColumn("_s", F.lit(True))
    cond = None
    for k in keys:
        part = F.col(f"d.{k}") == F.col(f"s.{k}")
        cond = part if cond is None else cond & part
    pairs = active.alias("d").join(incoming.alias("s"), cond, "full_outer")
    has_d = F.col("d._d").isNotNull()
    has_s = F.col("s._s").isNotNull()
    changed = has_d & has_s & any_differs("d", "s", tracked)
    old = F.struct(*[(F.when(changed, ts).otherwise(F.col(f"d.{c}")) if c == END
                      else F.col(f"d.{c}")).alias(c) for c in dim_cols])
    new = _new_version("s", src_cols, ts)
    out = pairs.select(F.inline(F.filter(
        F.array(F.when(has_d, old), F.when(has_s & (~has_d | changed), new)),
        lambda x: x.isNotNull())))
    return history.unionByName(out.select(*dim_cols))


def changed_members(dim: DataFrame, source: DataFrame, keys: Sequence[str],
                    tracked: Sequence[str]) -> DataFrame:
    """Source rows whose active version differs in a tracked column (NULL-safe); new keys excluded."""
    active = dim.filter(F.col(END).isNull())
    cond = None
    for k in keys:
        part = F.col(f"d.{k}") == F.col(f"s.{k}")
        cond = part if cond is None else cond & part
    pairs = source.alias("s").join(active.alias("d"), cond, "inner")
    return pairs.filter(any_differs("d", "s", tracked)).select("s.*")


def close_changed(dim: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  batch_ts: str | dt.datetime) -> DataFrame:
    """Set ``end_date`` on active versions whose source row changed; insert nothing."""
    hits = changed_members(dim, source, keys, tracked).select(*keys)
    return update_matched(dim, hits, keys, {END: batch_timestamp(batch_ts)},
                          condition=F.col(f"t.{END}").isNull())


def as_of(dim: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """Versions valid at ``instant``: ``start_date <= t`` and (``end_date`` NULL or ``> t``)."""
    t = batch_timestamp(instant)
    return dim.filter((F.col(START) <= t) & (F.col(END).isNull() | (F.col(END) > t)))
