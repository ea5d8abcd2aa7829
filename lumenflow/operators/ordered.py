"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; a key holding a third of the data would then serialise the job. The
helpers here split each key's rows into time buckets, compute inside
``(key, bucket)`` partitions and repair the bucket boundaries with small
per-bucket tables:

* running aggregates (count, sum, min, max) get the combined totals of all
  earlier buckets of the key as a carry-in;
* look-backs of ``n`` rows (lag, moving averages, runs) get the last ``n``
  rows of the preceding non-empty buckets copied in as context rows.

The bucket column must be monotone in the ordering (for example
``floor(ts / width)`` when ordering by ``ts`` first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTEXT = "_ctx_row"

_LOCAL = {
    "count": lambda c: F.count(F.lit(1)),
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}
# How bucket totals of each kind combine into a carry-in.
_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def time_bucket(ts_ms: Column | str, width_ms: int) -> Column:
    """Bucket number of an epoch-millisecond column for buckets of ``width_ms``."""
    col = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(col / F.lit(width_ms)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       bucket: str | None, aggs: dict[str, tuple[str, Column | str]],
                       exclusive: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    count, sum, min, max. ``keys`` may be empty for a global running value;
    null keys form their own group. The current row is included unless
    ``exclusive`` is set, in which case only strictly earlier rows count.
    Without a ``bucket`` all rows of a key meet in one task, which needs no
    more than one shuffle and suits keys that are known to be small.
    """
    part = [*keys, bucket] if bucket else [*keys]
    w_local = (Window.partitionBy(*part).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow))
    local = df.withColumns({name: _LOCAL[kind](col).over(w_local)
                            for name, (kind, col) in aggs.items()})
    if not bucket:
        return local
    totals = df.groupBy(*part).agg(*[_LOCAL[kind](col).alias(name)
                                     for name, (kind, col) in aggs.items()])
    w_prev = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*part, *[_MERGE[kind](F.col(name)).over(w_prev).alias(f"_carry_{name}")
                                   for name, (kind, _) in aggs.items()])
    out = _null_safe_join(local, carry, part, "left")
    merged = {}
    for name, (kind, _) in aggs.items():
        c, prev = F.col(name), F.col(f"_carry_{name}")
        if kind == "count":
            merged[name] = c + F.coalesce(prev, F.lit(0))
        elif kind == "sum":
            merged[name] = F.when(c.isNull(), prev).when(prev.isNull(), c).otherwise(c + prev)
        elif kind == "min":
            merged[name] = F.least(c, prev)
        else:
            merged[name] = F.greatest(c, prev)
    return out.withColumns(merged).drop(*[f"_carry_{n}" for n in aggs])


def with_lookback(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  desc_order: Sequence[Column], bucket: str, n: int,
                  exprs: dict[str, Column]) -> DataFrame:
    """Evaluate window ``exprs`` that look back at most ``n`` rows per key.

    ``exprs`` are window expressions over ``W`` = partition by keys and bucket,
    ordered by ``order`` (build them with :func:`lookback_window`). The last
    ``n`` rows of the ``n`` preceding non-empty buckets of each key are added
    as context rows, so the expressions see the same rows as an unbucketed
    window would; context rows are removed from the result.
    """
    part = [*keys, bucket]
    rn = F.row_number().over(Window.partitionBy(*part).orderBy(*desc_order))
    tails = df.withColumn("_tail_rn", rn).where(F.col("_tail_rn") <= n).drop("_tail_rn")
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    buckets = (df.select(*part).distinct()
               .select(*part, F.array_compact(F.array(*[F.lead(bucket, i).over(w_b)
                                                        for i in range(1, n + 1)])).alias("_targets")))
    context = (_null_safe_join(tails, buckets, part, "inner")
               .withColumn(bucket, F.explode("_targets")).drop("_targets")
               .withColumn(_CONTEXT, F.lit(True)))
    rows = df.withColumn(_CONTEXT, F.lit(False)).unionByName(context)
    return rows.withColumns(exprs).where(~F.col(_CONTEXT)).drop(_CONTEXT)


def lookback_window(keys: Sequence[str], bucket: str, order: Sequence[Column | str]):
    """The window spec the expressions passed to :func:`with_lookback` use."""
    return Window.partitionBy(*keys, bucket).orderBy(*order)


def distinct_within(df: DataFrame, partition_cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Drop rows repeating ``id_cols``, partitioned by ``partition_cols``.

    Repeated records must agree on ``partition_cols``. Partitioning first lets
    the de-duplication and a following window or aggregate over the same
    columns share one shuffle.
    """
    return df.repartition(*partition_cols).dropDuplicates([*partition_cols, *id_cols])
