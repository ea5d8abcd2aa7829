"""Per-key sequential analytics: running values, look-backs, changelogs, timers.

Every operator orders each key's records by an explicit order (for example
``(ts_ms, view_id)``), so results never depend on arrival order or
partitioning. Heavy keys are split into time buckets (see ``ordered``).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.operators.ordered import (lookback_window, running_aggregates, time_bucket,
                                         with_lookback)

HOUR_MS = 3_600_000
_B = "_tb"


def _bucketed(df: DataFrame, ts: str, bucket_ms: int) -> DataFrame:
    return df.withColumn(_B, time_bucket(ts, bucket_ms))


def running_stats(df: DataFrame, key: str, ts: str, tie: str,
                  bucket_ms: int = HOUR_MS) -> DataFrame:
    """Running count, min and max of ``ts`` per key, after each record."""
    out = running_aggregates(_bucketed(df, ts, bucket_ms), [key], [F.col(ts), F.col(tie)], _B,
                             {"cnt": ("count", ts), "min_ts": ("min", ts), "max_ts": ("max", ts)})
    return out.drop(_B)


def every_nth_average(df: DataFrame, key: str, ts: str, tie: str, n: int = 5,
                      bucket_ms: int = HOUR_MS) -> DataFrame:
    """On every ``n``-th record of a key, the floor mean of all its ``ts`` so far.

    Sums run in decimal(38,0), so long keys cannot overflow.
    """
    with_sum = _bucketed(df, ts, bucket_ms).withColumn("_v", F.col(ts).cast("decimal(38,0)"))
    out = running_aggregates(with_sum, [key], [F.col(ts), F.col(tie)], _B,
                             {"view_no": ("count", ts), "_sum": ("sum", "_v")})
    return (out.where(F.col("view_no") % n == 0)
            .select(key, F.col("view_no").cast("long").alias("view_no"),
                    F.expr("(_sum - pmod(_sum, cast(view_no AS decimal(38,0)))) div view_no").alias("avg_ts")))


def moving_average(df: DataFrame, key: str, ts: str, tie: str, value: str, preceding: int = 3,
                   bucket_ms: int = HOUR_MS) -> DataFrame:
    """Integer mean of ``value`` over the current and ``preceding`` earlier rows of a key.

    Integer input gives an integer result (truncated), as SQL ``AVG OVER``
    on an integer column does.
    """
    order = [F.col(ts), F.col(tie)]
    w = lookback_window([key], _B, order).rowsBetween(-preceding, 0)
    exprs = {"_s": F.sum(F.col(value).cast("decimal(38,0)")).over(w),
             "_n": F.count(F.lit(1)).over(w)}
    out = with_lookback(_bucketed(df, ts, bucket_ms), [key], order,
                        [F.col(ts).desc(), F.col(tie).desc()], _B, preceding, exprs)
    return out.withColumn("avg_value", (F.col("_s") / F.col("_n")).cast("long")).drop("_s", "_n", _B)


def previous_row(df: DataFrame, key: str, ts: str, tie: str, cols: Sequence[str],
                 bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``prev_<col>`` columns holding the key's previous record (null for the first)."""
    order = [F.col(ts), F.col(tie)]
    w = lookback_window([key], _B, order)
    exprs = {f"prev_{c}": F.lag(c, 1).over(w) for c in cols}
    out = with_lookback(_bucketed(df, ts, bucket_ms), [key], order,
                        [F.col(ts).desc(), F.col(tie).desc()], _B, 1, exprs)
    return out.drop(_B)


def keyed_profile(views: DataFrame, key: str = "user_name", ts: str = "ts_ms",
                  id_col: str = "view_id", url: str = "url", ttl_ms: int = HOUR_MS,
                  bucket_ms: int = HOUR_MS, busy_rows: int = 1_000_000) -> DataFrame:
    """Per record: the previous record within ``ttl_ms``, running counts and the first url.

    Records with the same id are copies and count once. One shuffle brings all
    records of a key to one task. Only keys with more than ``busy_rows``
    records are split into time buckets, as that shuffles their records
    several times.
    """
    views = views.select(id_col, key, ts, url)
    busy = F.broadcast(views.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_rows).select(key))
    w = Window.partitionBy(key).orderBy(ts, id_col)
    # copies agree in time and id, so they are neighbours here
    once = (views.join(busy, key, "left_anti").withColumn("_before", F.lag(id_col).over(w))
            .where(~F.col("_before").eqNullSafe(F.col(id_col))))
    whole = once.select(
        id_col, key, F.when(F.col(ts) - F.lag(ts).over(w) <= ttl_ms, F.lag(id_col).over(w)).alias("prev_view_id"),
        F.row_number().over(w).cast("long").alias("views_so_far"),
        F.row_number().over(Window.partitionBy(key, url).orderBy(ts, id_col)).cast("long").alias("url_views_so_far"),
        F.first(url).over(w).alias("first_url"))
    split = views.join(busy, key, "left_semi").dropDuplicates([id_col])
    return whole.unionByName(_split_profile(split, key, ts, id_col, url, ttl_ms, bucket_ms))


def _split_profile(views: DataFrame, key: str, ts: str, id_col: str, url: str, ttl_ms: int, bucket_ms: int) -> DataFrame:
    """``keyed_profile`` of distinct records, with each key's records spread over time buckets."""
    order = [F.col(ts), F.col(id_col)]
    with_prev = previous_row(views, key, ts, id_col, [id_col, ts], bucket_ms)
    with_prev = with_prev.withColumn(
        "prev_view_id",
        F.when(F.col(ts) - F.col(f"prev_{ts}") <= ttl_ms, F.col(f"prev_{id_col}")))
    b = _bucketed(with_prev, ts, bucket_ms)
    b = running_aggregates(b, [key], order, _B, {"views_so_far": ("count", ts)})
    b = running_aggregates(b, [key, url], order, _B, {"url_views_so_far": ("count", ts)})
    first = (views.groupBy(key)
             .agg(F.min(F.struct(F.col(ts), F.col(id_col), F.col(url))).alias("_f"))
             .select(key, F.col(f"_f.{url}").alias("first_url")))
    return (b.join(first, key, "left")
            .select(id_col, key, "prev_view_id", F.col("views_so_far").cast("long"),
                    F.col("url_views_so_far").cast("long"), "first_url"))


def changelog_counts(df: DataFrame, key: str, ts: str, tie: str,
                     bucket_ms: int = HOUR_MS) -> DataFrame:
    """An updating count per key as ``+I``, ``-U`` and ``+U`` rows, one set per record."""
    counted = running_aggregates(_bucketed(df, ts, bucket_ms), [key], [F.col(ts), F.col(tie)], _B,
                                 {"cnt": ("count", ts)})
    ops = F.when(F.col("cnt") == 1,
                 F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("c"))))\
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("cnt") - 1).alias("c")),
                           F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("c"))))
    return (counted.select(tie, key, F.explode(ops).alias("_o"))
            .select(tie, F.col("_o.op").alias("op"), key, F.col("_o.c").cast("long").alias("cnt")))


def running_leader(df: DataFrame, key: str, ts: str, tie: str,
                   bucket_ms: int = HOUR_MS) -> DataFrame:
    """After each record, the key with the highest running count; ties go to the newer record.

    Running counts per key are a bucketed running count; the leader is then a
    global running maximum of ``(count, ts, tie, key)``, computed per time
    bucket with the maxima of earlier buckets carried in.
    """
    order = [F.col(ts), F.col(tie)]
    counted = running_aggregates(_bucketed(df, ts, bucket_ms), [key], order, _B,
                                 {"_cnt": ("count", ts)})
    scored = counted.withColumn("_lead", F.struct(F.col("_cnt"), F.col(ts), F.col(tie), F.col(key)))
    led = running_aggregates(scored, [], order, _B, {"_best": ("max", "_lead")})
    return led.select(tie, F.col("_best").getField(key).alias("leader"),
                      F.col("_best._cnt").cast("long").alias("leader_cnt"))


def follow_up_timers(df: DataFrame, key: str, ts: str, delay_ms: int = 10_000) -> DataFrame:
    """One row per key and firing instant ``ts + delay``, counting the records that set it."""
    return (df.groupBy(key, (F.col(ts) + delay_ms).alias("_fire"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select(key, F.timestamp_millis("_fire").alias("fire_time"), "views"))


def periodic_count(df: DataFrame, key: str, ts: str, period_ms: int = 10_000, busy_rows: int = 1_000_000) -> DataFrame:
    """Per key, a timer armed by a record ``period_ms`` after it (if none is pending).

    Each firing reports the key's cumulative record count at that instant;
    the count never resets. One pass over the records of a key in time order
    follows its timers. Keys with more than ``busy_rows`` records, the 1,000
    busiest at most, are split by time instead. Records without a time are
    left out; those without a key form a group of their own.
    """
    # Stored, so that counting the records of each key doesn't work out df a second time.
    slim = df.filter(F.col(ts).isNotNull()).select(F.col(key).alias("_k"), F.col(ts).cast("long").alias("_t")).checkpoint()
    counts = slim.groupBy("_k").count().filter(F.col("count") > busy_rows)
    busy = F.broadcast(counts.orderBy(F.desc("count"), "_k").limit(1000).select(F.col("_k").alias("_busy")))
    if busy.isEmpty():
        fired = _whole_periodic_count(slim, period_ms)
    else:
        whole, split = (slim.join(busy, F.col("_k").eqNullSafe(F.col("_busy")), how) for how in ("left_anti", "left_semi"))
        fired = _whole_periodic_count(whole, period_ms).unionByName(_split_periodic_count(split, period_ms))
    return fired.select(F.col("_k").alias(key), F.timestamp_millis("_t").alias("fire_time"), "cnt")


def _whole_periodic_count(slim: DataFrame, period_ms: int) -> DataFrame:
    """The firings ``_t`` of each key ``_k`` with its count, from one pass over its records."""
    def follow(batches):
        key, pending, cnt = None, None, 0
        for batch in batches:
            fired = []
            for k, t in zip(batch["_k"].to_pylist(), batch["_t"].to_pylist()):
                if pending is None or k != key or t > pending:
                    if pending is not None:
                        fired.append((key, pending, cnt))
                    cnt = cnt if k == key else 0
                    key, pending = k, t + period_ms
                cnt += 1
            yield rows(fired, batch.schema)
        if pending is not None:
            yield rows([(key, pending, cnt)], batch.schema)

    def rows(fired, schema):
        keys, times, counts = zip(*fired) if fired else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, schema.field("_k").type), pa.array(times, pa.int64()),
                                           pa.array(counts, pa.int64())], ["_k", "_t", "cnt"])

    out = T.StructType([slim.schema["_k"], T.StructField("_t", T.LongType()), T.StructField("cnt", T.LongType())])
    return slim.repartition("_k").sortWithinPartitions("_k", "_t").mapInArrow(follow, out)


def _split_periodic_count(slim: DataFrame, period_ms: int) -> DataFrame:
    """``_whole_periodic_count`` with each key's records spread over tasks.

    A key's time is cut into stretches of six periods, each worked out apart:
    for every timer that may be pending at its start, which one it leaves
    pending. One light pass per key then carries the pending timer through
    these short tables, and each stretch lists its firings.
    """
    width = 6 * period_ms
    slim = slim.withColumn(_B, F.floor(F.col("_t") / width).cast("long"))
    # At most one time per millisecond of a stretch, however many records a key has.
    stretches = slim.groupBy("_k", _B).agg(F.array_sort(F.collect_set("_t")).alias("_times")).checkpoint()

    @F.pandas_udf("array<struct<before long, leaves long>>")
    def handovers(times: pd.Series) -> pd.Series:
        return times.map(lambda t: _handovers(np.asarray(t), period_ms, width))

    @F.pandas_udf("array<long>")
    def firings(times: pd.Series, pending: pd.Series) -> pd.Series:
        return pd.Series([_firings(t, p, period_ms) for t, p in zip(times, pending)])

    def carry(batches):
        last, pending = None, 0
        for pdf in batches:
            entries = []
            for k, missing, stretch, steps in zip(pdf["_k"], pdf["_k"].isna(), pdf[_B], pdf["_steps"]):
                here = (None if missing else k, stretch)
                if last != (here[0], stretch - 1):
                    pending = _NO_TIMER
                entries.append(pending)
                pending = next((s["leaves"] for s in steps if pending < s["before"]), _NO_TIMER)
                last = here
            yield pdf[["_k", _B]].assign(_pending=entries)

    steps = stretches.select("_k", _B, handovers("_times").alias("_steps")).repartition("_k").sortWithinPartitions("_k", _B)
    kind = slim.schema["_k"].dataType
    entries = steps.mapInPandas(carry, T.StructType([T.StructField("_k", kind), T.StructField(_B, T.LongType()),
                                                     T.StructField("_pending", T.LongType())]))
    entries = entries.select(F.col("_k").alias("_key"), F.col(_B).alias("_stretch"), "_pending")
    fired = (stretches.join(entries, F.col("_k").eqNullSafe(F.col("_key")) & (F.col(_B) == F.col("_stretch")))
             .select("_k", F.explode(firings("_times", "_pending")).alias("_t"))
             .select("_k", "_t", F.lit(0).alias("_one")))
    # A record at the instant of a firing counts.
    instants = slim.select("_k", "_t", F.lit(1).alias("_one")).unionByName(fired)
    counted = running_aggregates(_bucketed(instants, "_t", HOUR_MS), ["_k"], [F.col("_t"), F.col("_one").desc()], _B,
                                 {"cnt": ("sum", "_one")})
    return counted.filter("_one = 0").select("_k", "_t", F.col("cnt").cast("long"))


# Earlier than any time, for "no timer is pending".
_NO_TIMER = -(2**62)


def _handovers(times: np.ndarray, period: int, width: int) -> list[dict]:
    """For timers pending at the start of a stretch: one that fires ``before`` a time leaves the timer ``leaves``.

    ``times`` are the sorted times of the stretch. The first step that fits counts.
    """
    if len(times) == 1:
        return [{"before": int(times[0]), "leaves": int(times[0]) + period}]
    following = np.searchsorted(times, times + period, side="right")
    start = times[0] // width * width
    # Records up to the first after any timer that may still be pending.
    last = np.arange(min(len(times), np.searchsorted(times, start + period) + 1))
    while (more := following[last] < len(times)).any():
        last = np.where(more, following[last], last)
    ends = np.append(last[1:] != last[:-1], True)
    return [{"before": int(t), "leaves": int(times[i]) + period} for t, i in zip(times[:len(last)][ends], last[ends])]


def _firings(times: list[int], pending: int, period: int) -> list[int]:
    """The timers that the records of one stretch arm, given the one pending at its start."""
    fired = []
    while (i := bisect_right(times, pending)) < len(times):
        pending = int(times[i]) + period
        fired.append(pending)
    return fired
