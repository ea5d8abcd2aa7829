"""Joins: co-groups, time-bounded stream-style joins and reconciliation.

All joins are equi-joins on the record key, with any time condition as a
residual filter, so Spark can hash- or sort-merge join them (or broadcast a
side its size estimate allows) and adaptive execution can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Per key on either side, the sorted value lists of both sides (empty when absent).

    Values are first counted per (key, value) so a hot key's repeats are
    combined map-side; each list is then rebuilt with its repeats. Null
    values are not listed, but their key still appears.
    """
    tagged = (left.select(key, F.col(left_value).alias("_v"), F.lit(0).alias("_side"))
              .unionByName(right.select(key, F.col(right_value).cast("string").alias("_v"),
                                        F.lit(1).alias("_side"))))
    counted = tagged.groupBy(key, "_side", "_v").agg(F.count(F.lit(1)).alias("_n"))

    def side(i):
        pairs = F.sort_array(F.collect_list(F.when((F.col("_side") == i) & F.col("_v").isNotNull(),
                                                   F.struct("_v", "_n"))))
        return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["_v"], p["_n"].cast("int"))))

    return counted.groupBy(key).agg(side(0).alias(left_name), side(1).alias(right_name))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (inclusive).

    The equi-join key is (key, time bucket of the right row), buckets being
    as wide as the interval; each left row is sent to the (at most two)
    buckets its interval touches. A hot key is thereby split by time and
    every join task holds only one interval's worth of that key's rows.
    """
    width = max(upper_ms - lower_ms, 1)
    lb = left.withColumn("_bk", F.explode(F.sequence(
        F.floor((F.col(left_ts) + lower_ms) / width).cast("long"),
        F.floor((F.col(left_ts) + upper_ms) / width).cast("long"))))
    rb = right.withColumn("_bk", F.floor(F.col(right_ts) / width).cast("long"))
    cond = [lb[left_key] == rb[right_key], lb["_bk"] == rb["_bk"],
            rb[right_ts] >= lb[left_ts] + lower_ms,
            rb[right_ts] <= lb[left_ts] + upper_ms]
    return lb.join(rb, cond, "inner").drop(lb["_bk"]).drop(rb["_bk"])


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Pairs with equal keys whose times fall in the same tumbling window."""
    lw = left.withColumn("_w", F.col(left_ts) - F.pmod(F.col(left_ts), F.lit(size_ms)))
    rw = right.withColumn("_w", F.col(right_ts) - F.pmod(F.col(right_ts), F.lit(size_ms)))
    return lw.join(rw, [key, "_w"], "inner").withColumn("window_start", F.timestamp_millis("_w")).drop("_w")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                   size_ms: int, left_name: str, right_name: str) -> DataFrame:
    """Per key and tumbling window on either side, both sides' sorted time lists."""
    def prep(df, ts, side):
        return df.select(key, (F.col(ts) - F.pmod(F.col(ts), F.lit(size_ms))).alias("_w"),
                         F.col(ts).alias("_t"), F.lit(side).alias("_side"))
    both = prep(left, left_ts, 0).unionByName(prep(right, right_ts, 1))
    return (both.groupBy(key, "_w").agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_t")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_t")))).alias(right_name))
        .select(key, F.timestamp_millis("_w").alias("window_start"), left_name, right_name))


def reconcile(notices: DataFrame, key: str, side_col: str, ts: str, status: str,
              left_side: str, right_side: str, wait_ms: int) -> DataFrame:
    """Match two sides of notices per key and report which side is missing.

    Per key and side the earliest notice counts (ties: status ascending, nulls
    first). Both sides within ``wait_ms`` of each other give 'matched', further
    apart 'too_late'; otherwise the missing side is named.
    """
    sides = notices.where(F.col(side_col).isin(left_side, right_side))
    first = sides.groupBy(key).agg(
        F.min(F.when(F.col(side_col) == left_side, F.struct(F.col(ts), F.col(status)))).alias("_l"),
        F.min(F.when(F.col(side_col) == right_side, F.struct(F.col(ts), F.col(status)))).alias("_r"))
    lt, rt = F.col("_l").getField(ts), F.col("_r").getField(ts)
    result = (F.when(F.col("_l").isNull(), F.lit(f"missing_{left_side}"))
              .when(F.col("_r").isNull(), F.lit(f"missing_{right_side.replace('-', '_')}"))
              .when(F.abs(lt - rt) <= wait_ms, F.lit("matched")).otherwise(F.lit("too_late")))
    keys = notices.select(key).distinct()
    return keys.join(first, key, "left").select(
        key, lt.alias(f"{left_side}_ts"), rt.alias(f"{right_side.replace('-', '_')}_ts"),
        F.col("_r").getField(status).alias(f"{right_side.replace('-', '_')}_status"),
        result.alias("result"))
