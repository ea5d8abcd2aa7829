"""Sequence detection per key: consecutive runs, timeouts, state machines and rules.

Each key's events are ordered explicitly (never by arrival), so a late
event still lands in its place. Look-backs use the bucketed scans of
``ordered`` so a hot key (an attacked account) stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.operators.ordered import lookback_window, time_bucket, with_lookback

_B = "_tb"
HOUR_MS = 3_600_000


def normalized(col: str) -> Column:
    """Event type trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def consecutive_runs(df: DataFrame, key: str, order: Sequence[Column], desc_order: Sequence[Column],
                     ts: str, is_step: Column, n: int, keep: Sequence[str],
                     bucket_ms: int = HOUR_MS) -> DataFrame:
    """Rows ending a run of ``n`` strictly consecutive steps of their key.

    Matches overlap: a run of n + 1 steps gives two matches. Output has
    ``step_1_<col>`` .. ``step_n_<col>`` for each column of ``keep``.
    """
    marked = df.withColumn("_step", F.coalesce(is_step, F.lit(False))).withColumn(_B, time_bucket(ts, bucket_ms))
    w = lookback_window([key], _B, order)
    exprs = {"_run": F.lit(True)}
    run = F.col("_step")
    for back in range(1, n):
        run = run & F.coalesce(F.lag("_step", back).over(w), F.lit(False))
    exprs = {"_run": run}
    for back in range(n - 1, 0, -1):
        for c in keep:
            exprs[f"step_{n - back}_{c}"] = F.lag(c, back).over(w)
    looked = with_lookback(marked, [key], order, desc_order, _B, n - 1, exprs)
    out = looked.where("_run")
    for c in keep:
        out = out.withColumn(f"step_{n}_{c}", F.col(c))
    return out.drop(_B, "_run", "_step")


def first_follow_within(starts: DataFrame, follows: DataFrame, key: str, start_ts: str, follow_ts: str,
                        within_ms: int) -> DataFrame:
    """For each start, the earliest follow-up with ``start <= ts < start + within`` (or null).

    A range-filtered equi-join on the key followed by a min aggregate.
    """
    joined = starts.join(follows.select(key, F.col(follow_ts).alias("_f")), key, "left")
    in_range = (F.col("_f") >= F.col(start_ts)) & (F.col("_f") < F.col(start_ts) + within_ms)
    return joined.groupBy(*starts.columns).agg(F.min(F.when(in_range, F.col("_f"))).alias("follow_ts"))


def rules_in_force(rules: DataFrame, effective: str) -> DataFrame:
    """Rules with the end of their validity: the next rule's start (null for the last).

    The rule table is small and fixed; this window over it runs in one task.
    """
    w = Window.orderBy(effective)
    return rules.withColumn("_until", F.lead(effective).over(w))


def match_rules(pairs: DataFrame, rules: DataFrame, prev_type: str, cur_type: str, ts: str,
                action1: str = "action1", action2: str = "action2",
                effective: str = "effective_ms") -> DataFrame:
    """Pairs matching the rule in force at their time (newer rules replace older ones).

    Joined on the action pair, with the rule's validity range as a residual
    condition, so no rule is broadcast unless Spark's size estimate allows it.
    """
    ranged = rules_in_force(rules, effective)
    cond = [pairs[prev_type] == ranged[action1], pairs[cur_type] == ranged[action2],
            pairs[ts] >= ranged[effective],
            ranged["_until"].isNull() | (pairs[ts] < ranged["_until"])]
    return pairs.join(ranged, cond, "inner")
