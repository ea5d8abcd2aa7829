"""Event-time windows: tumbling, sliding, cumulative, and top-n per window.

Windows are epoch-aligned ``[start, start + size)`` intervals of a timestamp
column, as Spark's ``window`` function builds them. All aggregates are
partial (map-side) before the shuffle, so a hot key costs one combined row
per partition rather than all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_time(ts_ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    col = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.timestamp_millis(col)


def flatten_window(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != col]
    return df.select(F.col(f"{col}.start").alias("window_start"),
                     F.col(f"{col}.end").alias("window_end"), *others)


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                     slide: str | None = None, aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate per key and tumbling (or sliding, with ``slide``) window."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("cnt")]
    return flatten_window(df.groupBy(win.alias("window"), *keys).agg(*aggs))


def hop_aggregate(df: DataFrame, keys: Sequence[str], ts: str, slide: str, size: str,
                  aggs: Sequence[Column] | None = None) -> DataFrame:
    """SQL ``HOP`` form: the slide comes before the size."""
    return window_aggregate(df, keys, ts, size, slide, aggs)


def sliding_visitors(df: DataFrame, user: str, ts: str, size_s: int, slide_s: int) -> DataFrame:
    """Rows (``pv``) and distinct users (``uv``) per sliding window; the size is a multiple of the slide.

    Rows are first counted per user and slide. A user counts in a window at
    the first slide there with a row, which the user's previous slide tells,
    so users are never copied into each window they fall in. Each user's time
    is cut into hours; the last slides of an hour are also seen by the next.
    """
    n = size_s // slide_s
    slides = window_aggregate(df, [user], ts, f"{slide_s} seconds").select(
        user, "cnt", F.floor(F.unix_seconds("window_start") / slide_s).alias("_s"))
    hour = F.floor(F.col("_s") * slide_s / 3600)
    seen_by = F.array_distinct(F.array(hour, F.floor((F.col("_s") + n - 1) * slide_s / 3600)))
    seen = slides.select(user, "cnt", "_s", hour.alias("_own"), F.explode(seen_by).alias("_hour"))
    before = F.lag("_s").over(Window.partitionBy(user, "_hour").orderBy("_s"))
    seen = seen.withColumn("_before", before).where(F.col("_own") == F.col("_hour"))
    starts = seen.select("cnt", "_before", F.explode(F.sequence(F.col("_s") - (n - 1), F.col("_s"))).alias("_start"))
    new = F.when(F.col("_before") >= F.col("_start"), 0).otherwise(1)
    return starts.groupBy("_start").agg(F.sum("cnt").alias("pv"), F.sum(new).alias("uv")).select(
        F.timestamp_seconds(F.col("_start") * slide_s).alias("window_start"),
        F.timestamp_seconds(F.col("_start") * slide_s + size_s).alias("window_end"), "pv", "uv")


def cumulative_counts(df: DataFrame, keys: Sequence[str], ts: str, step_s: int,
                      size_s: int) -> DataFrame:
    """``CUMULATE`` windows: per period of ``size_s``, windows ending at every step.

    A window ``[period_start, period_start + k * step)`` counts rows from the
    period start up to its end. Rows are first counted per step (a partial
    aggregate), and each step count is then added to the windows ending at or
    after its step, so no raw row is replicated.
    """
    secs = F.unix_seconds(F.col(ts))
    step_idx = F.floor((secs % size_s) / step_s).cast("int")
    period_start = secs - (secs % size_s)
    steps = size_s // step_s
    per_step = (df.groupBy(*keys, period_start.alias("_p"), step_idx.alias("_s"))
                .agg(F.count(F.lit(1)).alias("_c")))
    spread = per_step.withColumn("_e", F.explode(F.sequence(F.col("_s") + 1, F.lit(steps))))
    out = spread.groupBy(*keys, "_p", "_e").agg(F.sum("_c").alias("cnt"))
    return out.select(*keys,
                      F.timestamp_seconds(F.col("_p")).alias("window_start"),
                      F.timestamp_seconds(F.col("_p") + F.col("_e") * step_s).alias("window_end"),
                      F.col("cnt").cast("long").alias("cnt"))


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` with a 1-based rank.

    The row_number filter is planned as a window group limit, so each
    partition keeps only its own top ``n`` per group before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
