"""Window counts that accept late corrections and divert rows that come too late.

Rows are taken in arrival order. A row's watermark is the largest event time
among rows that arrived strictly earlier, minus a fixed delay. Against it the
row's window is:

* on time, if the window end is after the watermark;
* accepted late, if the window end plus the allowed lateness is after it;
* too late otherwise: such rows go to a side output unchanged.

The watermark is a running maximum over arrival order, computed per arrival
time bucket with the maxima of earlier buckets carried in, so no single task
sees the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators.ordered import running_aggregates, time_bucket

ARRIVAL_BUCKET_MS = 60_000


def with_arrival_watermark(df: DataFrame, ts: str, arrival: str, delay_ms: int,
                           bucket_ms: int = ARRIVAL_BUCKET_MS) -> DataFrame:
    """Add ``watermark``: max ``ts`` of rows with a strictly smaller ``arrival``, minus delay."""
    per_arrival = (df.groupBy(arrival).agg(F.max(ts).alias("_mx"))
                   .withColumn("_ab", time_bucket(arrival, bucket_ms)))
    prior = running_aggregates(per_arrival, [], [F.col(arrival)], "_ab",
                               {"_prior": ("max", "_mx")}, exclusive=True)
    marks = prior.select(arrival, (F.col("_prior") - delay_ms).alias("watermark"))
    return df.join(marks, arrival, "left")


def classify_lateness(df: DataFrame, ts: str, size_ms: int, lateness_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``lateness`` (0 on time, 1 accepted late, 2 too late)."""
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size_ms))
    end = start + size_ms
    wm = F.col("watermark")
    kind = (F.when(wm.isNull() | (end > wm), 0)
            .when(end + lateness_ms > wm, 1).otherwise(2))
    return df.withColumns({"window_start_ms": start, "lateness": kind})


def late_window_counts(df: DataFrame, key: str, ts: str, arrival: str, size_ms: int,
                       delay_ms: int, lateness_ms: int) -> tuple[DataFrame, DataFrame]:
    """Final per-key window counts of on-time and accepted rows, and the too-late rows.

    Rows with a null key are not counted (they still move the watermark).
    """
    tagged = classify_lateness(with_arrival_watermark(df, ts, arrival, delay_ms), ts, size_ms,
                               lateness_ms)
    kept = tagged.where(F.col(key).isNotNull() & (F.col("lateness") < 2))
    counts = (kept.groupBy(key, "window_start_ms")
              .agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("lateness") == 1).alias("late_rows"))
              .select(key, F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
                      "cnt", "late_rows"))
    too_late = tagged.where(F.col(key).isNotNull() & (F.col("lateness") == 2)).select(*df.columns)
    return counts, too_late
