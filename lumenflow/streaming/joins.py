"""Joins of two streams that miss no row, however late it comes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators.joins import interval_join
from lumenflow.operators.ordered import time_bucket
from lumenflow.operators.timewindows import event_time
from lumenflow.streaming.jobs import commit_batch, committed_batches, run_available

HOUR_MS = 3_600_000


def interval_join_any_time(left: DataFrame, right: DataFrame, key: str, ts: str, lower_ms: int, upper_ms: int,
                           root: str, delay: str = "1 hour") -> DataFrame:
    """All pairs of rows with one ``key`` where the right ``ts`` lies ``lower_ms`` to ``upper_ms`` after the left one.

    The rows of both streams are stored by hour of event time. A batch joins
    its new rows with the stored rows of the hours around them only. For rows
    ahead of the watermark those are the last hours, which bound the work of
    a batch like a join's state; a row behind the watermark reads the hours
    that it belongs to. Progress, rows and pairs lie below ``root``, and a
    later call with the same ``root`` goes on from there.

    Returns ``left`` and ``right``, the paired rows as structs. Identical rows
    count once. Rows with a null key have no partner.
    """
    def side(stream: DataFrame, name: str, other: str, kind: str) -> DataFrame:
        at = event_time(ts)
        return stream.withColumn("_at", at).withWatermark("_at", delay).select(
            F.col(key).alias("key"), F.col(ts).alias("ts"), time_bucket(ts, HOUR_MS).alias("hour"),
            F.struct(*stream.columns).alias(name), F.lit(None).cast(kind).alias(other)).select("key", "ts", "hour", "left", "right")

    types = [f"struct<{', '.join(f'`{f.name}`: {f.dataType.simpleString()}' for f in s.schema)}>" for s in (left, right)]
    both = side(left, "left", "right", types[1]).unionByName(side(right, "right", "left", types[0]))
    spark, reach = left.sparkSession, max(abs(lower_ms), abs(upper_ms)) // HOUR_MS + 1

    def join(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.filter("key is not null").distinct(), f"{root}/rows", batch_id, partition_by="hour")
        stored = committed_batches(spark, f"{root}/rows").filter(F.col("batch_id") <= batch_id)
        new = stored.filter(F.col("batch_id") == batch_id)
        hours = {hour + step for hour, in new.select("hour").distinct().collect() for step in range(-reach, reach + 1)}
        near = stored.filter(F.col("hour").isin(*hours)) if hours else new
        part = lambda rows, name: rows.filter(F.col(name).isNotNull()).select(F.col("key").alias(f"{name}_key"), F.col("ts").alias(f"{name}_ts"), name)
        pair = lambda a, b: interval_join(part(a, "left"), part(b, "right"), "left_key", "right_key", "left_ts", "right_ts", lower_ms, upper_ms)
        pairs = pair(new, near).unionByName(pair(near.filter(F.col("batch_id") < batch_id), new))
        commit_batch(pairs.select("left", "right"), f"{root}/pairs", batch_id)

    run_available(both.writeStream.foreachBatch(join), f"{root}/checkpoint")
    return committed_batches(spark, f"{root}/pairs").select("left", "right").distinct()
