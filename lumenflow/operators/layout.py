"""Data layout choices: parallelism, placement by key, bucketed writes, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the number of partitions (``coalesce`` avoids a shuffle when shrinking)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def cluster_by(df: DataFrame, keys: list[str], n: int, kind: str = "hash") -> DataFrame:
    """Place rows by hash or by range of ``keys`` into ``n`` partitions."""
    if kind == "range":
        return df.repartitionByRange(n, *keys)
    return df.repartition(n, *keys)


def bucket_column(key: str, n: int, pinned: str | None = None) -> Column:
    """Bucket number: ``pinned`` goes to n - 1, every other value to 0 .. n - 2 by hash."""
    ordinary = F.pmod(F.xxhash64(F.col(key)), F.lit(n - 1 if pinned is not None else n)).cast("int")
    if pinned is None:
        return ordinary
    return F.when(F.col(key).eqNullSafe(F.lit(pinned)), F.lit(n - 1)).otherwise(ordinary)


def write_buckets(df: DataFrame, key: str, n: int, path: str, pinned: str | None = None) -> None:
    """Write ``df`` as one folder per bucket of ``key``, a hot value pinned to its own bucket.

    Rows are shuffled by bucket before writing, so each bucket folder gets
    files from few tasks; the pinned bucket's rows are further spread by a
    random salt so the hot value is written by many tasks.
    """
    b = df.withColumn("bucket", bucket_column(key, n, pinned))
    salt = F.when(F.col("bucket") == n - 1, F.floor(F.rand() * 64)).otherwise(F.lit(0))
    b.repartition("bucket", salt).write.partitionBy("bucket").parquet(path)


def partition_profile(df: DataFrame, group: str, bucket: str, value: str) -> DataFrame:
    """How evenly a stored ``bucket`` column spreads the rows of each ``group``.

    Per group and bucket: ``row_count``, the largest ``value`` as ``max_<value>``,
    and ``max_sum``, the sum of those maxima over the group's buckets.
    """
    top = f"max_{value}"
    buckets = df.groupBy(group, bucket).agg(F.count(F.lit(1)).alias("row_count"), F.max(value).alias(top))
    return buckets.withColumn("max_sum", F.sum(top).over(Window.partitionBy(group)))
