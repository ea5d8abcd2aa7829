"""Intermediate tables kept in the cluster's shared folder.

A table written once is read by several later jobs, cuts their lineage, and
survives the loss of executors. It lies in a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.sources.paths import fresh_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, job: str, name: str) -> DataFrame:
    """``df`` written with a row number column ``name``, which never changes afterwards.

    Numbers are distinct, not consecutive. They tell apart rows that repeat a key.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()), job)


def bucketed(df: DataFrame, job: str, key: str, buckets: int) -> DataFrame:
    """``df`` written in ``buckets`` by ``key``: later joins on ``key`` need not shuffle it again."""
    spark = df.sparkSession
    table = f"{job}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("path", fresh_dir(spark, job)).saveAsTable(table)
    return spark.table(table)


def take_small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Let Python tasks of this session take ``size`` of rows at once.

    Spark's own bound is 64 MB, which both the executor's JVM and the Python
    worker then hold several times over. Rows with whole texts reach it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
