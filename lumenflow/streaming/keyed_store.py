"""A stored table per key that batches keep current.

Rows lie in buckets by key. A batch reads and rewrites only the buckets that
it touches and then commits a new list of bucket folders under its batch id.
Readers see one list, so they never meet half a batch. A batch that is
replayed after a failure finds its list committed and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.streaming.jobs import batch_ids, commit_batch, path_exists

_BUCKET = "_bucket"


class KeyedStore:
    """Rows of ``schema`` in ``buckets`` by ``key`` below ``folder``.

    One task writes each bucket, so ``buckets`` should grow with the table.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str, buckets: int = 32):
        self.spark, self.folder, self.key, self.schema, self.buckets = spark, folder, key, schema, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Each bucket's folder, as the newest batch (the newest earlier than ``before``) left it."""
        versions = [n for n in batch_ids(self.spark, f"{self.folder}/versions") if before is None or n < before]
        if not versions:
            return {}
        return dict(map(tuple, self.spark.read.parquet(f"{self.folder}/versions/batch_id={max(versions)}").collect()))

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, keys: list | None = None, before: int | None = None) -> DataFrame:
        """All rows, or only those of ``keys``, whose buckets alone are then read."""
        folders = self._folders(before)
        if keys is None:
            return self._load(list(folders.values()))
        asked = self.spark.createDataFrame([(k,) for k in keys], f"`{self.key}` string").select(self._bucket().alias("b")).distinct()
        return self._load([folders[b] for b, in asked.collect() if b in folders]).filter(F.col(self.key).isin(*keys))

    def update(self, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the touched buckets by ``merge(rows they hold, changes)``.

        ``changes`` has the column ``key``; ``merge`` must keep the rows of
        keys that the changes don't name.
        """
        if batch_id in batch_ids(self.spark, f"{self.folder}/versions"):
            return
        folders = self._folders(batch_id)
        touched = [b for b, in changes.select(self._bucket().alias("b")).distinct().collect()]
        if touched:
            new = merge(self._load([folders[b] for b in touched if b in folders]), changes)
            data = f"{self.folder}/data/{uuid.uuid4().hex}"
            (new.withColumn(_BUCKET, self._bucket()).repartition(len(touched), _BUCKET).sortWithinPartitions(_BUCKET, self.key)
             .write.partitionBy(_BUCKET).parquet(data))
            for b in touched:
                folders.pop(b, None)
                if path_exists(self.spark, f"{data}/{_BUCKET}={b}"):
                    folders[b] = f"{data}/{_BUCKET}={b}"
        commit_batch(self.spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1), f"{self.folder}/versions", batch_id)
