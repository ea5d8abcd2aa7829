"""Token totals by source, language and tokenizer version, kept up by signed changes.

A ledger holds one signed row for every count added or taken back. Totals are
sums over the ledger's batches, so a batch only ever adds rows. Each batch is
written whole and then named in the list of commits; a batch id named there
before is not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.sources.paths import fresh_dir

GROUP = ["source", "lang", "version"]
_ENTRY = "key string, source string, lang string, version string, docs long, tokens long"
_COMMIT = "batch_id string, path string"


class TokenLedger:
    """Token counts below a shared folder; made in a fresh one unless ``folder`` names an earlier ledger."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder = spark, folder or fresh_dir(spark, "token_ledger")
        if folder is None:
            spark.createDataFrame([], _COMMIT).write.parquet(f"{self.folder}/commits")

    def _committed(self) -> dict[str, str]:
        """The data folder of each batch. Should two writers have committed one batch, the first by name counts for all readers."""
        rows = self.spark.read.schema(_COMMIT).parquet(f"{self.folder}/commits").groupBy("batch_id").agg(F.min("path")).collect()
        return dict(map(tuple, rows))

    def entries(self) -> DataFrame:
        paths = sorted(self._committed().values())
        return self.spark.read.schema(_ENTRY).parquet(*paths) if paths else self.spark.createDataFrame([], _ENTRY)

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply ``changes(op, key, source, lang, version, tokens)`` once; returns whether they were new.

        ``insert`` adds a count. ``delete`` takes back all counts of a key, and
        ``revise`` does so and adds a new one. Of one batch, counts are taken
        back before any are added, so the order of its rows does not matter.
        A delete of an unknown key changes nothing. Null keys can be inserted
        only, null groups are groups of their own, and null tokens count 0.
        """
        if batch_id in self._committed():
            return False
        added = changes.filter("op = 'insert' or op = 'revise' and key is not null").select(
            F.col("key").cast("string").alias("key"), *GROUP, F.lit(1).cast("long").alias("docs"), F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"))
        gone = changes.filter("op in ('delete', 'revise')").select(F.col("key").cast("string").alias("key")).distinct()
        taken = self.entries().join(gone, "key", "left_semi").groupBy("key", *GROUP).agg(
            (-F.sum("docs")).alias("docs"), (-F.sum("tokens")).alias("tokens")).filter("docs != 0 or tokens != 0")
        path = fresh_dir(self.spark, "token_ledger/batches")
        added.unionByName(taken).write.parquet(path)
        self.spark.createDataFrame([(batch_id, path)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``version``, ``docs`` and ``tokens`` of all groups that hold a document."""
        return self.entries().groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0")
