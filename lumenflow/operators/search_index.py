"""A stored search index of keyed documents, kept current by batches of changes.

Every batch turns into signed postings: the terms of the documents as they
were count minus one, those of the documents as they are now plus one. Terms
that a change leaves alone cancel out. What remains is merged into the stored
buckets of its terms, so a search reads the buckets of its own terms only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators import search
from lumenflow.operators.changes import apply_changes
from lumenflow.operators.text import tokenize_standard
from lumenflow.streaming.jobs import commit_batch
from lumenflow.streaming.keyed_store import KeyedStore

_POSTING = ["term", "id", "field_length"]


class SearchIndex:
    """Documents, the postings of one text of theirs, and its totals, all below ``root``.

    ``text`` gives the searched text of a document row. Call :meth:`apply`
    with rising batch ids; one that was applied before changes nothing, and a
    batch that failed halfway can be applied again.
    """

    def __init__(self, spark: SparkSession, root: str, documents: DataFrame, text: Column, id_col: str = "doc_id", buckets: int = 8):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", deleted boolean"
        self.spark, self.root, self.text, self.id_col = spark, root, text, id_col
        self.documents = KeyedStore(spark, f"{root}/documents", id_col, schema, buckets)
        self.postings = KeyedStore(spark, f"{root}/postings", "term", "term string, id string, field_length long, tf long", buckets)
        self.totals = KeyedStore(spark, f"{root}/totals", "name", "name string, doc_count long, length long", 1)
        self._index(0, documents.withColumn("deleted", F.lit(False)), lambda held, new: new)

    def _signed(self, documents: DataFrame, sign: int) -> DataFrame:
        """The postings of ``documents`` times ``sign``."""
        texts = documents.filter("not deleted").select(F.col(self.id_col).alias("id"), F.lit("text").alias("field"), self.text.alias("text"))
        terms = tokenize_standard(texts, "id").groupBy("id", "term").agg(F.count("*").alias("tf"))
        lengths = terms.groupBy("id").agg(F.sum("tf").alias("field_length"))
        return terms.join(lengths, "id").select(*_POSTING, (F.col("tf") * sign).alias("tf"))

    def _index(self, batch_id: int, changes: DataFrame, apply) -> None:
        self.documents.update(batch_id, changes, apply)
        ids = changes.select(self.id_col).distinct()
        states = [(self.documents.read(before=batch_id), -1), (self.documents.read(before=batch_id + 1), 1)]
        old, new = (self._signed(docs.join(ids, self.id_col, "left_semi"), sign) for docs, sign in states)
        commit_batch(old.unionByName(new), f"{self.root}/signed", batch_id)
        signed = self.spark.read.parquet(f"{self.root}/signed/batch_id={batch_id}")
        merged = lambda rows: rows.groupBy(*_POSTING).agg(F.sum("tf").alias("tf")).filter("tf != 0")
        self.postings.update(batch_id, merged(signed), lambda held, changed: merged(held.unionByName(changed)))
        # A document is in the totals once, with its length, if it has any term.
        sizes = signed.select("id", "field_length", F.signum("tf").cast("long").alias("sign")).distinct()
        total = sizes.select(F.lit("all").alias("name"), F.col("sign").alias("doc_count"), (F.col("sign") * F.col("field_length")).alias("length"))
        summed = lambda rows: rows.groupBy("name").agg(F.sum("doc_count").alias("doc_count"), F.sum("length").alias("length"))
        self.totals.update(batch_id, summed(total), lambda held, changed: summed(held.unionByName(changed)))

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply ordered document changes (see ``changes.apply_changes``) as batch ``batch_id``, 1 or more."""
        self._index(batch_id, changes, lambda held, new: apply_changes(held, new, self.id_col)[1])

    def match(self, text: str) -> DataFrame:
        """``id_col``, ``version`` and BM25 ``score`` of all documents with at least one term of ``text``."""
        terms = sorted(set(search.analyze(text)))
        if not terms:
            return self.documents.read().limit(0).select(self.id_col, "version", F.lit(0.0).alias("score"))
        hits = self.postings.read(terms)
        found = hits.groupBy("term").agg(F.count("*").alias("df"))
        totals = self.totals.read().select("doc_count", (F.col("length") / F.col("doc_count")).alias("avg_field_length"))
        # One row per query term, and a single row of totals.
        scored = hits.join(F.broadcast(found), "term").crossJoin(F.broadcast(totals)).groupBy("id").agg(F.sum(search.bm25_expr()).alias("score"))
        return self.documents.read().join(scored, F.col(self.id_col) == F.col("id")).select(self.id_col, "version", "score")
