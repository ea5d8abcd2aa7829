"""Passages that occur more than once in a corpus, by level-wise doubling.

Every window of a short length is checked for a second occurrence. Only where
both halves of a window twice as long are repeated is the longer window
checked, and so on up to the wanted length.

Texts are packed into chunks of a few megabytes. A chunk sends its distinct
window hashes to buckets as packed arrays, the bucket answers with one bit
per hash, and the bits are joined back to the chunk. Texts themselves are
never shuffled. A window that a third of all documents share reaches its
bucket once per chunk.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.stored import bucketed, stored
from lumenflow.llm.words import NOT_BLANK, blocks, find_words, mix, text_bytes, window_hashes

# Lengths are halved until they are no longer than this.
FIRST_LENGTH = 20
# Bytes of text per bucket: its hashes, at most one per word, are sorted in memory.
BUCKET_TEXT = 4 << 20
# Bytes of text per bucket of the stored chunks.
FILE_TEXT = 64 << 20


def level_lengths(length: int) -> list[int]:
    """Window lengths to check, each at most twice the one before, up to ``length``."""
    levels = [length]
    while levels[0] > FIRST_LENGTH:
        levels.insert(0, -(-levels[0] // 2))
    return levels


class _Chunk:
    """The windows of one chunk that are still candidates, level by level."""

    def __init__(self, texts: pa.Array, levels: list[int], bucket_bits: int):
        self.words = find_words(*text_bytes(texts), NOT_BLANK)
        self.hashes, self.levels, self.bucket_bits = self.words.hashes(), levels, bucket_bits
        self.candidates = np.flatnonzero(self.words.fits(levels[0]))

    def entries(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct candidates of a level in bucket order: bucket, hash, whether repeated here; and each candidate's entry.

        Hashes of all but the last level are cut to 32 bits: what they let
        through by chance is caught at the last one, whose bucket comes from
        a second, independent hash.
        """
        length, last = self.levels[level], level == len(self.levels) - 1
        found, first, place, times = np.unique(
            window_hashes(self.hashes, length)[self.candidates], return_index=True, return_inverse=True, return_counts=True)
        spread = window_hashes(mix(~self.hashes), length)[self.candidates[first]] if last else found
        buckets = (spread >> np.uint64(64 - self.bucket_bits)).astype(np.int32) if self.bucket_bits else np.zeros(len(found), np.int32)
        order = np.argsort(buckets, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return buckets[order], found[order] if last else found[order].astype("<u4"), times[order] > 1, rank[place]

    def answer(self, level: int, repeated: dict[int, bytes]) -> None:
        """Keep the candidates that occur again, and of the next level those whose halves do."""
        buckets, _, twice, place = self.entries(level)
        sizes = np.bincount(buckets, minlength=1)
        bits = [np.unpackbits(np.frombuffer(repeated[b], np.uint8), count=n) for b, n in enumerate(sizes) if n]
        known = np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool) | twice
        kept = self.candidates[known[place]]
        if level + 1 < len(self.levels):
            further = self.levels[level + 1]
            held = np.zeros(len(self.hashes), bool)
            held[kept] = True
            kept = kept[self.words.fits(further)[kept]]
            kept = kept[held[kept + further - self.levels[level]]]
        self.candidates = kept


def _answered(batch: pa.RecordBatch, levels: list[int], bucket_bits: int):
    """Each chunk of ``batch`` with the answers it has so far, and its row."""
    for row, answers in enumerate(batch.column("answers").to_pylist()):
        chunk = _Chunk(batch.column("texts")[row].values, levels, bucket_bits)
        by_level: dict[int, dict[int, bytes]] = {}
        for answer in answers or []:
            by_level.setdefault(answer["level"], {})[answer["bucket"]] = answer["bits"]
        for level in range(max(by_level, default=-1) + 1):
            chunk.answer(level, by_level.get(level, {}))
        yield row, chunk


def _ask(chunks: DataFrame, level: int, levels: list[int], bucket_bits: int) -> DataFrame:
    """For each chunk and bucket, one bit per distinct candidate of ``level``: does it occur in another chunk?"""
    kind = np.dtype("<u8" if level == len(levels) - 1 else "<u4")

    def send(batches):
        for batch in batches:
            for row, chunk in _answered(batch, levels, bucket_bits):
                buckets, hashes, _, _ = chunk.entries(level)
                used, starts = np.unique(buckets, return_index=True)
                held, at = hashes.tobytes(), [*(starts * kind.itemsize).tolist(), len(hashes) * kind.itemsize]
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int32()), pa.array(np.full(len(used), batch.column("chunk")[row].as_py())),
                    pa.array([held[a:b] for a, b in zip(at, at[1:])], pa.binary())], ["bucket", "chunk", "hashes"])

    def compare(batches):
        for batch in batches:
            for bucket, sent in zip(batch.column("bucket").to_pylist(), batch.column("sent")):
                chunks, packed = sent.values.field("chunk"), sent.values.field("hashes").to_pylist()
                hashes = np.frombuffer(b"".join(packed), kind)
                _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
                again, at = times[place] > 1, np.cumsum([len(x) // kind.itemsize for x in packed])[:-1]
                bits = [np.packbits(x).tobytes() for x in np.split(again, at)]
                yield pa.RecordBatch.from_arrays([
                    chunks, pa.array(np.full(len(bits), level), pa.int32()), pa.array(np.full(len(bits), bucket), pa.int32()),
                    pa.array(bits, pa.binary())], ["chunk", "level", "bucket", "bits"])

    sent = chunks.mapInArrow(send, "bucket int, chunk long, hashes binary")
    return sent.groupBy("bucket").agg(F.collect_list(F.struct("chunk", "hashes")).alias("sent")).mapInArrow(
        compare, "chunk long, level int, bucket int, bits binary")


def remove_repeated_passages(docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``length`` words which occurs more than once.

    Words are separated by ASCII white space and compared as they are. All
    occurrences of a repeated window are cut, also within one document, and
    windows are judged on the texts as given, not on what is left of them.
    Returns per row of ``docs``: ``key``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces. Null texts have no
    words. Rows that repeat a key each keep a row. Other columns are not read.
    """
    spark, levels = docs.sparkSession, level_lengths(length)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(0, (size // BUCKET_TEXT).bit_length())

    def pack(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in blocks(batch, "text"):
                bounds = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.ListArray.from_arrays(bounds, block.column("key")),
                    pa.ListArray.from_arrays(bounds, block.column("text"))], ["chunk", "keys", "texts"])
                number += 1

    parallel = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // FILE_TEXT)
    chunks = bucketed(rows.mapInArrow(pack, f"chunk long, keys array<{kind}>, texts array<string>"), "passages", "chunk", parallel)
    none = F.lit(None).cast("array<struct<level: int, bucket: int, bits: binary>>")
    answered, answers = chunks.withColumn("answers", none), None
    for level in range(len(levels)):
        found = stored(_ask(answered.select("chunk", "texts", "answers"), level, levels, bucket_bits), "passages")
        answers = found if answers is None else answers.unionByName(found)
        by_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("level", "bucket", "bits")).alias("answers"))
        answered = chunks.join(by_chunk.hint("shuffle_hash"), "chunk", "left")

    def cut(batches):
        for batch in batches:
            for row, chunk in _answered(batch, levels, bucket_bits):
                words, n = chunk.words, len(chunk.hashes)
                # A chunk whose windows all fell out at an earlier level has no candidates left here.
                edge = np.zeros(n + length + 1, np.int64)
                edge[chunk.candidates] += 1
                edge[chunk.candidates + length] -= 1
                keep = np.cumsum(edge)[:n] == 0
                kept, bounds = [], words.bounds.tolist()
                for text, a, b in zip(batch.column("texts")[row].values.to_pylist(), bounds, bounds[1:]):
                    kept.append(b" ".join(compress((text or "").encode().split(), keep[a:b].tolist())))
                removed = np.concatenate([[0], np.cumsum(~keep)])[words.bounds]
                yield pa.RecordBatch.from_arrays([
                    batch.column("keys")[row].values, pa.array(words.counts, pa.int64()), pa.array(np.diff(removed), pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], ["key", "n_words", "n_removed", "kept"])

    return answered.select("chunk", "keys", "texts", "answers").mapInArrow(
        cut, f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("key", key)
