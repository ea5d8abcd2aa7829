"""Benchmark passages inside training documents, found by winnowing.

Of every run of consecutive words, the smallest hash of a few words is kept
as a fingerprint. Documents and benchmark items that share a long enough span
share a fingerprint in it, so fingerprints are joined and each meeting is
extended word by word, both ways, to the exact shared span. A fingerprint
carries the words around it, so no text is fetched a second time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lumenflow.llm.stored import stored
from lumenflow.llm.words import ALPHANUMERIC, Words, blocks, find_words, mix, text_bytes, window_hashes

# Words hashed into one fingerprint, where the span is at least as long.
GRAM = 5
# Size of the filter that document fingerprints pass before they are shuffled.
FILTER_BITS = 26
_SALT = 0x9E3779B97F4A7C15


def select_fingerprints(words: Words, hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and keys of the fingerprints of every ``span``-word run inside one text."""
    gram = min(GRAM, span)
    per_run = span - gram + 1
    runs = np.flatnonzero(words.fits(span))
    if not len(runs):
        return runs, np.zeros(0, np.uint64)
    grams = window_hashes(hashes, gram)
    lowest = runs.copy()
    for step in range(1, per_run):
        lowest = np.where(grams[runs + step] < grams[lowest], runs + step, lowest)
    at = np.unique(lowest)
    return at, mix(grams[at] ^ np.uint64(_SALT * span & (2**64 - 1)))


def _contexts(words: Words, at: np.ndarray, span: int) -> tuple[list[str], np.ndarray]:
    """The words around fingerprints, lower-cased and space-joined, and how many stand before each fingerprint."""
    gram = min(GRAM, span)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    low = np.maximum(at - (span - gram), words.bounds[text])
    high = np.minimum(at + span, words.bounds[text + 1])
    held = words.data.tobytes().lower()
    starts, ends = words.starts, words.ends
    return [b" ".join(held[starts[i]:ends[i]] for i in range(a, b)).decode() for a, b in zip(low, high)], at - low


def _fingerprint_rows(rows: DataFrame, spans: list[int], passes: np.ndarray | None, short_only: bool) -> DataFrame:
    """``key``, ``n_words`` and ``prints`` of each row; ``short_only`` gives a text shorter than the longest span only its own length."""
    longest = max(spans, default=0)

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                words = find_words(*text_bytes(block.column("text")), ALPHANUMERIC)
                hashes, found = words.hashes(lower=True), []
                for span in spans:
                    at, keys = select_fingerprints(words, hashes, span)
                    if passes is not None and len(at):
                        place = keys >> np.uint64(64 - FILTER_BITS)
                        keep = (passes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        at, keys = at[keep], keys[keep]
                    text = np.searchsorted(words.bounds, at, side="right") - 1
                    if short_only:
                        keep = words.counts[text] == span if span < longest else words.counts[text] >= span
                        at, keys, text = at[keep], keys[keep], text[keep]
                    if len(at):
                        context, before = _contexts(words, at, span)
                        found.append(pd.DataFrame({"text": text, "print": keys.view(np.int64), "span": span,
                                                   "at": at - words.bounds[text], "before": before, "context": context}))
                prints = pd.concat(found).sort_values("text", kind="stable") if found else None
                yield _listed(block.column("key"), words.counts, prints)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_words long, prints array<{_PRINT}>")


_PRINT = "struct<print: long, span: int, at: long, before: int, context: string>"


def _listed(keys: pa.Array, counts: np.ndarray, prints: pd.DataFrame | None) -> pa.RecordBatch:
    """One row per text, with its fingerprints as a list."""
    if prints is None:
        prints = pd.DataFrame({name: [] for name in ("text", "print", "span", "at", "before", "context")})
    offsets = np.searchsorted(prints["text"].to_numpy(), np.arange(len(counts) + 1)).astype(np.int32)
    held = pa.StructArray.from_arrays(
        [pa.array(prints["print"], pa.int64()), pa.array(prints["span"], pa.int32()), pa.array(prints["at"], pa.int64()),
         pa.array(prints["before"], pa.int32()), pa.array(prints["context"].tolist(), pa.string())],
        ["print", "span", "at", "before", "context"])
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), held)], ["key", "n_words", "prints"])


def _filter_of(prints: DataFrame) -> np.ndarray:
    """A bit field of fixed size in which every benchmark fingerprint has its bit."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    found = prints.select((place / 8).cast("long").alias("byte"), F.expr("shiftleft(1, cast(shiftrightunsigned(print, "
                          f"{64 - FILTER_BITS}) & 7 as int))").alias("bit")).groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    passes = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    passes[found["byte"]] = found["bits"]
    return passes


@F.pandas_udf(StructType([StructField("low", IntegerType()), StructField("high", IntegerType())]))
def _extend(context: pd.Series, before: pd.Series, other: pd.Series, other_before: pd.Series) -> pd.DataFrame:
    """The shared run around two aligned fingerprints: words before the first and from it on."""
    lows, highs = [], []
    for a, i, b, j in zip(context, before, other, other_before):
        a, b = a.split(" "), b.split(" ")
        low = high = 0
        while low < min(i, j) and a[i - low - 1] == b[j - low - 1]:
            low += 1
        while high < min(len(a) - i, len(b) - j) and a[i + high] == b[j + high]:
            high += 1
        lows.append(low)
        highs.append(high)
    return pd.DataFrame({"low": lows, "high": highs})


def find_contamination(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", span: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items, and in which.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased. A document word is hit where ``span`` or more consecutive
    words also stand in an item; an item of fewer words must occur whole.
    Returns per row of ``docs``: ``key``, ``n_words``, ``n_hit``, and
    ``items``, the sorted ids (as text) of the items found.

    Null texts have no words and null items match nothing. Rows that repeat a
    key each keep a row. An item without an id adds hits but no entry in
    ``items``. Extra columns on either side are not read.
    """
    asked = tests.select(F.col(item).cast("string").alias("key"), F.col(item_text).cast("string").alias("text"))
    # At most ``span`` lengths: those of the shorter items, and ``span`` itself.
    printed = stored(_fingerprint_rows(asked, list(range(1, span + 1)), None, True)
                     .select("key", F.inline("prints")), "contamination")
    # Items that share a passage meet documents once, through the passage.
    passages = stored(printed.groupBy("print", "span", "before", "context").agg(F.min(F.struct("key", "at")).alias("any"))
                      .select("print", "span", "before", "context", F.monotonically_increasing_id().alias("passage")), "contamination")
    spans = [row[0] for row in passages.select("span").distinct().collect()]
    rows = docs.select(F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("key"), F.col(text).cast("string").alias("text"))
    scanned = stored(_fingerprint_rows(rows, sorted(spans), _filter_of(passages), False), "contamination")
    met = scanned.select(F.col("key.row").alias("row"), F.inline("prints")).join(
        passages.withColumnsRenamed({"before": "other_before", "context": "other"}), ["print", "span"])
    met = met.withColumn("run", _extend("context", "before", "other", "other_before")).filter("run.low + run.high >= span")
    met = stored(met.select("row", "passage", (F.col("at") - F.col("run.low")).alias("start"), (F.col("at") + F.col("run.high")).alias("stop")), "contamination")
    hit = met.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("runs")).select("row", F.aggregate(
        "runs", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, run: F.struct((done.n + F.greatest(F.lit(0), run.stop - F.greatest(done.end, run.start))).alias("n"),
                                   F.greatest(done.end, run.stop).alias("end"))).n.alias("n_hit"))
    holders = printed.join(passages, ["print", "span", "before", "context"]).select("passage", F.col("key").alias("item")).distinct()
    items = met.select("row", "passage").distinct().join(holders, "passage").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return scanned.select(F.col("key.key").alias(key), F.col("key.row").alias("row"), "n_words").join(hit, "row", "left").join(
        items, "row", "left").select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", span: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``tests``; columns as in ``docs``.

    Equal texts share their fate, so rows are matched by two hashes of the
    text and no copy of the texts is kept.
    """
    marks = {"first_mark": F.xxhash64(docs[text]), "second_mark": F.xxhash64(F.lit(1), docs[text])}
    marked = docs.select(F.struct(*[mark.alias(name) for name, mark in marks.items()]).alias("mark"), docs[text].alias("text"))
    hit = find_contamination(marked, tests, "mark", "text", item, item_text, span).filter("n_hit > 0")
    hit = stored(hit.select("mark.*").distinct(), "contamination")
    return docs.join(hit, [mark == hit[name] for name, mark in marks.items()], "left_anti")
