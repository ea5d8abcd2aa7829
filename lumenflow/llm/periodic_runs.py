"""Periodic runs in texts: stretches of words that repeat one short sequence.

The suffixes of a text are sorted by prefix doubling. Neighbours in that order
are then united by decreasing length of their common prefix (LCP), as in
Kruskal's algorithm, with an ordered set of positions per class. Two positions
that become neighbours in such a set agree for exactly the current LCP. If
their distance is no more than that, the words between them repeat, and the
first such pair of positions is the start of a run.

Only suffixes that share enough words with another one to start a run are
kept, so texts without repetition cost no more than a few sorts.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.words import NOT_BLANK, blocks, find_words, mix, text_bytes


def repeated_suffixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share at least ``least`` codes with another, in sorted order, and each one's LCP with the one before."""
    n = len(codes)
    rank = np.zeros(n + 1, np.int64)  # one past the end sorts before everything
    _, place, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    rank[:n] = (np.cumsum(sizes) - sizes)[place] + 1
    open_, length, found, agreed = np.flatnonzero(sizes[place] > 1), 1, None, 0
    while len(open_):
        if found is None and length * 2 > least:
            found, agreed = open_, length
        after = rank[np.minimum(open_ + length, n)]
        order = np.lexsort((after, rank[open_]))
        open_, after, group = open_[order], after[order], rank[open_[order]]
        first = np.ones(len(open_), bool)
        first[1:] = group[1:] != group[:-1]
        new = first.copy()
        new[1:] |= after[1:] != after[:-1]
        at = np.arange(len(open_))
        starts = np.flatnonzero(new)
        class_start = np.repeat(starts, np.diff(np.append(starts, len(open_))))
        group_start = np.maximum.accumulate(np.where(first, at, 0))
        rank[open_] = group + class_start - group_start
        alone = new & np.append(new[1:], True)
        open_, length = open_[~alone], length * 2
    if found is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = found[np.argsort(rank[found])]
    lcp = _shared(codes, order, agreed)
    keep = lcp >= least
    keep[:-1] |= keep[1:]
    return order[keep], np.where(lcp >= least, lcp, 0)[keep]


def _shared(codes: np.ndarray, order: np.ndarray, agreed: int) -> np.ndarray:
    """LCPs of neighbours in ``order``, which holds all suffixes that share ``agreed`` codes with another.

    A suffix shares at most one code less than the suffix that starts one
    code earlier, as long as what is left keeps it in ``order``.
    """
    n, lcp = len(codes), np.zeros(len(order), np.int64)
    by_place = np.argsort(order)
    before = np.append(-1, order[:-1])[by_place].tolist()
    held, place, length, last = memoryview(codes), order[by_place].tolist(), 0, -2
    for row, at, other in zip(by_place.tolist(), place, before):
        length = length - 1 if at == last + 1 and length > agreed else 0
        if other >= 0:
            most = n - max(at, other)
            while length < most and held[at + length] == held[other + length]:
                length += 1
            lcp[row] = length
        else:
            length = 0
        last = at
    return lcp


def find_runs(codes: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run of ``codes``, in order.

    A run has its smallest period, at least ``min_length`` codes and at least
    ``min_exponent`` (2 or more) periods.
    """
    least = min(max(min_length, min_exponent * q) - q for q in range(1, min_length // min_exponent + 2))
    order, lcp = repeated_suffixes(codes, least)
    held, runs = memoryview(codes), []
    root, members = list(range(len(order))), [[at] for at in order.tolist()]
    ranked = np.argsort(-lcp, kind="stable")
    for right, shared in zip(ranked.tolist(), lcp[ranked].tolist()):
        if not shared:
            break
        a, b = right - 1, right
        while root[a] != a:
            root[a] = a = root[root[a]]
        while root[b] != b:
            root[b] = b = root[root[b]]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        root[b], members[b] = a, None
        for place, at in enumerate(small):
            i = bisect_left(large, at)
            following = small[place + 1] if place + 1 < len(small) else len(held)
            pairs = []
            if i and (not place or large[i - 1] != small[place - 1]):
                pairs.append((large[i - 1], at))
            if i < len(large) and large[i] < following:
                pairs.append((at, large[i]))
            for start, again in pairs:
                period = again - start
                if shared >= (min_exponent - 1) * period and shared + period >= min_length and (not start or held[start - 1] != held[again - 1]):
                    runs.append((start, shared + period, period))
            large.insert(i, at)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are separated by ASCII white space, compared as they are and
    numbered from 0. ``runs`` lists every run of at least ``min_length`` words
    and ``min_exponent`` repeats as ``start``, ``length`` and smallest
    ``period``, ordered by start, then period. ``collapsed`` has the words
    that are left, joined by one space, if each run keeps its first period
    only. Null and blank texts have no words and no runs. Every row is judged
    alone, so repeated keys, null keys and empty tables need no care. Other
    columns are not read.
    """
    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                words = find_words(*text_bytes(block.column("text")), NOT_BLANK)
                counts, n = words.counts, len(words.starts)
                # Codes differ from text to text, so no run crosses a border.
                codes = words.hashes() + np.repeat(mix(np.arange(1, len(counts) + 1)), counts)
                runs = np.array(find_runs(codes, min_length, min_exponent), np.int64).reshape(-1, 3)
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
                keep = (np.cumsum(edge)[:n] == 0).tolist()
                bounds = words.bounds.tolist()
                kept = [b" ".join(compress((text or "").encode().split(), keep[a:b]))
                        for text, a, b in zip(block.column("text").to_pylist(), bounds, bounds[1:])]
                at = np.searchsorted(runs[:, 0], words.bounds)
                start = runs[:, 0] - np.repeat(words.bounds[:-1], np.diff(at))
                found = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    block.column("key"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), found),
                    pa.array(kept, pa.binary()).cast(pa.string())], ["key", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("key", key)
