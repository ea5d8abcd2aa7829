"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lumenflow.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            shorter = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and length >= max(min_length, min_exponent * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_length, min_exponent", [(6, 4), (2, 2), (5, 3), (9, 2)])
def test_all_runs_of_random_sequences(min_length, min_exponent):
    rng = random.Random(min_length)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(50))]
        for i in range(rng.randrange(1, 60), len(words)):
            words[i] = words[i - rng.choice([3, 3, 3, 3, 3, 1])]
        assert find_runs(np.array(words, np.uint64), min_length, min_exponent) == plain_runs(words, min_length, min_exponent)


def test_long_runs_of_any_period():
    for period in (1, 7, 5000):
        assert find_runs(np.arange(60_000, dtype=np.uint64) % np.uint64(period), 6, 4) == [(0, 60_000, period)]


def test_documents_keep_one_period_of_each_run(docs, texts, spark):
    # Made-up texts with repeats, next to the shared ones.
    more = [(300, "a b a b a b a b a b x x x x x x y"), (301, "z\n" * 7), (302, "q " * 6 + "q"), (303, "é é é é é É"), (300, "a b a b a b a b a b x x x x x x y")]
    found = periodic_runs(docs.select("doc_id", "text", "key", "n").unionByName(
        spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)).collect()
    expected = []
    for key, text in texts + more:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, 4) if len(words) < 400 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((key, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    place = lambda row: (row[0] is None, row[0] or 0, row[3])
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=place) == sorted(expected, key=place)


def test_no_documents(no_docs):
    assert periodic_runs(no_docs).collect() == []
