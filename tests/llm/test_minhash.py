"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from lumenflow.llm import minhash
from lumenflow.llm.minhash import similar_document_groups


def plain_groups(rows: list[tuple], size: int = 2, percent: int = 80) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, ours in enumerate(sets):
        for j, theirs in enumerate(sets[:i]):
            if ours and theirs and group[i] != group[j] and 100 * len(ours & theirs) >= percent * len(ours | theirs):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (key, _), g in zip(rows, group):
        first[g] = min((k for k in (key, first.get(g)) if k is not None), default=None)
    return [(key, len(found), first[g], key == first[g]) for (key, _), found, g in zip(rows, sets, group)]


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(x is None, x or 0) for x in row])


def test_shared_texts(docs, texts, no_docs):
    assert ordered(similar_document_groups(docs).collect()) == ordered(plain_groups(texts))
    assert similar_document_groups(no_docs).collect() == []


@pytest.mark.parametrize("block", [minhash.BLOCK_BYTES, 2_000])
def test_edited_copies(spark, monkeypatch, block):
    """Copies of made-up texts with a few words changed, so that many pairs lie near the limit; in one block or many."""
    monkeypatch.setattr(minhash, "BLOCK_BYTES", block)
    rng = random.Random(8)
    base = [[rng.choice("abcdefghij") + rng.choice("xyz") for _ in range(rng.choice([3, 5, 6, 8, 40, 150]))] for _ in range(12)]
    rows = []
    for key in range(260):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 5, 9])):
            words[rng.randrange(len(words))] = rng.choice("pqr")
        rows.append((key, rng.choice([" ", "\t\n"]).join(words)))
    assert ordered(similar_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == ordered(plain_groups(rows))
