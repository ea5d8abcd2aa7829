"""Operators on texts against plain loops over the same rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lumenflow.llm.components import components
from lumenflow.llm.contamination import drop_contaminated, find_contamination
from lumenflow.llm.repeated_passages import level_lengths, remove_repeated_passages
from lumenflow.llm.simhash import allocate, drop_near_duplicates, expected_candidates, near_duplicate_groups
from lumenflow.llm.token_files import Shard, read_token_shards, write_token_shards
from lumenflow.llm.shared_files import open_file


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(map(str, r)))


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    words = plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    prints = [fingerprint(text) for _, text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    smallest = {}
    for (key, _), r in zip(texts, root):
        smallest[r] = min(x for x in (smallest.get(r), key) if x is not None) if (smallest.get(r), key) != (None, None) else None
    want = [(key, f"{p:016x}", smallest[r]) for (key, _), p, r in zip(texts, prints, root)]
    assert ordered(near_duplicate_groups(docs).collect()) == ordered(want)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(root))


def test_near_duplicates_of_nothing(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
    assert drop_near_duplicates(no_docs).collect() == []


def test_thresholds_find_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 50, (4, 1 << 16))
    values = rng.integers(0, 1 << 16, (500, 4))
    bounds = allocate(values, expected_candidates(counts, 3), 3)
    assert (bounds.sum(axis=1) == 0).all() and bounds.min() >= -1
    # Whatever way three differing bits fall on the parts, one part stays within its threshold.
    for split in [(a, b, c, 3 - a - b - c) for a in range(4) for b in range(4 - a) for c in range(4 - a - b)]:
        assert (np.array(split) <= bounds).any(axis=1).all()


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(200, 260)] + [(1000, i) for i in range(500, 600)] + [(7, 7), (3, 4), (4, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "node long, other long")).collect()))
    assert found == {i: 200 for i in range(201, 261)} | {i: 500 for i in [*range(501, 600), 1000]} | {4: 3}


@pytest.mark.parametrize("items", [
    [(1, 30, 0), (2, 12, 5), (3, 4, 9), (3, 4, 9), (4, 7, 20), (None, 11, 30), (5, 1, 2)], [(9, 25, 3)]])
def test_contamination_matches_plain_windows(spark, docs, texts, items):
    source = next(text for key, text in texts if key == 100).split()
    tests = [(key, " ".join(source[at:at + n]).upper()) for key, n, at in items] + [(77, None), (78, "?!"), (79, "")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for key, text in tests:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(key))
    want = []
    for key, text in texts:
        words, hit, found = split(text), set(), set()
        for window, holders in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= holders
        want.append((key, len(words), len(hit), sorted(found - {"None"})))
    benchmark = spark.createDataFrame([(k, t, 0) for k, t in tests], "item_id long, text string, passage int")
    assert ordered(find_contamination(docs, benchmark).collect()) == ordered(want)
    assert drop_contaminated(docs, benchmark).count() == sum(1 for row in want if not row[2])


def test_contamination_without_documents_or_items(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(no_docs, none).collect() == []
    assert find_contamination(docs, none).agg(F.sum("n_hit")).first()[0] == 0
    assert drop_contaminated(docs, none).count() == docs.count()


@pytest.mark.parametrize("length", [3, 35, 50])
def test_repeated_passages_match_window_counts(docs, texts, length):
    split = [plain_words(text) for _, text in texts]
    times = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    want = []
    for (key, _), words in zip(texts, split):
        gone = {j for i in range(len(words) - length + 1) if times[tuple(words[i:i + length])] > 1 for j in range(i, i + length)}
        want.append((key, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert ordered(remove_repeated_passages(docs, length).collect()) == ordered(want)


def test_repeated_passages_of_nothing(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
    assert level_lengths(35) == [18, 35]


def test_token_shards_round_trip(docs, texts, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, want = Tokenizer.from_file(tokenizer_file), []
    for key, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((key, len(ids), zlib.crc32(ids.tobytes())))
    shards = write_token_shards(docs, tokenizer_file)
    found = read_token_shards(shards).orderBy("start").collect()
    assert ordered((r.key, r.n_tokens, r.ids_crc32) for r in found) == ordered(want)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    keys = [r.key for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    with open_file(shards.orderBy("shard").first().path) as file:
        shard = Shard(file)
        assert (shard.records(np.arange(10**6, 10**6 + 500)) == -1).all()


def test_token_shards_of_nothing(no_docs, tokenizer_file):
    assert read_token_shards(write_token_shards(no_docs, tokenizer_file)).collect() == []
