"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's distinct shingle hashes are dealt into bins once, and the least
hash of each bin is its signature (one-permutation hashing). An empty bin
borrows from a randomly chosen filled one, so short texts get a full signature
as well (optimal densification). Runs of bins form bands, and equal bands put
documents into one bucket.

A bucket first links its members to one hub only, so candidates grow with the
members and not with their pairs. The hub is the member that meets most others
over all its buckets, usually the text that the others were copied from.
Buckets whose members are still in different groups afterwards are compared in
blocks of bounded size, without writing their pairs. Every link is confirmed
on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.components import components, forest
from lumenflow.llm.stored import stored
from lumenflow.llm.words import NOT_BLANK, blocks, find_words, mix, text_bytes, window_hashes

# Two texts that are 80 % alike share none of 32 bands of 5 bins in 3 of a million cases.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
# Bits of the filter that finds the texts with candidates.
FILTER_BITS = 1 << 24
# Bytes of shingle sets compared with each other at once.
BLOCK_BYTES = 4 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and each text's bounds in them."""
    words = find_words(*text_bytes(texts), NOT_BLANK)
    hashes, counts = words.hashes(lower=True), words.counts
    runs = np.zeros(len(hashes), np.uint64)
    full = window_hashes(hashes, size)
    runs[:len(full)] = full
    for length in range(1, size):  # fewer words than a shingle: the whole sequence is one
        at = words.bounds[:-1][counts == length]
        runs[at] = window_hashes(np.append(hashes, np.zeros(size, np.uint64)), length)[at]
    keep = words.fits(size)
    keep[words.bounds[:-1][(counts > 0) & (counts < size)]] = True
    text, runs = np.repeat(np.arange(len(counts)), counts)[keep], runs[keep]
    bounds = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signed 64-bit hash per text, equal for equal sets."""
    total = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets), dtype=np.uint64, out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least hash of each bin, shape (texts, bins); texts without shingles get zeros."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bins = ((sets >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(sets), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (text[1:] != text[:-1])
    out = np.zeros((len(bounds) - 1, BINS), np.uint64)
    filled = np.zeros(out.shape, bool)
    out[text[first], bins[first]], filled[text[first], bins[first]] = sets[first], True
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        lender = (mix(empty.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        lends = filled[row, lender]
        out[row[lends], empty[lends]] = out[row[lends], lender[lends]]
        row, empty = row[~lends], empty[~lends]
    return out


def band_buckets(found: np.ndarray) -> np.ndarray:
    """One bucket per band of each signature, shape (texts, bands)."""
    bands = mix(found).reshape(len(found), BANDS, ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for row in range(ROWS):
        out = mix(out + bands[:, :, row])
    return out


def _sketches(docs: DataFrame, size: int, least: int) -> DataFrame:
    """Per row its number of shingles, a hash of its shingle set (null: no shingles) and its buckets.

    Sets of fewer than ``least`` shingles link with equal sets only and need no bucket.
    """
    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                sets, bounds = shingle_sets(block.column("text"), size)
                counts = np.diff(bounds)
                spread = counts >= least
                buckets = np.zeros((0, BANDS), np.uint64)
                if spread.any():
                    buckets = band_buckets(signatures(sets, bounds)[spread])
                at = np.concatenate([[0], np.cumsum(spread * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block.column("key"), pa.array(counts, pa.int64()), pa.array(set_hashes(sets, bounds), mask=counts == 0),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(buckets.ravel().view(np.int64)))],
                    ["key", "n_shingles", "node", "buckets"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_shingles long, node long, buckets array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the wanted nodes, computed anew from the texts that have their first keys."""
    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                sets, bounds = shingle_sets(block.column("text"), size)
                yield pa.RecordBatch.from_arrays([
                    pa.array(set_hashes(sets, bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))],
                    ["node", "shingles"])

    keys = wanted.select("first_key").distinct()
    docs = _maybe_wanted(docs, keys)
    # Not a semi-join, which Spark would move below the filter. The keys are distinct.
    texts = docs.join(keys, docs["key"].eqNullSafe(keys["first_key"])).select("text")
    found = texts.mapInArrow(run, "node long, shingles array<long>")
    return found.join(wanted.select("node"), "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))


def _maybe_wanted(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without most rows whose key is not in ``keys``, so that few texts are shuffled to find the wanted ones.

    The keys set bits in a filter of 2 MB at most, which is broadcast whatever
    the size of the tables.
    """
    cell = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    bit = lambda name: (cell(name) % 64).cast("int")
    bits = keys.groupBy(F.floor(cell("first_key") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit("first_key"))).alias("bits"))
    near = docs.join(F.broadcast(bits), F.floor(cell("key") / 64) == F.col("word"))
    return near.filter(F.call_function("shiftright", F.col("bits"), bit("key")).bitwiseAND(F.lit(1)) == 1).select(*docs.columns)


def _stars(shared: DataFrame) -> DataFrame:
    """``node, hub``: each member of a bucket with the bucket's hub, every pair once."""
    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    place = F.struct("weight", "node")
    hubs = shared.join(weight, "node").groupBy("bucket").agg(F.max(place)["node"].alias("hub"))
    pairs = shared.join(hubs, "bucket").filter("node != hub")
    return pairs.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()


def _confirmed(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are at least ``percent`` alike."""
    ours = sets.select("node", F.col("shingles").alias("ours"))
    theirs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("theirs"))
    both = F.size(F.array_intersect("ours", "theirs"))
    return stars.join(ours, "node").join(theirs, "hub").filter(
        both * 100 >= (F.size("ours") + F.size("theirs") - both) * percent).select("node", F.col("hub").alias("other"))


def _rest(shared: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links inside buckets whose members are in different groups, as forests.

    The members of a bucket are dealt into blocks by the bytes of their sets,
    and every two blocks are compared in a task of their own. A bucket of two
    needs no more than its star.
    """
    placed = shared.filter("members > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    torn = placed.groupBy("bucket").agg(
        F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).cast("int").alias("parts"), F.min("root").alias("low"), F.max("root").alias("high"),
    ).filter("low != high").select("bucket", "parts")
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    dealt = placed.join(torn, "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    member = F.struct("node", "root", F.col("own").alias("part"), "shingles")
    groups = dealt.join(sets, "node").groupBy(
        "bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(F.collect_list(member).alias("members"))

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                node, root, part = (members.field(name).to_numpy() for name in ("node", "root", "part"))
                left, right = _alike(members.field("shingles"), root, part, percent)
                node, other = forest(node[left], node[right])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other)], ["node", "other"])

    return groups.select("members").mapInArrow(compare, "node long, other long")


def _alike(shingles: pa.ListArray, root: np.ndarray, part: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of sets that are alike and belong to different roots; sets of one part meet only where all are of it."""
    sizes = np.diff(shingles.offsets.to_numpy()).astype(np.int64)
    _, place = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mixed, held = part.min() != part.max(), np.zeros(len(place) + 1, np.uint8)
    left, right = [], []
    for i in range(len(sizes) - 1):
        far = root[i + 1:] != root[i]
        if mixed:
            far &= part[i + 1:] != part[i]
        if not far.any():
            continue
        mine = place[starts[i]:starts[i + 1]]
        held[mine] = 1
        both = np.add.reduceat(held[place[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
        held[mine] = 0
        near = np.flatnonzero(far & (both * 100 >= (sizes[i] + sizes[i + 1:] - both) * percent)) + i + 1
        left.append(np.full(len(near), i))
        right.append(near)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def similar_document_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 2,
                            percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Two documents are linked if their sets of ``shingle``-word runs, with A-Z
    in lower case, share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest key reachable over links, the row's own
    included, and ``kept`` tells whether it is the row's own. A text with fewer words than a shingle has
    its whole sequence as its only one. Texts without words, null among them,
    are linked with nothing. Rows that repeat a key each keep a row; a null
    key names no component unless all its keys are null. An empty table gives
    an empty one. Other columns of ``docs`` are not read. Shingles and sets
    are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62  # smaller sets can't differ and be alike
    rows = stored(_sketches(docs, shingle, least), "minhash")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.min("key").alias("first_key"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")), "minhash")
    spread = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    sizes = spread.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(spread.join(sizes, "bucket"), "minhash")
    wanted = stored(nodes.select("node", "first_key").join(shared, "node", "left_semi"), "minhash")
    sets = stored(_full_sets(docs, wanted, shingle), "minhash")
    links = stored(_confirmed(_stars(shared), sets, percent), "minhash")
    rest = stored(_rest(shared, sets, components(links), percent), "minhash")
    roots = components(links.unionByName(rest))
    rooted = stored(nodes.join(roots, "node", "left").select("node", "first_key", F.coalesce("root", "node").alias("root")), "minhash")
    smallest = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("node", "component_id"), "minhash")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return rows.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
