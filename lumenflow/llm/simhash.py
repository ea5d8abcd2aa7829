"""Near-duplicate documents by SimHash fingerprints within a few bits.

Candidates come from a generalised pigeonhole index. The 64 bits are grouped
into four partitions so that correlated bits stand together. A fingerprint
spends its allowed distance unequally over the partitions: where its value is
common it asks for little or nothing, where the value is rare it also visits
neighbouring values. The allocation with the fewest expected candidates is
found by dynamic programming, and every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lumenflow.llm.components import components, forest
from lumenflow.llm.stored import numbered, stored
from lumenflow.llm.words import text_bytes

BITS, PARTS, WIDTH = 64, 4, 16
# Fingerprints of one side compared at once; larger buckets are dealt into blocks.
BLOCK = 1024
# Comparisons held in a task's memory at once.
PAIRS = 1 << 19
# Visiting one more value costs about as much as comparing this many candidates.
VISIT = 4


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority bits of the hashes of all ``shingle``-word runs; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, runs, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``key`` and ``fp`` (the fingerprint as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            held = data.tobytes()
            found = [fingerprint(held[a:b], shingle) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, f"key {kind}, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def partition_bits(classes: DataFrame) -> np.ndarray:
    """The bit numbers of each partition, most correlated bits together.

    Bit agreements are counted over all fingerprints; what reaches the driver
    is one 64 x 64 table.
    """
    def run(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            signs = _bits(batch.column(0).to_numpy()).astype(np.float32) * 2 - 1
            total += signs.T @ signs
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    cells = classes.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    likeness = np.zeros(BITS * BITS)
    likeness[cells["cell"]] = np.abs(cells["n"])
    likeness = likeness.reshape(BITS, BITS)
    np.fill_diagonal(likeness, 0)
    free, parts = list(range(BITS)), []
    for _ in range(PARTS):
        part = [max(free, key=lambda b: likeness[b, free].sum())]
        free.remove(part[0])
        while len(part) < WIDTH:
            part.append(max(free, key=lambda b: likeness[b, part].sum()))
            free.remove(part[-1])
        parts.append(part)
    return np.array(parts)


def part_values(fps: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The 16-bit value of each fingerprint in each partition, shape (n, 4)."""
    return np.packbits(np.ascontiguousarray(_bits(fps)[:, parts.ravel()]), axis=1).view(">u2").astype(np.int64).reshape(-1, PARTS)


def _cell_counts(cells: DataFrame) -> np.ndarray:
    """Rows per (partition, value): at most 4 x 65,536 sums reach the driver."""
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(PARTS << WIDTH, np.int64)
    out[found["cell"]] = found["n"]
    return out.reshape(PARTS, -1)


def _count_cells(classes: DataFrame, cells_of) -> np.ndarray:
    def run(batches):
        total = np.zeros(PARTS << WIDTH, np.int64)
        for batch in batches:
            total += np.bincount(cells_of(batch.column(0).to_numpy()), minlength=PARTS << WIDTH)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    return _cell_counts(classes.select("fp").mapInArrow(run, "cell long, n long"))


def expected_candidates(counts: np.ndarray, distance: int) -> np.ndarray:
    """How many fingerprints lie within 0 to ``distance`` bits of each value, shape (distance + 1, 4, 65536)."""
    exact = np.zeros((distance + 1, *counts.shape), np.int64)
    exact[0] = counts
    values = np.arange(1 << WIDTH)
    for bit in range(WIDTH):
        turned = exact[:, :, values ^ (1 << bit)]
        exact[1:] += turned[:-1]
    return exact.cumsum(axis=0)


def allocate(values: np.ndarray, candidates: np.ndarray, distance: int) -> np.ndarray:
    """Thresholds per partition, shape (n, 4), that sum to distance - 3 and expect the fewest candidates.

    Fingerprints within ``distance`` agree with one of these thresholds in at
    least one partition; -1 means that the partition is not visited.
    """
    n, room = len(values), distance + 1  # thresholds are counted from -1 on: steps sum to distance + 1
    steps = np.cumsum([0] + [_choose(WIDTH, d) for d in range(distance + 1)]) * VISIT
    best = np.full((room + 1, n), np.inf)
    best[0] = 0
    taken = []
    for part in range(PARTS):
        cost = [np.zeros(n)] + [candidates[d, part, values[:, part]] + steps[d + 1] for d in range(distance + 1)]
        options = np.stack([np.stack([best[s - k] + cost[k] if k <= s else np.full(n, np.inf) for k in range(room + 1)]) for s in range(room + 1)])
        taken.append(options.argmin(axis=1))
        best = options.min(axis=1)
    left, out = np.full(n, room), np.empty((n, PARTS), np.int64)
    for part in reversed(range(PARTS)):
        step = taken[part][left, np.arange(n)]
        out[:, part] = step - 1
        left = left - step
    return out


def _choose(n: int, k: int) -> int:
    return 1 if k == 0 else _choose(n, k - 1) * (n - k + 1) // k


def _flips(distance: int) -> list[np.ndarray]:
    """For each threshold, the bit patterns to turn in a value to reach all values within it."""
    patterns = np.arange(1 << WIDTH)
    weight = np.bitwise_count(patterns)
    return [patterns[weight <= d] for d in range(distance + 1)]


def _probes(fps: np.ndarray, parts: np.ndarray, candidates: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fps`` and the cells that each visits."""
    values = part_values(fps, parts)
    bound, flips = allocate(values, candidates, distance), _flips(distance)
    who, cells = [], []
    for part in range(PARTS):
        for d in range(distance + 1):
            rows = np.flatnonzero(bound[:, part] == d)
            who.append(np.repeat(rows, len(flips[d])))
            cells.append((part << WIDTH) + (values[rows, part][:, None] ^ flips[d]).ravel())
    return np.concatenate(who), np.concatenate(cells)


def _spread(cells: np.ndarray, own: np.ndarray, own_blocks: np.ndarray, other_blocks: np.ndarray):
    """Copy each row to every block of the other side; returns row positions and (own, other) block numbers."""
    times = other_blocks[cells]
    row = np.repeat(np.arange(len(cells)), times)
    other = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    return row, (own % own_blocks[cells])[row], other


def near_links(classes: DataFrame, distance: int = 3) -> DataFrame:
    """``node, other``: links that connect all distinct fingerprints ``fp`` within ``distance`` bits of each other.

    Buckets are compared in blocks of bounded size. Each comparison returns a
    forest of the links it found, never all pairs of a group.
    """
    parts = partition_bits(classes)
    first_cell = np.arange(PARTS) << WIDTH
    members = _count_cells(classes, lambda fps: (part_values(fps, parts) + first_cell).ravel())
    candidates = expected_candidates(members, distance)
    visits = _count_cells(classes, lambda fps: _probes(fps, parts, candidates, distance)[1])
    member_blocks, visit_blocks = (np.where(n.ravel() > 0, -(-n.ravel() // BLOCK), 0) for n in (members, visits))

    def deal(batches):
        for batch in batches:
            every = batch.column(0).to_numpy()
            for at in range(0, len(every), 4096):
                fps = every[at:at + 4096]
                own = (fps ^ (fps >> 29)) & 0x7FFFFFFF
                cells = (part_values(fps, parts) + first_cell).ravel()
                who = np.repeat(np.arange(len(fps)), PARTS)
                row, member, visit = _spread(cells, own[who], member_blocks, visit_blocks)
                yield _dealt(cells[row], member, visit, fps[who[row]], False)
                who, cells = _probes(fps, parts, candidates, distance)
                row, visit, member = _spread(cells, own[who], visit_blocks, member_blocks)
                yield _dealt(cells[row], member, visit, fps[who[row]], True)

    dealt = classes.select("fp").mapInArrow(deal, "cell long, member int, visit int, fp long, asks boolean")
    groups = dealt.groupBy("cell", "member", "visit").agg(
        F.collect_list(F.when(~F.col("asks"), F.col("fp"))).alias("held"),
        F.collect_list(F.when(F.col("asks"), F.col("fp"))).alias("asked"),
    ).filter("size(held) > 0 and size(asked) > 0 and size(held) + size(asked) > 2").select("held", "asked")

    def verify(batches):
        for batch in batches:
            for left, right in _pairs(batch.column(0), batch.column(1)):
                near = (np.bitwise_count(left ^ right) <= distance) & (left != right)
                node, other = forest(left[near], right[near])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other)], ["node", "other"])

    return groups.mapInArrow(verify, "node long, other long")


def _dealt(cells, member, visit, fps, asks) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(cells, pa.int64()), pa.array(member, pa.int32()), pa.array(visit, pa.int32()), pa.array(fps, pa.int64()),
         pa.array(np.full(len(cells), asks))], ["cell", "member", "visit", "fp", "asks"])


def _pairs(held: pa.ListArray, asked: pa.ListArray):
    """All comparisons of the groups of a batch, about ``PAIRS`` at a time."""
    a, b = (np.diff(x.offsets.to_numpy()) for x in (held, asked))
    a_at, b_at = (x.offsets.to_numpy()[:-1] - x.offsets[0].as_py() for x in (held, asked))
    a_all, b_all = held.flatten().to_numpy(), asked.flatten().to_numpy()
    total, start = np.cumsum(a.astype(np.int64) * b), 0
    while start < len(a):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + PAIRS, side="right")))
        size = a[start:stop].astype(np.int64) * b[start:stop]
        group = np.repeat(np.arange(start, stop), size)
        place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
        yield a_all[a_at[group] + place // b[group]], b_all[b_at[group] + place % b[group]]
        start = stop


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of ``distance``
    or fewer differing bits, the row's own key included. Texts without words,
    null among them, have fingerprint zero and are linked like any other. Rows
    that repeat a key each keep a row; a null key gives no component its
    number. Other columns of ``docs`` are not read.
    """
    rows = stored(fingerprints(docs, key, text, shingle), "simhash")
    classes = stored(rows.groupBy("fp").agg(F.min("key").alias("first_key")), "simhash")
    roots = components(near_links(classes, distance)).withColumnRenamed("node", "fp")
    rooted = stored(classes.join(roots, "fp", "left").select("fp", "first_key", F.coalesce("root", "fp").alias("root")), "simhash")
    smallest = stored(rooted.groupBy("root").agg(F.min("first_key").alias("component_id")), "simhash")
    named = stored(rooted.join(smallest, "root").select("fp", "component_id"), "simhash")
    return rows.join(named, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest key.

    Of rows that also share that key, the one read first stays.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = numbered(docs, "simhash", row)
    groups = near_duplicate_groups(rows, row, text, shingle, distance)
    places = rows.select(row, F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), F.col(row).alias("row")).alias("place"))
    first = groups.join(places, row).groupBy("component_id").agg(F.min("place").alias("place")).select(F.col("place.row").alias(row))
    return rows.join(first, row, "left_semi").drop(row)
