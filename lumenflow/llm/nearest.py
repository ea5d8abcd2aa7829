"""Nearest vectors by multiprobe p-stable hashing.

Several hash tables cut random projections of the vectors into steps. A query
looks into its own bucket of each table and then into neighbouring ones, in
the order in which they are likely to hold near vectors. All vectors found
are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.llm.stored import stored
from lumenflow.llm.words import mix

# Vectors and queries compared at once; larger buckets are dealt into parts.
PART = 4096
# Vectors from which the width of a hash step is measured.
SAMPLE = 4096
_ANSWER = "query_id long, vec_id long, score double"


@dataclass
class HashTables:
    """``tables`` sets of ``projections`` random directions, cut into steps of ``width``."""

    size: int
    width: float
    tables: int = 12
    projections: int = 8
    seed: int = 7

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.directions = rng.normal(size=(self.size, self.tables * self.projections))
        self.offsets = rng.uniform(0, 1, self.tables * self.projections)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Position along every direction in steps, shape (n, tables, projections)."""
        return (vectors @ self.directions / self.width + self.offsets).reshape(-1, self.tables, self.projections)

    def cells(self, steps: np.ndarray) -> np.ndarray:
        """One number for each bucket; ``steps`` has shape (n, tables, projections)."""
        out = np.broadcast_to(np.arange(1, self.tables + 1, dtype=np.uint64), steps.shape[:2])
        for i in range(self.projections):
            out = mix(out ^ steps[:, :, i].astype(np.int64).view(np.uint64))
        return out.view(np.int64)

    def probes(self, vector: np.ndarray, count: int) -> np.ndarray:
        """Buckets to visit for one query, its own first, then by the distance to their borders."""
        place = self.places(vector[None])[0]
        own = np.floor(place)
        steps = np.repeat(own[:, None], count, axis=1)
        for table in range(self.tables):
            low = place[table] - own[table]
            gaps = np.concatenate([low, 1 - low]) ** 2
            order = np.argsort(gaps)
            gaps, n = gaps[order], 1
            open_ = [(gaps[0], (0,))]
            while open_ and n < count:
                score, moves = heapq.heappop(open_)
                last = moves[-1]
                if last + 1 < len(gaps):
                    heapq.heappush(open_, (score - gaps[last] + gaps[last + 1], (*moves[:-1], last + 1)))
                    heapq.heappush(open_, (score + gaps[last + 1], (*moves, last + 1)))
                axes = order[list(moves)] % self.projections
                if len(set(axes.tolist())) == len(moves):
                    steps[table, n, axes] += np.where(order[list(moves)] < self.projections, -1, 1)
                    n += 1
        return self.cells(steps.transpose(1, 0, 2)).ravel()


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null, not all zero, and every component finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(query: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that may be among the ``k`` nearest of one query, ties included, and their exact distances."""
    if len(vectors) > k:
        rough = (vectors * vectors).sum(axis=1) - 2 * vectors @ query
        limit = np.partition(rough, k - 1)[k - 1]
        near = np.flatnonzero(rough <= limit + 1e-9 * (1 + abs(limit)))
    else:
        near = np.arange(len(vectors))
    return near, np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))


class _Answers:
    """The ``k`` nearest of each query among all vectors one task has met so far."""

    def __init__(self, k: int):
        self.k, self.found = k, {}

    def add(self, query_id: int, query: np.ndarray, vectors: np.ndarray, ids: list[list[int]]) -> None:
        near, scores = _best(query, vectors, self.k + 1)
        held = self.found.setdefault(query_id, {})
        for at, score in zip(near.tolist(), scores.tolist()):
            for vec_id in ids[at]:
                if vec_id != query_id and score < held.get(vec_id, np.inf):
                    held[vec_id] = score
        if len(held) > 8 * self.k:
            self.found[query_id] = dict(sorted(held.items(), key=lambda x: (x[1], x[0]))[:self.k])

    def batch(self) -> pa.RecordBatch:
        rows = [(q, v, s) for q, held in self.found.items() for v, s in sorted(held.items(), key=lambda x: (x[1], x[0]))[:self.k]]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64())],
            ["query_id", "vec_id", "score"])


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _hashed(rows: DataFrame, tables: HashTables, probes: int) -> DataFrame:
    """``rows(vector, ids)`` once for every bucket: the own one of each table, or the ``probes`` to visit."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                vectors = _matrix(part.column("vector"))
                cells = np.stack([tables.probes(v, probes) for v in vectors]) if probes else tables.cells(np.floor(tables.places(vectors)))
                row = pa.array(np.repeat(np.arange(len(vectors)), cells.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), part.column("vector").take(row), part.column("ids").take(row)], ["cell", "vector", "ids"])

    return rows.select("vector", "ids").mapInArrow(run, "cell long, vector array<double>, ids array<long>")


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                    tables: int = 12, projections: int = 8, probes: int = 30) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``table`` with ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller ``vec_id``.
    A query for which the buckets hold fewer than ``k`` vectors is compared
    with all of them, so it gets ``k`` answers unless the table is smaller.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another length than the most common one, nor rows
    without a key. Rows with the query's own key are no answers; rows that
    repeat another key count once, with their smallest distance.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = stored(rows.filter(usable("vector") & F.col("id").isNotNull()), "nearest")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes[0]
    rows = rows.filter(F.size("vector") == size)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = stored(rows.withColumn("n", F.dense_rank().over(copies)).filter(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.collect_set("id").alias("ids")), "nearest")
    hashes = HashTables(size, _step_width(distinct, total, k), tables, projections)
    asked = stored(rows.filter("asks").select("vector", F.array("id").alias("ids")), "nearest")

    held = _hashed(distinct, hashes, 0)
    large = stored(held.groupBy("cell").count().filter(F.col("count") > PART).select("cell", F.ceil(F.col("count") / PART).cast("int").alias("parts")), "nearest")
    held = held.join(large, "cell", "left").select("cell", F.pmod(F.xxhash64("vector"), F.coalesce("parts", F.lit(1))).alias("part"), F.struct("vector", "ids").alias("held"), F.lit(None).alias("asks"))
    asks = _hashed(asked, hashes, probes).join(large, "cell", "left").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)).cast("long") - 1)).alias("part"), F.lit(None).alias("held"), F.struct("vector", "ids").alias("asks"))
    groups = held.unionByName(asks).groupBy("cell", "part").agg(F.collect_list("held").alias("held"), F.collect_list("asks").alias("asks"))

    def rank(batches):
        answers = _Answers(k)
        for batch in batches:
            for held, asks in zip(batch.column("held"), batch.column("asks")):
                vectors, ids = _matrix(held.values.field("vector")), held.values.field("ids").to_pylist()
                for query, (query_id,) in zip(_matrix(asks.values.field("vector")), asks.values.field("ids").to_pylist()):
                    answers.add(query_id, query, vectors, ids)
        yield answers.batch()

    found = stored(groups.filter("size(held) > 0 and size(asks) > 0").select("held", "asks").mapInArrow(rank, _ANSWER), "nearest")
    short = asked.select(F.col("ids")[0].alias("query_id"), "vector").join(
        found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")), "query_id", "left").filter(F.coalesce("n", F.lit(0)) < k)
    for block in _blocks(short):
        found = found.unionByName(_compare_all(distinct, block, k))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _step_width(distinct: DataFrame, total: int, k: int) -> float:
    """Twice the usual distance to the ``k``-th nearest vector, in a hash-picked sample of about ``SAMPLE``."""
    picked = distinct.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / total).select("vector").limit(2 * SAMPLE).toPandas()["vector"]
    if len(picked) < 2:
        return 1.0
    vectors = np.stack(picked.to_numpy())
    gaps = [np.partition(((vectors - v) ** 2).sum(axis=1), min(k, len(vectors) - 1))[min(k, len(vectors) - 1)] for v in vectors[:256]]
    return 2 * float(np.sqrt(np.median(gaps))) or 1.0


def _blocks(queries: DataFrame):
    """Queries fetched ``PART`` at a time."""
    block = []
    for row in queries.select("query_id", "vector").toLocalIterator():
        block.append((row[0], np.array(row[1])))
        if len(block) == PART:
            yield block
            block = []
    if block:
        yield block


def _compare_all(distinct: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    def run(batches):
        answers = _Answers(k)
        for batch in batches:
            vectors, ids = _matrix(batch.column("vector")), batch.column("ids").to_pylist()
            for query_id, query in queries:
                answers.add(query_id, query, vectors, ids)
        yield answers.batch()

    return distinct.select("vector", "ids").mapInArrow(run, _ANSWER)
