"""The languages of a text and their shares, by a mixture of n-gram models.

Each language has probabilities of three-byte sequences within words. A text
is taken as a mixture: every word comes from one language, and expectation
maximisation finds the languages' shares. Sets of one, two or more languages
are then compared by likelihood, with a penalty for every further language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from lumenflow.llm.words import ALPHANUMERIC, BLOCK_BYTES, find_words, text_bytes

CELLS = 1 << 16
SMOOTHING = 0.1
UNKNOWN = "und"
# Rounds of expectation maximisation over all languages, and over each smaller set.
ROUNDS, SET_ROUNDS = 8, 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all three-byte sequences, each word's first and last sequence, and the word bounds of the texts.

    A word's sequences take in one blank on either side.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ALPHANUMERIC)
    text = np.repeat(np.arange(len(offsets) - 1), words.counts)
    # One blank before every text keeps neighbouring texts apart.
    padded = np.full(len(data) + len(offsets) + 2, 32, np.uint8)
    plain = np.where(ALPHANUMERIC[data], _LOWER[data], np.uint8(32))
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        padded[a + i + 1:b + i + 1] = plain[a:b]
    wide = padded.astype(np.uint32)
    codes = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    cells = codes * np.uint32(2654435761) >> np.uint32(16)
    return cells, words.starts + text, words.ends + text, words.bounds


@dataclass
class LanguageModel:
    names: list[str]
    logs: np.ndarray  # log probability of each cell, shape (languages, CELLS)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each language in each text, zero outside the chosen set; shape (texts, languages)."""
        cells, first, last, bounds = _grams(texts)
        counts = np.diff(bounds)
        out = np.zeros((len(texts), len(self.names)))
        full = np.flatnonzero(counts)
        if not len(full) or not self.names:
            return out
        likely = np.empty((len(self.names), len(first)))
        for name, logs in enumerate(self.logs):
            total = np.concatenate([[0.0], np.cumsum(logs[cells], dtype=np.float64)])
            likely[name] = total[last] - total[first]
        top = likely.max(axis=0)
        odds = np.exp(likely - top)
        n, starts = counts[full], bounds[full]

        def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(rounds):
                part = odds * np.repeat(shares, n, axis=1)
                part /= part.sum(axis=0)
                shares = np.add.reduceat(part, starts, axis=1) / n
            seen = np.log((odds * np.repeat(shares, n, axis=1)).sum(axis=0) + 1e-300)
            return shares, np.add.reduceat(seen, starts)

        every, _ = fit(np.full((len(self.names), len(full)), 1 / len(self.names)), ROUNDS)
        rank = np.argsort(np.argsort(-every, axis=0, kind="stable"), axis=0, kind="stable")
        best, cost, open_ = np.zeros_like(every), np.full(len(full), np.inf), np.ones(len(full), bool)
        for size in range(1, len(self.names) + 1):
            chosen = np.where(rank < size, every + 1e-9, 0.0)
            found, seen = fit(chosen / chosen.sum(axis=0), SET_ROUNDS if size > 1 else 0)
            price = (size - 1) * np.log(n + 1) - seen
            better = open_ & (price < cost)
            best[:, better], cost[better] = found[:, better], price[better]
            open_ = better  # a text takes further languages as long as each one pays for itself
            if not open_.any():
                break
        out[full] = best.T
        return out


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 5000) -> LanguageModel:
    """Learn from about ``rows_per_language`` texts of each language at most, picked by hash.

    Rows without text or language are not used. Without labelled rows the
    model knows no language.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, CELLS), np.float32))
    share = F.create_map(*[F.lit(x) for name in names for x in (name, rows_per_language / sizes[name])])[F.col("lang")]
    picked = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches):
        total = np.zeros((len(names), CELLS), np.int64)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang, text in zip(langs, range(len(langs))):
                cells, first, last, _ = _grams(batch.column("text").slice(text, 1))
                inside = np.zeros(len(cells) + 1, np.int64)
                inside[first] += 1
                inside[last] -= 1
                total[names.index(lang)] += np.bincount(cells[np.cumsum(inside)[:-1] > 0], minlength=CELLS)
        row, cell = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(cell), pa.array(total[row, cell])], ["lang", "cell", "n"])

    found = picked.mapInArrow(count, "lang long, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(names), CELLS), SMOOTHING)
    counts[found["lang"], found["cell"]] += found["n"]
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


_RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                      StructField("shares", MapType(StringType(), DoubleType()))])


def language_of(model: LanguageModel, text: str) -> Column:
    """A struct column: ``lang`` with the largest share, that share as ``score``, and the ``shares`` of all languages found.

    Texts that are null or hold no letter are ``und`` with score 0 and no shares.
    """
    names = pa.array(model.names, pa.string())

    def identify(texts: pa.Array) -> pa.Array:
        parts, start = [], 0
        _, offsets = text_bytes(texts)
        while start < len(texts) or not parts:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1) if len(texts) else 0
            parts.append(named(texts.slice(start, stop - start)))
            start = stop
        return pa.concat_arrays(parts)

    def named(texts: pa.Array) -> pa.Array:
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        shares = model.shares(texts) * letters[:, None]
        top = shares.argmax(axis=1) if model.names else np.zeros(len(texts), int)
        score = shares.max(axis=1, initial=0.0)
        lang = [model.names[t] if s > 0 else UNKNOWN for t, s in zip(top, score)]
        row, col = np.nonzero(shares)
        held = pa.MapArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), names.take(pa.array(col)), pa.array(shares[row, col]))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.minimum(score, 1.0)), held], ["lang", "score", "shares"])

    def run(texts):
        return identify(texts)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, _RESULT)(F.col(text).cast("string"))
