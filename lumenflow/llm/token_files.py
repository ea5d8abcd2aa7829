"""Token-id shards: raw ids of many documents with an index from key to place.

A shard holds the ids of consecutive documents, one after the other, as
little-endian integers. Behind them stand the documents' keys and bounds, and
a minimal perfect hash that leads from a key to its record in constant time.
A 32-bit fingerprint per key answers lookups of keys that the shard lacks.

Layout: ids, then the arrays named in ``_PARTS``, then a trailer with the
width of an id, the number of ids and the length of each array.
"""

from __future__ import annotations

import os
import struct
import zlib
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lumenflow.llm.perfect_hash import PerfectHash, fingerprints
from lumenflow.llm.shared_files import new_file, one_task_each, open_file
from lumenflow.llm.stored import stored
from lumenflow.llm.words import NOT_BLANK, Words, blocks, byte_table, find_words
from lumenflow.sources.paths import fresh_dir

MAGIC = b"IDSHARD1"
# Arrays behind the ids, in file order.
_PARTS = {"keys": "<i8", "known": "u1", "bounds": "<i8", "sizes": "<i8", "field": "u1", "marks": "<u4", "first": "<i8"}
_TRAILER = struct.Struct(f"<QQ{len(_PARTS)}Q8s")
# Marks that are always words of their own between a letter or digit and white space.
_MARK = byte_table(b".,;:!?|")
_ENDS_WORD = byte_table(b"abcdefghijklmnopqrstuvwxyz0123456789")
# The symbols that byte-level vocabularies write for the bytes that are no visible character.
BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173)}
# The alphabets before this character (Latin, Greek, Cyrillic) get no new letters.
LATER_LETTERS = "\u0530"
# Ids read at once from a shard.
READ_IDS = 1 << 20


class Encoder:
    """Encodes texts word by word and remembers the ids of recent words.

    For byte-level BPE tokenizers that normalise to NFC, lower-case, split at
    white space and between letters or digits and punctuation, and never join
    ids across such a split. A text's ids are then those of its words in
    order. Words are known by 64-bit hashes, so no Python object is made per
    word of a text, only per different word of a block.
    """

    REMEMBERED = 200_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.packed = [i.to_bytes(self.kind.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[int, bytes] = {}
        self.met_again: set[int] = set()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` and each text's bounds in them; null has none."""
        data = [_lowered(text).encode() if text else b"" for text in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum(list(map(len, data)))]).astype(np.int64)
        data = b"".join(data)
        words = _without_marks(find_words(np.frombuffer(data, np.uint8), offsets, NOT_BLANK))
        different, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        different = different.tolist()
        if len(self.known) > self.REMEMBERED:  # most words occur once; forget those
            self.known = {word: self.known[word] for word in self.met_again}
            self.met_again = set()
        new = [i for i, word in enumerate(different) if word not in self.known]
        self.met_again.update(filter(self.known.__contains__, different))
        at = first[new]
        self._learn([different[i] for i in new], [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        found = [self.known[word] for word in different]
        sizes = np.array(list(map(len, found)), np.int64) // self.kind.itemsize
        ids, starts = np.frombuffer(b"".join(found), self.kind), np.cumsum(sizes) - sizes
        times = sizes[place]
        ends = np.concatenate([[0], np.cumsum(times)]).astype(np.int64)
        return ids[np.repeat(starts[place] - ends[:-1], times) + np.arange(ends[-1])], ends[words.bounds]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Letters alone are one symbol sequence to the model; anything else takes the tokenizer's whole way."""
        packed, tokenize, rest = self.packed, self.tokenizer.model.tokenize, []
        for key, word in zip(hashes, words):
            if word.isalpha() and word.islower() and (word.isascii() or _plain(word)):
                symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                self.known[key] = b"".join([packed[token.id] for token in tokenize(symbols)])
            else:
                rest.append((key, word))
        self.known.update(zip([key for key, _ in rest], self._whole([word for _, word in rest])))

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [b"".join([self.packed[i] for i in word.ids]) for word in found]


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return Encoder(path)


def _lowered(text: str) -> str:
    """``text`` in lower case where that can't change its ids.

    Special tokens are told by case, the lower case of some letters depends on
    their neighbours, and accents may compose with a letter in one case only.
    The tokenizer gets such texts as they are.
    """
    low = text.lower()
    if text.isascii():
        return text if "<|" in text else low
    if "Σ" in text or "İ" in text or "<|" in text or not (is_normalized("NFC", text) and is_normalized("NFC", low)):
        return text
    return low


def _plain(word: str) -> bool:
    """Whether every version of Unicode knows the letters of ``word`` as such, in lower case and composed."""
    return max(word) < LATER_LETTERS and word == word.lower() and is_normalized("NFC", word)


def _without_marks(words: Words) -> Words:
    """``words`` with a last punctuation mark as a word of its own where it follows a letter from a to z, à to ÿ, or a digit."""
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return words
    before, lead = data[ends - 2], data[ends - 3]
    cut = _MARK[data[ends - 1]] & (ends - starts > 1) & (
        _ENDS_WORD[before] | (ends - starts > 2) & (lead == 0xC3) & (before >= 0xA0) & (before != 0xB7))
    at = np.flatnonzero(cut)
    return Words(data, np.insert(starts, at + 1, ends[at] - 1), np.insert(ends - cut, at + 1, ends[at]),
                 words.bounds + np.concatenate([[0], np.cumsum(cut)])[words.bounds])


def count_tokens(tokenizer_path: str, text: str) -> Column:
    """The number of ids of each text, without an end id; null has none."""
    def count(texts):
        batch, found = pa.RecordBatch.from_arrays([texts], ["text"]), [np.zeros(0, np.int64)]
        for block in blocks(batch, "text"):
            found.append(np.diff(encoder(tokenizer_path).encode(block.column("text"))[1]))
        return pa.array(np.concatenate(found))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, LongType())(F.col(text).cast("string"))


def write_shard(stream, width: int, n_ids: int, keys: np.ndarray, known: np.ndarray, bounds: np.ndarray) -> None:
    """Finish a shard whose ids are written: its record table, index and trailer."""
    real = np.flatnonzero(known)
    distinct, first = np.unique(keys[real], return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.lookup(distinct)
    marks, place = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    marks[slots], place[slots] = fingerprints(distinct), real[first]
    arrays = dict(keys=keys, known=known, bounds=bounds, sizes=index.sizes, field=index.field, marks=marks, first=place)
    for name, kind in _PARTS.items():
        stream.write(arrays[name].astype(kind).tobytes())
    stream.write(_TRAILER.pack(width, n_ids, *(len(arrays[name]) for name in _PARTS), MAGIC))


class Shard:
    """Keyed access to one shard; ids are read by byte range, only when asked for."""

    def __init__(self, file):
        self.file, size = file, file.size()
        self.width, self.n_ids, *lengths, magic = _TRAILER.unpack(file.read_at(_TRAILER.size, size - _TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token-id shard")
        kinds = [np.dtype(kind) for kind in _PARTS.values()]
        at = self.n_ids * self.width
        held = file.read_at(size - _TRAILER.size - at, at)
        at, arrays = 0, {}
        for name, kind, length in zip(_PARTS, kinds, lengths):
            arrays[name] = np.frombuffer(held, kind, length, at)
            at += kind.itemsize * length
        self.keys, self.known, self.bounds = arrays["keys"], arrays["known"], arrays["bounds"]
        self.marks, self.first = arrays["marks"], arrays["first"]
        self.index = PerfectHash(arrays["sizes"], arrays["field"])

    def records(self, keys: np.ndarray) -> np.ndarray:
        """The record number of each key (its first, where a key repeats), or -1."""
        if not len(self.first):
            return np.full(len(keys), -1)
        slots = self.index.lookup(keys)
        held = (slots >= 0) & (self.marks[slots] == fingerprints(keys))
        return np.where(held, self.first[slots], -1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids of records ``start`` to ``stop``, end ids included."""
        a, b = int(self.bounds[start]), int(self.bounds[stop])
        return np.frombuffer(self.file.read_at((b - a) * self.width, a * self.width), f"<u{self.width}")


def write_token_shards(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                       end_id: int = 2) -> DataFrame:
    """Encode ``docs`` into shards in ascending order of the integer ``key``.

    Returns the list of shards: ``shard`` (their order), ``path``, ``n_docs``,
    ``n_ids`` and ``base`` (ids in all shards before). Every text ends with
    ``end_id``; null texts hold nothing else. Rows with a null key come first
    and can't be looked up. Rows that repeat a key stand side by side in the
    order of their texts' hashes. An empty table gives an empty list.
    """
    folder = fresh_dir(docs.sparkSession, "token_shards")

    def write(batches):
        out, kind = None, encoder(tokenizer_path).kind
        keys, known, lengths = [], [], []
        for batch in batches:
            for block in blocks(batch, "text"):
                if out is None:
                    uri, out = new_file(folder, ".ids")
                ids, bounds = encoder(tokenizer_path).encode(block.column("text"))
                out.write(np.insert(ids, bounds[1:], end_id).tobytes())
                lengths.append(np.diff(bounds) + 1)
                keys.append(block.column("key").fill_null(0).to_numpy())
                known.append(block.column("key").is_valid().to_numpy(zero_copy_only=False))
        if out is not None:
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)
            write_shard(out, kind.itemsize, int(bounds[-1]), np.concatenate(keys), np.concatenate(known), bounds)
            out.close()
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "path": uri, "n_docs": len(bounds) - 1, "n_ids": int(bounds[-1])}])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    order = ["key", F.xxhash64("text")]
    shards = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "shard long, path string, n_docs long, n_ids long")
    shards = stored(shards, "token_shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from the shards' files.

    Each key is looked up in its shard's index, and the ids found there are
    read. ``start`` counts the ids of all documents before; the checksum runs
    over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                with open_file(path) as file:
                    yield from _records(Shard(file), base)

    return one_task_each(shards.select("path", "base")).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def _records(shard: Shard, base: int):
    """The shard's rows, each found through the index: a key leads to its first record, its repeats follow."""
    unknown = int((shard.known == 0).sum())  # rows without a key come first
    keys, times = np.unique(shard.keys[unknown:], return_counts=True)
    first = shard.records(keys)
    if (first < 0).any():
        raise ValueError("the index lacks a key of its shard")
    repeat = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    records = np.concatenate([np.arange(unknown), np.repeat(first, times) + repeat]).astype(np.int64)
    keys = np.concatenate([np.zeros(unknown, np.int64), np.repeat(keys, times)])
    starts, ends = shard.bounds[records], shard.bounds[records + 1]
    at = 0
    while at < len(records):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_IDS, side="right")))
        ids = shard.ids(records[at], records[stop - 1] + 1).astype("<u4")
        a, b = starts[at:stop], ends[at:stop]
        sums = [zlib.crc32(ids[x:y]) for x, y in zip((a - a[0]).tolist(), (b - a[0]).tolist())]
        yield pa.RecordBatch.from_arrays([
            pa.array(keys[at:stop], mask=np.arange(at, stop) < unknown), pa.array(a + base), pa.array(b - a), pa.array(sums, pa.int64())],
            ["key", "start", "n_tokens", "ids_crc32"])
        at = stop
