"""The prefix trie of a corpus of conversations: which turns many of them begin with.

The trie is built as a burst trie. Conversations that begin alike share a
container below a trie head. A container with too many different conversations
is burst: the part that all of them share becomes heads, and the members move
to new containers by the turn that follows. Every container that is left is
sorted and swept into nodes by one task.

A turn is known by a fixed-width key, the hash of its role and text and the
length of the text, and a conversation by the string of its keys. So texts are
shuffled once at most, and a prefix of turns is a prefix of a string.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.stored import stored

# Characters of a turn's key: 32 of the hash, 8 of the text's length in bytes.
WIDTH = 40
# Different conversations in one container.
CONTAINER = 20_000
# Conversation ids joined in one piece before they are hashed in order.
PIECE = 50_000
NO_ENDS = hashlib.sha256().hexdigest()
_NODES = ("path string, up string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends string")


def turn_key(role: str = "role", text: str = "text") -> Column:
    """The key of a turn; a null role or text counts as an empty one."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def turn_paths(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, path``: the keys of each conversation's turns in order of ``turn``, null first.

    Turns of one number are ordered by their keys. Repeated rows are turns of
    their own. Rows without a conversation id are left out.
    """
    rows = conversations.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), turn_key(role, text).alias("key")).alias("place"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("place"))["key"].alias("path"))


def _batch(rows: list[tuple], names: list[str], kinds: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def _distinct(paths: DataFrame) -> DataFrame:
    """``path, n_convs, conv_id, ends`` of each different conversation.

    ``ends`` hashes the ids of all its copies in ascending order. The ids are
    sorted and joined in many tasks; only the joined pieces meet in one.
    """
    names, kinds = ["path", "conv_id", "n_convs", "ids"], [pa.string(), pa.int64(), pa.int64(), pa.string()]

    def join(batches):
        for batch in batches:
            ids, starts, last = batch.column("conv_id").to_pylist(), [], None
            path = batch.column("path").to_pylist()
            for row, found in enumerate(path):
                if found != last or row - starts[-1] == PIECE:
                    starts.append(row)
                last = found
            rows = [(path[a], ids[a], b - a, ",".join(map(str, ids[a:b]))) for a, b in zip(starts, [*starts[1:], len(ids)])]
            if rows:
                yield _batch(rows, names, kinds)

    def digest(batches):
        path = held = None
        for batch in batches:
            rows = []
            for found, conv, n, ids in zip(*(batch.column(name).to_pylist() for name in names)):
                if found == path:
                    held[1] += n
                    held[3].update(b"," + ids.encode())
                else:
                    if held:
                        rows.append((path, held[0], held[1], held[3].hexdigest()))
                    path, held = found, [conv, n, None, hashlib.sha256(ids.encode())]
            if rows:
                yield _batch(rows, ["path", "conv_id", "n_convs", "ends"], kinds)
        if held:
            yield _batch([(path, held[0], held[1], held[3].hexdigest())], ["path", "conv_id", "n_convs", "ends"], kinds)

    order = ["path", "conv_id"]
    pieces = paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "path string, conv_id long, n_convs long, ids string")
    return pieces.repartition("path").sortWithinPartitions(*order).mapInArrow(
        digest, "path string, conv_id long, n_convs long, ends string")


def _contained(paths: DataFrame, limit: int) -> DataFrame:
    """``paths`` with the ``depth`` and the ``head`` of each one's container, which holds ``limit`` of them at most."""
    waiting, settled = paths.withColumns({"depth": F.lit(0).cast("long"), "head": F.lit("")}), []
    while True:
        low, high = F.min("path"), F.max("path")
        size = waiting.groupBy("head").agg(F.count("*").alias("members"), low.alias("low"), high.alias("high"))
        # What the first and the last member share in sorted order, all members share.
        shared = F.array_max(F.filter(F.sequence(F.lit(0), (F.length("low") / WIDTH).cast("int")), lambda d: F.col("high").startswith(
            F.substring(F.col("low"), F.lit(1), d * WIDTH))))
        burst = stored(size.filter(F.col("members") > limit).select("head", (shared + 1).cast("long").alias("next")), "trie")
        if burst.isEmpty():
            break
        settled.append(waiting.join(burst, "head", "left_anti"))
        waiting = stored(waiting.join(burst, "head").select(
            *paths.columns, F.col("next").alias("depth"), F.substring(F.col("path"), F.lit(1), F.col("next").cast("int") * WIDTH).alias("head")), "trie")
    for part in settled:
        waiting = waiting.unionByName(part)
    return waiting


class _Node:
    """A node whose subtree is being read."""

    __slots__ = ("conv", "n", "ends", "children", "known", "leaves", "saved")

    def __init__(self):
        self.conv, self.n, self.ends, self.children, self.known, self.leaves, self.saved = None, 0, NO_ENDS, [], 0, 0, 0


def _sweep(batches):
    """Nodes of conversations that come in sorted order, container after container.

    A node at or below its container's depth is complete when its last member
    has been read. What lies above is a head: its row is partial, as its other
    members may be in other tasks.
    """
    open_, path, depth = [_Node()], None, 0

    def close(to: int):
        """Leave the open nodes deeper than ``to`` turns."""
        while len(open_) > to:
            node, at = open_.pop(), len(open_)
            whole = at >= depth
            own = (node.n - 1) * int(path[at * WIDTH - 8:at * WIDTH], 16) if at and whole else 0
            leaves, saved = node.leaves or (1 if whole else 0), node.saved + own
            for child in node.children:  # now their parent's smallest member is known
                yield (None, None, at + 1, child[0], node.conv, *child[1:])
            if open_:
                above = open_[-1]
                above.conv = node.conv if above.conv is None else min(above.conv, node.conv)
                above.n, above.leaves, above.saved = above.n + node.n, above.leaves + leaves, above.saved + saved
                above.known += whole
            if at > depth:
                above.children.append((node.conv, node.n, node.known, leaves, saved, node.ends))
            elif whole:  # the parent is a head, or there is none
                yield (None, path[:(at - 1) * WIDTH] if at else None, at, node.conv, None, node.n, node.known, leaves, saved, node.ends)
            else:
                yield (path[:at * WIDTH], None, at, node.conv, None, node.n, node.known, leaves, saved, node.ends)

    kinds = [pa.string(), pa.string(), *[pa.int64()] * 7, pa.string()]
    names = [part.split()[0] for part in _NODES.split(", ")]
    for batch in batches:
        rows = []
        for found, conv, n, ends, below in zip(*(batch.column(name).to_pylist() for name in ("path", "conv_id", "n_convs", "ends", "depth"))):
            if path is not None:
                rows += close(len(commonprefix([path, found])) // WIDTH + 1)
            path, depth = found, below
            while len(open_) <= len(path) // WIDTH:
                open_.append(_Node())
            node = open_[-1]
            node.conv, node.n, node.ends = conv if node.conv is None else min(node.conv, conv), node.n + n, ends
        if rows:
            yield _batch(rows, names, kinds)
    if path is not None:
        yield _batch(list(close(0)), names, kinds)


def prefix_trie(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie of ``paths(conv_id, path)``, as :func:`turn_paths` gives them.

    A node stands for a sequence of turns that at least one conversation
    begins with, its members; the root stands for the empty one. Per node:
    ``conv_id`` (smallest member), ``depth`` (number of turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (bytes of text that
    need no second copy in its subtree if every node is kept once) and
    ``ends`` (SHA-256 of the comma-joined ids of the conversations that end
    here). Null and empty paths are members of the root. An empty table has
    no nodes. Ids are expected to be unique; other columns are not read.
    """
    rows = paths.select("conv_id", F.coalesce(F.array_join("path", ""), F.lit("")).alias("path"))
    placed = _contained(stored(_distinct(rows), "trie"), container)
    swept = stored(placed.repartition("head").sortWithinPartitions("path").mapInArrow(_sweep, _NODES), "trie")

    heads = stored(swept.filter("path is not null").groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min(F.when(F.col("ends") != NO_ENDS, F.col("ends"))).alias("ends")), "trie")
    up = F.when(F.col("depth") > 0, F.substring(F.col("path"), F.lit(1), (F.col("depth").cast("int") - 1) * WIDTH))
    size = F.when(F.col("depth") > 0, F.conv(F.right("path", F.lit(8)), 16, 10).cast("long")).otherwise(0)
    above = F.transform(F.sequence(F.lit(0), F.col("depth").cast("int")), lambda d: F.substring(F.col("path"), F.lit(1), d * WIDTH))
    own = heads.select(F.explode(above).alias("path"), ((F.col("n_convs") - 1) * size).alias("own")).groupBy("path").agg(F.sum("own").alias("own"))
    under = heads.select(up.alias("path")).filter("path is not null").groupBy("path").agg(F.count("*").alias("under"))
    whole = heads.join(own, "path").join(under, "path", "left").select(
        F.lit(None).cast("string").alias("path"), up.alias("up"), "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        (F.col("n_children") + F.coalesce("under", F.lit(0))).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends"))

    nodes = swept.filter("path is null").unionByName(whole)
    parents = heads.select(F.col("path").alias("up"), F.col("conv_id").alias("head_conv"))
    return nodes.join(parents, "up", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "head_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
