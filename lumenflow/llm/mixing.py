"""Mixing of sources to target weights, within a budget of tokens.

Weights form a tree, for example domain, language, source. A node's budget is
split among its children by weight. A child that holds less than its part
gives the rest to its siblings; only a node that is short as a whole leaves
its remainder to the level above. Each leaf then fills its budget from
epochs: every epoch is the leaf in an order of its own, fixed by a seed, and
the last epoch is cut where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.llm.stored import stored

# Parts of an epoch's order; only the part in which the budget ends is sorted.
PART_BITS = 16


def count_words(text: str) -> Column:
    """Words separated by white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _node(levels: list[str]) -> Column:
    """A name for the node on the path ``levels``; a missing value is a value of its own."""
    return F.to_json(F.struct(*[F.col(level).cast("string").alias(str(i)) for i, level in enumerate(levels)]))


def share_out(nodes: DataFrame) -> DataFrame:
    """Split ``budget`` among the rows with one ``parent`` by ``weight``, none above its ``holds``; adds ``part``.

    Rows are met in the order in which they fill up, so running sums tell
    which are full and what is left for each unit of weight of the others.
    """
    group = Window.partitionBy("parent")
    order = group.orderBy(F.col("holds") / F.col("weight"), "node")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("holds").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    nodes = nodes.filter("weight > 0").withColumn("full", F.col("holds") <= F.col("weight") * level)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("holds"))).over(group), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(group)
    return nodes.withColumn("part", F.when(F.col("full"), F.col("holds")).otherwise(F.col("weight") * left / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float, epochs: int) -> DataFrame:
    """``leaf`` and its ``budget`` in tokens, from ``leaves`` with the ``levels`` and their ``tokens``."""
    paths = [f"_path{i}" for i in range(len(levels) + 1)]
    tree = leaves.select("tokens", *[_node(levels[:i]).alias(path) for i, path in enumerate(paths)], *[
        F.coalesce(F.create_map(*[F.lit(x) for pair in {**weights.get(level, {}), "": 1.0}.items() for x in pair])[
            F.coalesce(F.col(level).cast("string"), F.lit(""))], F.lit(1.0)).cast("double").alias(f"_weight{i + 1}")
        for i, level in enumerate(levels)])
    budgets = None
    for i in range(1, len(paths)):
        children = tree.groupBy(paths[i - 1], paths[i]).agg(
            F.first(f"_weight{i}").alias("weight"), (F.sum("tokens") * F.lit(float(epochs))).alias("holds"))
        if budgets is None:
            children = children.withColumn("budget", F.sum("holds").over(Window.partitionBy(paths[0])) * F.lit(share / epochs))
        else:
            children = children.join(budgets, paths[i - 1])
        split = share_out(children.withColumnsRenamed({paths[i - 1]: "parent", paths[i]: "node"}))
        budgets = split.select(F.col("node").alias(paths[i]), F.col("part").alias("budget"))
    return budgets.withColumnRenamed(paths[-1], "leaf")


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0,
                epochs: int = 4, seed: int = 0, key: str = "doc_id", text: str = "text", copies: str = "epochs") -> DataFrame:
    """The chosen rows of ``docs`` with the number of times each is to be read, as column ``copies``.

    ``levels`` names the tree's levels from the top and how to get them from a
    row. ``weights[level][value]`` is a node's weight among its siblings, 1
    unless given; nodes of weight 0 get nothing. The budget is ``share`` of
    the words in ``docs``, and no leaf is read more than ``epochs`` times.

    A missing level value is a node of its own with weight 1. Texts without
    words fit any budget above zero. Rows equal in key and text are taken or
    left together. An empty table gives an empty one.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    marks = docs.select(*[level.alias(name) for name, level in zip(names, levels.values())], count_words(text).alias("tokens"),
                        F.xxhash64(key, text).alias("mark"))
    marks = stored(marks.withColumn("leaf", _node(names)), "mixing")
    leaves = stored(marks.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")), "mixing")
    by_name = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    budgets = leaf_budgets(leaves, names, by_name, share, epochs).join(leaves.select("leaf", "tokens"), "leaf")
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(0)).cast("int")
    plan = stored(budgets.select("leaf", whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "mixing")

    place = F.xxhash64(F.lit(seed), "whole", "mark")
    placed = marks.join(plan, "leaf").select("leaf", "rest", "tokens", place.alias("place"),
                                             F.shiftright(place, 64 - PART_BITS).alias("part"))
    sums = placed.groupBy("leaf", "rest", "part").agg(F.sum("tokens").alias("tokens"))
    ended = Window.partitionBy("leaf").orderBy("part")
    sums = sums.withColumn("done", F.sum("tokens").over(ended))
    # The first part that the rest of the budget does not cover whole.
    last = stored(sums.filter("done > rest").groupBy("leaf").agg(F.min(F.struct("part", (F.col("done") - F.col("tokens")).alias("before"))).alias("cut"))
                  .select("leaf", "cut.part", "cut.before"), "mixing")
    cut = placed.join(last, ["leaf", "part"])
    running = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = cut.withColumn("done", F.col("before") + F.sum("tokens").over(running)).filter("done <= rest").groupBy("leaf").agg(F.max("place").alias("end"))
    # Without a row that fits, the prefix ends before the part begins; the first part has no place before it.
    begin = F.shiftleft("part", 64 - PART_BITS)
    ends = last.join(cut, "leaf", "left").select("leaf", F.coalesce("end", F.try_subtract(begin, F.lit(1)), begin).alias("end"))
    plan = stored(plan.join(ends, "leaf", "left").select(F.col("leaf").alias("_leaf"), F.col("whole").alias("_whole"), F.col("end").alias("_end")), "mixing")

    chosen = docs.select(F.struct("*").alias("doc"), *[level.alias(name) for name, level in zip(names, levels.values())],
                         F.xxhash64(key, text).alias("mark")).withColumn("_leaf", _node(names)).join(plan, "_leaf")
    within = F.col("_end").isNull() | (F.xxhash64(F.lit(seed), "_whole", "mark") <= F.col("_end"))
    taken = F.col("_whole") + F.when(within, 1).otherwise(0)
    return chosen.filter(taken > 0).select(F.col("doc").withField(copies, taken).alias("doc")).select("doc.*")
