"""Grouped aggregates: counts, extreme rows, summaries, two-level folds, sketches.

All of them are hash aggregates with a partial (map-side) phase, so a hot key
contributes one partially combined row per input partition to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def word_count(df: DataFrame, text: str, sep: str = " ", keep_empty: bool = False) -> DataFrame:
    """Split ``text`` on the literal ``sep`` and count each token (case-sensitive).

    Empty tokens from repeated or edge separators are dropped unless
    ``keep_empty`` is set.
    """
    import re
    words = df.select(F.explode(F.split(F.col(text), re.escape(sep), -1)).alias("word"))
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "cnt") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def extreme_row(df: DataFrame, keys: Sequence[str], by: Sequence[Column], cols: Sequence[str],
                largest: bool = True) -> DataFrame:
    """The whole row with the largest (or smallest) ``by`` tuple per key.

    Ties within ``by`` go to whichever ``by`` tuple sorts first, so callers
    put a tie-breaker in ``by``.
    """
    pick = F.max_by if largest else F.min_by
    chosen = pick(F.struct(*[F.col(c) for c in cols]), F.struct(*by)).alias("_row")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def top_n_keys(counts: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The global first ``n`` rows by ``order``, with a 1-based rank.

    Planned as a take-ordered: each partition keeps its own first ``n`` and
    only those reach the final single task.
    """
    from pyspark.sql import Window
    top = counts.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numeric_summary(df: DataFrame, value: Column, prefix: str) -> DataFrame:
    """Count, min, max, sum, mean, population and sample variance and deviation."""
    v = value.alias("_v")
    base = df.select(v)
    return base.agg(
        F.count("_v").alias("cnt"),
        F.min("_v").alias(f"min_{prefix}"), F.max("_v").alias(f"max_{prefix}"),
        F.sum("_v").alias(f"sum_{prefix}"), F.avg("_v").alias(f"mean_{prefix}"),
        F.var_pop("_v").alias("var_pop"), F.var_samp("_v").alias("var_samp"),
        F.stddev_pop("_v").alias("stddev_pop"), F.stddev_samp("_v").alias("stddev_samp"))


_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def two_level_aggregate(df: DataFrame, keys: Sequence[str], bucket: Column, value: Column,
                        zero, inner: str = "max", outer: str = "sum") -> DataFrame:
    """``aggregateByKey`` with explicit buckets instead of physical partitions.

    Inside each (key, bucket) the ``inner`` function folds the values starting
    from ``zero`` (so the zero counts once per key and bucket); across buckets
    the ``outer`` function combines the bucket results.
    """
    fold_zero = {"max": F.greatest, "min": F.least, "sum": lambda a, b: a + b}[inner]
    per_bucket = (df.groupBy(*keys, bucket.alias("_bucket"))
                  .agg(_AGG[inner](value).alias("_inner"))
                  .withColumn("_inner", fold_zero(F.lit(zero), F.col("_inner"))))
    return per_bucket.groupBy(*keys).agg(_AGG[outer]("_inner").alias("result"))


def fold_all(df: DataFrame, value: Column, zero, bucket: Column) -> DataFrame:
    """Global fold: the zero counts once per bucket and once more in the merge."""
    per_bucket = df.groupBy(bucket.alias("_b")).agg(F.sum(value).alias("_s"))
    return per_bucket.agg((F.sum(F.col("_s") + F.lit(zero)) + F.lit(zero)).alias("result"))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mergeable (sum, count) per key, plus their quotient."""
    return (df.groupBy(*keys).agg(F.sum(value).alias("sum"), F.count(value).alias("count"))
            .withColumn("mean", F.try_divide(F.col("sum"), F.col("count"))))


def observed_counts(df: DataFrame, keys: Sequence[str], metrics: dict[str, Column],
                    name: str = "side_metrics") -> tuple[DataFrame, Observation]:
    """Counts per key, with side metrics gathered during the same scan.

    The metrics are read from the returned ``Observation`` after the first
    action on the DataFrame; they describe that one run only.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    return observed.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")), obs


def distinct_sketches(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of ``value`` per key."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union sketches of the same key (for example an old store and new data)."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def sketch_estimates(sketches: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    merged = merge_sketches(sketches, keys)
    return merged.select(*keys, F.hll_sketch_estimate("sketch").cast("long").alias(name))


def bitmap_membership(members: DataFrame, group: str, member: str, probes: DataFrame,
                      probe: str, max_groups: int = 100_000) -> DataFrame:
    """Exact membership of probe ids in the id set of each group.

    Sets are stored as 32768-bit bitmaps per (group, bucket of ids), built by a
    partial aggregate, so no group's whole set is gathered in one place. Each
    probe is paired with every group (the result has one row per pair); the
    distinct groups are collected once, after checking there are at most
    ``max_groups`` of them, and spread over the probes with ``explode``.
    """
    ids = members.where(F.col(member).isNotNull()).select(
        F.col(group), F.bitmap_bucket_number(F.col(member)).alias("_bk"),
        F.bitmap_bit_position(F.col(member)).alias("_pos"))
    bitmaps = ids.groupBy(group, "_bk").agg(F.bitmap_construct_agg("_pos").alias("_bm"))
    distinct_groups = members.select(group).distinct()
    if distinct_groups.limit(max_groups + 1).count() > max_groups:
        raise ValueError(f"more than {max_groups} groups; membership pairs would not fit")
    names = [r[0] for r in distinct_groups.collect()]
    pairs = probes.select(F.col(probe).alias("probe_id"),
                          F.explode(F.array(*[F.lit(g).cast("string") for g in names])).alias(group))
    pairs = pairs.withColumns({"_bk": F.bitmap_bucket_number("probe_id"),
                               "_pos": F.bitmap_bit_position("probe_id")})
    hit = pairs.join(bitmaps.withColumnRenamed(group, "_g"),
                     [pairs[group].eqNullSafe(F.col("_g")), pairs["_bk"] == bitmaps["_bk"]], "left")
    present = F.coalesce(F.expr(
        "(CAST(conv(hex(substring(_bm, CAST(floor(_pos / 8) AS INT) + 1, 1)), 16, 10) AS INT)"
        " & shiftleft(1, CAST(_pos % 8 AS INT))) <> 0"), F.lit(False))
    return hit.select(pairs[group].alias(group), "probe_id", present.alias("present"))
