"""Typing text columns: integers and booleans with an explicit failure count.

Blank (null or empty after trimming) is null; anything else that does not
convert is a failure. Booleans accept true/on/yes/y/1 and
false/off/no/n/0, trimmed and in any case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRUE_WORDS = ("true", "on", "yes", "y", "1")
FALSE_WORDS = ("false", "off", "no", "n", "0")


def is_blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def to_long(col: Column) -> Column:
    """Trimmed text as a base-10 long; null when blank or not an integer."""
    t = F.trim(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def to_boolean(col: Column) -> Column:
    w = F.lower(F.trim(col))
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))


def coercion_report(df: DataFrame, converters: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per column: total, blank, converted and failed counts, in one scan of ``df``."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, conv in converters.items():
        c = F.col(name)
        aggs += [F.count_if(is_blank(c)).alias(f"{name}__blank"),
                 F.count_if(conv(c).isNotNull()).alias(f"{name}__converted"),
                 F.count_if(~is_blank(c) & conv(c).isNull()).alias(f"{name}__failed")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("total").alias("total"),
                 F.col(f"{name}__blank").alias("blank"), F.col(f"{name}__converted").alias("converted"),
                 F.col(f"{name}__failed").alias("failed"))
        for name in converters]))
    return one.select(rows.alias("_r")).select("_r.*")
