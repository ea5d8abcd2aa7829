"""User-defined function surface, each with a built-in expression twin.

Every function here exists in two forms that give the same result: one
registered for SQL (a SQL function, a pandas UDF or a Python table function)
and one built from Spark's own expressions for use in pipelines, where it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ------------------------------------------------------------- string hash

# Java's String.hashCode as SQL over an argument ``s``: h = 31 * h + c over the
# UTF-16 code units modulo 2^32, then read as a signed 32-bit int.
STRING_HASH_SQL = (
    "CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE CAST(pmod("
    "aggregate(sequence(0, octet_length(encode(s, 'UTF-16BE')) DIV 2 - 1), CAST(0 AS BIGINT), "
    "(acc, i) -> pmod(acc * 31 + CAST(conv(hex(substring(encode(s, 'UTF-16BE'), i * 2 + 1, 2)), 16, 10) "
    "AS BIGINT), 4294967296)) + 2147483648, 4294967296) - 2147483648 AS INT) END")


def string_hash_expr(col: str) -> Column:
    """Java's 32-bit string hash of column ``col`` as a built-in expression."""
    return F.expr(STRING_HASH_SQL.replace("s IS NULL", f"`{col}` IS NULL")
                  .replace("s = ''", f"`{col}` = ''").replace("encode(s,", f"encode(`{col}`,"))


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@F.pandas_udf(T.IntegerType())
def string_hash_udf(names: pd.Series) -> pd.Series:
    """Arrow-batched Python form, used to cross-check the SQL function."""
    return names.map(lambda s: None if s is None else _java_hash(s)).astype("Int32")


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> None:
    """Register ``name(s)`` for SQL as a SQL function over built-in expressions."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH_SQL}")


# ------------------------------------------------------- weighted average

def weighted_average_expr(value: Column, weight: Column) -> Column:
    """sum(value * weight) div sum(weight), rounding toward zero; null for zero weight."""
    num = F.sum(value.cast("decimal(38,0)") * weight.cast("decimal(38,0)"))
    den = F.sum(weight.cast("decimal(38,0)"))
    return F.call_function("div", num, F.nullif(den, F.lit(0).cast("decimal(38,0)")))


@F.pandas_udf(T.LongType())
def weighted_average_udaf(value: pd.Series, weight: pd.Series) -> int | None:
    """Grouped-aggregate pandas UDF form of :func:`weighted_average_expr`."""
    num = sum(int(v) * int(w) for v, w in zip(value, weight))
    den = int(weight.sum())
    if den == 0:
        return None
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def register_weighted_average(spark: SparkSession, name: str = "weighted_avg") -> None:
    spark.udf.register(name, weighted_average_udaf)


# ------------------------------------------------------------ split lateral

def split_lateral(df: DataFrame, id_col: str, text: str, delimiter: str) -> DataFrame:
    """Split ``text`` on every literal ``delimiter``: one row per piece, empties kept.

    Expressed as ``LATERAL VIEW posexplode(split(...))`` in SQL.
    """
    import re
    view = f"_split_src_{id(df)}"
    df.select(id_col, text).createOrReplaceTempView(view)
    pattern = re.escape(delimiter).replace("\\", "\\\\")
    return df.sparkSession.sql(
        f"SELECT {id_col}, CAST(piece_no AS INT) AS piece_no, word, CAST(char_length(word) AS INT) AS length "
        f"FROM {view} LATERAL VIEW posexplode(split({text}, '{pattern}', -1)) p AS piece_no, word")


# -------------------------------------------------------------- top values

def top_values(df: DataFrame, keys: list[str], value: str, n: int = 2) -> DataFrame:
    """The ``n`` largest values per key with rank 1..n; equal values take both ranks."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.select(*keys, value).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


# ------------------------------------------------------------- map batches

def map_batches(df: DataFrame, fn, schema, setup=None) -> DataFrame:
    """Apply ``fn(batch, state)`` to each Arrow batch of a partition.

    ``setup()`` runs once per partition (open a client, load a model) and its
    result is passed to every call; this is the partition-wise function with
    setup and teardown, executed with ``mapInPandas``.
    """
    def run(batches):
        state = setup() if setup else None
        try:
            for batch in batches:
                yield fn(batch, state)
        finally:
            close = getattr(state, "close", None)
            if callable(close):
                close()

    return df.mapInPandas(run, schema)
