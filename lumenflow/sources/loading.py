"""Loading of raw records with a rejects output and a report of the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def load_records(rows: DataFrame, root: str, source: str) -> DataFrame:
    """Write the good and the rejected ``rows`` below ``root`` and count both, all in one pass.

    ``rows`` has ``record``, a struct that is null where a row can't be used,
    and ``raw``, the row as it came. Returns the records. See :func:`rejects`
    and :func:`report` for the rest.
    """
    seen, good = Observation(), F.col("record").isNotNull()
    marked = rows.select("record", F.when(~good, F.col("raw")).alias("raw"), good.alias("loaded"))
    counted = marked.observe(seen, F.count("*").alias("read"), F.count_if("loaded").alias("loaded"))
    counted.write.partitionBy("loaded").parquet(f"{root}/rows/{source}")
    spark, n = rows.sparkSession, seen.get
    spark.createDataFrame([(source, n["read"], n["loaded"], n["read"] - n["loaded"])], "source string, read long, loaded long, rejected long").coalesce(1).write.mode(
        "append").parquet(f"{root}/report")
    return spark.read.schema(marked.schema).parquet(f"{root}/rows/{source}").filter("loaded").select("record.*")


def rejects(rows: DataFrame, root: str, source: str) -> DataFrame:
    """``raw``: what the load of ``source`` rejected, unchanged; ``rows`` are those it was given."""
    schema = f"raw {rows.schema['raw'].dataType.simpleString()}, loaded boolean"
    return rows.sparkSession.read.schema(schema).parquet(f"{root}/rows/{source}").filter("not loaded").select("raw")


def report(rows: DataFrame, root: str) -> DataFrame:
    """Records ``read``, ``loaded`` and ``rejected`` by ``source``."""
    return rows.sparkSession.read.parquet(f"{root}/report")
