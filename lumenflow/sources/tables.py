"""Loading the named tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames, so filters and projections applied later are
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The click-stream, payment, catalog and maintenance tables of this workload.
WORKLOAD_TABLES = (
    "page_views", "login_events", "order_events", "payment_events",
    "movie_catalog", "profile_docs", "profile_changes", "message_log",
    "consumer_commits", "counter_samples", "access_log", "action_rules",
)

# The warehouse tables (a TPC-H-like snowflake schema).
WAREHOUSE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def define_table(df: DataFrame, name: str, computed: dict | None = None) -> str:
    """Register ``df`` (batch or stream) as a named view, with extra computed columns, for SQL."""
    (df.withColumns(computed) if computed else df).createOrReplaceTempView(name)
    return name


def create_table_like(spark: SparkSession, name: str, like: DataFrame, location: str) -> str:
    """Create an empty stored Parquet table at ``location`` with the schema of ``like``."""
    spark.createDataFrame([], like.schema).write.parquet(location)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return name


def insert_into(df: DataFrame, table: str) -> None:
    """Append a query result to a stored table, matching columns by position."""
    df.write.insertInto(table)
