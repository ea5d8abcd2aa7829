"""Jobs over the message log (``message_log``) and consumer offsets (``consumer_commits``).

The log has the shape of a topic read by Spark's Kafka source; topic
``order-json`` carries JSON order messages and ``customer-frames`` binary
customer frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.operators import layout
from lumenflow.sources import files, loading, messages
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table

ORDER_TOPIC = "order-json"
FRAME_TOPIC = "customer-frames"

# Fields of an order message: (JSON kind, required).
ORDER_MESSAGE_FIELDS = {
    "message_id": ("string", True),
    "order_id": ("string", True),
    "amount": ("number", True),
    "ts": ("integer", False),
}


def topic_rows(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log").where(F.col("topic") == topic)


def decode_order_messages_with_rejects(spark: SparkSession, data_dir: str):
    return messages.decode_json_messages(topic_rows(spark, data_dir, ORDER_TOPIC), ORDER_MESSAGE_FIELDS)


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order messages; malformed or mistyped ones go to the rejects output."""
    accepted, _ = decode_order_messages_with_rejects(spark, data_dir)
    return accepted


DECODE_ORDER_MESSAGES_SQL = """
WITH j AS (SELECT partition, "offset", try_cast(try(decode(value)) AS JSON) AS v FROM message_log
           WHERE topic = 'order-json')
SELECT partition, "offset", v->>'$.message_id' AS message_id, v->>'$.order_id' AS order_id,
       CAST(v->>'$.amount' AS DOUBLE) AS amount, CAST(v->>'$.ts' AS BIGINT) AS ts
FROM j WHERE json_type(v) = 'OBJECT'
  AND json_type(v, '$.message_id') = 'VARCHAR' AND json_type(v, '$.order_id') = 'VARCHAR'
  AND json_type(v, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND (json_type(v, '$.ts') IS NULL OR json_type(v, '$.ts') IN ('NULL', 'UBIGINT', 'BIGINT'))
"""


def dedupe_retried_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retried order message once: the occurrence with the smallest (partition, offset)."""
    rows = topic_rows(spark, data_dir, ORDER_TOPIC).withColumn(
        "_v", F.try_parse_json(messages.utf8_text(F.col("value"))))
    with_id = rows.where(F.coalesce(messages.json_kind_is(F.col("_v"), "$.message_id", "string"),
                                    F.lit(False)))
    typed = with_id.select(
        F.variant_get("_v", "$.message_id", "string").alias("message_id"), "partition", "offset",
        messages.typed_or_null(F.col("_v"), "order_id", "string").alias("order_id"),
        messages.typed_or_null(F.col("_v"), "amount", "number").alias("amount"),
        messages.typed_or_null(F.col("_v"), "ts", "integer").alias("ts"))
    cols = ["partition", "offset", "order_id", "amount", "ts"]
    first = typed.groupBy("message_id").agg(
        F.min_by(F.struct(*cols), F.struct("partition", "offset")).alias("_m"))
    return first.select("message_id", *[F.col(f"_m.{c}").alias(c) for c in cols])


DEDUPE_RETRIED_MESSAGES_SQL = """
WITH j AS (SELECT partition, "offset", try_cast(try(decode(value)) AS JSON) AS v FROM message_log
           WHERE topic = 'order-json'),
k AS (SELECT v->>'$.message_id' AS message_id, partition, "offset",
             CASE WHEN json_type(v, '$.order_id') = 'VARCHAR' THEN v->>'$.order_id' END AS order_id,
             CASE WHEN json_type(v, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(v->>'$.amount' AS DOUBLE) END AS amount,
             CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN CAST(v->>'$.ts' AS BIGINT) END AS ts
      FROM j WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.message_id') = 'VARCHAR')
SELECT message_id, partition, "offset", order_id, amount, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY partition, "offset") AS rn FROM k) WHERE rn = 1
"""


def decode_customer_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_frames(topic_rows(spark, data_dir, FRAME_TOPIC))


def release_due_messages(spark: SparkSession, data_dir: str,
                         as_of: str = "2024-06-05T00:00:00Z", delay_s: int = 5) -> DataFrame:
    """Order messages whose hold of ``delay_s`` after their timestamp has ended by ``as_of``."""
    rows = topic_rows(spark, data_dir, ORDER_TOPIC)
    due = F.col("timestamp") + F.make_dt_interval(secs=F.lit(delay_s))
    return (rows.withColumn("due_time", due)
            .where(F.col("due_time") <= F.to_timestamp(F.lit(as_of)))
            .select("topic", "partition", "offset", "value", "due_time"))


RELEASE_DUE_MESSAGES_SQL = """
SELECT topic, partition, "offset", value, timestamp + INTERVAL 5 SECOND AS due_time FROM message_log
WHERE topic = 'order-json' AND timestamp + INTERVAL 5 SECOND <= TIMESTAMPTZ '2024-06-05 00:00:00+00'
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: log end offset, latest committed offset and their gap."""
    log = read_table(spark, data_dir, "message_log")
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    commits = read_table(spark, data_dir, "consumer_commits")
    latest = (commits.groupBy("group_id", "topic", "partition")
              .agg(F.max(F.struct("commit_time", "committed_offset")).alias("_c"))
              .select("group_id", "topic", "partition",
                      F.col("_c.committed_offset").alias("committed_offset")))
    return (latest.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "end_offset", "committed_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


CONSUMER_LAG_SQL = """
WITH e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM message_log GROUP BY ALL),
c AS (SELECT group_id, topic, partition, committed_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                     ORDER BY commit_time DESC, committed_offset DESC NULLS LAST) AS rn
        FROM consumer_commits) WHERE rn = 1)
SELECT group_id, topic, partition, end_offset, committed_offset, end_offset - committed_offset AS lag
FROM c LEFT JOIN e USING (topic, partition)
"""


def _tag(b):
    return bytearray(b"\x00") if b is None else bytearray(b"\x01" + bytes(b))


def _untag(b):
    b = bytes(b)
    return None if b[:1] == b"\x00" else b[1:]


def save_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write (key, value) binary pairs to a Hadoop SequenceFile of BytesWritable.

    Each side carries a one-byte presence tag so null keys and values survive
    the round trip.
    """
    df.select(key, value).rdd.map(lambda r: (_tag(r[0]), _tag(r[1]))).saveAsSequenceFile(path)


def load_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.BytesWritable",
                                            "org.apache.hadoop.io.BytesWritable")
    schema = T.StructType([T.StructField(key, T.BinaryType()), T.StructField(value, T.BinaryType())])
    return spark.createDataFrame(pairs.map(lambda kv: (_untag(kv[0]), _untag(kv[1]))), schema)


def message_sequence_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of every log (key, value) pair through a SequenceFile."""
    path = fresh_dir(spark, "message_pairs")
    save_sequence_file(read_table(spark, data_dir, "message_log"), "key", "value", path)
    return load_sequence_file(spark, path)


MESSAGE_SEQUENCE_FILE_SQL = "SELECT key, value FROM message_log"


def decode_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages that fail decoding: malformed, missing or mistyped fields, null values."""
    _, rejects = decode_order_messages_with_rejects(spark, data_dir)
    return rejects


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and largest offset of each partition of the message log, and the offsets' sum per topic."""
    return layout.partition_profile(read_table(spark, data_dir, "message_log"), "topic", "partition", "offset")


PARTITION_PROFILE_SQL = """
SELECT topic, partition, count(*) AS row_count, max("offset") AS max_offset,
       CAST(sum(max("offset")) OVER (PARTITION BY topic) AS BIGINT) AS max_sum
FROM message_log GROUP BY topic, partition
"""


def load_order_files(spark: SparkSession, csv_path: str, json_path: str, root: str) -> DataFrame:
    """Order records from headerless CSV files and JSON-lines files as one typed table.

    Below ``root`` lie the records, the rejected lines and a report of the
    run (see ``sources.loading``), by format.
    """
    kinds = "user_id string, order_id string, event_type string, ts_ms long, broken string"
    rows = (spark.read.schema(kinds).option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("nullValue", "\0")
            .option("columnNameOfCorruptRecord", "broken").csv(csv_path))
    good = F.struct("order_id", "user_id", "event_type", F.lit(None).cast("double").alias("amount"), "ts_ms")
    csv = loading.load_records(rows.select(F.when(F.col("broken").isNull(), good).alias("record"), F.col("broken").alias("raw")), root, "csv")

    lines = files.read_text(spark, json_path).withColumn("_v", F.try_parse_json(messages.utf8_text(F.col("value"))))
    values = F.struct(*messages.field_values(F.col("_v"), ORDER_MESSAGE_FIELDS))
    fits = messages.has_fields(F.col("_v"), ORDER_MESSAGE_FIELDS)
    json = loading.load_records(lines.select(F.when(fits, values).alias("record"), F.col("value").alias("raw")), root, "json")
    return csv.withColumn("format", F.lit("csv")).unionByName(
        json.select("order_id", "amount", F.col("ts").alias("ts_ms"), F.lit("json").alias("format")), allowMissingColumns=True
    ).select("format", "order_id", "user_id", "event_type", "amount", "ts_ms")
