"""Message-log codecs: JSON and binary frames, in the shape of a topic log.

A log is a DataFrame with ``topic, partition, offset, key, value, timestamp``
(the shape of Spark's Kafka source), so the same code decodes a live topic
or files of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_json_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """``key`` (UTF-8 of ``key_col``) and ``value`` (UTF-8 JSON of the whole row)."""
    key = F.encode(F.col(key_col), "UTF-8") if key_col else F.lit(None).cast("binary")
    value = F.encode(F.to_json(F.struct(*[F.col(c) for c in df.columns])), "UTF-8")
    return df.select(key.alias("key"), value.alias("value"))


def utf8_text(value: Column) -> Column:
    """Binary as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_kind_is(variant: Column, path: str, kind: str) -> Column:
    """Whether the JSON value at ``path`` is of ``kind``: string, number or integer."""
    t = F.schema_of_variant(F.variant_get(variant, path, "variant"))
    if kind == "string":
        return t == "STRING"
    if kind == "integer":
        return t.isin(*_INTEGER_TYPES)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def json_is_absent(variant: Column, path: str) -> Column:
    """Whether ``path`` is missing or holds JSON null."""
    t = F.schema_of_variant(F.variant_get(variant, path, "variant"))
    return t.isNull() | (t == "VOID")


_SPARK_TYPE = {"string": "string", "number": "double", "integer": "bigint"}


def has_fields(variant: Column, fields: dict[str, tuple[str, bool]]) -> Column:
    """Whether a JSON value is an object with all required ``fields`` and no optional one of another kind."""
    ok = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    for name, (kind, required) in fields.items():
        path = f"$.{name}"
        good = json_kind_is(variant, path, kind)
        if not required:
            good = good | json_is_absent(variant, path)
        ok = ok & F.coalesce(good, F.lit(False))
    return ok


def field_values(variant: Column, fields: dict[str, tuple[str, bool]]) -> list[Column]:
    """The ``fields`` of a JSON object as typed columns."""
    return [F.try_variant_get(variant, f"$.{n}", _SPARK_TYPE[k]).alias(n) for n, (k, _) in fields.items()]


def decode_json_messages(log: DataFrame, fields: dict[str, tuple[str, bool]]
                         ) -> tuple[DataFrame, DataFrame]:
    """Decode JSON object values into typed columns; return (accepted, rejects).

    ``fields`` maps a field name to ``(kind, required)`` with kind 'string',
    'number' or 'integer'. A value is accepted when it is valid UTF-8 JSON for
    an object whose required fields have their kind and whose optional fields
    are absent, null or of their kind. Unknown fields are ignored. Rejects keep
    partition, offset and the raw value.
    """
    v = F.try_parse_json(utf8_text(F.col("value")))
    parsed = log.withColumn("_v", v)
    tagged = parsed.withColumn("_ok", has_fields(F.col("_v"), fields))
    accepted = tagged.where("_ok").select("partition", "offset", *field_values(F.col("_v"), fields))
    rejects = tagged.where(~F.col("_ok")).select("partition", "offset", "value")
    return accepted, rejects


def typed_or_null(variant: Column, name: str, kind: str) -> Column:
    """The field as its Spark type when it has ``kind``, else null."""
    path = f"$.{name}"
    return F.when(json_kind_is(variant, path, kind),
                  F.try_variant_get(variant, path, _SPARK_TYPE[kind]))


def decode_frames(log: DataFrame) -> DataFrame:
    """Decode frames of a signed big-endian 4-byte id, 4-byte length and UTF-8 name.

    Null values give status 'null'; values under 8 bytes, or whose length runs
    past the value, give 'rejected'; otherwise 'ok' with the decoded fields.
    A name that is not valid UTF-8 has its faulty bytes replaced by U+FFFD.
    """
    v = F.col("value")
    size = F.octet_length(v)

    def int32(offset):
        u = F.conv(F.hex(F.substring(v, offset, 4)), 16, 10).cast("long")
        return F.when(u >= (1 << 31), u - (1 << 32)).otherwise(u)

    ident, length = int32(1), int32(5)
    status = (F.when(v.isNull(), "null").when(size < 8, "rejected")
              .when((length < 0) | (length > size - 8), "rejected").otherwise("ok"))
    name = F.when(length == 0, F.lit("")).otherwise(
        F.make_valid_utf8(F.substring(v, 9, length.cast("int")).cast("string")))
    return log.select("partition", "offset",
                      F.when(status == "ok", ident.cast("int")).alias("customer_id"),
                      F.when(status == "ok", name).alias("name"), status.alias("status"))


def encode_frames(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Inverse of :func:`decode_frames`; a null name is written as empty."""
    name = F.encode(F.coalesce(F.col(name_col), F.lit("")), "UTF-8")
    ident = F.unhex(F.lpad(F.hex(F.col(id_col).cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    length = F.unhex(F.lpad(F.hex(F.octet_length(name).cast("long")), 8, "0"))
    return df.select(F.concat(ident, length, name).alias("value"))


def read_topic(spark, servers: str, topic: str | None = None, assign: str | None = None,
               committed_only: bool = True, stream: bool = True) -> DataFrame:
    """Read a Kafka topic from the earliest offset (needs the Kafka connector on the classpath).

    ``assign`` takes a JSON partition assignment instead of a subscription;
    ``committed_only`` reads only records of committed transactions.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", "earliest")
              .option("kafka.isolation.level", "read_committed" if committed_only else "read_uncommitted"))
    reader = reader.option("assign", assign) if assign else reader.option("subscribe", topic)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` rows to a Kafka topic; streams need a checkpoint folder."""
    rows = messages.select("key", "value")
    if messages.isStreaming:
        return (rows.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
