"""Jobs that follow orders through their events, payments and the views before them.

Tables: ``order_events``, ``payment_events`` and ``page_views``. Identical
rows count once, and rows count however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenflow.operators.ordered import time_bucket
from lumenflow.operators.sequences import HOUR_MS, normalized
from lumenflow.operators.state_machine import track_transitions
from lumenflow.plans import events
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table, table_path
from lumenflow.streaming import jobs
from lumenflow.streaming.joins import interval_join_any_time
from lumenflow.streaming.keyed_store import KeyedStore

# Orders that are paid after a change.
PAID_AFTER_CHANGE = [
    ("Initial", "create", "Created"), ("Created", "modify", "Changed"), ("Changed", "modify", "Changed"),
    ("Changed", "pay", "Matched"), ("Created", "pay", "Terminal"),
]


def order_state_machine(spark: SparkSession, data_dir: str, transitions: DataFrame | None = None) -> DataFrame:
    """The state of each order after each of its events, with an alert where the machine matches."""
    if transitions is None:
        transitions = spark.createDataFrame(PAID_AFTER_CHANGE, "state string, event string, next_state string")
    rows = events.orders(spark, data_dir).distinct().withColumn("event", normalized("event_type"))
    tracked = track_transitions(rows, transitions, "order_id", "ts_ms", ["received_ms", "event_type", "user_id"], "event")
    return tracked.select("order_id", "ts_ms", F.col("event").alias("event_type"), "state", "alert")


ORDER_STATE_MACHINE_SQL = """
WITH RECURSIVE e AS (
    SELECT order_id, ts_ms, lower(trim(event_type)) AS event_type,
           row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, received_ms, event_type, user_id) AS n
    FROM (SELECT DISTINCT * FROM order_events)),
s AS (
    SELECT order_id, 0::BIGINT AS n, NULL::BIGINT AS ts_ms, NULL::VARCHAR AS event_type, 'Initial' AS state, false AS alert FROM e WHERE n = 1
    UNION ALL
    SELECT e.order_id, e.n, e.ts_ms, e.event_type,
           CASE WHEN s.state = 'Initial' AND e.event_type = 'create' THEN 'Created'
                WHEN s.state IN ('Created', 'Changed') AND e.event_type = 'modify' THEN 'Changed'
                WHEN s.state = 'Changed' AND e.event_type = 'pay' THEN 'Changed' ELSE 'Initial' END,
           s.state = 'Changed' AND e.event_type = 'pay'
    FROM s JOIN e ON e.order_id = s.order_id AND e.n = s.n + 1)
SELECT order_id, ts_ms, event_type, state, alert FROM s WHERE n > 0
"""


# ------------------------------------------------------------------ ledger

_LEDGER = ("order_id string, create_ts long, modify_count long, pay_ts long, app_ts long, third_party_ts long, "
           "latest struct<ts_ms: long, received_ms: long, status: string>")


def _ledger_rows(rows: DataFrame) -> DataFrame:
    """What each new row adds to its order's ledger row."""
    at = lambda column, value: F.min(F.when(F.col(column) == value, F.col("ts_ms")))
    third = F.col("source") == "third-party"
    return rows.groupBy("order_id").agg(
        at("event", "create").alias("create_ts"), F.count_if(F.coalesce(F.col("event") == "modify", F.lit(False))).alias("modify_count"),
        at("event", "pay").alias("pay_ts"), at("source", "app").alias("app_ts"), at("source", "third-party").alias("third_party_ts"),
        F.max(F.when(third, F.struct("ts_ms", "received_ms", "status"))).alias("latest"))


def _merged_ledger(held: DataFrame, new: DataFrame) -> DataFrame:
    return held.unionByName(new).groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"), F.sum("modify_count").alias("modify_count"), F.min("pay_ts").alias("pay_ts"),
        F.min("app_ts").alias("app_ts"), F.min("third_party_ts").alias("third_party_ts"), F.max("latest").alias("latest"))


def keep_order_ledger(spark: SparkSession, data_dir: str, root: str, buckets: int = 16, files_per_batch: int | None = None) -> DataFrame:
    """Bring the ledger below ``root`` up to date with all rows of both streams, and return it.

    The rows seen so far are a stored table as well, so a row that is
    delivered again, days later or after a restart, changes nothing.
    """
    seen = KeyedStore(spark, f"{root}/seen", "order_id", "order_id string, row_hash binary", buckets)
    ledger = KeyedStore(spark, f"{root}/ledger", "order_id", _LEDGER, buckets)
    streams = [jobs.table_stream(spark, table_path(data_dir, name), files_per_batch) for name in ("order_events", "payment_events")]
    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    names = sorted(both.columns)

    def update(batch: DataFrame, batch_id: int) -> None:
        row_hash = F.unhex(F.sha2(F.to_json(F.struct(*names)), 256))
        rows = batch.distinct().withColumns({"row_hash": row_hash, "event": normalized("event_type")})
        jobs.commit_batch(rows.join(seen.read(before=batch_id), ["order_id", "row_hash"], "left_anti"), f"{root}/new_rows", batch_id)
        new = spark.read.schema(rows.schema).parquet(f"{root}/new_rows/batch_id={batch_id}")
        seen.update(batch_id, new.select("order_id", "row_hash"), lambda held, more: held.unionByName(more))
        ledger.update(batch_id, _ledger_rows(new), _merged_ledger)

    jobs.run_available(both.writeStream.foreachBatch(update), f"{root}/checkpoint")
    return ledger.read().select("order_id", "create_ts", "modify_count", "pay_ts", "app_ts", "third_party_ts",
                                F.col("latest.status").alias("third_party_status"))


def live_order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order, from its events and payment notices."""
    return keep_order_ledger(spark, data_dir, fresh_dir(spark, "order_ledger"))


LIVE_ORDER_LEDGER_SQL = """
WITH o AS (SELECT order_id, min(ts_ms) FILTER (lower(trim(event_type)) = 'create') AS create_ts,
                  count(*) FILTER (lower(trim(event_type)) = 'modify') AS modify_count,
                  min(ts_ms) FILTER (lower(trim(event_type)) = 'pay') AS pay_ts
           FROM (SELECT DISTINCT * FROM order_events) GROUP BY 1),
p AS (SELECT order_id, min(ts_ms) FILTER (source = 'app') AS app_ts, min(ts_ms) FILTER (source = 'third-party') AS third_party_ts
      FROM payment_events GROUP BY 1),
s AS (SELECT DISTINCT ON (order_id) order_id, status FROM payment_events WHERE source = 'third-party'
      ORDER BY order_id, ts_ms DESC, received_ms DESC, status DESC NULLS LAST)
SELECT order_id, create_ts, coalesce(modify_count, 0) AS modify_count, pay_ts, app_ts, third_party_ts, status AS third_party_status
FROM o FULL JOIN p USING (order_id) LEFT JOIN s USING (order_id)
"""


# -------------------------------------------------------------- stream join

def join_order_payments(spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Order events with the payment notices from 5 s before to 10 s after them; goes on from what ``root`` holds."""
    orders, payments = (jobs.table_stream(spark, table_path(data_dir, name), files_per_batch) for name in ("order_events", "payment_events"))
    pairs = interval_join_any_time(orders, payments, "order_id", "ts_ms", -5000, 10_000, root)
    window = lambda side: F.floor(F.col(f"{side}.ts_ms") / 5000)
    return pairs.select("left.order_id", "left.event_type", F.col("left.ts_ms").alias("order_ts"), "right.source", "right.status",
                        F.col("right.ts_ms").alias("payment_ts"), (window("left") == window("right")).alias("same_window"))


def order_payment_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and payment notices joined as two streams, over all rows."""
    return join_order_payments(spark, data_dir, fresh_dir(spark, "order_payment_join"))


ORDER_PAYMENT_STREAM_JOIN_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_events), p AS (SELECT DISTINCT * FROM payment_events)
SELECT o.order_id, o.event_type, o.ts_ms AS order_ts, p.source, p.status, p.ts_ms AS payment_ts,
       o.ts_ms // 5000 = p.ts_ms // 5000 AS same_window
FROM o JOIN p ON o.order_id = p.order_id AND p.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


# -------------------------------------------------------------- attribution

def latest_before(rows: DataFrame, others: DataFrame, key: str, ts: str, order: str, value: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """``rows`` with ``found``: whether ``others`` has a row of their ``key`` at or before ``ts``, and the latest one's ``value``.

    Both tables have ``key`` and ``ts``; of equal times the greatest ``order``
    is the latest. A key's rows are compared within time buckets. The last
    value of a bucket is carried on to all later ones, so nothing is too old
    to be found and a busy key is spread over many tasks.
    """
    latest = F.struct(F.col(ts), F.col(order), F.col(value).alias("value"))
    bucket = time_bucket(ts, bucket_ms).alias("_bucket")
    both = rows.select(key, ts, bucket, F.struct(*rows.columns).alias("_row")).unionByName(
        others.select(key, ts, bucket, latest.alias("_other")), allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "_bucket").agg(F.max("_other").alias("_last")).withColumn("_carried", F.max("_last").over(earlier))
    # With the default range frame, rows of the same time see each other.
    inside = F.max("_other").over(Window.partitionBy(key, "_bucket").orderBy(ts))
    seen = both.withColumn("_inside", inside).filter("_row is not null").join(carried.select(key, "_bucket", "_carried"), [key, "_bucket"])
    best = F.coalesce("_inside", "_carried")
    return seen.select("_row.*", best.isNotNull().alias("found"), best["value"].alias(value))


def order_attribution_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL its views, and the orders whose user saw it last before ordering."""
    views = read_table(spark, data_dir, "page_views").dropDuplicates(["view_id"]).select(F.col("user_name").alias("user_id"), "url", "ts_ms", "view_id")
    orders = events.order_pay_timeout(spark, data_dir).select("user_id", F.col("create_ts").alias("ts_ms"), "result")
    credited = latest_before(orders, views.filter("user_id is not null"), "user_id", "ts_ms", "view_id", "url").filter("found")
    one = F.lit(1).cast("long")
    rows = views.select("url", one.alias("views")).unionByName(
        credited.select("url", one.alias("orders"), (F.col("result") == "paid").cast("long").alias("paid_orders")), allowMissingColumns=True)
    return rows.groupBy("url").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("views", "orders", "paid_orders")])


ORDER_ATTRIBUTION_BY_URL_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views),
e AS (SELECT *, lower(trim(event_type)) AS t FROM order_events),
c AS (SELECT DISTINCT ON (order_id) order_id, user_id, ts_ms AS create_ts FROM e WHERE t = 'create' ORDER BY order_id, ts_ms, user_id),
o AS (SELECT c.*, EXISTS (SELECT 1 FROM e WHERE t = 'pay' AND e.order_id = c.order_id AND ts_ms >= create_ts AND ts_ms < create_ts + 900000) AS paid FROM c),
a AS (SELECT order_id, paid, arg_max(struct_pack(u := url), (v.ts_ms, view_id)).u AS url
      FROM o JOIN v ON v.user_name = o.user_id AND v.ts_ms <= create_ts GROUP BY ALL),
n AS (SELECT url, count(*) AS views FROM v GROUP BY 1),
m AS (SELECT url, count(*) AS orders, count(*) FILTER (paid) AS paid_orders FROM a GROUP BY 1)
SELECT n.url, views, coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders
FROM n LEFT JOIN m ON n.url IS NOT DISTINCT FROM m.url
"""
