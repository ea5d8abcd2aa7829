"""Streaming jobs over the workload tables, each run over all available input.

Each job reads its table as a stream, keeps a checkpoint in a new folder
under the shared checkpoint root, and returns the sink's committed contents
as a DataFrame. Re-running a job from the same checkpoint resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import table_path
from lumenflow.streaming import jobs


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of catalog descriptions maintained by a streaming aggregation."""
    root = fresh_dir(spark, "stream_word_count")
    stream = jobs.table_stream(spark, table_path(data_dir, "movie_catalog"))
    jobs.streaming_word_count(stream, "description", f"{root}/out", f"{root}/checkpoint")
    return jobs.latest_counts(spark, f"{root}/out")


def views_to_rolling_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view stream written to rolling part files, read back from the folder."""
    root = fresh_dir(spark, "view_files")
    stream = jobs.table_stream(spark, table_path(data_dir, "page_views"))
    jobs.stream_to_files(stream, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def batched_view_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view stream delivered in committed groups of at most ten rows."""
    root = fresh_dir(spark, "view_delivery")
    stream = jobs.table_stream(spark, table_path(data_dir, "page_views"))
    jobs.batched_delivery(stream, f"{root}/target", f"{root}/checkpoint")
    return jobs.committed_batches(spark, f"{root}/target").drop("batch_id")


def hot_urls_top_two_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming form of the sliding-window hot URLs, appended as windows close.

    Windows still open when the input ends are not emitted by an append-mode
    stream; a later run from the same checkpoint emits them once the
    watermark passes.
    """
    root = fresh_dir(spark, "hot_urls_stream")
    stream = jobs.table_stream(spark, table_path(data_dir, "page_views"))
    jobs.hot_urls_stream(stream, f"{root}/out", f"{root}/checkpoint")
    return jobs.committed_batches(spark, f"{root}/out").drop("batch_id")


def dedupe_messages_stream(spark: SparkSession, data_dir: str, horizon: str = "1 hour") -> DataFrame:
    """Streaming de-duplication of order messages by message id, state bounded by ``horizon``.

    The stream keeps the first occurrence to arrive; retries repeat the same
    content, so only the (partition, offset) kept can differ from the batch
    job, which keeps the smallest.
    """
    from lumenflow.sources import messages
    root = fresh_dir(spark, "dedupe_stream")
    log = jobs.table_stream(spark, table_path(data_dir, "message_log")).where(F.col("topic") == "order-json")

    def typed(s: DataFrame) -> DataFrame:
        return s.select("message_id", "partition", "offset",
                        messages.typed_or_null(F.col("_v"), "order_id", "string").alias("order_id"),
                        messages.typed_or_null(F.col("_v"), "amount", "number").alias("amount"),
                        messages.typed_or_null(F.col("_v"), "ts", "integer").alias("ts"))

    parsed = log.withColumn("_v", F.try_parse_json(messages.utf8_text(F.col("value"))))
    ids = parsed.where(F.coalesce(messages.json_kind_is(F.col("_v"), "$.message_id", "string"), F.lit(False))) \
        .withColumn("message_id", F.variant_get("_v", "$.message_id", "string"))
    jobs.dedupe_stream(ids, "message_id", "timestamp", horizon, f"{root}/out", f"{root}/checkpoint", typed)
    return spark.read.parquet(f"{root}/out")


def _committed_tables(spark: SparkSession, data_dir: str, kind: str, *tables: str) -> str:
    """Commit the rows of ``tables``, read as streams, to a new data folder, whose path is returned.

    These streams keep no state and have no watermark, so no row comes too
    late for them, in however many batches the input arrives.
    """
    root = fresh_dir(spark, kind)
    for table in tables:
        jobs.stream_to_files(jobs.table_stream(spark, table_path(data_dir, table)), table_path(root, table),
                             f"{root}/{table}_checkpoint")
    return root


def hourly_top_two_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly top two users, counted over all views that the stream has committed."""
    from lumenflow.plans import clickstream
    return clickstream.hourly_top_two_users(spark, _committed_tables(spark, data_dir, "hourly_top_users", "page_views"))


def global_top_two_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two users by views, counted over all views that the stream has committed."""
    from lumenflow.plans import clickstream
    return clickstream.global_top_two_users(spark, _committed_tables(spark, data_dir, "global_top_users", "page_views"))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages decoded from the log read as a stream; rejects go to their own table."""
    from lumenflow.plans.messages import ORDER_MESSAGE_FIELDS, ORDER_TOPIC
    from lumenflow.sources import messages
    root = fresh_dir(spark, "order_messages")
    log = jobs.table_stream(spark, table_path(data_dir, "message_log")).where(F.col("topic") == ORDER_TOPIC)
    jobs.split_outputs(log, {
        "accepted": lambda b: messages.decode_json_messages(b, ORDER_MESSAGE_FIELDS)[0],
        "rejects": lambda b: messages.decode_json_messages(b, ORDER_MESSAGE_FIELDS)[1],
    }, root, f"{root}/checkpoint")
    return jobs.committed_batches(spark, f"{root}/accepted").drop("batch_id")


def order_click_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order creations joined with the user's views 5 s before to 10 s after, over all committed rows of two streams."""
    from lumenflow.plans import events
    root = _committed_tables(spark, data_dir, "order_clicks", "order_events", "page_views")
    return events.order_click_interval_join(spark, root)


def login_fail_triples_stream(spark: SparkSession, data_dir: str, delay: str = "3 seconds") -> DataFrame:
    """Failure triples detected from the login stream with a 3-second watermark.

    Events are released per user in event-time order once the watermark has
    passed them. Rows later than the watermark are dropped, and the events
    the final watermark has not yet passed wait in state for the next run,
    so this is the live form, not a replacement for the batch job.
    """
    from lumenflow.streaming import state
    root = fresh_dir(spark, "login_triples")
    alerts = state.failure_runs_stream(jobs.table_stream(spark, table_path(data_dir, "login_events")), delay)
    jobs.run_available(alerts.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append"),
                       f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def late_tolerant_url_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL window counts from the view stream with late corrections; too-late rows to a side table.

    Each micro-batch commits its updated counts and its too-late rows; the
    current counts are the newest committed version of each (url, window).
    The watermark moves per micro-batch, so rows received in the same batch
    share one watermark.
    """
    from lumenflow.streaming import state
    root = fresh_dir(spark, "late_url_counts")
    views = jobs.table_stream(spark, table_path(data_dir, "page_views"))
    tagged = state.late_tolerant_counts_stream(views)
    jobs.split_outputs(tagged, {
        "counts": lambda b: b.where(F.col("kind") == "count").select("url", "window_start_ms", "cnt", "late_rows"),
        "too_late": lambda b: b.where(F.col("kind") == "too_late").select(
            "view_id", "user_name", "url", "ts_ms", "received_ms"),
    }, root, f"{root}/checkpoint")
    latest = jobs.latest_rows(spark, f"{root}/counts", ["url", "window_start_ms"])
    return latest.select("url", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis(F.col("window_start_ms") + 10_000).alias("window_end"), "cnt", "late_rows")


def keyed_user_profile_stream(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    """Per view, the user's previous view within an hour, running counts and first url, from keyed state.

    Views are released per user once the watermark passes them; views the
    final watermark has not passed wait in state for the next run.
    """
    from lumenflow.streaming import state
    root = fresh_dir(spark, "keyed_profiles")
    out = state.keyed_profiles_stream(jobs.table_stream(spark, table_path(data_dir, "page_views")), delay)
    jobs.run_available(out.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append"),
                       f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def order_pay_timeout_stream(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    """Each created order's first payment within 15 minutes, or a timeout, from the order stream.

    A result is emitted once the watermark passes the order's deadline;
    orders whose deadline the final watermark has not passed wait in state.
    """
    from lumenflow.streaming import state
    root = fresh_dir(spark, "order_timeouts")
    out = state.order_timeouts_stream(jobs.table_stream(spark, table_path(data_dir, "order_events")), delay)
    jobs.run_available(out.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append"),
                       f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def payment_reconciliation_stream(spark: SparkSession, data_dir: str, delay: str = "2 hours",
                                  wait_ms: int = 5000) -> DataFrame:
    """Payment reconciliation from the notice stream: the result of each order whose wait has passed.

    Both sides of an order are merged from all committed notices, so a side
    that arrives days after the other still corrects the result. An order
    waits until the newest notice is ``delay`` and ``wait_ms`` past its first.
    """
    from lumenflow.plans import events
    root = _committed_tables(spark, data_dir, "reconciliation", "payment_events")
    newest = events.payments(spark, root).agg(F.timestamp_millis(F.max("ts_ms")).alias("_newest"))
    results = events.payment_reconciliation(spark, root, wait_ms)
    due = F.timestamp_millis(F.least("app_ts", "third_party_ts") + wait_ms) + F.expr(f"INTERVAL '{delay}'")
    return results.join(F.broadcast(newest), due <= F.col("_newest")).drop("_newest")
