"""Streaming jobs: restarts from a checkpoint neither lose nor repeat rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumenflow.sources.paths import fresh_dir
from lumenflow.streaming import jobs

SCHEMA = "view_id long, user_name string, url string, ts_ms long, received_ms long"


def write_part(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def views(n0, n1):
    return [(i, f"u{i % 3}", f"/p{i % 4}", 1_717_372_800_000 + i * 1000, 1_717_372_800_000 + i * 1000 + 5)
            for i in range(n0, n1)]


def test_word_count_resumes_without_double_counting(spark):
    root = fresh_dir(spark, "test_wc")
    src = f"{root}/src"
    spark.createDataFrame([("a b a",)], "description string").write.parquet(src)
    stream = jobs.table_stream(spark, src)
    jobs.streaming_word_count(stream, "description", f"{root}/out", f"{root}/ck")
    spark.createDataFrame([("b  c",)], "description string").write.mode("append").parquet(src)
    jobs.streaming_word_count(jobs.table_stream(spark, src), "description", f"{root}/out", f"{root}/ck")
    jobs.streaming_word_count(jobs.table_stream(spark, src), "description", f"{root}/out", f"{root}/ck")
    got = {r.word: r.cnt for r in jobs.latest_counts(spark, f"{root}/out").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_file_sink_is_exactly_once_across_restarts(spark):
    root = fresh_dir(spark, "test_files")
    src = f"{root}/src"
    write_part(spark, src, views(0, 50) + views(10, 12))
    jobs.stream_to_files(jobs.table_stream(spark, src), f"{root}/out", f"{root}/ck", max_records_per_file=7)
    write_part(spark, src, views(50, 80))
    jobs.stream_to_files(jobs.table_stream(spark, src), f"{root}/out", f"{root}/ck", max_records_per_file=7)
    jobs.stream_to_files(jobs.table_stream(spark, src), f"{root}/out", f"{root}/ck", max_records_per_file=7)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == sorted(views(0, 50) + views(10, 12) + views(50, 80))
    files = spark.read.parquet(f"{root}/out").select(F.input_file_name()).distinct().count()
    assert files >= 80 // 7


def test_batched_delivery_groups_of_at_most_ten(spark):
    root = fresh_dir(spark, "test_batches")
    src = f"{root}/src"
    write_part(spark, src, views(0, 33))
    jobs.batched_delivery(jobs.table_stream(spark, src), f"{root}/t", f"{root}/ck")
    write_part(spark, src, views(33, 41))
    jobs.batched_delivery(jobs.table_stream(spark, src), f"{root}/t", f"{root}/ck")
    out = jobs.committed_batches(spark, f"{root}/t")
    assert sorted(tuple(r) for r in out.drop("group_id", "batch_id").collect()) == sorted(views(0, 41))
    assert out.groupBy("group_id").count().agg(F.max("count")).first()[0] <= 10


def test_replayed_batch_is_committed_once(spark):
    root = fresh_dir(spark, "test_commit")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    jobs.commit_batch(df, f"{root}/t", 0)
    jobs.commit_batch(df, f"{root}/t", 0)
    assert jobs.committed_batches(spark, f"{root}/t").count() == 2


def test_hot_urls_stream_equals_batch_for_closed_windows(spark, sf001):
    from lumenflow.plans import clickstream, streams
    streamed = streams.hot_urls_top_two_stream(spark, sf001)
    batch = clickstream.hot_urls_top_two_sliding(spark, sf001)
    closed = batch.join(streamed.select("window_start").distinct(), "window_start", "left_semi")
    assert streamed.count() > 0
    assert sorted(streamed.collect()) == sorted(closed.select(*streamed.columns).collect())


def test_dedupe_stream_processes_each_message_once(spark, sf001):
    from lumenflow.plans import messages, streams
    streamed = streams.dedupe_messages_stream(spark, sf001)
    batch = messages.dedupe_retried_messages(spark, sf001)
    assert streamed.count() == streamed.select("message_id").distinct().count()
    assert sorted(r.message_id for r in streamed.collect()) == sorted(r.message_id for r in batch.collect())
    content = ["message_id", "order_id", "amount", "ts"]
    assert sorted(streamed.select(*content).collect()) == sorted(batch.select(*content).collect())


def test_change_feed_equals_one_batch_and_replays_idempotently(spark):
    from lumenflow.operators import changes
    root = fresh_dir(spark, "test_feed")
    snap = spark.createDataFrame([("1", 1, "ann", 30)], "doc_id string, version long, username string, age long")
    snap.write.parquet(f"{root}/initial")
    schema = "seq long, op string, doc_id string, username string, age long, fields array<string>"
    first = [(1, "update", "1", None, 31, ["age"]), (2, "create", "2", "bob", 5, None)]
    second = [(3, "delete", "1", None, None, None), (4, "index", "1", "cy", 7, None), (5, "update", "2", "b", None, ["username"])]
    src = f"{root}/changes"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    jobs.apply_change_feed(jobs.table_stream(spark, src), f"{root}/initial", f"{root}/feed", f"{root}/ck",
                           changes.apply_changes)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        jobs.apply_change_feed(jobs.table_stream(spark, src), f"{root}/initial", f"{root}/feed", f"{root}/ck",
                               changes.apply_changes)
    fed = jobs.current_snapshot(spark, f"{root}/feed", f"{root}/initial")
    _, once = changes.apply_changes(snap, spark.createDataFrame(first + second, schema))
    assert sorted(fed.collect()) == sorted(once.select(*fed.columns).collect())


def test_failure_runs_stream_orders_by_event_time(spark):
    from lumenflow.streaming import state
    root = fresh_dir(spark, "test_login_stream")
    src = f"{root}/src"
    schema = "user_id string, ip string, event_type string, ts_ms long, received_ms long"
    # made-up login attempts: user_2's success at 6 s arrives after its later failures
    first = [("user_1", "ip1", "fail", 2000, 2000), ("user_1", "ip1", "fail", 3000, 3000),
             ("user_2", "ip2", "fail", 4000, 4000), ("user_1", "ip1", "fail", 5000, 5000),
             ("user_2", "ip2", "fail", 7000, 7000), ("user_2", "ip2", "fail", 8000, 8000),
             ("user_2", "ip2", "fail", 9000, 9000)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    out_dir, ck = f"{root}/out", f"{root}/ck"

    def run():
        alerts = state.failure_runs_stream(jobs.table_stream(spark, src), "10 seconds")
        jobs.run_available(alerts.writeStream.format("parquet").option("path", out_dir).outputMode("append"), ck)

    run()
    spark.createDataFrame([("user_2", "ip2", "success", 6000, 9000)], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    # a later event for each user moves the watermark past every earlier attempt
    spark.createDataFrame([("user_1", "ip1", "success", 60000, 60000), ("user_2", "ip2", "success", 60000, 60000)],
                          schema).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out_dir).collect())
    assert got == [("user_1", 2000, 3000, 5000, "ip1"), ("user_2", 7000, 8000, 9000, "ip2")]


def test_late_tolerant_stream_equals_batch_when_batches_are_arrival_groups(spark):
    from lumenflow.operators.late import late_window_counts
    from lumenflow.streaming import state
    root = fresh_dir(spark, "test_late")
    src = f"{root}/src"
    # made-up arrivals: each file is one arrival instant; later files carry late and too-late views
    groups = [
        [(1, "a", "/x", 100_000, 100_000), (2, "a", "/y", 101_000, 100_000)],
        [(3, "b", "/x", 130_000, 130_500)],
        [(4, "b", "/x", 105_000, 131_000), (5, "c", "/y", 60_000, 131_000)],
        [(6, "c", "/x", 200_000, 200_000)],
        [(7, "c", "/x", 131_000, 201_000), (8, None, "/x", 100_500, 201_000), (9, "d", None, 1_000, 201_000)],
    ]
    for g in groups:
        write_part(spark, src, g)
    tagged = state.late_tolerant_counts_stream(jobs.table_stream(spark, src, max_files_per_trigger=1))
    jobs.split_outputs(tagged, {
        "counts": lambda b: b.where(F.col("kind") == "count").select("url", "window_start_ms", "cnt", "late_rows"),
        "too_late": lambda b: b.where(F.col("kind") == "too_late").select("view_id"),
    }, f"{root}/out", f"{root}/ck")
    got = {(r.url, r.window_start_ms): (r.cnt, r.late_rows)
           for r in jobs.latest_rows(spark, f"{root}/out/counts", ["url", "window_start_ms"]).collect()}
    views = spark.read.parquet(src)
    counts, too_late = late_window_counts(views, "url", "ts_ms", "received_ms", 10_000, 2_000, 60_000)
    want = {(r.url, int(r.window_start.timestamp() * 1000)): (r.cnt, r.late_rows) for r in counts.collect()}
    assert got == want
    side = sorted(r.view_id for r in jobs.committed_batches(spark, f"{root}/out/too_late").collect())
    assert side == sorted(r.view_id for r in too_late.collect())


def test_keyed_profiles_stream_equals_batch_after_restarts(spark):
    from lumenflow.operators import analytic
    from lumenflow.streaming import state
    root = fresh_dir(spark, "test_profiles")
    src = f"{root}/src"
    rnd = __import__("random").Random(5)
    rows = [(i, rnd.choice(["a", "b", "hot", "hot"]), rnd.choice(["/x", "/y", None]),
             1_000_000 + rnd.randint(0, 10_000_000), 0) for i in range(300)]
    rows += rows[:20]
    write_part(spark, src, rows[:150])
    out, ck = f"{root}/out", f"{root}/ck"

    def run():
        s = state.keyed_profiles_stream(jobs.table_stream(spark, src), "3 hours")
        jobs.run_available(s.writeStream.format("parquet").option("path", out).outputMode("append"), ck)

    run()
    write_part(spark, src, rows[150:])
    run()
    # made-up far-future views, one per user, move the watermark past every real view
    write_part(spark, src, [(10_000 + i, u, "/end", 10 ** 12, 0) for i, u in enumerate(["a", "b", "hot"])])
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("view_id < 10000").collect())
    views = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["view_id"])
    want = sorted(tuple(r) for r in analytic.keyed_profile(views).collect())
    assert got == want


def test_order_timeouts_stream_emits_once_after_the_deadline(spark):
    from lumenflow.streaming import state
    root = fresh_dir(spark, "test_timeouts")
    src = f"{root}/src"
    schema = "user_id string, order_id string, event_type string, ts_ms long, received_ms long"
    s = 1000
    # made-up orders: order_1 paid within 15 minutes, order_2 never paid, order_3's pay arrives first
    spark.createDataFrame([("u1", "order_1", "create", 1 * s, 0), ("u1", "order_1", "modify", 10 * s, 0),
                           ("u2", "order_2", "create", 2 * s, 0), ("u3", "order_3", "pay", 1200 * s, 0)],
                          schema).coalesce(1).write.parquet(src)
    out, ck = f"{root}/out", f"{root}/ck"

    def run():
        q = state.order_timeouts_stream(jobs.table_stream(spark, src), "30 minutes")
        jobs.run_available(q.writeStream.format("parquet").option("path", out).outputMode("append"), ck)

    run()
    spark.createDataFrame([("u1", "order_1", "pay", 60 * s, 0), ("u3", "order_3", "create", 600 * s, 0),
                           ("u1", "order_1", "Pay", 70 * s, 0)], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    # a made-up event far later moves the watermark past every deadline
    spark.createDataFrame([("u9", "order_9", "modify", 100_000 * s, 0)], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("order_1", "u1", 1 * s, 60 * s, "paid"), ("order_2", "u2", 2 * s, None, "timeout"),
                   ("order_3", "u3", 600 * s, 1200 * s, "paid")]


def test_reconciliation_stream_reports_after_the_wait_and_corrects(spark):
    from lumenflow.streaming import state
    root = fresh_dir(spark, "test_recon")
    src = f"{root}/src"
    schema = "order_id string, source string, status string, ts_ms long, received_ms long"
    # made-up notices: order-1 matches, order-2 lacks a third-party side, order-3 lacks an app side,
    # order-4's third-party notice comes 8 s after its app notice
    spark.createDataFrame([("order-1", "app", None, 1000, 0), ("order-2", "app", None, 2000, 0),
                           ("order-1", "third-party", "success", 3000, 0), ("order-3", "third-party", "fail", 4000, 0),
                           ("order-4", "app", None, 5000, 0)], schema).coalesce(1).write.parquet(src)
    out, ck = f"{root}/out", f"{root}/ck"

    def run():
        q = state.reconciliation_stream(jobs.table_stream(spark, src), "1 second")
        jobs.run_available(q.writeStream.format("parquet").option("path", out).outputMode("append"), ck)

    run()
    spark.createDataFrame([("order-9", "app", None, 12_000, 0)], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    spark.createDataFrame([("order-4", "third-party", "success", 13_000, 0), ("order-9", "app", None, 60_000, 0)],
                          schema).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    rows = spark.read.parquet(out)
    latest = {r.order_id: r.result for r in rows.groupBy("order_id").agg(
        F.max_by("result", "report_no").alias("result")).collect()}
    assert latest == {"order-1": "matched", "order-2": "missing_third_party", "order-3": "missing_app",
                      "order-4": "too_late", "order-9": "missing_third_party"}
    assert rows.where("order_id = 'order-4'").count() == 2


def _overlap_equal(stream_df, batch_df, key):
    cols = stream_df.columns
    b = batch_df.select(*cols)
    on = stream_df.select(*key).distinct()
    assert stream_df.count() > 0
    assert sorted(stream_df.collect()) == sorted(b.join(on, key, "left_semi").collect())


def test_stateful_streams_agree_with_batch_jobs_where_emitted(spark, sf001):
    from lumenflow.plans import clickstream, events, streams
    _overlap_equal(streams.payment_reconciliation_stream(spark, sf001), events.payment_reconciliation(spark, sf001),
                   ["order_id"])
    _overlap_equal(streams.order_pay_timeout_stream(spark, sf001), events.order_pay_timeout(spark, sf001),
                   ["order_id"])
    _overlap_equal(streams.keyed_user_profile_stream(spark, sf001), clickstream.keyed_user_profile(spark, sf001),
                   ["view_id"])


def _one_file_per_batch(monkeypatch):
    """Let streams take their tables file by file, so the watermark moves between files."""
    whole = jobs.table_stream
    monkeypatch.setattr(jobs, "table_stream", lambda spark, path: whole(spark, path, max_files_per_trigger=1))


def test_views_days_behind_the_newest_still_count(spark, monkeypatch):
    from lumenflow.plans import clickstream, events, streams
    _one_file_per_batch(monkeypatch)
    root, day = fresh_dir(spark, "test_late_views"), 86_400_000
    orders = "user_id string, order_id string, event_type string, ts_ms long, received_ms long"
    # made-up views and orders: the files of the earlier days arrive last, and one view arrives twice
    for days in (9, 5, 1):
        write_part(spark, f"{root}/page_views.parquet", [(v, u, p, ts - (9 - days) * day, r) for v, u, p, ts, r in views(days * 10, days * 10 + 7)] + views(90, 91))
        ts = views(days * 10, days * 10 + 1)[0][3] - (9 - days) * day
        spark.createDataFrame([(f"u{i}", f"order_{days}_{i}", "create", ts, ts) for i in range(3)], orders).coalesce(1).write.mode("append").parquet(f"{root}/order_events.parquet")
    for name, batch in (("hourly_top_two_users", clickstream), ("global_top_two_users", clickstream), ("order_click_interval_join", events)):
        want = getattr(batch, name)(spark, root)
        got = getattr(streams, name)(spark, root).select(*want.columns)
        assert want.count() > 0 and sorted(got.collect()) == sorted(want.collect()), name


def test_reconciliation_merges_sides_that_arrive_days_apart(spark, monkeypatch):
    from lumenflow.plans import streams
    _one_file_per_batch(monkeypatch)
    root, day = fresh_dir(spark, "test_late_sides"), 86_400_000
    schema = "order_id string, source string, status string, ts_ms long, received_ms long"
    # made-up notices: order-1's sides are two days apart, order-2's app side arrives after days of others, order-3 still waits
    for rows in ([("order-1", "app", None, 1000, 0), ("order-2", "third-party", "success", 2000, 0)], [("order-8", "app", None, day, 0)],
                 [("order-1", "third-party", "success", 2 * day, 0)], [("order-2", "app", None, 3000, 0)], [("order-3", "app", None, 9 * day, 0)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/payment_events.parquet")
    got = {r.order_id: (r.app_ts, r.third_party_ts, r.result) for r in streams.payment_reconciliation_stream(spark, root).collect()}
    assert got == {"order-1": (1000, 2 * day, "too_late"), "order-2": (3000, 2000, "matched"), "order-8": (day, None, "missing_third_party")}


def _stored_states(spark, table, stream, rows, schema):
    """How many states the stream keeps after taking ``rows`` that all still wait."""
    root = fresh_dir(spark, f"test_states_{table}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/src")
    out = stream(jobs.table_stream(spark, f"{root}/src"), "1 day")
    jobs.run_available(out.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append"), f"{root}/ck")
    return spark.read.format("statestore").load(f"{root}/ck").count()


def test_order_timeouts_share_state_between_orders(spark):
    from lumenflow.streaming import state
    rows = [(f"u{i}", f"order_{i}", "create", 1_717_372_800_000 + i, 0) for i in range(1500)]
    n = _stored_states(spark, "orders", state.order_timeouts_stream, rows,
                       "user_id string, order_id string, event_type string, ts_ms long, received_ms long")
    assert 0 < n <= state.BUCKETS


def test_keyed_profiles_share_state_between_users(spark):
    from lumenflow.streaming import state
    rows = [(i, f"u{i}", "/p", 1_717_372_800_000 + i, 0) for i in range(1500)]
    assert 0 < _stored_states(spark, "views", state.keyed_profiles_stream, rows, SCHEMA) <= state.BUCKETS


def test_failure_runs_share_state_between_users(spark):
    from lumenflow.streaming import state
    # made-up logins
    rows = [(f"u{i}", "10.0.0.1", "fail", 1_717_372_800_000 + i, 0) for i in range(1500)]
    n = _stored_states(spark, "logins", state.failure_runs_stream, rows,
                       "user_id string, ip string, event_type string, ts_ms long, received_ms long")
    assert 0 < n <= state.BUCKETS


def test_waiting_rows_are_stored_without_working_them_out(spark):
    from lumenflow.streaming import state

    def step(rows, memory, watermark):
        raise AssertionError("no row can be released yet")

    def stream(s, delay):
        events = s.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
        return state._apply_in_buckets(events, "user_name", step, "view_id long")

    assert _stored_states(spark, "waiting", stream, views(0, 20), SCHEMA) > 0
