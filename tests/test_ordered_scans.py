"""Bucketed ordered scans agree with plain per-key windows, hot keys included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lumenflow.operators import analytic
from lumenflow.operators.ordered import running_aggregates, time_bucket


def sample_views(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(0, 30)}"
        rows.append((i, user, rnd.choice(["/a", "/b", None]), rnd.randint(0, 20 * 3_600_000)))
    return spark.createDataFrame(rows, "view_id long, user_name string, url string, ts_ms long")


def test_running_aggregates_equal_plain_window(spark):
    v = sample_views(spark).withColumn("_tb", time_bucket("ts_ms", 3_600_000))
    got = running_aggregates(v, ["user_name"], [F.col("ts_ms"), F.col("view_id")], "_tb",
                             {"c": ("count", "ts_ms"), "s": ("sum", "ts_ms"), "lo": ("min", "ts_ms"),
                              "hi": ("max", "ts_ms")})
    w = Window.partitionBy("user_name").orderBy("ts_ms", "view_id").rowsBetween(Window.unboundedPreceding, 0)
    want = v.select("view_id", F.count(F.lit(1)).over(w).alias("c"), F.sum("ts_ms").over(w).alias("s"),
                    F.min("ts_ms").over(w).alias("lo"), F.max("ts_ms").over(w).alias("hi"))
    assert sorted(got.select("view_id", "c", "s", "lo", "hi").collect()) == sorted(want.collect())


def test_moving_average_and_previous_row_equal_plain_window(spark):
    v = sample_views(spark, seed=2)
    w = Window.partitionBy("user_name").orderBy("ts_ms", "view_id")
    want = v.select("view_id", (F.sum("ts_ms").over(w.rowsBetween(-3, 0)) / F.count(F.lit(1)).over(w.rowsBetween(-3, 0)))
                    .cast("long").alias("avg_value"), F.lag("view_id").over(w).alias("prev_view_id"))
    avg = analytic.moving_average(v, "user_name", "ts_ms", "view_id", "ts_ms", 3, bucket_ms=600_000)
    prev = analytic.previous_row(v, "user_name", "ts_ms", "view_id", ["view_id"], bucket_ms=600_000)
    got = avg.select("view_id", "avg_value").join(prev.select("view_id", "prev_view_id"), "view_id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_leader_newer_record_wins_ties(spark):
    # made-up click order: a, b, b, a  -> leaders a, b, b, a (a reaches 2 last)
    v = spark.createDataFrame([(1, "a", 1000), (2, "b", 2000), (3, "b", 3000), (4, "a", 4000)],
                              "view_id long, user_name string, ts_ms long")
    out = {r.view_id: (r.leader, r.leader_cnt) for r in analytic.running_leader(v, "user_name", "ts_ms", "view_id").collect()}
    assert out == {1: ("a", 1), 2: ("b", 1), 3: ("b", 2), 4: ("a", 2)}


@pytest.mark.parametrize("busy_rows", [0, 50, 1_000_000])
def test_periodic_count_of_a_busy_key_equals_a_plain_loop(spark, busy_rows):
    # made-up views: one key in every stretch of time, times before 1970, ties, and views exactly a period apart
    rng = random.Random(6)
    views = [("bot", rng.randrange(-300_000, 300_000)) for _ in range(3000)] + [("exact", i * 10_000) for i in range(40)]
    views += [(rng.choice(["a", "b", None]), rng.randrange(0, 400_000)) for _ in range(90)] + [("twice", 5), ("twice", 5)]
    expected = []
    for key in {k for k, _ in views}:
        times = sorted(t for k, t in views if k == key)
        fire = None
        for t in times:
            if fire is None or t > fire:
                fire = t + 10_000
                expected.append((str(key), fire, sum(x <= fire for x in times)))
    df = spark.createDataFrame(views + [("untimed", None)], "cnt string, ts_ms long")
    found = analytic.periodic_count(df.withColumnRenamed("cnt", "who"), "who", "ts_ms", busy_rows=busy_rows)
    got = found.selectExpr("string(who)", "unix_millis(fire_time)", "cnt").collect()
    assert sorted((str(k), t, n) for k, t, n in got) == sorted(expected)


def test_periodic_count_follows_ordinary_keys_in_one_shuffle(spark):
    v = spark.createDataFrame([(7, 0), (7, 10000), (7, 10001), (None, 5), (2**60 + 1, 5)], "who long, ts_ms long")
    out = analytic.periodic_count(v, "who", "ts_ms")
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.who, r.cnt) for r in out.collect()} == {(7, 2), (7, 3), (None, 1), (2**60 + 1, 1)}


def test_periodic_count_arms_after_each_firing(spark):
    v = spark.createDataFrame([("u", t) for t in [0, 3000, 10000, 10001, 25000]], "user_name string, ts_ms long")
    out = sorted((r.fire_time.timestamp() * 1000, r.cnt) for r in analytic.periodic_count(v, "user_name", "ts_ms").collect())
    assert out == [(10000.0, 3), (20001.0, 4), (35000.0, 5)]


def test_cumulative_windows_match_recorded_example(spark):
    from lumenflow.operators.timewindows import cumulative_counts
    # hourly clicks: Alice 0:00:01, 0:25, 0:55; Bob 0:00:01, 1:01; Cary 1:30, 1:59
    m = 60
    rows = [("Alice", 1), ("Alice", 25 * m), ("Alice", 55 * m), ("Bob", 1), ("Bob", 61 * m),
            ("Cary", 90 * m), ("Cary", 119 * m)]
    df = spark.createDataFrame(rows, "user string, s long").withColumn("t", F.timestamp_seconds("s"))
    out = {(r.user, int(r.window_end.timestamp()) // 60): r.cnt for r in cumulative_counts(df, ["user"], "t", 1800, 3600).collect()}
    assert out == {("Alice", 30): 2, ("Bob", 30): 1, ("Alice", 60): 3, ("Bob", 60): 1,
                   ("Bob", 90): 1, ("Bob", 120): 1, ("Cary", 120): 2}


def test_sliding_visitors_equal_brute_force_without_copying_users(spark):
    from lumenflow.operators import timewindows
    # users come back within a window, after one, and across the full hour
    seconds = {"a": [1, 2, 3, 9, 10, 30, 3595, 3599, 3600, 3603, 3612], "b": [2, 11, 3597, 3605], "c": [3601]}
    rows = [(u, s) for u, times in seconds.items() for s in times]
    df = spark.createDataFrame(rows, "u string, s long").select("u", F.timestamp_seconds("s").alias("t"))
    out = timewindows.sliding_visitors(df, "u", "t", 10, 2)
    want = {}
    for start in range(-8, 3620, 2):
        inside = [u for u, s in rows if start <= s < start + 10]
        if inside:
            want[start] = (start + 10, len(inside), len(set(inside)))
    got = out.select(F.unix_seconds("window_start").alias("a"), F.unix_seconds("window_end").alias("b"), "pv", "uv")
    assert {r.a: (r.b, r.pv, r.uv) for r in got.collect()} == want


def test_visitors_are_not_copied_into_each_window(spark, sf001):
    from lumenflow.plans import clickstream
    plan = clickstream.views_per_visitor_sliding(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_key_checks_use_more_tasks_for_more_keys(spark, monkeypatch):
    from lumenflow.plans import warehouse
    monkeypatch.setattr(warehouse, "KEYS_PER_TASK", 10, raising=False)
    columns = {t: list(cols) for t, cols in warehouse.PRIMARY_KEYS}
    for t, col, _, _ in warehouse.FOREIGN_KEYS:
        columns[t] += [col] if col not in columns[t] else []
    tables = {t: spark.range(1, 2).select(*[F.col("id").alias(c) for c in cols]) for t, cols in columns.items()}
    tables["orders"] = spark.range(1, 96).select(F.when(F.col("id") == 95, 1).otherwise(F.col("id")).alias("o_orderkey"), F.lit(1).alias("o_custkey"))
    found = warehouse.key_findings(tables)
    assert [tuple(r) for r in found.collect()] == [("orders.o_orderkey", "duplicate", "1", 2)]
    assert "], 10" in found._jdf.queryExecution().optimizedPlan().toString()


def _plain_profile(v):
    w = Window.partitionBy("user_name").orderBy("ts_ms", "view_id")
    return v.select(
        "view_id", "user_name", F.when(F.col("ts_ms") - F.lag("ts_ms").over(w) <= 3_600_000, F.lag("view_id").over(w)),
        F.count("*").over(w), F.count("*").over(Window.partitionBy("user_name", "url").orderBy("ts_ms", "view_id")),
        F.first("url").over(w))


def test_keyed_profile_is_the_same_for_whole_and_split_users(spark):
    v = sample_views(spark, seed=7)
    want = sorted(str(tuple(r)) for r in _plain_profile(v).collect())
    copies = v.unionByName(v.where("view_id % 7 = 0"))
    for busy_rows in (10_000, 500, 0):
        got = analytic.keyed_profile(copies, busy_rows=busy_rows)
        assert sorted(str(tuple(r)) for r in got.collect()) == want, busy_rows


def test_keyed_profile_shuffles_views_once(spark):
    out = analytic.keyed_profile(sample_views(spark, seed=8))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
