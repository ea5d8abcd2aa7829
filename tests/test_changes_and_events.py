"""Ordered changes, sequence alerts, joins and reconciliation on small made-up inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lumenflow.operators import changes, joins, sequences

DOC_SCHEMA = "doc_id string, version long, username string, age long"
CHANGE_SCHEMA = "seq long, op string, doc_id string, username string, age long, fields array<string>"


def test_recorded_change_sequence(spark):
    # made-up profile documents and changes for the test
    snap = spark.createDataFrame([], DOC_SCHEMA)
    ch = spark.createDataFrame([
        (1, "index", "2", "ann", 30, None), (2, "delete", "2", None, None, None),
        (3, "create", "3", "bob", 40, None), (4, "update", "2", None, 31, ["age"])], CHANGE_SCHEMA)
    outcomes, new = changes.apply_changes(snap, ch)
    got = {r.seq: (r.result, r.status, r.version) for r in outcomes.collect()}
    assert got == {1: ("created", 201, 1), 2: ("deleted", 200, 2), 3: ("created", 201, 1),
                   4: ("not_found", 404, None)}
    assert [(r.doc_id, r.version) for r in new.collect()] == [("3", 1)]


def test_conflict_noop_recreate_and_invalid(spark):
    snap = spark.createDataFrame([("1", 4, "ann", 30), ("9", 1, "zed", 5)], DOC_SCHEMA)
    ch = spark.createDataFrame([
        (1, "create", "1", "x", 1, None), (2, "update", "1", None, 30, ["age"]),
        (3, "update", "1", None, None, ["age"]), (4, "delete", "1", None, None, None),
        (5, "index", "1", "new", None, None), (6, "upsert", "1", None, None, None)], CHANGE_SCHEMA)
    outcomes, new = changes.apply_changes(snap, ch)
    got = {r.seq: (r.result, r.status, r.version) for r in outcomes.collect()}
    assert got == {1: ("conflict", 409, 4), 2: ("noop", 200, 4), 3: ("updated", 200, 5),
                   4: ("deleted", 200, 6), 5: ("created", 201, 7),
                   6: ("invalid", 400, 7)}
    docs = {r.doc_id: (r.version, r.username, r.age) for r in new.collect()}
    assert docs == {"1": (7, "new", None), "9": (1, "zed", 5)}


def replay(documents, log):
    """Outcomes and documents after a plain loop over the changes; documents are [version, values or None]."""
    outcomes = {}
    for seq, op, key, name, age, fields in log:
        version, values = documents.get(key, (0, None))
        new, result = values, "invalid"
        if op == "index" or op == "create" and values is None:
            new, result = (name, age), "created" if values is None else "updated"
        elif op == "create":
            result = "conflict"
        elif op in ("update", "delete") and values is None:
            result = "not_found"
        elif op == "delete":
            new, result = None, "deleted"
        elif op == "update":
            new = (name if "username" in (fields or []) else values[0], age if "age" in (fields or []) else values[1])
            result = "noop" if new == values else "updated"
        version += result in changes.EFFECTIVE
        documents[key] = (version, new)
        outcomes[seq] = (result, version if new or result == "deleted" else None)
    return outcomes


@pytest.mark.parametrize(("stretch", "most_busy"), [(7, 1000), (7, 1), (65_536, 1000)])
def test_changes_of_a_busy_document_equal_their_replay(spark, monkeypatch, stretch, most_busy):
    # made-up changes, half of them to one document, cut into many stretches
    rng = random.Random(4)
    stored = {str(i): (rng.randrange(1, 4), ("ann", i)) for i in range(8)}
    log = [(seq, rng.choice(["index", "create", "update", "update", "delete", "upsert", None]),
            rng.choice(["3", "3", str(rng.randrange(12)), None]), rng.choice(["ann", "bob", None]), rng.choice([1, 2, None]),
            rng.choice([None, [], ["age"], ["username", "other"]])) for seq in range(-200, 200)]
    snap = spark.createDataFrame([(k, v, *values) for k, (v, values) in stored.items()], DOC_SCHEMA)
    ch = spark.createDataFrame([(s, op, k, n, a, f) for s, op, k, n, a, f in log], CHANGE_SCHEMA)
    monkeypatch.setattr(changes.document_states, "__defaults__", ("doc_id", "seq", (), stretch))
    monkeypatch.setattr(changes, "_MOST_BUSY", most_busy)
    outcomes, new = changes.apply_changes(snap, ch)
    middle = dict(stored)
    replay(middle, [c for c in log if c[0] <= 20])
    assert {r.seq: (r.result, r.version) for r in outcomes.collect()} == replay(stored, log)
    alive = lambda documents: {k: (v, *values) for k, (v, values) in documents.items() if values}
    kept = lambda rows: {r.doc_id: (r.version, r.username, r.age) for r in rows.collect()}
    assert kept(new) == alive(stored)

    history = changes.document_history(snap, ch.withColumn("changed_at", -F.col("seq"))).checkpoint()
    assert kept(history.filter("to_seq is null")) == alive(stored)
    assert kept(changes.documents_as_of(history, 20)) == alive(middle)
    assert history.filter("from_time != -from_seq or to_time != -to_seq or to_seq <= from_seq").count() == 0
    assert new.count() == len(alive(stored)) and history.groupBy("doc_id", "from_seq").count().filter("count > 1").count() == 0


def test_changes_of_ordinary_documents_are_shuffled_once(spark):
    snap = spark.createDataFrame([("1", 4, "ann", 30), (None, 1, "zed", 5)], DOC_SCHEMA)
    ch = spark.createDataFrame([(1, "update", "1", None, 31, ["age"]), (2, "delete", None, None, None, None)], CHANGE_SCHEMA)
    states = changes.document_states(snap, ch)
    assert sorted((r.seq or 0, r.result, r.version, r.age) for r in states.filter("op is not null").collect()) == [
        (1, "updated", 5, 31), (2, "deleted", 2, None)]
    plan = states._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "LeftOuter" not in plan


def test_changes_to_nothing_and_no_changes(spark):
    snap = spark.createDataFrame([("1", 4, "ann", 30)], DOC_SCHEMA)
    ch = spark.createDataFrame([(1, "index", "2", "bob", 3, None)], CHANGE_SCHEMA)
    outcomes, new = changes.apply_changes(snap, ch.filter("false"))
    assert outcomes.collect() == [] and new.collect() == snap.collect()
    assert [tuple(r) for r in changes.apply_changes(snap.filter("false"), ch)[1].collect()] == [("2", 1, "bob", 3)]


def test_failure_triples_respect_event_time_not_arrival(spark):
    # user_1 fails at 2, 3, 5; user_2 fails at 4, 7, 8 and succeeds at 6, the success arriving last
    rows = [("user_1", "ip", "fail", 2000), ("user_1", "ip", "fail", 3000), ("user_2", "ip", "fail", 4000),
            ("user_1", "ip", "fail", 5000), ("user_2", "ip", "fail", 7000), ("user_2", "ip", "fail", 8000),
            ("user_2", "ip", "success", 6000)]
    df = spark.createDataFrame(rows, "user_id string, ip string, event_type string, ts_ms long")
    out = sequences.consecutive_runs(df, "user_id", [F.col("ts_ms")], [F.col("ts_ms").desc()], "ts_ms",
                                     F.col("event_type") == "fail", 3, ["ts_ms"])
    assert [(r.user_id, r.step_1_ts_ms, r.step_2_ts_ms, r.step_3_ts_ms) for r in out.collect()] == [
        ("user_1", 2000, 3000, 5000)]


def test_four_failures_give_two_overlapping_matches(spark):
    df = spark.createDataFrame([("u", "fail", t) for t in (1, 2, 3, 4)], "user_id string, event_type string, ts_ms long")
    out = sequences.consecutive_runs(df, "user_id", [F.col("ts_ms")], [F.col("ts_ms").desc()], "ts_ms",
                                     F.col("event_type") == "fail", 3, ["ts_ms"])
    assert sorted(r.step_3_ts_ms for r in out.collect()) == [3, 4]


def test_interval_join_bounds_are_inclusive(spark):
    orders = spark.createDataFrame([("Mary", 5000), ("Alice", 5000), ("Alice", 20000), ("Bob", 20000), ("Cary", 51000)],
                                   "user string, ots long")
    clicks = spark.createDataFrame([("Alice", 3000), ("Alice", 3500), ("Alice", 36000), ("Bob", 2000),
                                    ("Bob", 2500), ("Bob", 23000), ("Bob", 30000), ("Bob", 33000)],
                                   "name string, cts long")
    out = joins.interval_join(orders, clicks, "user", "name", "ots", "cts", -5000, 10000)
    assert sorted((r.user, r.ots, r.cts) for r in out.collect()) == [
        ("Alice", 5000, 3000), ("Alice", 5000, 3500), ("Bob", 20000, 23000), ("Bob", 20000, 30000)]


def test_reconciliation_names_the_missing_side(spark):
    n = spark.createDataFrame([("order-1", "app", None, 1000), ("order-2", "app", None, 2000),
                               ("order-1", "third-party", "success", 3000), ("order-3", "third-party", "success", 4000)],
                              "order_id string, source string, status string, ts_ms long")
    out = {r.order_id: r.result for r in joins.reconcile(n, "order_id", "source", "ts_ms", "status", "app",
                                                          "third-party", 5000).collect()}
    assert out == {"order-1": "matched", "order-2": "missing_third_party", "order-3": "missing_app"}


def test_rules_in_force_replace_older_rules(spark):
    pairs = spark.createDataFrame([("Alice", "login", "pay", 10), ("Bob", "login", "buy", 10),
                                   ("Alice", "login", "pay", 30), ("Bob", "login", "buy", 30)],
                                  "user_id string, prev_t string, t string, ts long")
    rules = spark.createDataFrame([(1, "login", "pay", 0), (2, "login", "buy", 20)],
                                  "rule_id long, action1 string, action2 string, effective_ms long")
    out = sorted((r.user_id, r.rule_id, r.ts) for r in sequences.match_rules(pairs, rules, "prev_t", "t", "ts").collect())
    assert out == [("Alice", 1, 10), ("Bob", 2, 30)]


def test_cogroup_keeps_one_sided_keys(spark):
    left = spark.createDataFrame([(1, "2"), (3, "4"), (3, "6")], "k int, v string")
    right = spark.createDataFrame([(3, "9")], "k int, w string")
    out = {r.k: (r.left, r.right) for r in joins.cogroup_lists(left, right, "k", "v", "w").collect()}
    assert out == {1: (["2"], []), 3: (["4", "6"], ["9"])}


def test_profile_changes_equal_sequential_replay(spark, sf001):
    from lumenflow.plans import profiles
    docs = {r.doc_id: r.asDict() for r in profiles.docs(spark, sf001).collect()}
    log = sorted((r.asDict() for r in profiles.change_log(spark, sf001).collect()), key=lambda r: r["seq"])
    fields = ["username", "age", "address", "hobbies", "email"]
    state = {k: dict(v) for k, v in docs.items()}
    last_version = {k: v["version"] for k, v in docs.items()}
    want = {}
    for ch in log:
        i, op, cur = ch["doc_id"], ch["op"], state.get(ch["doc_id"])
        v = last_version.get(i, 0)
        if op == "index":
            want[ch["seq"]] = ("updated" if cur else "created", 200 if cur else 201, v + 1)
            state[i] = {"doc_id": i, "version": v + 1, **{f: ch[f] for f in fields}}
        elif op == "create":
            if cur:
                want[ch["seq"]] = ("conflict", 409, v)
                continue
            want[ch["seq"]] = ("created", 201, v + 1)
            state[i] = {"doc_id": i, "version": v + 1, **{f: ch[f] for f in fields}}
        elif op == "update":
            if not cur:
                want[ch["seq"]] = ("not_found", 404, None)
                continue
            new = dict(cur)
            for f in ch["fields"] or []:
                if f in fields:
                    new[f] = ch[f]
            if all(new[f] == cur[f] for f in fields):
                want[ch["seq"]] = ("noop", 200, v)
                continue
            new["version"] = v + 1
            state[i] = new
            want[ch["seq"]] = ("updated", 200, v + 1)
        elif op == "delete":
            if not cur:
                want[ch["seq"]] = ("not_found", 404, None)
                continue
            state.pop(i)
            want[ch["seq"]] = ("deleted", 200, v + 1)
        else:
            want[ch["seq"]] = ("invalid", 400, v if cur else None)
            continue
        last_version[i] = want[ch["seq"]][2] if want[ch["seq"]][2] is not None else v
    got = {r.seq: (r.result, r.status, r.version) for r in profiles.apply_profile_changes(spark, sf001).collect()}
    assert got == want
