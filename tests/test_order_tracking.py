"""Jobs over order streams and stored indexes: any split into batches, restarts and random machines."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lumenflow.operators import search, text
from lumenflow.operators.search_index import SearchIndex
from lumenflow.operators.state_machine import track_transitions
from lumenflow.plans import order_tracking
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table, table_path


def test_any_machine_equals_a_plain_loop(spark):
    """Made-up events of one busy key and some others, over many hours, with unknown events."""
    rng = random.Random(4)
    states, names = ["Initial", "A", "B", "C"], ["x", "y", "z"]
    table = [(s, e, rng.choice([*states, "A", "B", "Matched", "Terminal"])) for s in states for e in names if rng.random() < 0.8]
    rows = [(rng.choice(["hot", "hot", "hot", "k1", "k2"]), rng.randrange(10**8), n, rng.choice([*names, "other", None])) for n in range(3000)]
    tracked = track_transitions(spark.createDataFrame(rows, "k string, ts long, n int, e string"),
                                spark.createDataFrame(table, "state string, event string, next_state string"), "k", "ts", ["n"], "e")
    steps, at, expected = {(s, e): to for s, e, to in table}, defaultdict(lambda: "Initial"), set()
    for k, ts, n, e in sorted(rows, key=lambda r: r[:3]):
        to = steps.get((at[k], e), "Initial")
        if to != "Matched":
            at[k] = "Initial" if to == "Terminal" else to
        expected.add((k, ts, n, e, at[k], to == "Matched"))
    assert {tuple(r) for r in tracked.select("k", "ts", "n", "e", "state", "alert").collect()} == expected


@pytest.fixture
def growing_folder(spark, sf001):
    """A data folder that gets the order tables in parts, in no order of time; a part of the rows comes twice."""
    folder = fresh_dir(spark, "growing")

    def add(part: int) -> str:
        for name in ("order_events", "payment_events"):
            rows = read_table(spark, sf001, name)
            some = rows.filter(F.pmod(F.xxhash64("order_id", "ts_ms"), F.lit(3)).isin(part, 0))
            some.repartition(2).write.mode("append").parquet(table_path(folder, name))
        return folder
    return add


@pytest.mark.parametrize("keep, whole", [
    (order_tracking.keep_order_ledger, order_tracking.live_order_ledger),
    (order_tracking.join_order_payments, order_tracking.order_payment_stream_join)])
def test_late_parts_and_restarts_change_nothing(spark, sf001, growing_folder, keep, whole):
    root = fresh_dir(spark, "kept")
    for part in (1, 2):
        found = keep(spark, growing_folder(part), root, files_per_batch=1)
    again = keep(spark, growing_folder(2), root)
    expected = sorted(map(str, whole(spark, sf001).collect()))
    assert sorted(map(str, found.collect())) == expected == sorted(map(str, again.collect()))


def test_an_updated_index_equals_a_new_one(spark):
    """Made-up documents: values replaced, terms kept, a document deleted and made again, one without any term."""
    kind = "doc_id string, version long, hobbies array<string>"
    start = spark.createDataFrame([("a", 1, ["Chess", "chess club"]), ("b", 1, ["reading"]), ("c", 1, None)], kind)
    steps = [(1, "update", "a", ["chess", None, "go"], ["hobbies"]), (2, "delete", "b", None, None), (3, "index", "c", ["reading", "Reading"], None),
             (4, "create", "b", ["chess"], None), (5, "create", "d", [], None), (6, "update", "c", ["tea"], ["hobbies"]), (7, "delete", "a", None, None)]
    changes = spark.createDataFrame(steps, "seq long, op string, doc_id string, hobbies array<string>, fields array<string>")
    final = spark.createDataFrame([("b", "chess"), ("c", "tea"), ("d", "")], "doc_id string, t string")
    postings = text.build_postings(text.tokenize_standard(text.fields_long(final, "doc_id", ["t"]), "doc_id"), "doc_id")
    expected = {(r.doc_id, round(r.score, 9)) for r in search.match(postings, "doc_id", "t", "Chess tea").collect()}
    for cuts in ([7], [2, 4, 7]):
        index = SearchIndex(spark, fresh_dir(spark, "index"), start, F.array_join("hobbies", "\n"))
        for batch, (low, high) in enumerate(zip([0, *cuts], cuts), 1):
            for _ in range(2):  # the second time changes nothing
                index.apply(batch, changes.filter(F.col("seq").between(low + 1, high)))
        assert {(r.doc_id, round(r.score, 9)) for r in index.match("Chess tea").collect()} == expected
        assert index.match("reading go").collect() == [] and index.match("!").collect() == []
