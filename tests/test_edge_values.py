"""Values at the edge of what the operators accept; all rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lumenflow.functions import validate
from lumenflow.operators import analytic, changes, search, text, udfs
from lumenflow.sources import messages


def test_means_are_not_rounded_before_they_are_cut(spark):
    # The exact mean is just below 5.
    sums = spark.range(1).select(F.lit(15000004).alias("value"), F.lit(1).alias("weight")).unionAll(
        spark.range(1).select(F.lit(0), F.lit(3000000)))
    assert sums.agg(udfs.weighted_average_expr(F.col("value"), F.col("weight"))).first()[0] == 4
    assert sums.filter("false").agg(udfs.weighted_average_expr(F.col("value"), F.col("weight"))).first()[0] is None
    rows = spark.createDataFrame([("a", i, -i) for i in range(1, 6)] , "k string, id long, ts long")
    assert [tuple(r) for r in analytic.every_nth_average(rows, "k", "ts", "id").collect()] == [("a", 5, -3)]


@pytest.mark.parametrize(("address", "valid"), [
    (":1.2.3.4", False), ("2001:db8::1:192.0.2.1", True), ("::ffff:192.0.2.1", True), ("1:2:3:4:5:6:1.2.3.4", True),
    ("1:2:3:4:5::1.2.3.4", True), ("1:2:3:4:5:6::1.2.3.4", False), ("1::2::3", False)])
def test_ip_addresses_with_an_embedded_tail(spark, address, valid):
    assert spark.range(1).select(validate.is_ip(F.lit(address))).first()[0] is valid


def test_searches_that_nothing_has_to_match(spark):
    docs = spark.createDataFrame([("1", "red fox"), ("2", "blue fox"), ("3", "green owl")], "id string, t string")
    postings = text.build_postings(text.tokenize_standard(text.fields_long(docs, "id", ["t"]), "id"), "id")
    ids = lambda df: sorted(r.id for r in df.select("id").collect())
    assert ids(search.prefix_match(postings, "id", "t", "fox zz", "bool_prefix")) == ["1", "2"]
    assert ids(search.prefix_match(postings, "id", "t", "fox zz")) == []
    query = search.BoolQuery(should=[search.Clause("t", "owl")], must_not=[search.Clause("t", "blue")], minimum_should_match=0)
    assert ids(query.scores(postings, "id")) == ["1", "3"]


def test_reciprocal_of_no_votes_is_zero(spark):
    base = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "id string, score double")
    votes = spark.createDataFrame([("a", 4), ("b", 0)], "id string, votes long")
    assert dict(map(tuple, search.field_value_score(base, votes, "id", "votes", modifier="reciprocal").collect())) == {"a": 0.5, "b": 0.0}


def test_frames_with_faulty_names(spark):
    value = (7).to_bytes(4, "big") + (3).to_bytes(4, "big") + b"a\xffb"
    frames = spark.createDataFrame([(0, 1, bytearray(value))], "partition int, offset long, value binary")
    assert tuple(messages.decode_frames(frames).first()) == (0, 1, 7, "a�b", "ok")


def test_versions_continue_after_a_delete_in_an_earlier_batch(spark):
    state = spark.createDataFrame([("a", 5, "x", False)], "doc_id string, version long, username string, deleted boolean")
    change = lambda seq, op, name: spark.createDataFrame(
        [(seq, op, "a", name, None)], "seq long, op string, doc_id string, username string, fields array<string>")
    big = 9007199254740993
    _, state = changes.apply_changes(state, change(1, "delete", None))
    assert tuple(state.first()) == ("a", 6, None, True)
    outcome, state = changes.apply_changes(state, change(big, "create", "y"))
    assert tuple(outcome.first()) == (big, "a", "create", "created", 201, 7)
    assert tuple(state.first()) == ("a", 7, "y", False)
