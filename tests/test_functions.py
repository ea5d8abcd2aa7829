"""Column functions and aggregates: hashes, frames, coercion, folds, sketches, bitmaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lumenflow.functions import coerce, validate
from lumenflow.operators import aggregates, udfs
from lumenflow.sources import messages


def java_hash(s: str) -> int:
    h = 0
    for ch in s.encode("utf-16-be").decode("utf-16-be"):
        for unit in ([ord(ch)] if ord(ch) < 0x10000 else
                     [0xD800 + ((ord(ch) - 0x10000) >> 10), 0xDC00 + ((ord(ch) - 0x10000) & 0x3FF)]):
            h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_string_hash_forms_agree(spark):
    # made-up user names for the test
    names = ["hello", "", "Zoë", "crawler.bot", "日本語", "a\U0001F600b", "x" * 300]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "s string")
    udfs.register_string_hash(spark)
    df.createOrReplaceTempView("hash_input")
    sql = {r.s: r.h for r in spark.sql("SELECT s, string_hash(s) AS h FROM hash_input").collect()}
    expr = {r.s: r.h for r in df.select("s", udfs.string_hash_expr("s").alias("h")).collect()}
    py = {r.s: r.h for r in df.select("s", udfs.string_hash_udf("s").alias("h")).collect()}
    want = {n: java_hash(n) for n in names}
    want[None] = None
    assert sql == want and expr == want and py == want
    assert want["hello"] == 99162322


def test_weighted_average_forms_agree(spark):
    df = spark.createDataFrame([("a", 1990, 3), ("a", 2001, 1), ("b", 1999, 0), ("c", -7, 2), ("c", 0, 1)],
                               "g string, v long, w long")
    expr = {r.g: r.x for r in df.groupBy("g").agg(udfs.weighted_average_expr(F.col("v"), F.col("w")).alias("x")).collect()}
    udaf = {r.g: r.x for r in df.groupBy("g").agg(udfs.weighted_average_udaf("v", "w").alias("x")).collect()}
    assert expr == udaf == {"a": (1990 * 3 + 2001) // 4, "b": None, "c": -4}


def test_frames_round_trip_and_rejects(spark):
    df = spark.createDataFrame([(1, "ab"), (-5, ""), (70000, "Zoë")], "id int, name string")
    enc = messages.encode_frames(df, "id", "name")
    assert enc.first().value.hex() == "00000001000000026162"
    log = enc.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value")
    extra = spark.createDataFrame([(0, 100, None), (0, 101, bytearray(b"\x00\x01")),
                                   (0, 102, bytearray(b"\x00\x00\x00\x01\x00\x00\x00\x09ab"))],
                                  "partition int, offset long, value binary")
    out = messages.decode_frames(log.unionByName(extra))
    got = sorted((r.customer_id, r.name, r.status) for r in out.collect() if r.status == "ok")
    assert got == sorted([(1, "ab", "ok"), (-5, "", "ok"), (70000, "Zoë", "ok")])
    assert sorted(r.status for r in out.collect() if r.status != "ok") == ["null", "rejected", "rejected"]


def test_json_decode_checks_field_kinds(spark):
    # made-up message values, some malformed on purpose
    vals = ['{"message_id": "m1", "order_id": "o1", "amount": 5, "ts": 10}',
            '{"message_id": "m2", "order_id": "o2", "amount": 1.5}',
            '{"message_id": "m3", "order_id": "o3", "amount": "7"}',
            '{"message_id": "m4", "order_id": "o4", "amount": 2, "ts": 1.5}',
            '{"message_id": "m5", "order_id": "o5", "amount": 2, "extra": {"k": 1}}',
            '{"message_id": "m6", "order_',
            None]
    log = spark.createDataFrame([(0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(vals)],
                                "partition int, offset long, value binary")
    fields = {"message_id": ("string", True), "order_id": ("string", True), "amount": ("number", True),
              "ts": ("integer", False)}
    ok, bad = messages.decode_json_messages(log, fields)
    assert sorted(r.message_id for r in ok.collect()) == ["m1", "m2", "m5"]
    assert sorted(r.offset for r in bad.collect()) == [2, 3, 5, 6]


def test_coercion_rules(spark):
    df = spark.createDataFrame([(" 120 ",), ("",), (None,), ("n/a",), ("7",), ("1.5",)], "v string")
    out = [r.x for r in df.select(coerce.to_long(F.col("v")).alias("x")).collect()]
    assert out == [120, None, None, None, 7, None]
    b = spark.createDataFrame([(x,) for x in ["true", " yes", "Y", "on", "1", "off", "NO", "0", "maybe", "", None]], "v string")
    assert [r.x for r in b.select(coerce.to_boolean(F.col("v")).alias("x")).collect()] == [
        True, True, True, True, True, False, False, False, None, None, None]


def test_format_checks(spark):
    # made-up addresses for the test
    emails = ["a@b.co", "x.y+z@mail.example.net", "bad.at.example.com", "a@b", "@b.com", "a@@b.com", "", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    assert [r.ok for r in df.select(validate.is_email(F.col("email")).alias("ok")).collect()][:6] == [
        True, True, False, False, False, False]
    ips = ["10.0.0.1", "255.255.255.255", "256.1.1.1", "10.0.0", "2001:db8::17", "::1", "fe80::1:2:3:4",
           "1::2::3", "unknown"]
    ipdf = spark.createDataFrame([(i,) for i in ips], "ip string")
    assert [r.ok for r in ipdf.select(validate.is_ip(F.col("ip")).alias("ok")).collect()] == [
        True, True, False, False, True, True, True, False, False]


def test_two_level_aggregate_and_fold(spark):
    df = spark.createDataFrame([("k", 0, 1), ("k", 0, 2), ("k", 1, 3), ("k", 1, 6)], "k string, b int, v int")
    out = aggregates.two_level_aggregate(df, ["k"], F.col("b"), F.col("v"), 5, "max", "sum").first()
    assert out.result == 11
    nums = spark.createDataFrame([(0, 1), (0, 2), (1, 3), (1, 4)], "b int, v int")
    assert aggregates.fold_all(nums, F.col("v"), 10, F.col("b")).first().result == 40


def test_numeric_summary_population_and_sample(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "v long")
    r = aggregates.numeric_summary(df, F.col("v"), "v").first()
    assert (r.sum_v, r.mean_v, r.var_pop, r.var_samp) == (36, 4.5, 5.25, 6.0)


def test_sketch_estimates_within_bounds_and_merge(spark):
    rows = [("u1", f"user{i}") for i in range(3000)] + [("u2", f"user{i}") for i in range(25)]
    df = spark.createDataFrame(rows, "url string, user string")
    part1 = aggregates.distinct_sketches(df.where("user < 'user2'"), ["url"], "user")
    part2 = aggregates.distinct_sketches(df.where("user >= 'user2'"), ["url"], "user")
    est = {r.url: r.n for r in aggregates.sketch_estimates(part1.unionByName(part2), ["url"], "n").collect()}
    assert abs(est["u1"] - 3000) <= 0.05 * 3000
    assert abs(est["u2"] - 25) <= 2


def test_bitmap_membership_is_exact(spark):
    members = spark.createDataFrame([("a", 1), ("a", 40000), ("b", 2), (None, 3), ("a", None)], "g string, id long")
    probes = spark.createDataFrame([(1,), (2,), (3,), (40000,), (99999,)], "p long")
    out = {(r.g, r.probe_id): r.present for r in aggregates.bitmap_membership(members, "g", "id", probes, "p").collect()}
    assert out[("a", 1)] and out[("a", 40000)] and out[("b", 2)] and out[(None, 3)]
    assert not out[("a", 2)] and not out[("b", 1)] and not out[("a", 99999)]
    assert len(out) == 15


def test_define_table_and_insert_into(spark):
    import uuid

    from lumenflow.sources import tables
    from lumenflow.sources.paths import fresh_dir
    df = spark.createDataFrame([(1, 1000), (2, 2500)], "id long, ts_ms long")
    view = tables.define_table(df, "clicks_" + uuid.uuid4().hex, {"ts": F.timestamp_millis("ts_ms")})
    assert [r.n for r in spark.sql(f"SELECT count(*) AS n FROM {view} WHERE ts >= TIMESTAMP'1970-01-01 00:00:02'").collect()] == [1]
    name = "sink_" + uuid.uuid4().hex
    tables.create_table_like(spark, name, df, fresh_dir(spark, "sink_table"))
    tables.insert_into(df, name)
    tables.insert_into(df, name)
    assert spark.table(name).count() == 4


def test_format_checks_on_odd_values(spark):
    # made-up values at the edge of each format
    cases = {
        validate.is_integer: ({"0", "-2147483648", "+2147483647", "0" * 50 + "7"}, {"2147483648", "1.0", "1\n", "", "+", "9" * 60, " 1"}),
        validate.is_date: ({"29/02/2024", "01/01/1999"}, {"29/02/2023", "1/1/1999", "31/04/2024", "2024/01/01", "00/01/2024"}),
        validate.has_domain: ({"a@b.co", "x@y@b-1.example.org", "@b.co"}, {"b.co", "a@b", "a@-b.co", "a@b.co@", "a@b.c", "a@b.co\n", "a@b..co"}),
        validate.is_url: ({"HTTP://b.co", "ftp://b.co:21/x?y#z", "https://b.co#"}, {"b.co", "http://b", "http://b.co:x", "http://b.co/a b", "file://b.co", "http://b.co\n"}),
    }
    for check, (good, bad) in cases.items():
        df = spark.createDataFrame([(v,) for v in good | bad], "v string")
        assert {r.v for r in df.filter(check(F.col("v"))).collect()} == good, check.__name__
