"""Jobs whose results plain SQL cannot state, checked against direct Python computations."""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from lumenflow.functions.text import TOKEN_PATTERN
from lumenflow.plans import catalog, clickstream, messages, warehouse


@pytest.fixture(scope="module")
def views(sf001):
    return pq.read_table(f"{sf001}/page_views.parquet").to_pylist()


def test_catalog_tokens_offsets_point_at_the_terms(spark, sf001):
    docs = {r.movie_id: r for r in catalog.catalog_documents(spark, sf001).collect()}
    toks = catalog.catalog_tokens(spark, sf001).collect()
    assert toks
    for t in toks:
        text = getattr(docs[t.movie_id], t.field)
        assert text[t.start_offset:t.end_offset].lower() == t.term
    per_field = Counter((t.movie_id, t.field) for t in toks)
    for mid, d in docs.items():
        for field in ("title", "description"):
            want = sum((len(m) + 254) // 255 for m in regex.findall(TOKEN_PATTERN, getattr(d, field) or ""))
            assert per_field.get((mid, field), 0) == want


def test_title_fingerprints_equal_python(spark, sf001):
    docs = catalog.catalog_documents(spark, sf001).collect()
    want = defaultdict(list)
    for d in docs:
        folded = "".join(c for c in unicodedata.normalize("NFD", d.title.lower()) if not unicodedata.combining(c))
        fp = " ".join(sorted(set(t.lower() for t in regex.findall(TOKEN_PATTERN, folded))))
        if fp:
            want[fp].append(d.movie_id)
    got = {r.fingerprint: (r.movie_ids, r.cnt) for r in catalog.title_fingerprint_groups(spark, sf001).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in want.items()}


def test_periodic_counts_equal_python(spark, sf001, views):
    seen, per_user = set(), defaultdict(list)
    for v in views:
        if v["user_name"] is not None and v["view_id"] not in seen:
            seen.add(v["view_id"])
            per_user[v["user_name"]].append(v["ts_ms"])
    want = set()
    for u, ts in per_user.items():
        ts.sort()
        i = 0
        while i < len(ts):
            fire = ts[i] + 10_000
            j = i
            while j < len(ts) and ts[j] <= fire:
                j += 1
            want.add((u, fire, j))
            i = j
    got = {(r.user_name, int(r.fire_time.timestamp() * 1000), r.cnt)
           for r in clickstream.periodic_user_view_count(spark, sf001).collect()}
    assert got == want


def test_bot_user_is_pinned_and_users_keep_one_bucket(spark, sf001, views):
    rows = clickstream.hot_user_bucket_write(spark, sf001).collect()
    assert len(rows) == len(views)
    buckets = defaultdict(set)
    for r in rows:
        buckets[r.user_name].add(r.bucket)
    assert buckets["crawler.bot"] == {15}
    assert all(len(b) == 1 and 15 not in b for u, b in buckets.items() if u != "crawler.bot")


def test_sample_is_repeatable_and_within_bounds(spark, sf001, views):
    a = clickstream.sample_views(spark, sf001).collect()
    b = clickstream.sample_views(spark, sf001).collect()
    assert sorted(a) == sorted(b)
    ids = {v["view_id"] for v in views}
    kept = {r.view_id for r in a}
    n = len(ids)
    assert abs(len(kept) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    per_id = Counter(v["view_id"] for v in views)
    assert Counter(r.view_id for r in a) == {i: per_id[i] for i in kept}


def test_sketch_estimates_within_bounds(spark, sf001, views):
    exact = defaultdict(set)
    for v in views:
        if v["url"] is not None and v["user_name"] is not None:
            exact[v["url"]].add(v["user_name"])
    got = {r.url: r.approx_users for r in clickstream.approx_visitors_per_url(spark, sf001).collect()}
    assert set(got) == set(exact)
    for url, users in exact.items():
        n = len(users)
        assert abs(got[url] - n) <= (2 if n < 40 else 0.05 * n)


def test_view_messages_decode_to_the_source_rows(spark, sf001, views):
    got = Counter()
    for r in clickstream.encode_view_messages(spark, sf001).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        key = None if r.key is None else bytes(r.key).decode("utf-8")
        assert key == obj.get("user_name")
        got[tuple(obj.get(c) for c in ("view_id", "user_name", "url", "ts_ms", "received_ms"))] += 1
    assert got == Counter(tuple(v[c] for c in ("view_id", "user_name", "url", "ts_ms", "received_ms")) for v in views)


def test_customer_frames_equal_python_decoding(spark, sf001):
    log = [r for r in pq.read_table(f"{sf001}/message_log.parquet").to_pylist() if r["topic"] == "customer-frames"]
    want = {}
    for r in log:
        v = r["value"]
        if v is None:
            want[(r["partition"], r["offset"])] = (None, None, "null")
        elif len(v) < 8 or not 0 <= int.from_bytes(v[4:8], "big", signed=True) <= len(v) - 8:
            want[(r["partition"], r["offset"])] = (None, None, "rejected")
        else:
            n = int.from_bytes(v[4:8], "big", signed=True)
            want[(r["partition"], r["offset"])] = (int.from_bytes(v[:4], "big", signed=True),
                                                   v[8:8 + n].decode("utf-8"), "ok")
    got = {(r.partition, r.offset): (r.customer_id, r.name, r.status)
           for r in messages.decode_customer_frames(spark, sf001).collect()}
    assert got == want


def test_table_checksums_equal_python(spark, sf001):
    got = {r.table_name: (r.row_count, int(r.checksum)) for r in warehouse.table_checksum(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/order_events.parquet").to_pylist()
    total = 0
    for r in rows:
        text = "|".join("\\N" if v is None else str(v) for v in r.values())
        total += int(hashlib.sha256(text.encode("utf-8")).hexdigest()[:16], 16)
    assert got["order_events"] == (len(rows), total)


def test_user_name_hashes_equal_java_string_hash(spark, sf001, views):
    def h(s):
        x = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            x = (31 * x + (data[i] << 8 | data[i + 1])) & 0xFFFFFFFF
        return x - (1 << 32) if x >= 1 << 31 else x
    got = {r.user_name: r.name_hash for r in clickstream.user_name_string_hash(spark, sf001).collect()}
    assert got == {u: h(u) for u in {v["user_name"] for v in views if v["user_name"] is not None}}
