"""Custom keyed state on streams: events released per key in event-time order.

Rows reach a stateful function in arrival order. Login runs, user profiles
and order deadlines keep the events that are not yet released in state and
release them, sorted by (event time, tie columns), once the watermark has
passed them, so a late event still lands in its place. Keys share buckets:
one call handles all keys of a bucket with column operations, as a call per
key costs far more than the few events it brings. What released events leave
behind is small (the failures of an open run, a user's counts per url). Each
bucket's event-time timeout is its earliest pending event or deadline, so it
is woken (in a no-data batch if need be) as soon as the watermark passes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lumenflow.operators.sequences import normalized

# One call serves all keys of a bucket, so its rows should stay a small part of what a task can hold.
BUCKETS = 512

OUTPUT_SCHEMA = "user_id string, first_ts long, second_ts long, third_ts long, ip string"


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _apply_in_buckets(events: DataFrame, key: str, step: Callable, output: str) -> DataFrame:
    """Run ``step(rows, memory, watermark)`` on buckets of keys, each with the rows it has kept so far.

    ``events`` must carry ``event_time`` and ``ts_ms``. Rows are only stored
    until the watermark reaches the earliest of them. Then the step gets all
    pending rows of a bucket and returns its output rows, the rows to keep,
    what it remembers of released rows (a frame or None) and the event time
    at which the bucket is due again (or None).
    """
    names = [c for c in events.columns if c != "event_time"]
    schema = to_arrow_schema(events.select(*names).schema)
    nothing = pd.DataFrame(columns=T.StructType.fromDDL(output).names)

    def run(_, pdfs: Iterator[pd.DataFrame], state: GroupState):
        pending, remembered = state.get if state.exists else (None, None)
        parts = [pa.ipc.open_stream(pending).read_all()] if pending else []
        parts += [pa.Table.from_pandas(pdf[names], schema, preserve_index=False) for pdf in pdfs if len(pdf)]
        table = pa.concat_tables(parts or [schema.empty_table()])
        earliest, watermark = pc.min(table["ts_ms"]).as_py(), state.getCurrentWatermarkMs()
        if earliest is not None and earliest > watermark:
            # no row can be released yet
            state.update((_packed(table), remembered))
            state.setTimeoutTimestamp(earliest)
            yield nothing
            return
        rows = table.to_pandas()
        del parts, table, pending
        memory = pa.ipc.open_stream(remembered).read_all().to_pandas() if remembered else None
        out, keep, memory, due = step(rows, memory, watermark)
        if len(keep) or memory is not None:
            state.update((_packed(pa.Table.from_pandas(keep[names], schema, preserve_index=False)) if len(keep) else None,
                          None if memory is None else _packed(pa.Table.from_pandas(memory, preserve_index=False))))
            if due is not None:
                state.setTimeoutTimestamp(int(due))
        elif state.exists:
            state.remove()
        for start in range(0, max(len(out), 1), 10_000):
            yield out.iloc[start:start + 10_000]

    return (events.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS))).groupBy("_bucket")
            .applyInPandasWithState(run, output, "pending binary, memory binary", "append", GroupStateTimeout.EventTimeTimeout))


def _failure_runs(rows: pd.DataFrame, memory: pd.DataFrame | None, watermark: int):
    """Ends of three failures in a row; the failures that may still begin such a run are remembered."""
    rows = rows.drop_duplicates()
    ready, keep = rows[rows["ts_ms"] <= watermark], rows[rows["ts_ms"] > watermark]
    ready = ready.sort_values(["user_id", "ts_ms", "ip", "event_type"], na_position="first")
    ready = ready[["user_id", "ts_ms", "ip", "failed"]].assign(new=True)
    if memory is not None:
        ready = pd.concat([memory.assign(new=False), ready]).sort_values("user_id", kind="stable", na_position="first")
    by_user = ready.groupby("user_id", dropna=False, sort=False)
    before, first = by_user[["ts_ms", "failed"]].shift(1), by_user[["ts_ms", "failed"]].shift(2)
    ends = ready["new"] & ready["failed"] & before["failed"].eq(True) & first["failed"].eq(True)
    out = pd.DataFrame({"user_id": ready["user_id"][ends], "first_ts": first["ts_ms"][ends].astype("int64"),
                        "second_ts": before["ts_ms"][ends].astype("int64"), "third_ts": ready["ts_ms"][ends], "ip": ready["ip"][ends]})
    after = by_user["failed"].shift(-1)
    open_runs = ready["failed"] & (by_user.cumcount(ascending=False) < 2) & (after.isna() | after.eq(True))
    memory = ready.loc[open_runs, ["user_id", "ts_ms", "ip", "failed"]]
    return out, keep, memory if len(memory) else None, keep["ts_ms"].min() if len(keep) else None


def failure_runs_stream(logins: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Three consecutive failures per user from a login stream, in event-time order.

    Identical repeated rows count once; events later than the watermark
    delay are dropped by the watermark, and so are later copies of events
    already released.
    """
    events = logins.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    failed = F.coalesce(normalized("event_type") == "fail", F.lit(False)).alias("failed")
    return _apply_in_buckets(events.select("user_id", "ip", "event_type", "ts_ms", "received_ms", failed, "event_time"),
                             "user_id", _failure_runs, OUTPUT_SCHEMA)


# ------------------------------------------------------ late-tolerant windows

LATE_STATE_SCHEMA = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("late", T.ArrayType(T.LongType())),
])

LATE_OUTPUT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("window_start_ms", T.LongType()), T.StructField("cnt", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("view_id", T.LongType()),
    T.StructField("user_name", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("received_ms", T.LongType()),
])


def _late_windows(size_ms: int, lateness_ms: int):
    def run(key, pdfs, state: GroupState):
        url = key[0]
        if state.exists:
            starts, counts, late = state.get
            windows = {int(s): [int(c), int(l)] for s, c, l in zip(starts, counts, late)}
        else:
            windows = {}
        watermark = state.getCurrentWatermarkMs()
        # before any watermark exists every row is on time
        has_mark = watermark > 0
        touched, out = set(), []
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                start = int(r.ts_ms) - int(r.ts_ms) % size_ms
                end = start + size_ms
                if not has_mark or end > watermark:
                    kind = 0
                elif end + lateness_ms > watermark:
                    kind = 1
                else:
                    out.append(("too_late", url, None, None, None, int(r.view_id), r.user_name, int(r.ts_ms),
                                int(r.received_ms)))
                    continue
                w = windows.setdefault(start, [0, 0])
                w[0] += 1
                w[1] += kind
                touched.add(start)
        for start in sorted(touched):
            c, l = windows[start]
            out.append(("count", url, start, c, l, None, None, None, None))
        if has_mark:
            windows = {s: v for s, v in windows.items() if s + size_ms + lateness_ms > watermark}
        state.update((list(windows), [v[0] for v in windows.values()], [v[1] for v in windows.values()]))
        yield pd.DataFrame(out, columns=LATE_OUTPUT_SCHEMA.fieldNames())
    return run


def late_tolerant_counts_stream(views: DataFrame, delay: str = "2 seconds", size_ms: int = 10_000,
                                lateness_ms: int = 60_000) -> DataFrame:
    """Per url, window counts that accept rows up to ``lateness_ms`` past the watermark.

    Output rows are tagged: 'count' rows carry the updated (url, window)
    count and how many of its rows were accepted late, emitted whenever a
    window changes; 'too_late' rows are input rows past the allowed
    lateness, passed through unchanged for a side table. The watermark is
    the stream's (max event time of earlier micro-batches minus ``delay``);
    rows without a url move it but are not counted.
    Without timeouts, a url's closed windows are pruned on its next row.
    """
    marked = (views.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
              .where(F.col("url").isNotNull()))
    return (marked.select("url", "view_id", "user_name", "ts_ms", "received_ms", "event_time").groupBy("url")
            .applyInPandasWithState(_late_windows(size_ms, lateness_ms), LATE_OUTPUT_SCHEMA, LATE_STATE_SCHEMA,
                                    "append", GroupStateTimeout.NoTimeout))


# ---------------------------------------------------------- keyed profiles

PROFILE_OUTPUT_SCHEMA = ("view_id long, user_name string, prev_view_id long, views_so_far long, "
                         "url_views_so_far long, first_url string")


def _profiles(ttl_ms: int):
    def step(rows: pd.DataFrame, memory: pd.DataFrame | None, watermark: int):
        """Profiles after each released view; per user and url, the views, the first and the last are remembered."""
        rows = rows.drop_duplicates("view_id")
        ready, keep = rows[rows["ts_ms"] <= watermark], rows[rows["ts_ms"] > watermark]
        ready = ready.sort_values(["ts_ms", "view_id"])
        # remembered views stand before the released ones, each for as many views as it counts
        new = ready.assign(views=1, first_ts=ready["ts_ms"], first_id=ready["view_id"], new=True)
        seen = new if memory is None else pd.concat([memory.sort_values(["ts_ms", "view_id"]).assign(new=False), new], ignore_index=True)
        by_user = seen.groupby("user_name", sort=False)
        by_url = seen.groupby(["user_name", "url"], dropna=False, sort=False)
        last = by_user[["ts_ms", "view_id"]].shift(1)
        firsts = seen.sort_values(["first_ts", "first_id"]).drop_duplicates("user_name").set_index("user_name")["url"]
        out = pd.DataFrame({
            "view_id": seen["view_id"], "user_name": seen["user_name"],
            "prev_view_id": last["view_id"].astype("Int64").where(seen["ts_ms"] - last["ts_ms"] <= ttl_ms),
            "views_so_far": by_user["views"].cumsum(), "url_views_so_far": by_url["views"].cumsum(),
            "first_url": seen["user_name"].map(firsts)})[seen["new"]]
        memory = by_url.agg(views=("views", "sum"), first_ts=("first_ts", "first"), first_id=("first_id", "first"),
                            ts_ms=("ts_ms", "last"), view_id=("view_id", "last")).reset_index()
        return out, keep, memory if len(memory) else None, keep["ts_ms"].min() if len(keep) else None
    return step


def keyed_profiles_stream(views: DataFrame, delay: str = "2 hours", ttl_ms: int = 3_600_000) -> DataFrame:
    """Per view, the user's previous view within ``ttl_ms``, running counts and first url.

    Views count once by id and are released per user
    in (event time, id) order once the watermark passes them. The state is
    the pending views and, per user and url, the number of views, the first
    and the last one.
    """
    events = (views.where(F.col("user_name").isNotNull())
              .withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay))
    return _apply_in_buckets(events.select("user_name", "view_id", "ts_ms", "url", "event_time"), "user_name",
                             _profiles(ttl_ms), PROFILE_OUTPUT_SCHEMA)


# ------------------------------------------------------------ order timeouts

TIMEOUT_OUTPUT_SCHEMA = "order_id string, user_id string, create_ts long, pay_ts long, result string"


def _order_deadlines(within_ms: int):
    def step(rows: pd.DataFrame, _, watermark: int):
        """Results of the orders whose deadline has passed; the events of the others are kept."""
        creates = rows[rows["action"] == "create"].sort_values(["ts_ms", "user_id"]).drop_duplicates("order_id")
        created = rows["order_id"].map(creates.set_index("order_id")["ts_ms"])
        # events of an order never created are dropped a deadline after the last of them
        deadline = created.fillna(rows.groupby("order_id")["ts_ms"].transform("max")) + within_ms
        due = deadline <= watermark
        in_time = due & (rows["action"] == "pay") & (rows["ts_ms"] >= created) & (rows["ts_ms"] < created + within_ms)
        pays = rows[in_time].groupby("order_id")["ts_ms"].min()
        out = creates[due[creates.index]]
        pay_ts = out["order_id"].map(pays).astype("Int64")
        out = pd.DataFrame({"order_id": out["order_id"], "user_id": out["user_id"], "create_ts": out["ts_ms"], "pay_ts": pay_ts,
                            "result": pay_ts.notna().map({True: "paid", False: "timeout"})})
        return out, rows[~due], None, deadline[~due].min() if not due.all() else None
    return step


def order_timeouts_stream(orders: DataFrame, delay: str = "2 hours", within_ms: int = 900_000) -> DataFrame:
    """Each created order's first payment within the limit, or a timeout, emitted once.

    An order's result is emitted when the watermark passes its deadline
    (creation time plus ``within_ms``, exclusive), so payments arriving out
    of order until then still count; the order's state is then removed.
    """
    events = orders.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    return _apply_in_buckets(events.select("order_id", "user_id", normalized("event_type").alias("action"), "ts_ms", "event_time"),
                             "order_id", _order_deadlines(within_ms), TIMEOUT_OUTPUT_SCHEMA)


# ---------------------------------------------------------- reconciliation

RECON_STATE_SCHEMA = T.StructType([
    T.StructField("app_ts", T.LongType()), T.StructField("tp_ts", T.LongType()),
    T.StructField("tp_status", T.StringType()), T.StructField("reported", T.StringType()),
    T.StructField("reports", T.LongType()),
])

RECON_OUTPUT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("app_ts", T.LongType()),
    T.StructField("third_party_ts", T.LongType()), T.StructField("third_party_status", T.StringType()),
    T.StructField("result", T.StringType()), T.StructField("report_no", T.LongType()),
])


def _result(app_ts, tp_ts, wait_ms):
    if app_ts is None:
        return "missing_app"
    if tp_ts is None:
        return "missing_third_party"
    return "matched" if abs(app_ts - tp_ts) <= wait_ms else "too_late"


def _reconcile(wait_ms: int, horizon_ms: int):
    def run(key, pdfs, state: GroupState):
        order = key[0]
        app_ts, tp_ts, tp_status, reported, reports = state.get if state.exists else (None, None, None, None, 0)
        for pdf in pdfs:
            for src, ts, st in zip(pdf["source"].tolist(), pdf["ts_ms"].tolist(), pdf["status"].tolist()):
                ts, st = int(ts), (None if st is None or st != st else st)
                if src == "app" and (app_ts is None or ts < app_ts):
                    app_ts = ts
                elif src == "third-party" and (tp_ts is None or (ts, st is not None, st or "") <
                                               (tp_ts, tp_status is not None, tp_status or "")):
                    tp_ts, tp_status = ts, st
        if app_ts is None and tp_ts is None:
            yield pd.DataFrame([], columns=RECON_OUTPUT_SCHEMA.fieldNames())
            return
        first = min(t for t in (app_ts, tp_ts) if t is not None)
        watermark = state.getCurrentWatermarkMs()
        out = []
        if watermark >= first + wait_ms:
            result = _result(app_ts, tp_ts, wait_ms)
            if result != reported:
                reports += 1
                out.append((order, app_ts, tp_ts, tp_status, result, reports))
                reported = result
        if watermark >= first + horizon_ms:
            state.remove()
        else:
            state.update((app_ts, tp_ts, tp_status, reported, reports))
            state.setTimeoutTimestamp(first + (wait_ms if reported is None else horizon_ms))
        yield pd.DataFrame(out, columns=RECON_OUTPUT_SCHEMA.fieldNames())
    return run


def reconciliation_stream(notices: DataFrame, delay: str = "2 hours", wait_ms: int = 5000,
                          horizon_ms: int = 3_600_000) -> DataFrame:
    """Payment notices matched per order, each result reported once its wait has passed.

    An order is reported when the watermark passes its first notice plus
    ``wait_ms``; if the other side turns up later (within ``horizon_ms``) a
    corrected row follows with the next ``report_no``. The row with the
    highest report number per order is its result. This is the live form: a
    side that comes later than that meets no state, so results that must hold
    for any delay are merged from the stored notices instead.
    """
    events = (notices.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
              .where(F.col("source").isin("app", "third-party")))
    return (events.select("order_id", "source", "status", "ts_ms", "event_time").groupBy("order_id")
            .applyInPandasWithState(_reconcile(wait_ms, horizon_ms), RECON_OUTPUT_SCHEMA, RECON_STATE_SCHEMA,
                                    "append", GroupStateTimeout.EventTimeTimeout))
