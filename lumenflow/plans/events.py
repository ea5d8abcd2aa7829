"""Login, order and payment jobs: routing, sequence alerts, stream-style joins, reconciliation.

Tables: ``login_events`` (attempts), ``order_events`` (order lifecycle),
``payment_events`` (app and third-party notices) and ``action_rules``.
Event types are compared trimmed and lower-cased; identical repeated rows
count once where a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions import validate
from lumenflow.operators import joins, relational, sequences
from lumenflow.operators.ordered import lookback_window, time_bucket, with_lookback
from lumenflow.sources import files
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table


def logins(spark, data_dir):
    return read_table(spark, data_dir, "login_events")


def orders(spark, data_dir):
    return read_table(spark, data_dir, "order_events")


def payments(spark, data_dir):
    return read_table(spark, data_dir, "payment_events")


# ------------------------------------------------------------------ routing

def login_routes():
    """Ordered routing rules on the normalised event type; the first match wins."""
    return [("failures", sequences.normalized("event_type") == "fail"),
            ("successes", sequences.normalized("event_type") == "success")]


def route_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split logins into 'failures', 'successes' and 'other', one output folder per route."""
    routed = relational.route(logins(spark, data_dir), login_routes(), "other")
    out = fresh_dir(spark, "login_routes")
    routed.write.partitionBy("route").parquet(out)
    back = spark.read.parquet(out)
    return back.select("user_id", "ip", "event_type", "ts_ms", "received_ms", "route")


ROUTE_LOGIN_EVENTS_SQL = """
SELECT user_id, ip, event_type, ts_ms, received_ms,
       CASE lower(trim(event_type)) WHEN 'fail' THEN 'failures' WHEN 'success' THEN 'successes' ELSE 'other' END AS route
FROM login_events
"""


# ------------------------------------------------------------ login alerts

def failure_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    events = logins(spark, data_dir).distinct()
    order = [F.col("ts_ms"), F.col("ip").asc_nulls_first(), F.col("event_type").asc_nulls_first()]
    desc = [F.col("ts_ms").desc(), F.col("ip").desc_nulls_last(), F.col("event_type").desc_nulls_last()]
    return sequences.consecutive_runs(events, "user_id", order, desc, "ts_ms",
                                      sequences.normalized("event_type") == "fail", 3, ["ts_ms", "ip"])


def login_fail_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three strictly consecutive failures of one user in event-time order (overlapping)."""
    t = failure_triples(spark, data_dir)
    return t.select("user_id", F.col("step_1_ts_ms").alias("first_ts"), F.col("step_2_ts_ms").alias("second_ts"),
                    F.col("step_3_ts_ms").alias("third_ts"), F.col("step_3_ip").alias("ip"))


_LOGIN_RUN_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events),
o AS (SELECT user_id, ts_ms, ip, lower(trim(event_type)) = 'fail' AS f,
             lag(lower(trim(event_type)) = 'fail', 1) OVER w AS f1, lag(lower(trim(event_type)) = 'fail', 2) OVER w AS f2,
             lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, ip NULLS FIRST, event_type NULLS FIRST))
"""

LOGIN_FAIL_TRIPLES_SQL = _LOGIN_RUN_SQL + """
SELECT user_id, t2 AS first_ts, t1 AS second_ts, ts_ms AS third_ts, ip FROM o
WHERE coalesce(f, false) AND coalesce(f1, false) AND coalesce(f2, false)
"""


def login_state_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """State machine Initial -> S1 -> S2 on failures; alert on every failure in S2.

    Any other event resets to Initial, so an alert is exactly a failure
    preceded by two failures: the same run condition as the triples.
    """
    t = failure_triples(spark, data_dir)
    return t.select("user_id", F.col("step_3_ts_ms").alias("alert_ts"), F.col("step_3_ip").alias("ip"))


LOGIN_STATE_ALERTS_SQL = _LOGIN_RUN_SQL + """
SELECT user_id, ts_ms AS alert_ts, ip FROM o WHERE coalesce(f, false) AND coalesce(f1, false) AND coalesce(f2, false)
"""


# ------------------------------------------------------------ order timeout

def order_pay_timeout(spark: SparkSession, data_dir: str, within_ms: int = 900_000) -> DataFrame:
    """Each created order's first payment within 15 minutes, or a timeout row."""
    ev = orders(spark, data_dir).withColumn("_t", sequences.normalized("event_type"))
    creates = (ev.where(F.col("_t") == "create").groupBy("order_id")
               .agg(F.min(F.struct("ts_ms", "user_id")).alias("_c"))
               .select("order_id", F.col("_c.user_id").alias("user_id"), F.col("_c.ts_ms").alias("create_ts")))
    pays = ev.where(F.col("_t") == "pay").select("order_id", "ts_ms").distinct()
    firsts = sequences.first_follow_within(creates, pays, "order_id", "create_ts", "ts_ms", within_ms)
    return firsts.select("order_id", "user_id", "create_ts", F.col("follow_ts").alias("pay_ts"),
                         F.when(F.col("follow_ts").isNotNull(), "paid").otherwise("timeout").alias("result"))


ORDER_PAY_TIMEOUT_SQL = """
WITH e AS (SELECT *, lower(trim(event_type)) AS t FROM order_events),
c AS (SELECT order_id, arg_min(user_id, (ts_ms, user_id)) AS user_id, min(ts_ms) AS create_ts FROM e WHERE t = 'create' GROUP BY 1)
SELECT c.order_id, c.user_id, c.create_ts, min(p.ts_ms) AS pay_ts,
       CASE WHEN min(p.ts_ms) IS NULL THEN 'timeout' ELSE 'paid' END AS result
FROM c LEFT JOIN e p ON p.order_id = c.order_id AND p.t = 'pay' AND p.ts_ms >= c.create_ts AND p.ts_ms < c.create_ts + 900000
GROUP BY ALL
"""


# ------------------------------------------------------------ dynamic rules

def dynamic_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive order actions of a user matched against the rule in force."""
    ev = orders(spark, data_dir).distinct().withColumn("_t", sequences.normalized("event_type"))
    ev = ev.withColumn("_tb", time_bucket("ts_ms", 3_600_000))
    order = [F.col("ts_ms"), F.col("order_id"), F.col("event_type")]
    desc = [F.col("ts_ms").desc(), F.col("order_id").desc(), F.col("event_type").desc()]
    w = lookback_window(["user_id"], "_tb", order)
    pairs = with_lookback(ev, ["user_id"], order, desc, "_tb", 1, {
        "prev_t": F.lag("_t").over(w), "prev_order_id": F.lag("order_id").over(w),
        "prev_ts": F.lag("ts_ms").over(w)}).where(F.col("prev_t").isNotNull())
    rules = read_table(spark, data_dir, "action_rules")
    matched = sequences.match_rules(pairs, rules, "prev_t", "_t", "ts_ms")
    return matched.select("user_id", "rule_id", "prev_order_id", "prev_ts", "order_id", F.col("ts_ms").alias("ts"))


DYNAMIC_RULE_MATCHES_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events),
p AS (SELECT user_id, order_id, ts_ms, lower(trim(event_type)) AS t,
             lag(lower(trim(event_type))) OVER w AS pt, lag(order_id) OVER w AS prev_order_id, lag(ts_ms) OVER w AS prev_ts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, order_id, event_type)),
r AS (SELECT *, lead(effective_ms) OVER (ORDER BY effective_ms) AS until FROM action_rules)
SELECT p.user_id, r.rule_id, p.prev_order_id, p.prev_ts, p.order_id, p.ts_ms AS ts
FROM p JOIN r ON p.ts_ms >= r.effective_ms AND (r.until IS NULL OR p.ts_ms < r.until)
WHERE p.pt IS NOT NULL AND p.pt = r.action1 AND p.t = r.action2
"""


# --------------------------------------------------------------- the joins

def order_click_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation with the user's views from 5 s before to 10 s after it."""
    creates = (orders(spark, data_dir).where(sequences.normalized("event_type") == "create").distinct()
               .select("order_id", "user_id", F.col("ts_ms").alias("order_ts")))
    views = (read_table(spark, data_dir, "page_views").where(F.col("user_name").isNotNull())
             .dropDuplicates(["view_id"])
             .select("view_id", "user_name", "url", F.col("ts_ms").alias("view_ts")))
    pairs = joins.interval_join(creates, views, "user_id", "user_name", "order_ts", "view_ts", -5000, 10_000)
    return pairs.select("order_id", "user_id", "order_ts", "view_id", "url", "view_ts")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ts_ms AS order_ts FROM order_events WHERE lower(trim(event_type)) = 'create'),
v AS (SELECT DISTINCT ON (view_id) view_id, user_name, url, ts_ms AS view_ts FROM page_views)
SELECT order_id, user_id, order_ts, view_id, url, view_ts FROM o JOIN v
ON v.user_name = o.user_id AND v.view_ts BETWEEN o.order_ts - 5000 AND o.order_ts + 10000
"""


def order_payment_window_join(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    o = orders(spark, data_dir).distinct().select("order_id", "event_type", F.col("ts_ms").alias("order_ts"))
    p = payments(spark, data_dir).distinct().select("order_id", "source", "status", F.col("ts_ms").alias("payment_ts"))
    j = joins.window_join(o, p, "order_id", "order_ts", "payment_ts", size_ms)
    return j.select("order_id", "window_start", "event_type", "order_ts", "source", "status", "payment_ts")


ORDER_PAYMENT_WINDOW_JOIN_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_events), p AS (SELECT DISTINCT * FROM payment_events)
SELECT o.order_id, epoch_ms((o.ts_ms // 5000) * 5000) AS window_start, o.event_type, o.ts_ms AS order_ts,
       p.source, p.status, p.ts_ms AS payment_ts
FROM o JOIN p ON o.order_id = p.order_id AND o.ts_ms // 5000 = p.ts_ms // 5000
"""


def order_payment_window_cogroup(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    o = orders(spark, data_dir).distinct()
    p = payments(spark, data_dir).distinct()
    return joins.window_cogroup(o, p, "order_id", "ts_ms", "ts_ms", size_ms, "order_ts", "payment_ts")


ORDER_PAYMENT_WINDOW_COGROUP_SQL = """
WITH o AS (SELECT order_id, ts_ms // 5000 AS w, ts_ms FROM (SELECT DISTINCT * FROM order_events)),
p AS (SELECT order_id, ts_ms // 5000 AS w, ts_ms FROM (SELECT DISTINCT * FROM payment_events)),
k AS (SELECT order_id, w FROM o UNION SELECT order_id, w FROM p),
ol AS (SELECT order_id, w, list_sort(list(ts_ms)) AS l FROM o GROUP BY ALL),
pl AS (SELECT order_id, w, list_sort(list(ts_ms)) AS l FROM p GROUP BY ALL)
SELECT k.order_id, epoch_ms(k.w * 5000) AS window_start, coalesce(ol.l, []::BIGINT[]) AS order_ts, coalesce(pl.l, []::BIGINT[]) AS payment_ts
FROM k LEFT JOIN ol USING (order_id, w) LEFT JOIN pl USING (order_id, w)
"""


def order_payment_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order event paired with every notice of the same order, whatever their times."""
    o = orders(spark, data_dir).distinct().select("order_id", "event_type", F.col("ts_ms").alias("order_ts"))
    p = payments(spark, data_dir).distinct().select("order_id", "source", "status", F.col("ts_ms").alias("payment_ts"))
    return o.join(p, "order_id").select("order_id", "event_type", "order_ts", "source", "status", "payment_ts")


ORDER_PAYMENT_HISTORY_JOIN_SQL = """
SELECT o.order_id, o.event_type, o.ts_ms AS order_ts, p.source, p.status, p.ts_ms AS payment_ts
FROM (SELECT DISTINCT * FROM order_events) o JOIN (SELECT DISTINCT * FROM payment_events) p USING (order_id)
"""


def payment_reconciliation(spark: SparkSession, data_dir: str, wait_ms: int = 5000) -> DataFrame:
    notices = payments(spark, data_dir).distinct()
    return joins.reconcile(notices, "order_id", "source", "ts_ms", "status", "app", "third-party", wait_ms)


PAYMENT_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM payment_events),
a AS (SELECT order_id, min(ts_ms) AS app_ts FROM d WHERE source = 'app' GROUP BY 1),
t AS (SELECT order_id, third_party_ts, third_party_status FROM (
        SELECT order_id, ts_ms AS third_party_ts, status AS third_party_status,
               row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, status NULLS FIRST) AS rn
        FROM d WHERE source = 'third-party') WHERE rn = 1),
k AS (SELECT DISTINCT order_id FROM d)
SELECT k.order_id, a.app_ts, t.third_party_ts, t.third_party_status,
       CASE WHEN a.app_ts IS NULL THEN 'missing_app' WHEN t.third_party_ts IS NULL THEN 'missing_third_party'
            WHEN abs(a.app_ts - t.third_party_ts) <= 5000 THEN 'matched' ELSE 'too_late' END AS result
FROM k LEFT JOIN a USING (order_id) LEFT JOIN t USING (order_id)
"""


# --------------------------------------------------------- unions and sets

def user_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and order events in one activity table, each row tagged with its origin."""
    a = logins(spark, data_dir).select("user_id", F.col("event_type").alias("activity"),
                                       F.col("ip").alias("detail"), "ts_ms", F.lit("login").alias("origin"))
    b = orders(spark, data_dir).select("user_id", F.col("event_type").alias("activity"),
                                       F.col("order_id").alias("detail"), "ts_ms", F.lit("order").alias("origin"))
    return a.unionByName(b)


USER_ACTIVITY_UNION_SQL = """
SELECT user_id, event_type AS activity, ip AS detail, ts_ms, 'login' AS origin FROM login_events
UNION ALL SELECT user_id, event_type, order_id, ts_ms, 'order' FROM order_events
"""


def order_payment_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids in both tables, only in orders, or only in payments (one aggregate)."""
    a = orders(spark, data_dir).select("order_id", F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = payments(spark, data_dir).select("order_id", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    sides = a.unionByName(b).groupBy("order_id").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    kind = (F.when((F.col("_a") == 1) & (F.col("_b") == 1), "both")
            .when(F.col("_a") == 1, "orders_only").otherwise("payments_only"))
    return sides.select(kind.alias("kind"), "order_id")


ORDER_PAYMENT_ID_SETS_SQL = """
SELECT 'both' AS kind, order_id FROM (SELECT order_id FROM order_events INTERSECT SELECT order_id FROM payment_events)
UNION ALL SELECT 'orders_only', order_id FROM (SELECT order_id FROM order_events EXCEPT SELECT order_id FROM payment_events)
UNION ALL SELECT 'payments_only', order_id FROM (SELECT order_id FROM payment_events EXCEPT SELECT order_id FROM order_events)
"""


# ------------------------------------------------------------------ export

def export_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order events as CSV, JSON lines and text; return the JSON folder read back.

    The CSV folder is read back, too; should it not hold as many rows, the job fails.
    """
    ev = orders(spark, data_dir)
    root = fresh_dir(spark, "order_export")
    files.write_csv(ev, f"{root}/csv")
    files.write_json(ev, f"{root}/json")
    files.write_text(ev, f"{root}/text", ",")
    back = files.read_json_typed(spark, f"{root}/json", ev.schema)
    if files.read_csv(spark, f"{root}/csv", ev.schema).count() != back.count():
        raise RuntimeError(f"the CSV export in {root}/csv does not read back as it was written")
    return back


EXPORT_ORDER_EVENTS_SQL = "SELECT * FROM order_events"


# ------------------------------------------------------------ format checks

def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, valid and invalid counts of profile e-mails and login IP addresses."""
    return validate.format_report([
        ("profile_docs", "email", "email", read_table(spark, data_dir, "profile_docs")),
        ("login_events", "ip", "ip", logins(spark, data_dir)),
    ])


# ------------------------------------------------------------- click lines

def parse_click_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Typed clicks from headerless 'user, url, ts_ms' lines (', ' between fields).

    The user name is the text before the first separator and the time the
    text after the last one, so URLs may hold commas. Fields are trimmed;
    an empty field is null. ``event_second`` truncates the event time to
    whole seconds, as the SQL form of the job does.
    """
    m = [F.regexp_extract(F.col(line), r"(?s)^(.*?), (.*), (.*)$", i) for i in (1, 2, 3)]

    def field(c):
        t = F.trim(c)
        return F.when(t != "", t)

    ts = field(m[2]).try_cast("long")
    return lines.select(field(m[0]).alias("user_name"), field(m[1]).alias("url"), ts.alias("ts_ms"),
                        F.timestamp_millis(ts).alias("event_time"),
                        F.date_trunc("second", F.timestamp_millis(ts)).alias("event_second"))
