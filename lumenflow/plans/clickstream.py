"""Click-stream jobs over ``page_views`` (and its joins with orders).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Where a job's
result can be stated in plain SQL, a ``*_SQL`` constant beside it gives that
statement over the tables registered as views under their own names; the
tests compare both.

Conventions: event time is ``ts_ms`` as a UTC instant; a repeated
``view_id`` is a redelivered copy and counts once unless a job says
otherwise; user names and URLs compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators import aggregates, analytic, relational, timewindows
from lumenflow.operators.timewindows import event_time
from lumenflow.sources import jdbc
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table

HOT_USER = "crawler.bot"


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def distinct_views(spark: SparkSession, data_dir: str, *conditions) -> DataFrame:
    """Page views meeting ``conditions``, redelivered copies removed (copies share ``view_id``).

    Copies are identical rows, so the conditions are applied before the
    de-duplication, where they reach the Parquet scan.
    """
    views = page_views(spark, data_dir)
    for c in conditions:
        views = views.where(c)
    return views.dropDuplicates(["view_id"])


def _named_views(spark, data_dir, need_url=False):
    conditions = [F.col("user_name").isNotNull()]
    if need_url:
        conditions.append(F.col("url").isNotNull())
    return distinct_views(spark, data_dir, *conditions)


# ---------------------------------------------------------------- latest view

def latest_view_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest view (largest ts_ms; on ties the smallest view_id)."""
    views = page_views(spark, data_dir).where(F.col("user_name").isNotNull())
    return aggregates.extreme_row(views, ["user_name"], [F.col("ts_ms"), -F.col("view_id")],
                                  ["view_id", "url", "ts_ms"], largest=True)


LATEST_VIEW_PER_USER_SQL = """
SELECT user_name, view_id, url, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms DESC, view_id ASC) AS rn
  FROM page_views WHERE user_name IS NOT NULL) WHERE rn = 1
"""


# ------------------------------------------------------------ windowed top-n

def register_view_events(spark: SparkSession, data_dir: str, name: str = "page_view_events") -> str:
    """Register distinct page views with an ``event_time`` column as a temp view."""
    (distinct_views(spark, data_dir).withColumn("event_time", event_time("ts_ms"))
     .createOrReplaceTempView(name))
    return name


HOURLY_TOP_USERS_SPARK_SQL = """
SELECT window_start, window_end, user_name, cnt, row_num FROM (
  SELECT window_start, window_end, user_name, cnt,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_name) AS row_num
  FROM (SELECT window(event_time, '1 hour').start AS window_start,
               window(event_time, '1 hour').end AS window_end,
               user_name, count(*) AS cnt
        FROM {view}
        WHERE user_name IS NOT NULL AND url IS NOT NULL
        GROUP BY window(event_time, '1 hour'), user_name))
WHERE row_num <= 2
"""


def hourly_top_two_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-hour tumbling window, the two users with most views, via Spark SQL."""
    view = register_view_events(spark, data_dir)
    return spark.sql(HOURLY_TOP_USERS_SPARK_SQL.format(view=view))


HOURLY_TOP_TWO_USERS_SQL = """
SELECT window_start, window_end, user_name, cnt, row_num FROM (
  SELECT window_start, window_end, user_name, cnt,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_name) AS INTEGER) AS row_num
  FROM (SELECT epoch_ms((ts_ms // 3600000) * 3600000) AS window_start,
               epoch_ms((ts_ms // 3600000) * 3600000 + 3600000) AS window_end,
               user_name, count(*) AS cnt
        FROM (SELECT DISTINCT ON (view_id) * FROM page_views)
        WHERE user_name IS NOT NULL AND url IS NOT NULL
        GROUP BY ALL))
WHERE row_num <= 2
"""


def hot_urls_top_two_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most viewed URLs per 10-second window sliding by 5 seconds."""
    views = (distinct_views(spark, data_dir, F.col("url").isNotNull())
             .withColumn("event_time", event_time("ts_ms")))
    counts = timewindows.window_aggregate(views, ["url"], "event_time", "10 seconds", "5 seconds")
    ranked = timewindows.top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url")], 2)
    return ranked.select("window_start", "window_end", "url", "cnt", "rank")


HOT_URLS_TOP_TWO_SLIDING_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE url IS NOT NULL),
w AS (SELECT (ts_ms // 5000) * 5000 - k * 5000 AS ws, url FROM v, (VALUES (0), (1)) t(k)),
c AS (SELECT ws, url, count(*) AS cnt FROM w GROUP BY ALL)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, url, cnt, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS INTEGER) AS rank FROM c)
WHERE rank <= 2
"""


def global_top_two_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two users by views with a url over the whole table."""
    counts = (_named_views(spark, data_dir, need_url=True).groupBy("user_name")
              .agg(F.count(F.lit(1)).alias("cnt")))
    return aggregates.top_n_keys(counts, [F.col("cnt").desc(), F.col("user_name")], 2, "row_num")


GLOBAL_TOP_TWO_USERS_SQL = """
SELECT user_name, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, user_name) AS INTEGER) AS row_num
FROM (SELECT user_name, count(*) AS cnt FROM (SELECT DISTINCT ON (view_id) * FROM page_views)
      WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY user_name)
ORDER BY cnt DESC, user_name LIMIT 2
"""


# ------------------------------------------------------------- window counts

def user_counts_tumbling_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _named_views(spark, data_dir).withColumn("event_time", event_time("ts_ms"))
    counts = timewindows.window_aggregate(views, ["user_name"], "event_time", "10 seconds")
    return counts.select("user_name", "window_end", "cnt")


USER_COUNTS_TUMBLING_10S_SQL = """
SELECT user_name, epoch_ms((ts_ms // 10000) * 10000 + 10000) AS window_end, count(*) AS cnt
FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL GROUP BY ALL
"""


def user_counts_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _named_views(spark, data_dir, need_url=True).withColumn("event_time", event_time("ts_ms"))
    counts = timewindows.hop_aggregate(views, ["user_name"], "event_time", "5 seconds", "10 seconds")
    return counts.select("user_name", "window_start", "window_end", "cnt")


USER_COUNTS_HOP_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE user_name IS NOT NULL AND url IS NOT NULL)
SELECT user_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt
FROM (SELECT user_name, (ts_ms // 5000) * 5000 - k * 5000 AS ws FROM v, (VALUES (0), (1)) t(k))
GROUP BY ALL
"""


def user_counts_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    views = _named_views(spark, data_dir, need_url=True).withColumn("event_time", event_time("ts_ms"))
    return timewindows.cumulative_counts(views, ["user_name"], "event_time", 1800, 3600)


USER_COUNTS_CUMULATIVE_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE user_name IS NOT NULL AND url IS NOT NULL)
SELECT user_name, epoch_ms(h) AS window_start, epoch_ms(h + e) AS window_end, count(*) AS cnt
FROM (SELECT user_name, (ts_ms // 3600000) * 3600000 AS h, ts_ms FROM v), (VALUES (1800000), (3600000)) t(e)
WHERE ts_ms < h + e GROUP BY ALL
"""


def unique_visitors_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per 10-second window, as two chained aggregates."""
    views = (page_views(spark, data_dir).where(F.col("user_name").isNotNull())
             .withColumn("event_time", event_time("ts_ms")))
    per_user = timewindows.window_aggregate(views, ["user_name"], "event_time", "10 seconds")
    return (per_user.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("uv")))


UNIQUE_VISITORS_10S_SQL = """
SELECT epoch_ms((ts_ms // 10000) * 10000) AS window_start, epoch_ms((ts_ms // 10000) * 10000 + 10000) AS window_end,
       count(DISTINCT user_name) AS uv
FROM page_views WHERE user_name IS NOT NULL GROUP BY ALL
"""


def views_per_visitor_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per distinct user in 10-second windows sliding by 2 seconds."""
    views = _named_views(spark, data_dir).withColumn("event_time", event_time("ts_ms"))
    counts = timewindows.sliding_visitors(views, "user_name", "event_time", 10, 2)
    return counts.withColumn("ratio", F.col("pv") / F.col("uv"))


VIEWS_PER_VISITOR_SLIDING_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE user_name IS NOT NULL),
w AS (SELECT (ts_ms // 2000) * 2000 - k * 2000 AS ws, user_name FROM v, range(5) t(k))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS pv,
       count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS ratio
FROM w GROUP BY ws
"""


def late_tolerant_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL counts per 10 s window accepting corrections 1 min past a 2 s watermark."""
    counts, _ = analytic_late_counts(page_views(spark, data_dir))
    return counts


def analytic_late_counts(views: DataFrame):
    from lumenflow.operators.late import late_window_counts
    return late_window_counts(views, key="url", ts="ts_ms", arrival="received_ms",
                              size_ms=10_000, delay_ms=2_000, lateness_ms=60_000)


LATE_TOLERANT_URL_COUNTS_SQL = """
WITH r AS (SELECT received_ms, max(ts_ms) AS mx FROM page_views GROUP BY received_ms),
wm AS (SELECT received_ms, max(mx) OVER (ORDER BY received_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM r),
t AS (SELECT p.url, (p.ts_ms // 10000) * 10000 AS ws, wm.wm FROM page_views p JOIN wm USING (received_ms) WHERE p.url IS NOT NULL),
c AS (SELECT url, ws, CASE WHEN wm IS NULL OR ws + 10000 > wm THEN 0 WHEN ws + 70000 > wm THEN 1 ELSE 2 END AS k FROM t)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt,
       count(*) FILTER (WHERE k = 1) AS late_rows
FROM c WHERE k < 2 GROUP BY url, ws
"""


# ---------------------------------------------------- per-user ordered state

def periodic_user_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.periodic_count(_named_views(spark, data_dir), "user_name", "ts_ms", 10_000)


def every_fifth_average_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.every_nth_average(_named_views(spark, data_dir), "user_name", "ts_ms",
                                      "view_id", 5)


EVERY_FIFTH_AVERAGE_TS_SQL = """
SELECT user_name, view_no, CAST(floor(s / view_no) AS BIGINT) AS avg_ts FROM (
  SELECT user_name, row_number() OVER w AS view_no, sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
  FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, view_id ROWS UNBOUNDED PRECEDING))
WHERE view_no % 5 = 0
"""


def keyed_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.keyed_profile(page_views(spark, data_dir).where(F.col("user_name").isNotNull()))


KEYED_USER_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE user_name IS NOT NULL)
SELECT view_id, user_name,
       CASE WHEN ts_ms - lag(ts_ms) OVER w <= 3600000 THEN lag(view_id) OVER w END AS prev_view_id,
       count(*) OVER (w ROWS UNBOUNDED PRECEDING) AS views_so_far,
       count(*) OVER (PARTITION BY user_name, url ORDER BY ts_ms, view_id ROWS UNBOUNDED PRECEDING) AS url_views_so_far,
       first_value(url) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_url
FROM v WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, view_id)
"""


def follow_up_timers_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.follow_up_timers(_named_views(spark, data_dir), "user_name", "ts_ms", 10_000)


FOLLOW_UP_TIMERS_10S_SQL = """
SELECT user_name, epoch_ms(ts_ms + 10000) AS fire_time, count(*) AS views
FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL GROUP BY ALL
"""


def running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.running_leader(_named_views(spark, data_dir), "user_name", "ts_ms", "view_id")


RUNNING_LEADER_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views WHERE user_name IS NOT NULL),
c AS (SELECT view_id, user_name, ts_ms,
             count(*) OVER (PARTITION BY user_name ORDER BY ts_ms, view_id ROWS UNBOUNDED PRECEDING) AS cnt FROM v)
SELECT view_id, b.u AS leader, b.c AS leader_cnt FROM (
  SELECT view_id, max({'c': cnt, 't': ts_ms, 'i': view_id, 'u': user_name})
         OVER (ORDER BY ts_ms, view_id ROWS UNBOUNDED PRECEDING) AS b FROM c)
"""


def moving_average_ts_4(spark: SparkSession, data_dir: str) -> DataFrame:
    out = analytic.moving_average(_named_views(spark, data_dir), "user_name", "ts_ms", "view_id",
                                  "ts_ms", 3)
    return out.select("view_id", "user_name", F.col("avg_value").alias("avg_ts"))


MOVING_AVERAGE_TS_4_SQL = """
SELECT view_id, user_name,
       CAST(trunc(sum(ts_ms) OVER w / count(*) OVER w) AS BIGINT) AS avg_ts
FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, view_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def running_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = analytic.running_stats(_named_views(spark, data_dir), "user_name", "ts_ms", "view_id")
    return out.select("view_id", "user_name", F.col("cnt").cast("long"), "min_ts", "max_ts")


RUNNING_USER_STATS_SQL = """
SELECT view_id, user_name, count(*) OVER w AS cnt, min(ts_ms) OVER w AS min_ts, max(ts_ms) OVER w AS max_ts
FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, view_id ROWS UNBOUNDED PRECEDING)
"""


def user_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.changelog_counts(_named_views(spark, data_dir), "user_name", "ts_ms", "view_id")


USER_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT view_id, user_name,
                  count(*) OVER (PARTITION BY user_name ORDER BY ts_ms, view_id ROWS UNBOUNDED PRECEDING) AS cnt
           FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL)
SELECT view_id, '+I' AS op, user_name, cnt FROM c WHERE cnt = 1
UNION ALL SELECT view_id, '-U', user_name, cnt - 1 FROM c WHERE cnt > 1
UNION ALL SELECT view_id, '+U', user_name, cnt FROM c WHERE cnt > 1
"""


# -------------------------------------------------------- functions and udfs

def user_name_string_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-bit string hash of each distinct user name through a SQL-registered function."""
    from lumenflow.operators import udfs
    udfs.register_string_hash(spark)
    page_views(spark, data_dir).createOrReplaceTempView("page_views_for_hash")
    return spark.sql("SELECT user_name, string_hash(user_name) AS name_hash FROM "
                     "(SELECT DISTINCT user_name FROM page_views_for_hash WHERE user_name IS NOT NULL)")


def url_split_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each viewed URL on '?' in a lateral join: one row per piece."""
    from lumenflow.operators import udfs
    views = distinct_views(spark, data_dir, F.col("url").isNotNull())
    return udfs.split_lateral(views, "view_id", "url", "?")


URL_SPLIT_LATERAL_SQL = """
SELECT view_id, CAST(p.i - 1 AS INTEGER) AS piece_no, p.w AS word, CAST(length(p.w) AS INTEGER) AS length
FROM (SELECT DISTINCT ON (view_id) * FROM page_views WHERE url IS NOT NULL),
     LATERAL (SELECT unnest(string_split(url, '?')) AS w, generate_subscripts(string_split(url, '?'), 1) AS i) p
"""


# ------------------------------------------------------------ sampling, stats

def hot_user_bucket_write(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Write views into ``n`` user buckets, the hot bot user pinned to bucket n - 1."""
    from lumenflow.operators import layout
    views = page_views(spark, data_dir)
    out = fresh_dir(spark, "view_buckets")
    layout.write_buckets(views, "user_name", n, out, pinned=HOT_USER)
    return spark.read.parquet(out).select("view_id", "user_name", F.col("bucket").cast("int"))


def sample_views(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Bernoulli sample by view id that a given seed repeats exactly."""
    return relational.sample_by_key(page_views(spark, data_dir), "view_id", fraction, seed)


def view_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    views = page_views(spark, data_dir)
    return aggregates.numeric_summary(views, F.col("received_ms") - F.col("ts_ms"), "delay")


VIEW_DELAY_SUMMARY_SQL = """
SELECT count(*) AS cnt, min(d) AS min_delay, max(d) AS max_delay, sum(d) AS sum_delay, avg(d) AS mean_delay,
       var_pop(d) AS var_pop, var_samp(d) AS var_samp, stddev_pop(d) AS stddev_pop, stddev_samp(d) AS stddev_samp
FROM (SELECT received_ms - ts_ms AS d FROM page_views)
"""


def bucketed_two_level_aggregate(spark: SparkSession, data_dir: str, zero: int = 0) -> DataFrame:
    views = page_views(spark, data_dir).where(F.col("user_name").isNotNull())
    return aggregates.two_level_aggregate(
        views, ["user_name"], F.pmod(F.col("view_id"), F.lit(8)), F.pmod(F.col("ts_ms"), F.lit(1000)),
        zero, inner="max", outer="sum")


BUCKETED_TWO_LEVEL_AGGREGATE_SQL = """
SELECT user_name, sum(inner_v) AS result FROM (
  SELECT user_name, view_id % 8 AS b, greatest(0, max(ts_ms % 1000)) AS inner_v
  FROM page_views WHERE user_name IS NOT NULL GROUP BY ALL) GROUP BY user_name
"""


def observed_url_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Observation]:
    """URL view counts plus the side metrics of the run that computes them."""
    return aggregates.observed_counts(
        page_views(spark, data_dir), ["url"],
        {"rows_read": F.count(F.lit(1)),
         "null_urls": F.count_if(F.col("url").isNull()),
         "late_rows": F.count_if(F.col("received_ms") - F.col("ts_ms") > 3000)})


def url_views_observed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = observed_url_counts(spark, data_dir)
    return counts


URL_VIEWS_OBSERVED_METRICS_SQL = "SELECT url, count(*) AS cnt FROM page_views GROUP BY url"


def approx_visitors_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per url from stored, mergeable sketches."""
    views = page_views(spark, data_dir).where(F.col("url").isNotNull() & F.col("user_name").isNotNull())
    sketches = aggregates.distinct_sketches(views, ["url"], "user_name")
    out = fresh_dir(spark, "url_user_sketches")
    sketches.write.parquet(out)
    return aggregates.sketch_estimates(spark.read.parquet(out), ["url"], "approx_users")


# ------------------------------------------------------- views versus orders

def viewers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    viewers = page_views(spark, data_dir).select("user_name").where(F.col("user_name").isNotNull()).distinct()
    buyers = read_table(spark, data_dir, "order_events").select(F.col("user_id").alias("user_name"))
    return viewers.join(buyers, "user_name", "left_anti")


VIEWERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT user_name FROM page_views WHERE user_name IS NOT NULL
AND user_name NOT IN (SELECT user_id FROM order_events)
"""


def user_activity_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    from lumenflow.operators import joins
    views = _named_views(spark, data_dir)
    orders = read_table(spark, data_dir, "order_events").select("user_id", "order_id").distinct()
    return joins.cogroup_lists(views.select(F.col("user_name").alias("user"), F.col("url")),
                               orders.select(F.col("user_id").alias("user"), F.col("order_id")),
                               "user", "url", "order_id", left_name="urls", right_name="order_ids")


USER_ACTIVITY_COGROUP_SQL = """
WITH v AS (SELECT user_name AS u, list_sort(list(url)) AS urls
           FROM (SELECT DISTINCT ON (view_id) * FROM page_views) WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY 1),
vu AS (SELECT DISTINCT user_name AS u FROM page_views WHERE user_name IS NOT NULL),
o AS (SELECT user_id AS u, list_sort(list(DISTINCT order_id)) AS order_ids FROM order_events GROUP BY 1),
k AS (SELECT u FROM vu UNION SELECT u FROM o)
SELECT k.u AS "user", coalesce(v.urls, []) AS urls, coalesce(o.order_ids, []) AS order_ids
FROM k LEFT JOIN v USING (u) LEFT JOIN o USING (u)
"""


# ------------------------------------------------------------ messages, jdbc

def encode_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    from lumenflow.sources import messages
    return messages.encode_json_messages(page_views(spark, data_dir), key_col="user_name")


def view_id_range_copy(spark: SparkSession, data_dir: str, lo: int | None = None,
                       hi: int | None = None, n: int = 4) -> DataFrame:
    """Load distinct views into an embedded database table and read an id range back."""
    views = page_views(spark, data_dir).distinct()
    if lo is None:
        lo = views.agg(F.min("view_id")).first()[0]
    if hi is None:
        hi = lo + 999_999
    url = jdbc.embedded_url(fresh_dir(spark, "viewdb").rsplit("/", 1)[-1])
    jdbc.write_table(views, url, "PAGE_VIEWS")
    return jdbc.read_key_range(spark, url, "PAGE_VIEWS", "view_id", lo, hi, n)


def late_url_rows_diverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views too late for the late-tolerant URL counts, unchanged (their side table)."""
    _, too_late = analytic_late_counts(page_views(spark, data_dir))
    return too_late


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term its searches, its visitors and the mean number of terms of those searches."""
    query = F.regexp_extract("url", r"(?s)^/search\?(?:[^#]*?&)?q=([^&#]*)", 1)
    searches = read_table(spark, data_dir, "page_views").dropDuplicates(["view_id"]).filter(F.col("url").startswith("/search?")).select(
        "user_name", F.array_distinct(F.array_remove(F.split(F.lower(query), "[+]"), "")).alias("terms"))
    return searches.select("user_name", F.size("terms").alias("n"), F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("searches"), F.count_distinct("user_name").alias("visitors"), F.avg("n").alias("mean_terms"))


SITE_SEARCH_TERMS_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) user_name, split_part(substr(url, 9), '#', 1) AS p FROM page_views WHERE starts_with(url, '/search?')),
q AS (SELECT user_name, list_filter(string_split(p, '&'), lambda x: starts_with(x, 'q='))[1] AS q FROM v),
t AS (SELECT user_name, list_distinct(list_filter(string_split(lower(substr(q, 3)), '+'), lambda x: x <> '')) AS terms FROM q WHERE q IS NOT NULL),
e AS (SELECT user_name, len(terms) AS n, unnest(terms) AS term FROM t)
SELECT term, count(*) AS searches, count(DISTINCT user_name) AS visitors, avg(n) AS mean_terms FROM e GROUP BY 1
"""
