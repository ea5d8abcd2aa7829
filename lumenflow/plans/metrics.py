"""Service metrics from scraped counters (``counter_samples``).

A series is one metric with one label set. Counters only grow, except when
an instance restarts and the counter drops: a drop is a reset and the new
value is the whole increase. Per-series increases are computed with a
bucketed look-back of one sample, so a long series is split by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators.ordered import lookback_window, time_bucket, with_lookback
from lumenflow.operators.timewindows import top_n
from lumenflow.sources.tables import read_table

COUNT = "http_server_requests_seconds_count"
SUM = "http_server_requests_seconds_sum"
MAX = "http_server_requests_seconds_max"


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_samples")


def series_key(labels: str = "labels") -> Column:
    """A sortable text key for a label map (entries sorted by name)."""
    return F.to_json(F.array_sort(F.map_entries(F.col(labels))))


def is_5xx(labels: str = "labels") -> Column:
    return F.coalesce(F.col(labels)["status"].startswith("5"), F.lit(False))


def increases(df: DataFrame) -> DataFrame:
    """Per sample, the increase since the series' previous sample (reset-aware; none for the first)."""
    s = (df.where(F.col("value").isNotNull())
         .withColumns({"_series": F.concat_ws("#", F.col("metric"), series_key()),
                       "_ms": F.unix_millis(F.col("ts"))})
         .withColumn("_tb", time_bucket("_ms", 3_600_000)))
    order = [F.col("_ms")]
    w = lookback_window(["_series"], "_tb", order)
    out = with_lookback(s, ["_series"], order, [F.col("_ms").desc()], "_tb", 1,
                        {"_prev": F.lag("value").over(w)})
    inc = F.when(F.col("_prev").isNull(), F.lit(None)).when(F.col("value") < F.col("_prev"), F.col("value")) \
        .otherwise(F.col("value") - F.col("_prev"))
    return out.withColumn("increase", inc).drop("_prev", "_tb")


def minute(ts: str = "ts") -> Column:
    return F.date_trunc("minute", F.col(ts))


def counter_rate_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second request rate per minute, summed over series, for all requests and 5xx."""
    inc = increases(samples(spark, data_dir).where(F.col("metric") == COUNT)).where(F.col("increase").isNotNull())
    scoped = inc.select(minute().alias("window_start"), "increase",
                        F.explode(F.when(is_5xx(), F.array(F.lit("all"), F.lit("5xx")))
                                  .otherwise(F.array(F.lit("all")))).alias("scope"))
    return scoped.groupBy("window_start", "scope").agg((F.sum("increase") / 60).alias("rate"))


COUNTER_RATE_1M_SQL = """
WITH s AS (SELECT labels, ts, value, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev
           FROM counter_samples WHERE metric = 'http_server_requests_seconds_count' AND value IS NOT NULL),
i AS (SELECT labels, date_trunc('minute', ts) AS w, CASE WHEN value < prev THEN value ELSE value - prev END AS inc
      FROM s WHERE prev IS NOT NULL)
SELECT w AS window_start, 'all' AS scope, sum(inc) / 60 AS rate FROM i GROUP BY w
UNION ALL SELECT w, '5xx', sum(inc) / 60 FROM i WHERE starts_with(labels['status'], '5') GROUP BY w
"""


def service_latency_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: mean latency (increase of sum / increase of count) and max latency, without 5xx."""
    ok = samples(spark, data_dir).where(~is_5xx() & F.col("metric").isin(COUNT, SUM, MAX)
                                        & F.col("value").isNotNull())
    inc = increases(ok.where(F.col("metric").isin(COUNT, SUM)))
    totals = inc.groupBy(minute().alias("window_start")).agg(
        F.sum(F.when(F.col("metric") == SUM, F.col("increase"))).alias("_s"),
        F.sum(F.when(F.col("metric") == COUNT, F.col("increase"))).alias("_c"))
    peaks = ok.groupBy(minute().alias("window_start")).agg(
        F.max(F.when(F.col("metric") == MAX, F.col("value"))).alias("max_latency"))
    return (peaks.join(totals, "window_start", "left")
            .select("window_start", F.when(F.col("_c") != 0, F.col("_s") / F.col("_c")).alias("mean_latency"),
                    "max_latency"))


SERVICE_LATENCY_BY_MINUTE_SQL = """
WITH ok AS (SELECT * FROM counter_samples WHERE NOT coalesce(starts_with(labels['status'], '5'), false)
            AND value IS NOT NULL AND metric IN ('http_server_requests_seconds_count', 'http_server_requests_seconds_sum', 'http_server_requests_seconds_max')),
s AS (SELECT metric, ts, value, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev FROM ok
      WHERE metric <> 'http_server_requests_seconds_max'),
i AS (SELECT metric, date_trunc('minute', ts) AS w, CASE WHEN value < prev THEN value ELSE value - prev END AS inc FROM s WHERE prev IS NOT NULL),
t AS (SELECT w, sum(inc) FILTER (WHERE metric = 'http_server_requests_seconds_sum') AS s,
             sum(inc) FILTER (WHERE metric = 'http_server_requests_seconds_count') AS c FROM i GROUP BY w),
p AS (SELECT date_trunc('minute', ts) AS w, max(value) FILTER (WHERE metric = 'http_server_requests_seconds_max') AS max_latency FROM ok GROUP BY 1)
SELECT p.w AS window_start, CASE WHEN t.c <> 0 THEN t.s / t.c END AS mean_latency, p.max_latency FROM p LEFT JOIN t USING (w)
"""


def request_totals_by_method_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current totals per (method, status) from each series' latest non-null sample."""
    s = samples(spark, data_dir).where((F.col("metric") == COUNT) & F.col("value").isNotNull())
    latest = s.groupBy(series_key().alias("_k")).agg(
        F.max_by(F.struct(F.col("labels")["method"].alias("method"), F.col("labels")["status"].alias("status"),
                          F.col("value").alias("value")), F.col("ts")).alias("_l"))
    return latest.groupBy(F.col("_l.method").alias("method"), F.col("_l.status").alias("status")).agg(
        F.sum("_l.value").alias("total"))


REQUEST_TOTALS_BY_METHOD_STATUS_SQL = """
WITH l AS (SELECT labels, arg_max(value, ts) AS v FROM counter_samples
           WHERE metric = 'http_server_requests_seconds_count' AND value IS NOT NULL GROUP BY labels)
SELECT labels['method'] AS method, labels['status'] AS status, sum(v) AS total FROM l GROUP BY ALL
"""


def top_two_latency_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest maximum-latency samples per instance, ranked 1 and 2."""
    s = samples(spark, data_dir).where((F.col("metric") == MAX) & F.col("value").isNotNull())
    vals = s.select(F.col("labels")["instance"].alias("instance"), "value")
    return top_n(vals, ["instance"], [F.col("value").desc()], 2, "rank").select("instance", "value", "rank")


TOP_TWO_LATENCY_PER_INSTANCE_SQL = """
SELECT instance, value, rank FROM (
  SELECT labels['instance'] AS instance, value, CAST(row_number() OVER (PARTITION BY labels['instance'] ORDER BY value DESC) AS INTEGER) AS rank
  FROM counter_samples WHERE metric = 'http_server_requests_seconds_max' AND value IS NOT NULL) WHERE rank <= 2
"""
