"""Warehouse jobs over the TPC-H-like tables: pricing summary, star schema, keys, checksums.

Dimension tables (nation, region) are tiny and fixed by the schema, so joins
with them are left to Spark's size-based broadcast; fact-to-order joins are
shuffle joins on the order key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators import aggregates
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table


def pricing_summary(spark: SparkSession, data_dir: str, delta_days: int = 90) -> DataFrame:
    """TPC-H Q1: totals and averages of shipped lines per return flag and line status."""
    li = read_table(spark, data_dir, "lineitem")
    cutoff = F.date_sub(F.lit("1998-12-01").cast("date"), delta_days)
    shipped = li.where(F.to_date("l_shipdate") <= cutoff)
    disc_price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return (shipped.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"), F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(disc_price).alias("sum_disc_price"), F.sum(disc_price * (1 + F.col("l_tax"))).alias("sum_charge"),
        F.avg("l_quantity").alias("avg_qty"), F.avg("l_extendedprice").alias("avg_price"),
        F.avg("l_discount").alias("avg_disc"), F.count(F.lit(1)).alias("count_order"))
        .orderBy("l_returnflag", "l_linestatus"))


PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc, count(*) AS count_order
FROM lineitem WHERE CAST(l_shipdate AS DATE) <= DATE '1998-12-01' - INTERVAL 90 DAY
GROUP BY ALL ORDER BY ALL
"""


def lineorder_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    li = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders")
    j = li.join(orders, li["l_orderkey"] == orders["o_orderkey"], "inner")
    return j.select(
        F.col("l_orderkey").alias("orderkey"), F.col("l_linenumber").alias("linenumber"),
        F.col("o_custkey").alias("custkey"), F.col("l_partkey").alias("partkey"),
        F.col("l_suppkey").alias("suppkey"), F.to_date("o_orderdate").alias("orderdate"),
        F.col("o_orderpriority").alias("orderpriority"), F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extendedprice"), F.col("o_totalprice").alias("ordtotalprice"),
        F.col("l_discount").alias("discount"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"), F.col("l_tax").alias("tax"))


def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    nation = read_table(spark, data_dir, "nation")
    region = read_table(spark, data_dir, "region")
    return nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left").select(
        "n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region"))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "customer")
    g = geography(spark, data_dir)
    return c.join(g, c["c_nationkey"] == g["n_nationkey"], "left").select(
        "c_custkey", "c_name", "nation", "region", "c_mktsegment")


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "supplier")
    g = geography(spark, data_dir)
    return s.join(g, s["s_nationkey"] == g["n_nationkey"], "left").select("s_suppkey", "s_name", "nation", "region")


def build_lineorder_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema (fact plus customer and supplier dimensions); return the fact."""
    root = fresh_dir(spark, "lineorder_star")
    lineorder_fact(spark, data_dir).write.parquet(f"{root}/lineorder")
    customer_dimension(spark, data_dir).write.parquet(f"{root}/customer")
    supplier_dimension(spark, data_dir).write.parquet(f"{root}/supplier")
    return spark.read.parquet(f"{root}/lineorder")


BUILD_LINEORDER_STAR_SQL = """
SELECT l_orderkey AS orderkey, l_linenumber AS linenumber, o_custkey AS custkey, l_partkey AS partkey,
       l_suppkey AS suppkey, CAST(o_orderdate AS DATE) AS orderdate, o_orderpriority AS orderpriority,
       l_quantity AS quantity, l_extendedprice AS extendedprice, o_totalprice AS ordtotalprice,
       l_discount AS discount, l_extendedprice * (1 - l_discount) AS revenue, l_tax AS tax
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""


def date_dimension_of(dates: DataFrame, date_col: str) -> DataFrame:
    """One calendar row per day from the earliest to the latest date, inclusive."""
    bounds = dates.agg(F.min(F.to_date(date_col)).alias("_lo"), F.max(F.to_date(date_col)).alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("datekey"), d.alias("date"),
        F.date_format(d, "EEEE").alias("dayofweek"), F.date_format(d, "MMMM").alias("month"),
        F.year(d).alias("year"), F.date_format(d, "yyyyMM").cast("int").alias("yearmonthnum"),
        F.date_format(d, "MMM yyyy").alias("yearmonth"), F.dayofweek(d).alias("daynuminweek"),
        F.dayofmonth(d).alias("daynuminmonth"), F.dayofyear(d).alias("daynuminyear"),
        F.month(d).alias("monthnuminyear"),
        (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int").alias("weeknuminyear"),
        (F.dayofweek(d) == 7).alias("lastdayinweekfl"), (d == F.last_day(d)).alias("lastdayinmonthfl"),
        F.dayofweek(d).between(2, 6).alias("weekdayfl"))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_dimension_of(read_table(spark, data_dir, "orders"), "o_orderdate")


DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(CAST(o_orderdate AS DATE)) AS lo, max(CAST(o_orderdate AS DATE)) AS hi FROM orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS datekey, date, strftime(date, '%A') AS dayofweek,
       strftime(date, '%B') AS month, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%Y%m') AS INTEGER) AS yearmonthnum,
       strftime(date, '%b %Y') AS yearmonth, CAST(dayofweek(date) + 1 AS INTEGER) AS daynuminweek,
       CAST(day(date) AS INTEGER) AS daynuminmonth, CAST(dayofyear(date) AS INTEGER) AS daynuminyear,
       CAST(month(date) AS INTEGER) AS monthnuminyear,
       CAST((dayofyear(date) + dayofweek(make_date(year(date), 1, 1)) + 1 - 2) // 7 + 1 AS INTEGER) AS weeknuminyear,
       dayofweek(date) = 6 AS lastdayinweekfl, date = last_day(date) AS lastdayinmonthfl,
       dayofweek(date) BETWEEN 1 AND 5 AS weekdayfl
FROM d
"""


def refresh_fact(fact: DataFrame, inserts: DataFrame, delete_keys: DataFrame, key: str, path: str) -> dict:
    """Apply a refresh set: drop rows of deleted keys, add inserted rows, write a new snapshot.

    Returns the inserted and deleted row counts, gathered as observed metrics
    of the write itself (no extra pass over the data).
    """
    from pyspark.sql import Observation
    total_obs, kept_obs, ins_obs = Observation("total"), Observation("kept"), Observation("inserted")
    counted = fact.observe(total_obs, F.count(F.lit(1)).alias("n"))
    kept = (counted.join(delete_keys.select(key).distinct(), key, "left_anti")
            .observe(kept_obs, F.count(F.lit(1)).alias("n")))
    added = inserts.select(*fact.columns).observe(ins_obs, F.count(F.lit(1)).alias("n"))
    kept.unionByName(added).write.parquet(path)
    return {"inserted": ins_obs.get["n"], "deleted": total_obs.get["n"] - kept_obs.get["n"]}


# ------------------------------------------------------------------- keys

PRIMARY_KEYS = [("region", ["r_regionkey"]), ("nation", ["n_nationkey"]), ("customer", ["c_custkey"]),
                ("supplier", ["s_suppkey"]), ("part", ["p_partkey"]), ("orders", ["o_orderkey"]),
                ("lineitem", ["l_orderkey", "l_linenumber"])]
FOREIGN_KEYS = [("nation", "n_regionkey", "region", "r_regionkey"),
                ("customer", "c_nationkey", "nation", "n_nationkey"),
                ("supplier", "s_nationkey", "nation", "n_nationkey"),
                ("orders", "o_custkey", "customer", "c_custkey"),
                ("lineitem", "l_orderkey", "orders", "o_orderkey"),
                ("lineitem", "l_partkey", "part", "p_partkey"),
                ("lineitem", "l_suppkey", "supplier", "s_suppkey")]


def _check_name(table: str, cols: Sequence[str]) -> str:
    return f"{table}.{cols[0]}" if len(cols) == 1 else f"{table}.({','.join(cols)})"


KEYS_PER_TASK = 1_000_000


def key_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary keys and orphaned foreign keys as (check_name, kind, key_value, cnt).

    Almost every row has a primary key of its own, so a task holds about as
    many keys as it gets rows. Such keys are dealt over as many tasks as the
    table's rows need.
    """
    tasks = {table: tables[table].count() // KEYS_PER_TASK + 1 for table, _ in PRIMARY_KEYS}
    parts = []
    for table, cols in PRIMARY_KEYS:
        df = tables[table].where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
        df = df.select(*cols).repartition(tasks[table], *cols)
        dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)
        parts.append(dup.select(F.lit(_check_name(table, cols)).alias("check_name"), F.lit("duplicate").alias("kind"),
                                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "cnt"))
    for table, col, target, tcol in FOREIGN_KEYS:
        vals = tables[table].where(F.col(col).isNotNull()).select(col)
        if col in dict(PRIMARY_KEYS)[table]:
            vals = vals.repartition(tasks[table], col)
        vals = vals.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
        orphan = vals.join(tables[target].select(F.col(tcol).alias(col)), col, "left_anti")
        parts.append(orphan.select(F.lit(_check_name(table, [col])).alias("check_name"), F.lit("orphan").alias("kind"),
                                   F.col(col).cast("string").alias("key_value"), "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {t for t, _ in PRIMARY_KEYS}
    return key_findings({t: read_table(spark, data_dir, t) for t in names})


def check_totals(findings: DataFrame) -> DataFrame:
    """Findings per check, checks without findings included with 0."""
    spark = findings.sparkSession
    all_checks = spark.createDataFrame(
        [(_check_name(t, c), "duplicate") for t, c in PRIMARY_KEYS]
        + [(_check_name(t, [c]), "orphan") for t, c, _, _ in FOREIGN_KEYS], "check_name string, kind string")
    counts = findings.groupBy("check_name", "kind").agg(F.count(F.lit(1)).alias("findings"),
                                                          F.sum("cnt").alias("rows"))
    return all_checks.join(counts, ["check_name", "kind"], "left").fillna(0, ["findings", "rows"])


CHECK_KEYS_SQL = """
SELECT 'region.r_regionkey' AS check_name, 'duplicate' AS kind, CAST(r_regionkey AS VARCHAR) AS key_value, count(*) AS cnt FROM region GROUP BY r_regionkey HAVING count(*) > 1
UNION ALL SELECT 'nation.n_nationkey', 'duplicate', CAST(n_nationkey AS VARCHAR), count(*) FROM nation GROUP BY n_nationkey HAVING count(*) > 1
UNION ALL SELECT 'customer.c_custkey', 'duplicate', CAST(c_custkey AS VARCHAR), count(*) FROM customer GROUP BY c_custkey HAVING count(*) > 1
UNION ALL SELECT 'supplier.s_suppkey', 'duplicate', CAST(s_suppkey AS VARCHAR), count(*) FROM supplier GROUP BY s_suppkey HAVING count(*) > 1
UNION ALL SELECT 'part.p_partkey', 'duplicate', CAST(p_partkey AS VARCHAR), count(*) FROM part GROUP BY p_partkey HAVING count(*) > 1
UNION ALL SELECT 'orders.o_orderkey', 'duplicate', CAST(o_orderkey AS VARCHAR), count(*) FROM orders GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL SELECT 'lineitem.(l_orderkey,l_linenumber)', 'duplicate', l_orderkey || '|' || l_linenumber, count(*) FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
UNION ALL SELECT 'nation.n_regionkey', 'orphan', CAST(n_regionkey AS VARCHAR), count(*) FROM nation WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM region) GROUP BY n_regionkey
UNION ALL SELECT 'customer.c_nationkey', 'orphan', CAST(c_nationkey AS VARCHAR), count(*) FROM customer WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nation) GROUP BY c_nationkey
UNION ALL SELECT 'supplier.s_nationkey', 'orphan', CAST(s_nationkey AS VARCHAR), count(*) FROM supplier WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM nation) GROUP BY s_nationkey
UNION ALL SELECT 'orders.o_custkey', 'orphan', CAST(o_custkey AS VARCHAR), count(*) FROM orders WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer) GROUP BY o_custkey
UNION ALL SELECT 'lineitem.l_orderkey', 'orphan', CAST(l_orderkey AS VARCHAR), count(*) FROM lineitem WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders) GROUP BY l_orderkey
UNION ALL SELECT 'lineitem.l_partkey', 'orphan', CAST(l_partkey AS VARCHAR), count(*) FROM lineitem WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part) GROUP BY l_partkey
UNION ALL SELECT 'lineitem.l_suppkey', 'orphan', CAST(l_suppkey AS VARCHAR), count(*) FROM lineitem WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM supplier) GROUP BY l_suppkey
"""


# --------------------------------------------------------------- checksums

CHECKSUM_TABLES = ("page_views", "order_events", "payment_events", "lineitem", "orders")


def row_text(df: DataFrame) -> "F.Column":
    """A row as text: values in column order, timestamps in UTC microseconds, null as \\N."""
    parts = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f.name)
        s = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if t.startswith("timestamp") else c.cast("string")
        parts.append(F.coalesce(s, F.lit("\\N")))
    return F.concat_ws("|", *parts)


def table_checksum_of(name: str, df: DataFrame) -> DataFrame:
    """Order-independent control total: the decimal sum of 64-bit row digests."""
    digest = F.conv(F.substring(F.sha2(row_text(df), 256), 1, 16), 16, 10).cast("decimal(20,0)")
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.sum(digest).cast("decimal(38,0)").alias("checksum")).select(
        F.lit(name).alias("table_name"), "row_count", "checksum")


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [table_checksum_of(n, read_table(spark, data_dir, n)) for n in CHECKSUM_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- membership

def event_type_bitmap_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, whether each customer key is among its user ids (exact bitmaps)."""
    events = read_table(spark, data_dir, "events")
    probes = read_table(spark, data_dir, "customer")
    return aggregates.bitmap_membership(events, "event_type", "user_id", probes, "c_custkey")


EVENT_TYPE_BITMAP_MEMBERSHIP_SQL = """
WITH t AS (SELECT DISTINCT event_type FROM events),
m AS (SELECT DISTINCT event_type, user_id FROM events WHERE user_id IS NOT NULL)
SELECT t.event_type, c.c_custkey AS probe_id,
       EXISTS (SELECT 1 FROM m WHERE m.event_type IS NOT DISTINCT FROM t.event_type AND m.user_id = c.c_custkey) AS present
FROM t, customer c
"""


def key_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings and rows per key check, checks without findings included with 0."""
    return check_totals(check_keys(spark, data_dir))


def star_revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of facts by customer nation, supplier nation and order year.

    Facts are summed by their keys before the dimensions are joined.
    """
    groups = lineorder_fact(spark, data_dir).groupBy("custkey", "suppkey", F.year("orderdate").alias("order_year")).agg(
        F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
    customers = customer_dimension(spark, data_dir).select(F.col("c_custkey").alias("custkey"), F.col("nation").alias("customer_nation"))
    suppliers = supplier_dimension(spark, data_dir).select(F.col("s_suppkey").alias("suppkey"), F.col("nation").alias("supplier_nation"))
    return groups.join(customers, "custkey", "left").join(suppliers, "suppkey", "left").groupBy(
        "customer_nation", "supplier_nation", "order_year").agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))


STAR_REVENUE_BY_NATION_SQL = """
SELECT cn.n_name AS customer_nation, sn.n_name AS supplier_nation, CAST(year(o_orderdate) AS INT) AS order_year,
       count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation cn ON c_nationkey = cn.n_nationkey
LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN nation sn ON s_nationkey = sn.n_nationkey
GROUP BY 1, 2, 3
"""
