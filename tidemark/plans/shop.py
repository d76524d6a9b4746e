"""Jobs over the shop's behaviour events (views, clicks, carts, focus and payments)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.network import ipv4_to_number
from tidemark.functions.text import canonical_event_type, is_event_type
from tidemark.functions.time import event_time, fits_timestamp
from tidemark.operators import aggregates, eventtime, joins, layout, topn, trailing, windows
from tidemark.operators.scan import checked_broadcast, find_cuts, running
from tidemark.plans import common as C
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.ip_ranges import parse_ranges
from tidemark.sources.records import ARRIVAL_ORDER, distinct_records


def _arrival():
    return [F.col(c).asc() for c in ARRIVAL_ORDER]


def _arrival_us():
    return F.unix_micros(F.col("kafka_ts"))


def _typed(spark: SparkSession, base: str, keep: Column | None = None) -> DataFrame:
    """Distinct events that ``keep`` selects, with the canonical type as ``etype`` (NULL for unknown types)."""
    typed = C.read_table(spark, base, "behavior_events").withColumn("etype", canonical_event_type(F.col("event_type")))
    return distinct_records(typed if keep is None else typed.where(keep))


# ---------------------------------------------------------------- rankings


def hot_items_topn(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 products by event count per category, event type and 1-hour window sliding by 10 minutes."""
    ev = _typed(spark, base, F.col("etype").isNotNull() & fits_timestamp(F.col("ts_ms")) & F.col("category_id").isNotNull())
    ev = ev.select("category_id", F.col("etype").alias("event_type"), "product_id", event_time("ts_ms").alias("ts"))
    counts = windows.sliding_sums(
        ev, ["category_id", "event_type", "product_id"], "ts", C.HOUR_US, 10 * C.MINUTE_US, {"cnt": F.count(F.lit(1))}
    )
    ranked = topn.top_n(
        counts, ["window_start", "category_id", "event_type"], [F.col("cnt").desc(), F.col("product_id").asc()], 3
    )
    return ranked.select("window_start", "window_end", "category_id", "event_type", "rnk", "product_id", "cnt")


HOT_ITEMS_TOPN_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
c AS (
  SELECT ((ts_ms // 600000) - k) * 600000 AS w, category_id, etype AS event_type, product_id, count(*) AS cnt
  FROM behavior, range(0, 6) AS r(k)
  WHERE etype IS NOT NULL AND ts_ms IS NOT NULL AND category_id IS NOT NULL
  GROUP BY ALL
)
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 3600000) AS window_end, category_id, event_type, rnk, product_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY w, category_id, event_type ORDER BY cnt DESC, product_id) AS rnk FROM c)
WHERE rnk <= 3"""


def hot_items_periodic(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 products per category and event type in each 1-hour event-time period."""
    ev = _typed(spark, base, F.col("etype").isNotNull() & fits_timestamp(F.col("ts_ms")) & F.col("category_id").isNotNull())
    ev = ev.select("category_id", F.col("etype").alias("event_type"), "product_id", event_time("ts_ms").alias("ts"))
    counts = windows.window_aggregate(ev, ["category_id", "event_type", "product_id"], "ts", "1 hour", [F.count(F.lit(1)).alias("cnt")])
    ranked = topn.top_n(counts, ["window_start", "category_id", "event_type"], [F.col("cnt").desc(), F.col("product_id").asc()], 3)
    return ranked.select(
        F.col("window_start").alias("period_start"), F.col("window_end").alias("period_end"),
        "category_id", "event_type", "rnk", "product_id", "cnt",
    )


HOT_ITEMS_PERIODIC_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
c AS (
  SELECT (ts_ms // 3600000) * 3600000 AS w, category_id, etype AS event_type, product_id, count(*) AS cnt
  FROM behavior WHERE etype IS NOT NULL AND ts_ms IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
)
SELECT epoch_ms(w) AS period_start, epoch_ms(w + 3600000) AS period_end, category_id, event_type, rnk, product_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY w, category_id, event_type ORDER BY cnt DESC, product_id) AS rnk FROM c)
WHERE rnk <= 3"""


def province_daily_top_products(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 products per client province and UTC day by pay events, locating clients by address range."""
    ev = _typed(spark, base, (F.col("etype") == "pay") & fits_timestamp(F.col("ts_ms")))
    located = _locate(spark, base, ev).where(F.col("province").isNotNull())
    counts = located.groupBy("province", F.to_date(event_time("ts_ms")).alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    ranked = topn.top_n(counts, ["province", "day"], [F.col("cnt").desc(), F.col("product_id").asc()], 3)
    return ranked.select("province", "day", "rnk", "product_id", "cnt")


def _locate(spark: SparkSession, base: str, facts: DataFrame) -> DataFrame:
    ranges = parse_ranges(C.ip_ranges(spark, base))
    with_num = facts.withColumn("ip_num", ipv4_to_number(F.col("client_ip")))
    return joins.range_lookup(with_num, "ip_num", ranges, "start_num", "end_num", ["province", "city"])


PROVINCE_DAILY_TOP_PRODUCTS_SQL = C.with_sql(C.BEHAVIOR_SQL, C.RANGES_SQL) + f""",
f AS (SELECT *, {C.IP_NUMBER_SQL.format(c='client_ip')} AS ip_num FROM behavior WHERE etype = 'pay' AND ts_ms IS NOT NULL),
l AS (SELECT f.*, r.province FROM f JOIN ranges r ON f.ip_num BETWEEN r.start_num AND r.end_num),
c AS (SELECT province, epoch_ms(ts_ms)::DATE AS day, product_id, count(*) AS cnt FROM l GROUP BY ALL)
SELECT province, day, rnk, product_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY province, day ORDER BY cnt DESC, product_id) AS rnk FROM c) WHERE rnk <= 3"""


# ---------------------------------------------------------------- aggregates


def product_event_reach(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users and events per product and event type."""
    ev = _typed(spark, base, F.col("etype").isNotNull())
    return ev.groupBy("product_id", F.col("etype").alias("event_type")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


PRODUCT_EVENT_REACH_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT product_id, etype AS event_type, count(DISTINCT user_id) AS users, count(*) AS events
FROM behavior WHERE etype IS NOT NULL GROUP BY ALL"""


def product_daily_reach_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog) per product and UTC day, with exact event counts.

    A sketch is as small as its few users need and has a largest size, so memory grows neither
    with the number of users nor by much with the number of products; at ``rsd=0.01`` the
    relative standard error is at most 1%.
    """
    ev = C.behavior(spark, base, fits_timestamp(F.col("ts_ms")))
    return ev.groupBy("product_id", F.to_date(event_time("ts_ms")).alias("day")).agg(*daily_reach_aggs(rsd))


def daily_reach_aggs(rsd: float = 0.01) -> list:
    """The reach aggregates: a HyperLogLog estimate of distinct users and the exact event count."""
    sketch = F.hll_sketch_agg("user_id", min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd)))))
    return [F.hll_sketch_estimate(sketch).alias("users_est"), F.count(F.lit(1)).alias("events")]


def category_brand_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Money for the grouping sets (category, brand), (category) and (brand); no grand total."""
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    out = aggregates.grouping_sets(
        ev, [["category_id", "brand"], ["category_id"], ["brand"]], ["category_id", "brand"], [F.sum("money").alias("money")]
    )
    return out.select(F.col("_gid").cast("int").alias("set_id"), "category_id", "brand", "money")


CATEGORY_BRAND_GROUPING_SETS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT grouping(category_id, brand)::INTEGER AS set_id, category_id, brand, sum(money) AS money
FROM behavior WHERE money IS NOT NULL
GROUP BY GROUPING SETS ((category_id, brand), (category_id), (brand))"""


def category_brand_cube(spark: SparkSession, base: str) -> DataFrame:
    """Money for every combination of category and brand; rolled-up and NULL keys written as 'NULL'."""
    ev = C.behavior(spark, base, F.col("money").isNotNull()).select(
        F.coalesce(F.col("category_id").cast("string"), F.lit("NULL")).alias("cid"), F.coalesce("brand", F.lit("NULL")).alias("brand"), "money"
    )
    out = aggregates.cube(ev, ["cid", "brand"], [F.sum("money").alias("money")])
    return out.select(
        F.coalesce(F.col("cid"), F.lit("NULL")).alias("cid"),
        F.coalesce(F.col("brand"), F.lit("NULL")).alias("brand"),
        F.col("_gid").cast("int").alias("level"),
        "money",
    )


CATEGORY_BRAND_CUBE_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT coalesce(c, 'NULL') AS cid, coalesce(b, 'NULL') AS brand, grouping(c, b)::INTEGER AS level, sum(money) AS money
FROM (SELECT coalesce(category_id::VARCHAR, 'NULL') AS c, coalesce(brand, 'NULL') AS b, money FROM behavior WHERE money IS NOT NULL)
GROUP BY CUBE (c, b)"""


def category_hourly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Hourly pay revenue per category with the category's name from the dimension table."""
    ev = _typed(spark, base, 
        (F.col("etype") == "pay") & fits_timestamp(F.col("ts_ms")) & F.col("category_id").isNotNull() & F.col("money").isNotNull()
    ).withColumn("ts", event_time("ts_ms"))
    hourly = windows.window_aggregate(
        ev, ["category_id"], "ts", "1 hour", [F.sum("money").alias("revenue"), F.count(F.lit(1)).alias("payments")]
    )
    dim, _ = checked_broadcast(C.category_dim(spark, base).select("category_id", "name"))
    return hourly.join(dim, "category_id", "left").select(
        "window_start", "window_end", "category_id", "name", "revenue", "payments"
    )


CATEGORY_HOURLY_REVENUE_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT epoch_ms((ts_ms // 3600000) * 3600000) AS window_start, epoch_ms((ts_ms // 3600000) * 3600000 + 3600000) AS window_end,
       b.category_id, d.name, sum(money) AS revenue, count(*) AS payments
FROM behavior b LEFT JOIN category_dim d ON b.category_id = d.category_id
WHERE etype = 'pay' AND ts_ms IS NOT NULL AND b.category_id IS NOT NULL AND money IS NOT NULL
GROUP BY ALL"""


def member_city_spend(spark: SparkSession, base: str) -> DataFrame:
    """Spend of paying users per member city and gender.

    Payments are summed per user before the join, so the member join sees
    one row per paying user however many payments a hot account makes.
    """
    ev = _typed(spark, base, (F.col("etype") == "pay") & F.col("money").isNotNull())
    per_user = ev.groupBy("user_id").agg(F.sum("money").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    m = C.members(spark, base).select(F.col("member_id").alias("user_id"), "city", "gender")
    joined = per_user.join(m, "user_id", "left")
    return joined.groupBy("city", "gender").agg(
        F.sum("_rev").alias("revenue"), F.count(F.lit(1)).alias("payers"), F.sum("_n").alias("payments")
    )


MEMBER_CITY_SPEND_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT m.city, m.gender, sum(money) AS revenue, count(DISTINCT user_id) AS payers, count(*) AS payments
FROM behavior b LEFT JOIN members m ON m.member_id = b.user_id
WHERE etype = 'pay' AND money IS NOT NULL GROUP BY ALL"""


def user_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Record count per user and behaviour exactly as sent."""
    ev = C.behavior(spark, base, F.col("event_type").isNotNull())
    return ev.groupBy("user_id", F.col("event_type").alias("behavior")).agg(F.count(F.lit(1)).alias("cnt"))


USER_BEHAVIOR_COUNTS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT user_id, event_type AS behavior, count(*) AS cnt FROM behavior WHERE event_type IS NOT NULL GROUP BY ALL"""


def behavior_rows_for_append(spark: SparkSession, base: str) -> DataFrame:
    """Every non-pay record (exact comparison) with its broker timestamp, for an append-only table."""
    ev = C.behavior(spark, base, F.col("event_type").isNotNull() & (F.col("event_type") != "pay"))
    return ev.select(
        "user_id", F.col("product_id").alias("item_id"), F.col("event_type").alias("behavior"),
        F.col("kafka_ts").alias("ts"), "kafka_partition", "kafka_offset",
    )


BEHAVIOR_ROWS_FOR_APPEND_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT user_id, product_id AS item_id, event_type AS behavior, kafka_ts AS ts, kafka_partition, kafka_offset
FROM behavior WHERE event_type IS NOT NULL AND event_type <> 'pay'"""


def user_totals(spark: SparkSession, base: str) -> DataFrame:
    """Money total and counted records per user (rows with NULL money ignored)."""
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    return ev.groupBy("user_id").agg(F.sum("money").alias("total"), F.count(F.lit(1)).alias("events"))


USER_TOTALS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT user_id, sum(money) AS total, count(*) AS events FROM behavior WHERE money IS NOT NULL GROUP BY ALL"""


def user_periodic_flush(spark: SparkSession, base: str) -> DataFrame:
    """Money per user in each 30-minute event-time period, each row counted in its own period."""
    ev = C.behavior(spark, base, fits_timestamp(F.col("ts_ms")) & F.col("money").isNotNull())
    ev = ev.withColumn("ts", event_time("ts_ms"))
    out = windows.window_aggregate(ev, ["user_id"], "ts", "30 minutes", [F.sum("money").alias("money"), F.count(F.lit(1)).alias("events")])
    return out.select("user_id", F.col("window_start").alias("period_start"), F.col("window_end").alias("period_end"), "money", "events")


USER_PERIODIC_FLUSH_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT user_id, epoch_ms((ts_ms // 1800000) * 1800000) AS period_start, epoch_ms((ts_ms // 1800000) * 1800000 + 1800000) AS period_end,
       sum(money) AS money, count(*) AS events
FROM behavior WHERE ts_ms IS NOT NULL AND money IS NOT NULL GROUP BY ALL"""


def user_delay_timers(spark: SparkSession, base: str, delay_us: int = 5 * C.MINUTE_US) -> DataFrame:
    """One timer per user and firing time, 5 minutes of arrival time after each record."""
    ev = C.behavior(spark, base)
    fire = F.timestamp_micros(_arrival_us() + F.lit(delay_us))
    return ev.groupBy("user_id", fire.alias("fire_at")).agg(F.count(F.lit(1)).alias("registrations"))


USER_DELAY_TIMERS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT user_id, kafka_ts + INTERVAL 5 MINUTE AS fire_at, count(*) AS registrations FROM behavior GROUP BY ALL"""


def arrival_tumble_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and money per type in 10-minute windows of the broker arrival clock."""
    ev = _typed(spark, base, F.col("etype").isNotNull())
    out = windows.window_aggregate(
        ev.withColumn("event_type", F.col("etype")), ["event_type"], "kafka_ts", "10 minutes",
        [F.count(F.lit(1)).alias("events"), F.sum("money").alias("money")],
    )
    return out.select("window_start", "window_end", "event_type", "events", "money")


ARRIVAL_TUMBLE_COUNTS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT time_bucket(INTERVAL 10 MINUTE, kafka_ts) AS window_start, time_bucket(INTERVAL 10 MINUTE, kafka_ts) + INTERVAL 10 MINUTE AS window_end,
       etype AS event_type, count(*) AS events, sum(money) AS money
FROM behavior WHERE etype IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------- sessions and count windows


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per user, event-time sessions closed by more than 30 minutes of inactivity."""
    ev = C.behavior(spark, base, fits_timestamp(F.col("ts_ms"))).withColumn("ts", event_time("ts_ms"))
    s = windows.sessions(
        ev, ["user_id"], "ts", 30 * C.MINUTE_US,
        [F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("money"), F.lit(0.0)).alias("money")],
        tiebreak=["kafka_partition", "kafka_offset"],
    )
    return s.select("user_id", "session_start", "session_end", "events", "money")


USER_SESSIONS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
f AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w > 1800000 OR lag(ts_ms) OVER w IS NULL THEN 1 ELSE 0 END AS st
  FROM behavior WHERE ts_ms IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, kafka_partition, kafka_offset)
),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts_ms, kafka_partition, kafka_offset) AS sid FROM f)
SELECT user_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 1800000) AS session_end,
       count(*) AS events, coalesce(sum(money), 0) AS money
FROM n GROUP BY user_id, sid"""


def arrival_sessions_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user, sessions on the arrival clock closed by more than 10 minutes without arrivals."""
    ev = C.behavior(spark, base)
    s = windows.sessions(ev, ["user_id"], "kafka_ts", 10 * C.MINUTE_US, [F.count(F.lit(1)).alias("events")],
                         tiebreak=["kafka_partition", "kafka_offset"])
    return s.select("user_id", "session_start", "session_end", "events")


ARRIVAL_SESSIONS_PER_USER_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
f AS (
  SELECT *, CASE WHEN kafka_ts - lag(kafka_ts) OVER w > INTERVAL 10 MINUTE OR lag(kafka_ts) OVER w IS NULL THEN 1 ELSE 0 END AS st
  FROM behavior WINDOW w AS (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset)
),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS sid FROM f)
SELECT user_id, min(kafka_ts) AS session_start, max(kafka_ts) + INTERVAL 10 MINUTE AS session_end, count(*) AS events
FROM n GROUP BY user_id, sid"""


def user_count_window_sum(spark: SparkSession, base: str) -> DataFrame:
    """Money of each full group of 5 consecutive records per user, by arrival."""
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    numbered = windows.count_window_numbers(ev, ["user_id"], _arrival(), _arrival_us(), 5)
    pos = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    out = numbered.groupBy("user_id", "window_no").agg(
        F.sum("money").alias("money"),
        F.max_by("kafka_partition", pos).alias("last_offset_partition"),
        F.max_by("kafka_offset", pos).alias("last_offset"),
        F.count(F.lit(1)).alias("_n"),
    )
    return out.where(F.col("_n") == 5).drop("_n")


USER_COUNT_WINDOW_SUM_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT user_id, window_no, sum(money) AS money,
       arg_max(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS last_offset_partition,
       arg_max(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS last_offset
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset) - 1) // 5 + 1 AS window_no
      FROM behavior WHERE money IS NOT NULL)
GROUP BY user_id, window_no HAVING count(*) = 5"""


def count_window_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Each user's records in full chunks of 5 by arrival, each chunk sorted by money descending."""
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    numbered = windows.count_window_numbers(ev, ["user_id"], _arrival(), _arrival_us(), 5)
    full = windows.full_count_windows(numbered, ["user_id"], 5)
    ranked = topn.top_n(full, ["user_id", "window_no"], [F.col("money").desc(), *_arrival()], 5, rank="pos")
    return ranked.select("user_id", F.col("window_no").alias("chunk_no"), F.col("pos").cast("int").alias("pos"), "money", "event_id")


COUNT_WINDOW_SORTED_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
n AS (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset) - 1) // 5 + 1 AS chunk_no
      FROM behavior WHERE money IS NOT NULL),
f AS (SELECT *, count(*) OVER (PARTITION BY user_id, chunk_no) AS fill FROM n)
SELECT user_id, chunk_no,
       row_number() OVER (PARTITION BY user_id, chunk_no ORDER BY money DESC, kafka_ts, kafka_partition, kafka_offset)::INTEGER AS pos,
       money, event_id
FROM f WHERE fill = 5"""


# ---------------------------------------------------------------- running results


def user_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """After every record, the user's money total so far in arrival order."""
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    r = running(ev, ["user_id"], _arrival(), {"_t": ("money", aggregates.money_parts(F.col("money")))}, _arrival_us())
    return r.select("kafka_partition", "kafka_offset", "user_id", "money", aggregates.money_value(F.col("_t")).alias("running_total"))


USER_RUNNING_SPEND_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT kafka_partition, kafka_offset, user_id, money,
       sum(money::DECIMAL(38, 6)) OVER (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset
                                      ROWS UNBOUNDED PRECEDING)::DOUBLE AS running_total
FROM behavior WHERE money IS NOT NULL"""


def user_running_max(spark: SparkSession, base: str) -> DataFrame:
    """After every record, the user's largest money so far and the earliest event holding it."""
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    best = F.struct(
        F.col("money").alias("m"), (-_arrival_us()).alias("t"), (-F.col("kafka_partition")).alias("p"),
        (-F.col("kafka_offset")).alias("o"), F.col("event_id").alias("e"),
    )
    r = running(ev, ["user_id"], _arrival(), {"_b": ("max", best)}, _arrival_us())
    return r.select("kafka_partition", "kafka_offset", "user_id", F.col("_b.m").alias("max_money"), F.col("_b.e").alias("max_event_id"))


USER_RUNNING_MAX_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT kafka_partition, kafka_offset, user_id,
       max(money) OVER w AS max_money,
       arg_max(event_id, (money, -epoch_us(kafka_ts), -kafka_partition, -kafka_offset)) OVER w AS max_event_id
FROM behavior WHERE money IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)"""


def product_running_reach(spark: SparkSession, base: str) -> DataFrame:
    """After every record, distinct users and events so far for its product and event type."""
    ev = _typed(spark, base, F.col("etype").isNotNull()).withColumn("event_type", F.col("etype"))
    group = ["product_id", "event_type"]
    cuts = find_cuts(ev, group, _arrival_us())
    seen = running(ev, group + ["user_id"], _arrival(), {"_k": ("sum", F.lit(1).cast("long"))}, _arrival_us(), cuts=cuts)
    first = (F.col("_k") == 1).cast("long")
    r = running(seen, group, _arrival(), {"users_so_far": ("sum", first), "events_so_far": ("sum", F.lit(1).cast("long"))}, _arrival_us(), cuts=cuts)
    return r.select("kafka_partition", "kafka_offset", "product_id", "event_type", "users_so_far", "events_so_far")


PRODUCT_RUNNING_REACH_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
f AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id, etype, user_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
                THEN 1 ELSE 0 END AS first FROM behavior WHERE etype IS NOT NULL)
SELECT kafka_partition, kafka_offset, product_id, etype AS event_type,
       sum(first) OVER w AS users_so_far, count(*) OVER w AS events_so_far
FROM f WINDOW w AS (PARTITION BY product_id, etype ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)"""


def user_last_actions(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """After every record, the user's last 10 actions, oldest first."""
    ev = C.behavior(spark, base, F.col("event_type").isNotNull())
    r = trailing.last_n(ev, ["user_id"], _arrival(), _arrival_us(), F.col("event_type"), n, "actions")
    return r.select("kafka_partition", "kafka_offset", "user_id", "actions")


USER_LAST_ACTIONS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT kafka_partition, kafka_offset, user_id,
       list(event_type) OVER (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset
                              ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS actions
FROM behavior WHERE event_type IS NOT NULL"""


def user_recent_actions_ttl(spark: SparkSession, base: str, ttl_us: int = 30 * C.MINUTE_US) -> DataFrame:
    """After every record, the user's actions of the last 30 minutes of arrival time, oldest first."""
    ev = C.behavior(spark, base, F.col("event_type").isNotNull()).select(*ARRIVAL_ORDER, "user_id", "event_type")
    r = trailing.within_time(ev, ["user_id"], list(ARRIVAL_ORDER), _arrival_us(), F.col("event_type"), ttl_us, "actions")
    return r.select("kafka_partition", "kafka_offset", "user_id", "actions")


USER_RECENT_ACTIONS_TTL_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT a.kafka_partition, a.kafka_offset, a.user_id,
       list(b.event_type ORDER BY b.kafka_ts, b.kafka_partition, b.kafka_offset) AS actions
FROM behavior a JOIN behavior b ON a.user_id = b.user_id
 AND b.kafka_ts > a.kafka_ts - INTERVAL 30 MINUTE
 AND (b.kafka_ts, b.kafka_partition, b.kafka_offset) <= (a.kafka_ts, a.kafka_partition, a.kafka_offset)
WHERE a.event_type IS NOT NULL AND b.event_type IS NOT NULL
GROUP BY a.kafka_partition, a.kafka_offset, a.user_id"""


def user_spend_ttl(spark: SparkSession, base: str, ttl_us: int = 30 * C.MINUTE_US) -> DataFrame:
    """Running money per user whose state expires 30 minutes of arrival time after its last write.

    A record at least ``ttl_us`` after the user's previous record restarts the
    sum, so it runs over the records since the latest restart.
    """
    ev = C.behavior(spark, base, F.col("money").isNotNull())
    cuts = find_cuts(ev, ["user_id"], _arrival_us())
    r = windows.session_starts(ev, ["user_id"], _arrival(), _arrival_us(), ttl_us - 1, cuts, "_since")
    r = running(r, ["user_id", "_since"], _arrival(), {"_t": ("money", aggregates.money_parts(F.col("money")))}, _arrival_us(), cuts=cuts)
    return r.select("kafka_partition", "kafka_offset", "user_id", aggregates.money_value(F.col("_t")).alias("running"))


USER_SPEND_TTL_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
f AS (SELECT *, CASE WHEN lag(kafka_ts) OVER w IS NULL OR kafka_ts - lag(kafka_ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM behavior WHERE money IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS grp FROM f)
SELECT kafka_partition, kafka_offset, user_id,
       sum(money::DECIMAL(38, 6)) OVER (PARTITION BY user_id, grp ORDER BY kafka_ts, kafka_partition, kafka_offset
                                      ROWS UNBOUNDED PRECEDING)::DOUBLE AS running
FROM g"""


# ---------------------------------------------------------------- event time


def event_watermark_column(spark: SparkSession, base: str, delay_us: int = 2 * C.MINUTE_US) -> DataFrame:
    """Beside each record: event time, arrival time, the watermark when it arrived, and whether it is late."""
    ev = C.behavior(spark, base).withColumn("event_ts", event_time("ts_ms"))
    w = eventtime.watermark_column(ev, "event_ts", delay_us)
    return w.select(
        "kafka_partition", "kafka_offset", "event_ts", F.col("kafka_ts").alias("arrival_ts"), "watermark",
        (F.col("event_ts") < F.col("watermark")).alias("is_late"),
    )


EVENT_WATERMARK_COLUMN_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT kafka_partition, kafka_offset, epoch_ms(ts_ms) AS event_ts, kafka_ts AS arrival_ts,
       max(epoch_ms(ts_ms)) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 2 MINUTE AS watermark,
       epoch_ms(ts_ms) < max(epoch_ms(ts_ms)) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS is_late
FROM behavior"""


def partition_watermark_lag(spark: SparkSession, base: str, delay_us: int = 2 * C.MINUTE_US) -> DataFrame:
    """Per input partition, its watermark, its lag behind the most advanced one, and the slowest partition."""
    ev = C.read_table(spark, base, "behavior_events").withColumn("event_ts", event_time("ts_ms"))
    return eventtime.partition_watermarks(ev, "kafka_partition", "event_ts", delay_us)


PARTITION_WATERMARK_LAG_SQL = """
WITH p AS (SELECT kafka_partition, max(epoch_ms(ts_ms)) - INTERVAL 2 MINUTE AS partition_watermark
           FROM behavior_events WHERE ts_ms IS NOT NULL GROUP BY kafka_partition)
SELECT kafka_partition, partition_watermark,
       ((epoch_us(partition_watermark) - max(epoch_us(partition_watermark)) OVER ()) // 1000)::BIGINT AS lag_ms,
       row_number() OVER (ORDER BY partition_watermark, kafka_partition) = 1 AS is_slowest
FROM p"""


def window_completeness(spark: SparkSession, base: str, size_ms: int = 600_000, delay_ms: int = 120_000) -> DataFrame:
    """When each 10-minute window closes if it waits for the slowest input partition, and which records come too late.

    The marks come from a first pass that needs no shuffle of records; the second counts each record once.
    """
    ensure_checkpoint_dir(spark)
    timed = fits_timestamp(F.col("ts_ms"))
    marks = eventtime.arrival_marks(C.read_table(spark, base, "behavior_events").where(timed), "kafka_partition", "ts_ms", delay_ms, size_ms).checkpoint()
    closings = eventtime.window_closings(marks, "kafka_partition", size_ms)
    counts = eventtime.timely_counts(C.behavior(spark, base, timed), closings, "ts_ms", "money", size_ms)
    return eventtime.completeness(counts, closings, size_ms)


WINDOW_COMPLETENESS_SQL = C.with_sql(C.BEHAVIOR_SQL) + """,
b AS (SELECT *, row_number() OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset) AS n, epoch_ms(time_bucket(INTERVAL 10 MINUTE, epoch_ms(ts_ms))) AS w
      FROM behavior WHERE ts_ms IS NOT NULL),
passed AS (SELECT w.w, b.kafka_partition, min(b.n) AS n FROM (SELECT DISTINCT w FROM b) w JOIN b ON b.ts_ms - 120000 >= w.w + 600000 GROUP BY ALL),
closed AS (SELECT w, max(n) AS n FROM passed GROUP BY w HAVING count(*) = (SELECT count(DISTINCT kafka_partition) FROM b))
SELECT epoch_ms(b.w) AS window_start, epoch_ms(b.w + 600000) AS window_end, any_value(c.kafka_ts) AS closed_at,
       count(*) FILTER (WHERE c.n IS NULL OR b.n < c.n) AS on_time, count(*) FILTER (WHERE b.n > c.n) AS late,
       coalesce(sum(b.money) FILTER (WHERE c.n IS NULL OR b.n < c.n), 0) AS money
FROM b LEFT JOIN closed ON closed.w = b.w LEFT JOIN b c ON c.n = closed.n GROUP BY b.w"""


# ---------------------------------------------------------------- joins and enrichment


def events_ip_province(spark: SparkSession, base: str) -> DataFrame:
    """Each record's client address located in the range file, with province and city (NULL outside every range)."""
    located = _locate(spark, base, C.behavior(spark, base))
    return located.select("kafka_partition", "kafka_offset", "client_ip", "ip_num", "province", "city")


EVENTS_IP_PROVINCE_SQL = C.with_sql(C.BEHAVIOR_SQL, C.RANGES_SQL) + f""",
f AS (SELECT kafka_partition, kafka_offset, client_ip, {C.IP_NUMBER_SQL.format(c='client_ip')} AS ip_num FROM behavior)
SELECT f.kafka_partition, f.kafka_offset, f.client_ip, f.ip_num, r.province, r.city
FROM f LEFT JOIN ranges r ON f.ip_num BETWEEN r.start_num AND r.end_num"""


def _catalog_as_of(spark: SparkSession, base: str, facts: DataFrame) -> DataFrame:
    ch = C.product_changes(spark, base).select(
        F.col("id").alias("product_id"), "kafka_ts", "kafka_partition", "kafka_offset",
        F.when(F.col("op") != "d", F.struct(F.col("after.name").alias("name"), F.col("after.brand").alias("brand"))).alias("_img"),
    )
    return joins.latest_as_of(facts, ch, "product_id", list(ARRIVAL_ORDER), F.col("_img"), "catalog")


def events_with_product_names(spark: SparkSession, base: str) -> DataFrame:
    """Each record with its product's name as it stood when the record arrived, from the change stream."""
    facts = C.behavior(spark, base).select("product_id", "kafka_ts", "kafka_partition", "kafka_offset")
    out = _catalog_as_of(spark, base, facts)
    return out.select("kafka_partition", "kafka_offset", "product_id", F.col("catalog.name").alias("product_name"))


_CATALOG_SQL = C.with_sql(C.BEHAVIOR_SQL, C.CHANGES_SQL) + """,
img AS (SELECT id AS product_id, kafka_ts, kafka_partition, kafka_offset,
               CASE WHEN op <> 'd' THEN after_name END AS name, CASE WHEN op <> 'd' THEN after_brand END AS brand FROM chg),
m AS (
  SELECT b.*, (SELECT arg_max(struct_pack(name := i.name, brand := i.brand), (i.kafka_ts, i.kafka_partition, i.kafka_offset))
               FROM img i WHERE i.product_id = b.product_id AND i.kafka_ts <= b.kafka_ts) AS catalog
  FROM behavior b
)"""

EVENTS_WITH_PRODUCT_NAMES_SQL = _CATALOG_SQL + """
SELECT kafka_partition, kafka_offset, product_id, catalog.name AS product_name FROM m"""


def catalog_brand_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Pay revenue per brand as the catalog stood when each payment arrived."""
    facts = _typed(spark, base, (F.col("etype") == "pay") & F.col("money").isNotNull()).select(
        "product_id", "money", "kafka_ts", "kafka_partition", "kafka_offset"
    )
    out = _catalog_as_of(spark, base, facts)
    return out.groupBy(F.col("catalog.brand").alias("catalog_brand")).agg(
        F.sum("money").alias("revenue"), F.count(F.lit(1)).alias("payments")
    )


CATALOG_BRAND_REVENUE_SQL = _CATALOG_SQL.replace("FROM behavior b\n", "FROM behavior b WHERE b.etype = 'pay' AND b.money IS NOT NULL\n") + """
SELECT catalog.brand AS catalog_brand, sum(money) AS revenue, count(*) AS payments FROM m GROUP BY ALL"""


def view_pay_window_join(spark: SparkSession, base: str, size_us: int = 30 * C.MINUTE_US) -> DataFrame:
    """All pairs of a user's view and pay records that arrive in the same 30-minute window."""
    ev = C.behavior(spark, base)
    views = ev.where(is_event_type(F.col("event_type"), "view")).select(
        F.col("user_id").alias("v_user"), F.col("event_id").alias("view_event_id"),
        F.col("product_id").alias("view_product_id"), F.col("kafka_ts").alias("v_ts"),
    )
    pays = ev.where(is_event_type(F.col("event_type"), "pay")).select(
        F.col("user_id").alias("p_user"), F.col("event_id").alias("pay_event_id"),
        F.col("product_id").alias("pay_product_id"), F.col("kafka_ts").alias("p_ts"),
    )
    j = joins.window_join(views, pays, [("v_user", "p_user")], "v_ts", "p_ts", size_us)
    return j.select(
        F.col("v_user").alias("user_id"), F.col("_lw").alias("window_start"),
        "view_event_id", "pay_event_id", "view_product_id", "pay_product_id",
    )


VIEW_PAY_WINDOW_JOIN_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT v.user_id, time_bucket(INTERVAL 30 MINUTE, v.kafka_ts) AS window_start, v.event_id AS view_event_id,
       p.event_id AS pay_event_id, v.product_id AS view_product_id, p.product_id AS pay_product_id
FROM behavior v JOIN behavior p ON v.user_id = p.user_id
 AND time_bucket(INTERVAL 30 MINUTE, v.kafka_ts) = time_bucket(INTERVAL 30 MINUTE, p.kafka_ts)
WHERE v.etype = 'view' AND p.etype = 'pay'"""


def view_pay_interval_join(spark: SparkSession, base: str, span_us: int = 10 * C.MINUTE_US) -> DataFrame:
    """Pairs of a view and a pay of the same user and product with view - 10 min <= pay < view + 10 min."""
    ev = C.behavior(spark, base, fits_timestamp(F.col("ts_ms")))
    views = ev.where(is_event_type(F.col("event_type"), "view")).select(
        F.col("user_id").alias("v_user"), F.col("product_id").alias("v_product"),
        F.col("event_id").alias("view_event_id"), (F.col("ts_ms") * 1000).alias("v_us"),
    )
    pays = ev.where(is_event_type(F.col("event_type"), "pay")).select(
        F.col("user_id").alias("p_user"), F.col("product_id").alias("p_product"),
        F.col("event_id").alias("pay_event_id"), (F.col("ts_ms") * 1000).alias("p_us"),
    )
    j = joins.interval_join(views, pays, [("v_user", "p_user"), ("v_product", "p_product")], "v_us", "p_us", -span_us, span_us)
    return j.select(
        F.col("v_user").alias("user_id"), F.col("v_product").alias("product_id"), "view_event_id", "pay_event_id",
        F.timestamp_micros("v_us").alias("view_ts"), F.timestamp_micros("p_us").alias("pay_ts"),
    )


VIEW_PAY_INTERVAL_JOIN_SQL = C.with_sql(C.BEHAVIOR_SQL) + """
SELECT v.user_id, v.product_id, v.event_id AS view_event_id, p.event_id AS pay_event_id,
       epoch_ms(v.ts_ms) AS view_ts, epoch_ms(p.ts_ms) AS pay_ts
FROM behavior v JOIN behavior p ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND p.ts_ms >= v.ts_ms - 600000 AND p.ts_ms < v.ts_ms + 600000
WHERE v.etype = 'view' AND p.etype = 'pay' AND v.ts_ms IS NOT NULL AND p.ts_ms IS NOT NULL"""


# ---------------------------------------------------------------- functions and layout


def concat_with_null_udf(spark: SparkSession, base: str) -> DataFrame:
    """Per row, user id, event type and brand concatenated, a NULL argument written as 'null'."""
    from tidemark.operators.udfs import register_concat_null

    register_concat_null(spark)
    ev = C.read_table(spark, base, "behavior_events")
    joined = F.call_function("myconcat", F.col("user_id").cast("string"), F.col("event_type"), F.col("brand"))
    return ev.select("kafka_partition", "kafka_offset", joined.alias("joined"))


CONCAT_WITH_NULL_UDF_SQL = """
SELECT kafka_partition, kafka_offset,
       coalesce(user_id::VARCHAR, 'null') || coalesce(event_type, 'null') || coalesce(brand, 'null') AS joined
FROM behavior_events"""


def user_key_partitioning(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition all records by user and report how many partitions hold each user's rows."""
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ev = layout.by_key(C.read_table(spark, base, "behavior_events"), partitions, "user_id")
    tagged = ev.select("user_id", F.spark_partition_id().alias("_part"))
    return tagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_part").cast("int").alias("partitions")
    )


USER_KEY_PARTITIONING_SQL = """
SELECT user_id, count(*) AS rows, 1::INTEGER AS partitions FROM behavior_events GROUP BY user_id"""


def balanced_repartition(spark: SparkSession, base: str, partitions: int | None = None, method: str = "round_robin") -> DataFrame:
    """Redistribute skewed records evenly and report rows per partition, and of the hottest product."""
    ev = C.read_table(spark, base, "behavior_events")
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = layout.round_robin(ev, partitions) if method == "round_robin" else layout.hashed_spread(ev, partitions, "kafka_partition", "kafka_offset")
    tagged = spread.select("product_id", F.spark_partition_id().alias("part"))
    per_product = tagged.groupBy("part", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_product.groupBy("part").agg(F.sum("_n").alias("rows"), F.max("_n").alias("max_product_rows"))


def custom_row_sink(spark: SparkSession, base: str) -> DataFrame:
    """Deliver every record to user code with per-task open, write and close; returns one receipt per task."""
    from tidemark.streaming.sinks import CountingRowWriter, deliver_rows

    ev = C.behavior(spark, base).select("kafka_partition", "kafka_offset", "user_id", "money")
    return deliver_rows(ev, CountingRowWriter)
