"""Jobs over the order topic (JSON payloads) and the payment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators import aggregates, joins, windows
from tidemark.operators.scan import checked_broadcast, find_cuts, running
from tidemark.plans import common as C
from tidemark.sources.game_csv import with_game_fields
from tidemark.sources.order_json import parse_orders
from tidemark.sources.records import ARRIVAL_ORDER, distinct_records

WINDOW_5_MIN_US = 5 * C.MINUTE_US


def _arrival():
    return [F.col(c).asc() for c in ARRIVAL_ORDER]


def _arrival_us():
    return F.unix_micros(F.col("kafka_ts"))


def order_json_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed order payloads as typed rows."""
    o = C.orders(spark, base)
    return o.select("kafka_partition", "kafka_offset", "oid", "uid", "cid", "money", "ts", "province", "city", "n_items")


ORDER_JSON_INGEST_SQL = C.with_sql(C.ORDERS_SQL) + """
SELECT kafka_partition, kafka_offset, oid, uid, cid, money, epoch_ms(ts_ms) AS ts, province, city, n_items FROM orders"""


def order_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Kept and dropped order records per topic partition, for monitoring the ingest."""
    raw = distinct_records(C.read_table(spark, base, "order_records"))
    checked = parse_orders(raw, keep_malformed=True)
    return checked.groupBy("topic", "kafka_partition").agg(
        F.count(F.when(F.col("well_formed"), 1)).alias("kept"), F.count(F.when(~F.col("well_formed"), 1)).alias("dropped")
    )


ORDER_INGEST_REPORT_SQL = C.with_sql(C.ORDERS_SQL) + """
SELECT topic, kafka_partition, count(o.kafka_offset) AS kept, count(*) - count(o.kafka_offset) AS dropped
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM order_records) r LEFT JOIN orders o USING (kafka_partition, kafka_offset)
GROUP BY topic, kafka_partition"""


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """Every game and order record that its decoder rejects, payload unchanged, with the reason, for repair and replay."""
    columns = ("kafka_partition", "kafka_offset", "kafka_ts", "payload", "reason")
    games = with_game_fields(C.read_table(spark, base, "game_records")).where(~F.col("valid")).select(F.lit("game").alias("source"), *columns)
    orders = parse_orders(C.read_table(spark, base, "order_records"), keep_malformed=True).where(~F.col("well_formed"))
    reason = F.when(F.col("payload").isNull(), "null").when(F.col("is_object"), "no_oid").otherwise("bad_json")
    orders = orders.withColumn("reason", reason).select(F.lit("order").alias("source"), *columns)
    return distinct_records(games).unionByName(distinct_records(orders))


def province_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and order count per province, plus one national total row."""
    return province_totals(C.orders(spark, base))


def province_totals(orders: DataFrame) -> DataFrame:
    """Revenue and orders per province and one national row (``is_total``); a table or a stream of orders."""
    o = orders.where(F.col("money").isNotNull())
    r = o.rollup("province").agg(
        F.sum("money").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.grouping_id("province").alias("_gid")
    )
    return r.select("province", (F.col("_gid") == 1).alias("is_total"), "revenue", "orders")


PROVINCE_ORDER_TOTALS_SQL = C.with_sql(C.ORDERS_SQL) + """
SELECT province, grouping(province) = 1 AS is_total, sum(money) AS revenue, count(*) AS orders
FROM orders WHERE money IS NOT NULL GROUP BY ROLLUP (province)"""


def order_category_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its category name from the dimension table; orders are never dropped."""
    o = C.orders(spark, base)
    dim, _ = checked_broadcast(C.category_dim(spark, base).select(F.col("category_id").alias("cid"), "name"))
    return o.join(dim, "cid", "left").select("kafka_partition", "kafka_offset", "oid", "cid", "money", "name")


ORDER_CATEGORY_LOOKUP_SQL = C.with_sql(C.ORDERS_SQL) + """
SELECT kafka_partition, kafka_offset, oid, cid, money, d.name FROM orders o LEFT JOIN category_dim d ON d.category_id = o.cid"""


def order_member_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each order, numbered in arrival order, with the ordering member's name and age (NULL on a miss)."""
    o = C.orders(spark, base)
    numbered = running(o, [], _arrival(), {"seq": ("sum", F.lit(1).cast("long"))}, _arrival_us())
    m = C.members(spark, base).select(F.col("member_id").alias("uid"), F.col("name").alias("member_name"), "age")
    return numbered.join(m, "uid", "left").select("seq", "oid", "uid", "member_name", "age")


ORDER_MEMBER_ENRICH_SQL = C.with_sql(C.ORDERS_SQL) + """
SELECT row_number() OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset) AS seq, oid, uid, m.name AS member_name, m.age
FROM orders o LEFT JOIN members m ON m.member_id = o.uid"""


def _located_orders(spark: SparkSession, base: str) -> DataFrame:
    return C.orders(spark, base).where(F.col("province").isNotNull() & F.col("city").isNotNull() & F.col("money").isNotNull())


def city_province_running(spark: SparkSession, base: str) -> DataFrame:
    """After every order, the running revenue of its city and of its province."""
    o = _located_orders(spark, base)
    cuts = find_cuts(o, ["province"], _arrival_us())
    money = ("money", aggregates.money_parts(F.col("money")))
    r = running(o, ["province", "city"], _arrival(), {"_c": money}, _arrival_us(), cuts=cuts)
    r = running(r, ["province"], _arrival(), {"_p": money}, _arrival_us(), cuts=cuts)
    return r.select(
        "kafka_partition", "kafka_offset", "oid", "province", "city",
        aggregates.money_value(F.col("_c")).alias("city_total"), aggregates.money_value(F.col("_p")).alias("province_total"),
    )


CITY_PROVINCE_RUNNING_SQL = C.with_sql(C.ORDERS_SQL) + """
SELECT kafka_partition, kafka_offset, oid, province, city,
       sum(money::DECIMAL(38, 6)) OVER (PARTITION BY province, city ORDER BY kafka_ts, kafka_partition, kafka_offset
                                      ROWS UNBOUNDED PRECEDING)::DOUBLE AS city_total,
       sum(money::DECIMAL(38, 6)) OVER (PARTITION BY province ORDER BY kafka_ts, kafka_partition, kafka_offset
                                      ROWS UNBOUNDED PRECEDING)::DOUBLE AS province_total
FROM orders WHERE province IS NOT NULL AND city IS NOT NULL AND money IS NOT NULL"""


def city_province_ttl(spark: SparkSession, base: str, ttl_us: int = 30 * C.MINUTE_US) -> DataFrame:
    """Two-level running revenue where each city entry expires 30 minutes after its last write.

    City entries restart after a gap of at least the TTL.  The province total
    is a running sum of order amounts plus one negative amount at every
    entry's expiry time (its last write plus the TTL), so expired cities
    leave the province total without any per-province state of all cities.
    """
    t, city = _arrival_us(), ["province", "city"]
    o = _located_orders(spark, base).withColumn("_m", aggregates.money_parts(F.col("money")))
    cuts = find_cuts(o, ["province"], t)
    a = windows.session_starts(o, city, _arrival(), t, ttl_us - 1, cuts, "_since")
    a = running(a, [*city, "_since"], _arrival(), {"_entry": ("money", F.col("_m"))}, t, cuts=cuts)
    later = [F.col(c).desc() for c in ARRIVAL_ORDER]
    a = running(a, city, later, {"_next": ("min", t)}, t, exclusive=True, backwards=True, cuts=cuts)
    # Each order counts at its arrival; the last one of an entry also takes the entry out when it expires.
    last = F.col("_next").isNull() | (F.col("_next") - t >= F.lit(ttl_us))
    arrival = F.struct(t.alias("t"), F.lit(1).alias("kind"), F.col("_m").alias("m"))
    expiry = F.struct((t + F.lit(ttl_us)).alias("t"), F.lit(0).alias("kind"), aggregates.negative_money(F.col("_entry")).alias("m"))
    events = a.drop("_seg", "_hot").withColumn("_e", F.explode(F.when(last, F.array(arrival, expiry)).otherwise(F.array(arrival))))
    order = [F.col(c).asc() for c in ("_e.t", "_e.kind", "kafka_partition", "kafka_offset")]
    d = running(events, ["province"], order, {"_all": ("money", F.col("_e.m"))}, F.col("_e.t"), cuts=cuts)
    return d.where(F.col("_e.kind") == 1).select(
        "kafka_partition", "kafka_offset", "oid", "province", "city",
        aggregates.money_value(F.col("_entry")).alias("city_total"), aggregates.money_value(F.col("_all")).alias("province_total"),
    )


CITY_PROVINCE_TTL_SQL = C.with_sql(C.ORDERS_SQL) + """,
o AS (SELECT *, money::DECIMAL(38, 6) AS m FROM orders WHERE province IS NOT NULL AND city IS NOT NULL AND money IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(kafka_ts) OVER w IS NULL OR kafka_ts - lag(kafka_ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM o WINDOW w AS (PARTITION BY province, city ORDER BY kafka_ts, kafka_partition, kafka_offset)),
g AS (SELECT *, sum(st) OVER (PARTITION BY province, city ORDER BY kafka_ts, kafka_partition, kafka_offset) AS grp FROM f),
ct AS (SELECT *, sum(m) OVER (PARTITION BY province, city, grp ORDER BY kafka_ts, kafka_partition, kafka_offset
                              ROWS UNBOUNDED PRECEDING) AS city_total FROM g),
pairs AS (
  SELECT a.kafka_partition, a.kafka_offset, b.city,
         arg_max(b.city_total, (b.kafka_ts, b.kafka_partition, b.kafka_offset)) AS v,
         max(b.kafka_ts) AS last_ts, any_value(a.kafka_ts) AS at_ts
  FROM ct a JOIN ct b ON a.province = b.province
   AND (b.kafka_ts, b.kafka_partition, b.kafka_offset) <= (a.kafka_ts, a.kafka_partition, a.kafka_offset)
  GROUP BY a.kafka_partition, a.kafka_offset, b.city
),
prov AS (SELECT kafka_partition, kafka_offset, sum(CASE WHEN at_ts - last_ts < INTERVAL 30 MINUTE THEN v ELSE 0 END) AS p
         FROM pairs GROUP BY ALL)
SELECT ct.kafka_partition, ct.kafka_offset, oid, province, city, city_total::DOUBLE AS city_total, p::DOUBLE AS province_total
FROM ct JOIN prov USING (kafka_partition, kafka_offset)"""


def _timed_orders(spark: SparkSession, base: str, need_money: bool) -> DataFrame:
    o = C.orders(spark, base).where(F.col("ts_ms").isNotNull())
    return o.where(F.col("money").isNotNull()) if need_money else o


def order_settlement_status(spark: SparkSession, base: str) -> DataFrame:
    """Settle each order against payments from 5 seconds before to 1 hour after it: paid, failed or unpaid."""
    o = _timed_orders(spark, base, True).select("kafka_partition", "kafka_offset", "oid", "money", (F.col("ts_ms") * 1000).alias("_o_us"))
    p = C.payments(spark, base).select(
        F.col("order_id").alias("_p_oid"), F.unix_micros("pay_time").alias("_p_us"), "pay_time", "amount",
        (F.col("status") == "success").alias("_ok"),
    )
    j = joins.interval_join(o, p, [("oid", "_p_oid")], "_o_us", "_p_us", -5_000_000, C.HOUR_US, how="left")
    out = j.groupBy("kafka_partition", "kafka_offset", "oid", "money").agg(
        F.count("_p_oid").alias("_matches"),
        F.count(F.when(F.col("_ok"), 1)).alias("_paid"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("amount"))), F.lit(0.0)).alias("paid_amount"),
        F.min(F.when(F.col("_ok"), F.col("pay_time"))).alias("first_paid_at"),
    )
    status = F.when(F.col("_paid") > 0, "paid").when(F.col("_matches") > 0, "failed").otherwise("unpaid")
    return out.select("kafka_partition", "kafka_offset", "oid", "money", status.alias("status"), "paid_amount", "first_paid_at")


ORDER_SETTLEMENT_STATUS_SQL = C.with_sql(C.ORDERS_SQL, C.PAYMENTS_SQL) + """
SELECT o.kafka_partition, o.kafka_offset, o.oid, o.money,
       CASE WHEN count(*) FILTER (WHERE p.status = 'success') > 0 THEN 'paid'
            WHEN count(p.payment_id) > 0 THEN 'failed' ELSE 'unpaid' END AS status,
       coalesce(sum(p.amount) FILTER (WHERE p.status = 'success'), 0) AS paid_amount,
       min(p.pay_time) FILTER (WHERE p.status = 'success') AS first_paid_at
FROM orders o LEFT JOIN pay p ON p.order_id = o.oid
 AND p.pay_time >= epoch_ms(o.ts_ms) - INTERVAL 5 SECOND AND p.pay_time < epoch_ms(o.ts_ms) + INTERVAL 1 HOUR
WHERE o.ts_ms IS NOT NULL AND o.money IS NOT NULL
GROUP BY o.kafka_partition, o.kafka_offset, o.oid, o.money"""


def _window_sides(spark: SparkSession, base: str, need_money: bool):
    o = _timed_orders(spark, base, need_money).select("oid", "money", event_time("ts_ms").alias("_o_ts"))
    p = C.payments(spark, base).select("payment_id", F.col("order_id").alias("_p_oid"), "pay_time", "amount", "status")
    return o, p


def order_payment_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of orders and payments on order id within the same 5-minute window."""
    o, p = _window_sides(spark, base, False)
    j = joins.window_join(o, p, [("oid", "_p_oid")], "_o_ts", "pay_time", WINDOW_5_MIN_US, how="full")
    return j.select(
        "oid", "payment_id", "money", "amount", F.col("_lw").alias("window_start"),
        F.timestamp_micros(F.unix_micros("_lw") + F.lit(WINDOW_5_MIN_US)).alias("window_end"),
    )


ORDER_PAYMENT_WINDOW_JOIN_SQL = C.with_sql(C.ORDERS_SQL, C.PAYMENTS_SQL) + """,
o AS (SELECT oid, money, epoch_ms((ts_ms // 300000) * 300000) AS w FROM orders WHERE ts_ms IS NOT NULL),
p AS (SELECT payment_id, order_id, amount, time_bucket(INTERVAL 5 MINUTE, pay_time) AS w FROM pay)
SELECT o.oid, p.payment_id, o.money, p.amount, o.w AS window_start, o.w + INTERVAL 5 MINUTE AS window_end
FROM o FULL OUTER JOIN p ON o.oid = p.order_id AND o.w = p.w"""


def orders_left_payments_window(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its payments of the same 5-minute window; orders without one get NULL payment columns."""
    o, p = _window_sides(spark, base, False)
    j = joins.window_join(o, p, [("oid", "_p_oid")], "_o_ts", "pay_time", WINDOW_5_MIN_US, how="left")
    return j.select(
        F.col("_lw").alias("window_start"), F.timestamp_micros(F.unix_micros("_lw") + F.lit(WINDOW_5_MIN_US)).alias("window_end"),
        "oid", "payment_id", "status", "amount",
    )


ORDERS_LEFT_PAYMENTS_WINDOW_SQL = C.with_sql(C.ORDERS_SQL, C.PAYMENTS_SQL) + """,
o AS (SELECT oid, epoch_ms((ts_ms // 300000) * 300000) AS w FROM orders WHERE ts_ms IS NOT NULL),
p AS (SELECT payment_id, order_id, amount, status, time_bucket(INTERVAL 5 MINUTE, pay_time) AS w FROM pay)
SELECT o.w AS window_start, o.w + INTERVAL 5 MINUTE AS window_end, o.oid, p.payment_id, p.status, p.amount
FROM o LEFT JOIN p ON o.oid = p.order_id AND o.w = p.w"""


def order_payment_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per order id and 5-minute window, a summary of the order side and the payment side.

    Both sides are tagged and unioned, then one aggregate per (window, id)
    computes the summary, so no pairs are formed.  An absent side counts as
    zero orders (money 0) or zero payments.
    """
    o, p = _window_sides(spark, base, True)
    left = o.select(
        F.col("oid"), joins.window_start_col(F.col("_o_ts"), WINDOW_5_MIN_US).alias("window_start"),
        F.lit(1).alias("_side"), F.col("money").alias("_money"), F.lit(None).cast("double").alias("_paid"),
    )
    right = p.select(
        F.col("_p_oid").alias("oid"), joins.window_start_col(F.col("pay_time"), WINDOW_5_MIN_US).alias("window_start"),
        F.lit(2).alias("_side"), F.lit(None).cast("double").alias("_money"),
        F.when(F.col("status") == "success", F.col("amount")).alias("_paid"),
    )
    g = left.unionByName(right).groupBy("window_start", "oid").agg(
        F.count(F.when(F.col("_side") == 1, 1)).alias("orders"),
        F.count(F.when(F.col("_side") == 2, 1)).alias("payments"),
        F.coalesce(F.sum("_paid"), F.lit(0.0)).alias("paid"),
        F.coalesce(F.sum("_money"), F.lit(0.0)).alias("_ordered"),
    )
    return g.select("window_start", "oid", "orders", "payments", "paid", (F.col("_ordered") - F.col("paid")).alias("outstanding"))


ORDER_PAYMENT_COGROUP_SQL = C.with_sql(C.ORDERS_SQL, C.PAYMENTS_SQL) + """,
u AS (
  SELECT epoch_ms((ts_ms // 300000) * 300000) AS window_start, oid, 1 AS side, money, NULL::DOUBLE AS paid
  FROM orders WHERE ts_ms IS NOT NULL AND money IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, pay_time), order_id, 2, NULL, CASE WHEN status = 'success' THEN amount END FROM pay
)
SELECT window_start, oid, count(*) FILTER (WHERE side = 1) AS orders, count(*) FILTER (WHERE side = 2) AS payments,
       coalesce(sum(paid), 0) AS paid, coalesce(sum(money), 0) - coalesce(sum(paid), 0) AS outstanding
FROM u GROUP BY ALL"""


def successful_payments(spark: SparkSession, base: str) -> DataFrame:
    """Successful payments, one row per payment id, as published to the payments table."""
    p = C.payments(spark, base, F.col("status") == "success")
    return p.select("payment_id", "order_id", "pay_time", "amount", "channel")


SUCCESSFUL_PAYMENTS_SQL = C.with_sql(C.PAYMENTS_SQL) + """
SELECT payment_id, order_id, pay_time, amount, channel FROM pay WHERE status = 'success'"""


GEO_FIELDS = "province STRING, city STRING"


def geo_enrich_orders(
    orders: DataFrame, client_factory, max_in_flight: int = 20, timeout_s: float = 3.0
) -> DataFrame:
    """Each order with ``geo_province`` and ``geo_city`` from a reverse geocoding service.

    ``orders`` are decoded orders (see ``order_json_ingest``).  The service is
    asked with the order's longitude and latitude, once per distinct pair in
    an Arrow batch, up to ``max_in_flight`` calls at a time per task; see
    ``operators.service_lookup``.  An order the service cannot answer for
    keeps NULL place fields and the reason in ``geo_error``.
    """
    from pyspark.sql import types as T

    from tidemark.operators.service_lookup import enrich_from_service

    slim = orders.select("oid", "uid", "cid", "money", "ts", "longitude", "latitude")
    schema = T._parse_datatype_string(GEO_FIELDS)
    out = enrich_from_service(slim, ["longitude", "latitude"], client_factory, schema,
                              max_in_flight=max_in_flight, timeout_s=timeout_s, error_col="geo_error")
    return out.withColumnRenamed("province", "geo_province").withColumnRenamed("city", "geo_city")
