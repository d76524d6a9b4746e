"""Jobs over the game top-up topic (payload ``ts_ms,game_id,zone_id,money``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates, eventtime, topn, windows
from tidemark.operators.scan import find_cuts, running
from tidemark.plans import common as C
from tidemark.sources.game_csv import with_game_fields
from tidemark.sources.records import ARRIVAL_ORDER



def _arrival():
    return [F.col(c).asc() for c in ARRIVAL_ORDER]


def _arrival_us():
    return F.unix_micros(F.col("kafka_ts"))


def _arrival_struct():
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def game_max_topup(spark: SparkSession, base: str) -> DataFrame:
    """Largest top-up per game, with the zone of the game's first-arriving record."""
    return max_topups(C.game_topups(spark, base))


def max_topups(g: DataFrame) -> DataFrame:
    """Per game: largest money, zone of the first arrival and record count; a table or a stream of top-ups."""
    return g.groupBy("game_id").agg(
        F.max("money").alias("max_money"),
        F.min_by("zone_id", _arrival_struct()).alias("first_zone_id"),
        F.count(F.lit(1)).alias("records"),
    )


GAME_MAX_TOPUP_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT game_id, max(money) AS max_money,
       arg_min(zone_id, (kafka_ts, kafka_partition, kafka_offset)) AS first_zone_id, count(*) AS records
FROM game GROUP BY game_id"""


def game_biggest_topup_row(spark: SparkSession, base: str) -> DataFrame:
    """The whole record holding each game's largest top-up; the earliest arrival wins ties."""
    return biggest_topups(C.game_topups(spark, base))


def biggest_topups(g: DataFrame) -> DataFrame:
    """Per game, the record with the largest money, earliest arrival first; a table or a stream of top-ups."""
    # Largest money first, then earliest arrival: negate the arrival position.
    rank_key = F.struct(F.col("money"), (-_arrival_us()).alias("t"), (-F.col("kafka_partition")).alias("p"), (-F.col("kafka_offset")).alias("o"))
    row = F.struct("zone_id", "money", "ts", "kafka_partition", "kafka_offset")
    best = g.groupBy("game_id").agg(F.max_by(row, rank_key).alias("r"))
    return best.select(
        "game_id",
        F.col("r.zone_id").alias("zone_id"),
        F.col("r.money").alias("money"),
        F.col("r.ts").alias("event_ts"),
        F.col("r.kafka_partition").alias("kafka_partition"),
        F.col("r.kafka_offset").alias("kafka_offset"),
    )


GAME_BIGGEST_TOPUP_ROW_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT game_id, zone_id, money, ts AS event_ts, kafka_partition, kafka_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY money DESC, kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM game) WHERE rn = 1"""


def zone_top_orders_sliding(spark: SparkSession, base: str) -> DataFrame:
    """The 3 largest raw top-ups per zone in 10-minute windows sliding by 5 minutes."""
    g = windows.with_window(C.game_topups(spark, base), "ts", "10 minutes", "5 minutes")
    ranked = topn.top_n(
        g,
        ["window_start", "zone_id"],
        [F.col("money").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()],
        3,
    )
    return ranked.select("window_start", "window_end", "zone_id", "rnk", "game_id", "money", "kafka_partition", "kafka_offset")


ZONE_TOP_ORDERS_SLIDING_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
w AS (
  SELECT g.*, epoch_ms(((ts_ms // 300000) - k) * 300000) AS window_start
  FROM game g, (VALUES (0), (1)) AS t(k)
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, zone_id, rnk, game_id, money, kafka_partition, kafka_offset
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, zone_id ORDER BY money DESC, kafka_partition, kafka_offset) AS rnk FROM w)
WHERE rnk <= 3"""


def game_money_tumble(spark: SparkSession, base: str) -> DataFrame:
    """Money and record count per game and zone in 5-minute tumbling windows."""
    g = C.game_topups(spark, base)
    return windows.window_aggregate(
        g, ["game_id", "zone_id"], "ts", "5 minutes", [F.sum("money").alias("money"), F.count(F.lit(1)).alias("records")]
    )


GAME_MONEY_TUMBLE_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT epoch_ms((ts_ms // 300000) * 300000) AS window_start, epoch_ms((ts_ms // 300000) * 300000 + 300000) AS window_end,
       game_id, zone_id, sum(money) AS money, count(*) AS records
FROM game GROUP BY ALL"""


def game_money_slide(spark: SparkSession, base: str) -> DataFrame:
    """Money per game and zone in 10-minute windows sliding by 2 minutes."""
    g = C.game_topups(spark, base)
    return windows.sliding_sums(g, ["game_id", "zone_id"], "ts", 10 * C.MINUTE_US, 2 * C.MINUTE_US, {"money": F.sum("money")})


GAME_MONEY_SLIDE_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT epoch_ms(((ts_ms // 120000) - k) * 120000) AS window_start,
       epoch_ms(((ts_ms // 120000) - k) * 120000 + 600000) AS window_end,
       game_id, zone_id, sum(money) AS money
FROM game, (VALUES (0), (1), (2), (3), (4)) AS t(k) GROUP BY ALL"""


def game_money_cumulate(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative money per game and zone within each hour, at every 10-minute step."""
    g = C.game_topups(spark, base)
    return windows.cumulate(g, ["game_id", "zone_id"], "ts", 10 * C.MINUTE_US, C.HOUR_US, F.col("money"), "money")


GAME_MONEY_CUMULATE_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
steps AS (
  SELECT (ts_ms // 3600000) * 3600000 AS p, ((ts_ms % 3600000) // 600000)::INTEGER AS k, game_id, zone_id, sum(money) AS s
  FROM game GROUP BY ALL
)
SELECT epoch_ms(p) AS window_start, epoch_ms(p + e * 600000) AS window_end, game_id, zone_id, sum(s) AS money
FROM steps, range(1, 7) AS r(e) WHERE e > k GROUP BY ALL"""


def global_game_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions over all top-ups together, closed by more than 5 minutes of silence."""
    g = C.game_topups(spark, base)
    return windows.sessions(
        g, [], "ts", 5 * C.MINUTE_US, [F.count(F.lit(1)).alias("records"), F.sum("money").alias("money")],
        tiebreak=["kafka_partition", "kafka_offset"],
    )


GLOBAL_GAME_SESSIONS_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
flagged AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (ORDER BY ts_ms, kafka_partition, kafka_offset) IS NULL
                   OR ts_ms - lag(ts_ms) OVER (ORDER BY ts_ms, kafka_partition, kafka_offset) > 300000 THEN 1 ELSE 0 END AS st
  FROM game
),
numbered AS (SELECT *, sum(st) OVER (ORDER BY ts_ms, kafka_partition, kafka_offset) AS sid FROM flagged)
SELECT epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 300000) AS session_end, count(*) AS records, sum(money) AS money
FROM numbered GROUP BY sid"""


def global_count_window_sum(spark: SparkSession, base: str, rows_per_segment: int | None = None) -> DataFrame:
    """Money of each full group of 5 consecutive top-ups over the whole stream, by arrival."""
    kw = {} if rows_per_segment is None else {"rows_per_segment": rows_per_segment}
    g = C.game_topups(spark, base)
    numbered = windows.count_window_numbers(g, [], _arrival(), _arrival_us(), 5, **kw)
    out = numbered.groupBy("window_no").agg(
        F.sum("money").alias("money"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
        F.count(F.lit(1)).alias("_n"),
    )
    return out.where(F.col("_n") == 5).drop("_n")


GLOBAL_COUNT_WINDOW_SUM_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT window_no, sum(money) AS money, min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts FROM (
  SELECT *, (row_number() OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset) - 1) // 5 + 1 AS window_no FROM game)
GROUP BY window_no HAVING count(*) = 5"""


def game_window_custom_avg(spark: SparkSession, base: str) -> DataFrame:
    """Average top-up and busiest zone per game in 10-minute windows, via a mergeable window aggregate."""
    g = windows.with_window(C.game_topups(spark, base), "ts", "10 minutes")
    return aggregates.ZONE_AVERAGE.apply(g, ["window_start", "window_end", "game_id"]).select(
        "window_start", "window_end", "game_id", "avg_money", "top_zone", "records"
    )


GAME_WINDOW_CUSTOM_AVG_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
z AS (
  SELECT (ts_ms // 600000) * 600000 AS w, game_id, zone_id, count(*) AS n, sum(money) AS s FROM game GROUP BY ALL
)
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 600000) AS window_end, game_id, sum(s) / sum(n) AS avg_money,
       arg_min(zone_id, (-n, zone_id)) AS top_zone, sum(n) AS records
FROM z GROUP BY w, game_id"""


def game_top_zones_running(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 zones per game by all-time money."""
    g = C.game_topups(spark, base)
    sums = g.groupBy("game_id", "zone_id").agg(aggregates.exact_money_sum(F.col("money")).alias("money"))
    return topn.top_n(sums, ["game_id"], [F.col("money").desc(), F.col("zone_id").asc()], 3).select(
        "game_id", "zone_id", "money", "rnk"
    )


GAME_TOP_ZONES_RUNNING_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT game_id, zone_id, money, rnk FROM (
  SELECT game_id, zone_id, sum(money::DECIMAL(38, 6))::DOUBLE AS money,
         row_number() OVER (PARTITION BY game_id ORDER BY sum(money::DECIMAL(38, 6)) DESC, zone_id) AS rnk
  FROM game GROUP BY game_id, zone_id) WHERE rnk <= 3"""


def game_window_top_zones(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 zones per game by money in each 20-minute tumbling window."""
    g = C.game_topups(spark, base)
    sums = windows.window_aggregate(g, ["game_id", "zone_id"], "ts", "20 minutes", [aggregates.exact_money_sum(F.col("money")).alias("money")])
    return topn.top_n(sums, ["window_start", "game_id"], [F.col("money").desc(), F.col("zone_id").asc()], 3).select(
        "window_start", "window_end", "game_id", "zone_id", "money", "rnk"
    )


GAME_WINDOW_TOP_ZONES_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 1200000) AS window_end, game_id, zone_id, money, rnk FROM (
  SELECT (ts_ms // 1200000) * 1200000 AS w, game_id, zone_id, sum(money::DECIMAL(38, 6))::DOUBLE AS money,
         row_number() OVER (PARTITION BY (ts_ms // 1200000) * 1200000, game_id ORDER BY sum(money::DECIMAL(38, 6)) DESC, zone_id) AS rnk
  FROM game GROUP BY (ts_ms // 1200000) * 1200000, game_id, zone_id) WHERE rnk <= 3"""


def _late_marked(spark: SparkSession, base: str, rows_per_segment: int | None = None) -> DataFrame:
    g = windows.with_window(C.game_topups(spark, base), "ts", "10 minutes")
    return eventtime.mark_late(g, "ts", 2 * C.MINUTE_US, "window_end", rows_per_segment=rows_per_segment)


def late_window_drop(spark: SparkSession, base: str) -> DataFrame:
    """10-minute window sums per game that drop rows arriving after their window closed (2-minute delay)."""
    on_time = _late_marked(spark, base).where(~F.col("is_late"))
    return on_time.groupBy("window_start", "window_end", "game_id").agg(
        F.sum("money").alias("money"), F.count(F.lit(1)).alias("records")
    )


_LATE_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
marked AS (
  SELECT *, epoch_ms((ts_ms // 600000) * 600000) AS window_start, epoch_ms((ts_ms // 600000) * 600000 + 600000) AS window_end,
         max(ts) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 MINUTE AS watermark
  FROM game
)"""

LATE_WINDOW_DROP_SQL = _LATE_SQL + """
SELECT window_start, window_end, game_id, sum(money) AS money, count(*) AS records
FROM marked WHERE watermark IS NULL OR window_end > watermark GROUP BY ALL"""


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    """The rows the windowed game sums reject as late, as a second output."""
    late = _late_marked(spark, base).where(F.col("is_late"))
    return late.select(
        "kafka_partition", "kafka_offset", "game_id", "zone_id", "money", F.col("ts").alias("event_ts"), "window_end", "watermark"
    )


LATE_ROWS_SIDE_OUTPUT_SQL = _LATE_SQL + """
SELECT kafka_partition, kafka_offset, game_id, zone_id, money, ts AS event_ts, window_end, watermark
FROM marked WHERE window_end <= watermark"""


def game_zone_totals_upsert(spark: SparkSession, base: str, salt_buckets: int = 4) -> DataFrame:
    """Total money per game and zone, pre-aggregated by salt and 10-minute window against hot games."""
    g = C.game_topups(spark, base)
    return aggregates.salted_sum(
        g, ["game_id", "zone_id"], F.col("money"), "total", salt_buckets, F.floor(F.unix_micros(F.col("ts")) / F.lit(10 * C.MINUTE_US))
    )


GAME_ZONE_TOTALS_UPSERT_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT game_id, zone_id, sum(money) AS total FROM game GROUP BY ALL"""


def game_money_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Changelog of each game's running money: +I first, then -U/+U pairs."""
    g = C.game_topups(spark, base)
    cuts = find_cuts(g, ["game_id"], _arrival_us())
    money = ("money", aggregates.money_parts(F.col("money")))
    r = running(g, ["game_id"], _arrival(), {"n": ("sum", F.lit(1).cast("long")), "_total": money}, _arrival_us(), cuts=cuts)
    r = running(r, ["game_id"], _arrival(), {"_before": money}, _arrival_us(), exclusive=True, cuts=cuts)
    r = r.withColumn("total", aggregates.money_value(F.col("_total")))
    prev = aggregates.money_value(F.col("_before"))
    rows = F.when(
        F.col("n") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("total").alias("t")))
    ).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), prev.alias("t")), F.struct(F.lit("+U").alias("op"), F.col("total").alias("t")))
    )
    return r.select("game_id", "n", F.explode(rows).alias("c")).select(
        "game_id", "n", F.col("c.op").alias("op"), F.col("c.t").alias("total")
    )


GAME_MONEY_CHANGELOG_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
r AS (
  SELECT game_id, row_number() OVER w AS n, sum(money::DECIMAL(38, 6)) OVER w AS total, money::DECIMAL(38, 6) AS m
  FROM game WINDOW w AS (PARTITION BY game_id ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)
)
SELECT game_id, n, '+I' AS op, total::DOUBLE AS total FROM r WHERE n = 1
UNION ALL SELECT game_id, n, '-U', (total - m)::DOUBLE FROM r WHERE n > 1
UNION ALL SELECT game_id, n, '+U', total::DOUBLE FROM r WHERE n > 1"""


def game_record_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its validity, the first failed check, and typed fields when valid."""
    g = C.game_checked(spark, base)
    return g.select("kafka_partition", "kafka_offset", "valid", "reason", "ts", "game_id", "zone_id", "money")


GAME_RECORD_VALIDATION_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT kafka_partition, kafka_offset, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN epoch_ms(ts_ms0) END AS ts,
       CASE WHEN reason IS NULL THEN game_id0 END AS game_id,
       CASE WHEN reason IS NULL THEN zone_id0 END AS zone_id,
       CASE WHEN reason IS NULL THEN money0 END AS money
FROM game_checked"""


def countdown_iterate(spark: SparkSession, base: str) -> DataFrame:
    """Subtract 3 from each top-up's whole amount until it is at most 0; the step runs at least once.

    The loop ``v -= 3 while v > 0`` has the closed form steps = max(1, ceil(v0 / 3)),
    so every record's iteration is one projection instead of a feedback loop.
    """
    g = C.game_topups(spark, base).withColumn("v0", F.floor(F.col("money")).cast("long"))
    steps = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("v0") / F.lit(3)).cast("long"))
    return g.select("kafka_partition", "kafka_offset", "v0", steps.alias("steps")).withColumn(
        "final", F.col("v0") - F.lit(3) * F.col("steps")
    )


COUNTDOWN_ITERATE_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT kafka_partition, kafka_offset, v0, steps, v0 - 3 * steps AS final FROM (
  SELECT kafka_partition, kafka_offset, floor(money)::BIGINT AS v0,
         greatest(1, ceil(floor(money) / 3))::BIGINT AS steps FROM game)"""


# Partition rule of the custom layout: these games get their own partition, all others partition 0.
GAME_PARTITION_RULE = {"g1": 1, "g2": 2, "g3": 3}


def game_custom_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Lay top-ups out by a fixed rule (g1, g2, g3 to partitions 1 to 3, others 0) and report where each row is."""
    from tidemark.operators import layout

    g = C.game_topups(spark, base)
    placed = layout.by_rule(g, F.col("game_id"), GAME_PARTITION_RULE, 4)
    return placed.select("kafka_partition", "kafka_offset", "game_id", F.spark_partition_id().alias("part"))


GAME_CUSTOM_PARTITIONS_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """
SELECT kafka_partition, kafka_offset, game_id,
       CASE game_id WHEN 'g1' THEN 1 WHEN 'g2' THEN 2 WHEN 'g3' THEN 3 ELSE 0 END AS part FROM game"""


def arrival_slide_counts(spark: SparkSession, base: str) -> DataFrame:
    """Record counts, and how many failed to parse, in 20-minute arrival windows sliding by 10 minutes."""
    g = with_game_fields(C.game_records(spark, base), need_ids=False)
    return windows.window_aggregate(
        g, [], "kafka_ts", "20 minutes",
        [F.count(F.lit(1)).alias("records"), F.count(F.when(~F.col("valid"), 1)).alias("bad_records")],
        slide="10 minutes",
    )


ARRIVAL_SLIDE_COUNTS_SQL = C.with_sql(C.GAME_CHECKED_SQL) + """,
t AS (SELECT epoch_us(kafka_ts) AS us, decoded FROM game_checked)
SELECT make_timestamp(((us // 600000000) - k) * 600000000) AS window_start,
       make_timestamp(((us // 600000000) - k) * 600000000 + 1200000000) AS window_end,
       count(*) AS records, count(*) FILTER (NOT coalesce(decoded, false)) AS bad_records
FROM t, (VALUES (0), (1)) AS v(k) GROUP BY ALL"""


def platform_revenue_union(spark: SparkSession, base: str) -> DataFrame:
    """Game top-ups and shop orders mapped into one revenue stream."""
    g = C.game_topups(spark, base).select(
        F.lit("game").alias("source"), F.col("game_id").alias("ref"), F.col("ts").alias("event_ts"),
        F.col("money").alias("amount"), "kafka_partition", "kafka_offset",
    )
    o = C.orders(spark, base).where(F.col("ts_ms").isNotNull() & F.col("money").isNotNull()).select(
        F.lit("order").alias("source"), F.col("oid").alias("ref"), F.col("ts").alias("event_ts"),
        F.col("money").alias("amount"), "kafka_partition", "kafka_offset",
    )
    return g.unionByName(o)


PLATFORM_REVENUE_UNION_SQL = C.with_sql(C.GAME_CHECKED_SQL, C.ORDERS_SQL) + """
SELECT 'game' AS source, game_id AS ref, ts AS event_ts, money AS amount, kafka_partition, kafka_offset FROM game
UNION ALL
SELECT 'order', oid, epoch_ms(ts_ms), money, kafka_partition, kafka_offset FROM orders
WHERE ts_ms IS NOT NULL AND money IS NOT NULL"""
