-- Platform revenue per 10-minute event-time window: game top-ups beside shop payments.
--
-- Sources, registered by the caller as views:
--   game_records     game topic records, one copy each; payload is CSV ts_ms,game_id,zone_id,money
--   behavior_events  shop behaviour events, one copy each
-- Sink:
--   window_revenue   window_start, window_end, game_topups, game_money, shop_pays, shop_money

-- Top-ups whose payload has exactly four fields (trimmed of blanks, tabs and line breaks),
-- an integral time, both ids and a numeric amount.
CREATE OR REPLACE TEMPORARY VIEW script_game_fields AS
SELECT size(f) AS n_fields,
       trim(BOTH ' \t\n\r' FROM f[0]) AS f_ts, trim(BOTH ' \t\n\r' FROM f[1]) AS game_id,
       trim(BOTH ' \t\n\r' FROM f[2]) AS zone_id, trim(BOTH ' \t\n\r' FROM f[3]) AS f_money
FROM (SELECT split(payload, ',', -1) AS f FROM game_records WHERE payload IS NOT NULL);

CREATE OR REPLACE TEMPORARY VIEW script_game_topups AS
SELECT timestamp_millis(try_cast(f_ts AS BIGINT)) AS event_time, game_id, try_cast(f_money AS DOUBLE) AS money
FROM script_game_fields
WHERE n_fields = 4
  AND f_ts RLIKE '^-?[0-9]+$' AND try_cast(f_ts AS BIGINT) IS NOT NULL
  AND game_id <> '' AND zone_id <> ''
  AND try_cast(f_money AS DOUBLE) IS NOT NULL;

-- Pay events with an event time, whatever the case or padding of their type.
CREATE OR REPLACE TEMPORARY VIEW script_shop_pays AS
SELECT timestamp_millis(ts_ms) AS event_time, money
FROM behavior_events
WHERE lower(trim(event_type)) = 'pay' AND ts_ms IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW script_game_windows AS
SELECT window(event_time, '10 minutes') AS w, count(*) AS game_topups, sum(money) AS game_money
FROM script_game_topups
GROUP BY window(event_time, '10 minutes');

CREATE OR REPLACE TEMPORARY VIEW script_shop_windows AS
SELECT window(event_time, '10 minutes') AS w, count(*) AS shop_pays, sum(money) AS shop_money
FROM script_shop_pays
GROUP BY window(event_time, '10 minutes');

INSERT INTO window_revenue
SELECT coalesce(g.w.start, s.w.start) AS window_start,
       coalesce(g.w.end, s.w.end) AS window_end,
       coalesce(g.game_topups, 0) AS game_topups, g.game_money,
       coalesce(s.shop_pays, 0) AS shop_pays, s.shop_money
FROM script_game_windows g FULL OUTER JOIN script_shop_windows s ON g.w.start = s.w.start;
