"""DuckDB reference queries for the exact (non-approximate) topic and feed audits."""

from tickloom.plans.common_sql import (
    CANDLE_CTES,
    TICK_CTES,
    TOPIC_CTES,
    build_candles_query,
    epoch_ms,
    build_watermark_ctes,
)

_MINUTE_BATCH_CTES = build_watermark_ctes("date_trunc('minute', broker_time)")

LATE_TICKS = f"""
WITH {TOPIC_CTES}, {_MINUTE_BATCH_CTES}
SELECT msg_partition, msg_offset, symbol, event_timestamp,
       date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end, watermark_at
FROM judged WHERE is_late"""

LOSSES_BY_LATENESS_LIMIT = f"""
WITH {TOPIC_CTES}, {_MINUTE_BATCH_CTES},
losses AS (
    SELECT CAST(seconds AS DOUBLE) AS lateness_seconds, (SELECT count(*) FROM judged) AS tick_count,
           (SELECT count(*) FROM judged
            WHERE date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE
                  <= watermark_at + INTERVAL 2 MINUTE - to_seconds(seconds)) AS dropped_ticks
    FROM (SELECT unnest([0, 30, 120, 300, 900, 3600, 86400]) AS seconds))
SELECT *, dropped_ticks / greatest(tick_count, 1) AS dropped_share FROM losses"""

FAST_CLOCKS = f"""
WITH {TOPIC_CTES}, {_MINUTE_BATCH_CTES},
leaders AS (
    SELECT watermarks.batch, symbol AS leader, event_time - {epoch_ms("broker_time")} AS lead_ms
    FROM watermarks JOIN batched
      ON batched.batch < watermarks.batch AND event_timestamp = watermark_at + INTERVAL 2 MINUTE
    QUALIFY row_number() OVER (PARTITION BY watermarks.batch ORDER BY symbol DESC, lead_ms DESC) = 1)
SELECT leader AS symbol, count(DISTINCT batch) AS batches_ahead, max(lead_ms) AS max_lead_ms,
       count(*) FILTER (is_late AND date_trunc('minute', event_timestamp) + INTERVAL 3 MINUTE > batch) AS lost_ticks
FROM judged JOIN leaders USING (batch)
WHERE watermark_at > batch
GROUP BY leader"""

ARRIVAL_ORDER_DIFFERENCES = f"""
WITH {TOPIC_CTES},
arrivals AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS window_start,
           first(price ORDER BY broker_time, msg_partition, msg_offset) AS arrival_open,
           last(price ORDER BY broker_time, msg_partition, msg_offset) AS arrival_close
    FROM topic_ticks GROUP BY ALL)
SELECT symbol, window_start, trade_count, open_price, arrival_open, close_price, arrival_close
FROM ({build_candles_query("topic_ticks", "msg_offset, msg_partition")}) JOIN arrivals USING (symbol, window_start)
WHERE open_price <> arrival_open OR close_price <> arrival_close"""

SERVING_LAG = f"""
WITH {TOPIC_CTES}, {TICK_CTES}, {CANDLE_CTES}
SELECT *, (epoch_us(topic_at) - epoch_us(tick_table_at)) / 1e6 AS tick_lag_seconds,
       (epoch_us(topic_at) - epoch_us(candle_table_at)) / 1e6 AS candle_lag_seconds
FROM (SELECT symbol, max(event_timestamp) AS topic_at FROM topic_ticks GROUP BY symbol)
FULL JOIN (SELECT symbol, max(event_timestamp) AS tick_table_at FROM ticks GROUP BY symbol) USING (symbol)
FULL JOIN (SELECT symbol, max(window_end) AS candle_table_at FROM log GROUP BY symbol) USING (symbol)"""

OFFSET_GAPS = f"""
WITH {TOPIC_CTES}
SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing_count,
       lag(broker_time) OVER by_offset AS before_time, broker_time AS after_time
FROM messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0"""

PARTITION_STALLS = f"""
WITH {TOPIC_CTES},
pauses AS (
    SELECT msg_partition, lag(broker_time) OVER (PARTITION BY msg_partition ORDER BY broker_time) AS stalled_from,
           broker_time AS resumed_at
    FROM messages QUALIFY resumed_at > stalled_from + INTERVAL 1 MINUTE),
rates AS (
    SELECT msg_partition, date_trunc('minute', broker_time) AS minute, count(*) AS rate FROM messages GROUP BY ALL)
SELECT pauses.*, (epoch_us(resumed_at) - epoch_us(stalled_from)) / 1e6 AS stalled_seconds,
       rate * ((epoch_us(resumed_at) - epoch_us(stalled_from)) / 6e7 - 1) AS expected_ticks, count(*) AS held_ticks
FROM pauses
JOIN rates ON rates.msg_partition = pauses.msg_partition AND minute = date_trunc('minute', stalled_from)
JOIN topic_ticks held
  ON held.msg_partition = pauses.msg_partition AND event_timestamp > stalled_from AND event_timestamp < resumed_at
WHERE broker_time > event_timestamp + INTERVAL 1 MINUTE
GROUP BY ALL HAVING held_ticks > 1 AND held_ticks >= 0.25 * expected_ticks"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {TOPIC_CTES},
objects AS (
    SELECT broker_time, CAST(broker_time AS DATE) AS broker_date, CAST(json(document) AS MAP(TEXT, JSON)) AS members,
           count(*) OVER (PARTITION BY broker_date) AS of_day
    FROM topic_members WHERE document IS NOT NULL),
typed AS (
    SELECT *, member.key AS member_name,
           CASE coalesce(json_type(member.value), 'NULL')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(map_entries(members)) AS member FROM objects))
SELECT broker_date, member_name, json_type, count(*) AS message_count, count(*) / any_value(of_day) AS message_share,
       min(min(broker_time)) OVER (PARTITION BY member_name, json_type) AS first_seen_at
FROM typed GROUP BY broker_date, member_name, json_type"""

SYMBOL_ORDERING = f"""
WITH {TOPIC_CTES}
SELECT symbol, count(*) AS tick_count, count(DISTINCT msg_partition) AS partition_count,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(symbol)) AS wrong_keys,
       count(*) FILTER (event_time < newest) AS out_of_order
FROM (SELECT *, max(event_time) OVER (PARTITION BY symbol, msg_partition ORDER BY msg_offset) AS newest
      FROM topic_ticks)
GROUP BY symbol"""

FEED_OUTAGES = f"""
WITH {TICK_CTES},
minutes AS (SELECT DISTINCT date_trunc('minute', event_timestamp) AS minute FROM ticks),
pauses AS (
    SELECT symbol, lag(event_timestamp) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS silent_from,
           event_timestamp AS resumed_at
    FROM ticks)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       (SELECT count(*) FROM minutes
        WHERE minute > date_trunc('minute', silent_from) AND minute < date_trunc('minute', resumed_at)) AS live_minutes
FROM pauses WHERE resumed_at > silent_from + INTERVAL 3 MINUTE"""

FROZEN_PRICE_RUNS = f"""
WITH {TICK_CTES}
SELECT symbol, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end, price, count(*) AS point_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp)
                - row_number() OVER (PARTITION BY symbol, price ORDER BY event_timestamp) AS run
      FROM points)
GROUP BY symbol, price, run HAVING count(*) >= 10"""

PRICE_SPIKES = f"""
WITH {TICK_CTES}
SELECT symbol, event_timestamp, price, quantile_disc(price, 0.5) OVER around AS local_median,
       price / local_median AS price_ratio
FROM points
WINDOW around AS (PARTITION BY symbol ORDER BY event_timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11 AND price_ratio NOT BETWEEN 0.98 AND 1.02"""
