"""DuckDB reference queries for the producer jobs. Published messages are validated by a round trip instead."""

from tickloom.plans.common_sql import QUOTE_CTES, TICK_CTES, TOPIC_CTES

DECODED_QUOTES = (
    f"WITH {QUOTE_CTES} SELECT response_id, symbol, price, event_time FROM quotes"
)

REJECTED_QUOTES = f"""
WITH {QUOTE_CTES}
SELECT response_id, requested_symbol, http_status, body, reject_reason FROM responses WHERE reject_reason IS NOT NULL"""

UNDELIVERED_QUOTES = f"""
WITH {QUOTE_CTES}, {TOPIC_CTES}
SELECT response_id, client_id, symbol, event_time FROM quotes ANTI JOIN topic_ticks USING (symbol, event_time)"""

QUOTES_WITH_STORED_PRICES = f"""
WITH {QUOTE_CTES}, {TICK_CTES}
SELECT response_id, quotes.symbol, CAST(CAST(quotes.price AS VARCHAR) AS DOUBLE) AS quote_price,
       event_timestamp AS stored_at, points.price AS stored_price, quote_price / points.price AS price_ratio
FROM quotes ASOF LEFT JOIN points ON quotes.symbol = points.symbol AND received_at >= event_timestamp"""

ERROR_RATES = f"""
WITH {QUOTE_CTES}
SELECT client_id, date_trunc('hour', received_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (reject_reason IS NULL) AS accepted,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (reject_reason = 'http_error' AND http_status <> 429) AS other_http,
       count(*) FILTER (reject_reason <> 'http_error') AS bad_body,
       count(reject_reason) / count(*) AS error_rate
FROM responses GROUP BY ALL"""

POLL_CADENCE = f"""
WITH {QUOTE_CTES},
gaps AS (
    SELECT client_id, requested_symbol,
           event_time - lag(event_time) OVER (PARTITION BY client_id, requested_symbol ORDER BY event_time) AS gap,
           coalesce((SELECT min(poll_interval_ms) FROM producer_settings s WHERE s.client_id = r.client_id), 5000)
               AS interval_ms
    FROM responses r)
SELECT client_id, requested_symbol, interval_ms, count(*) AS polls, quantile_disc(gap, 0.5) AS median_gap_ms,
       max(gap) AS max_gap_ms, count(*) FILTER (gap > 2 * interval_ms) AS slow_gaps
FROM gaps GROUP BY ALL"""
