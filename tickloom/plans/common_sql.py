"""Shared SQL fragments for the DuckDB reference queries.

The queries deliberately use simple whole-series windows and self-joins, so they share no optimizations
with the Spark code under test. Input timestamps are converted to timezone-naive UTC.
"""

CANDLE_COLUMNS = "window_start, window_end, symbol, open_price, high_price, low_price, close_price, trade_count"


def epoch_ms(timestamp: str) -> str:
    """Build a SQL expression for epoch milliseconds, rounded down. DuckDB's built-in rounds to the nearest."""
    return f"((epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000)"


def build_candles_query(tick_table: str, tie_breaker: str = "price") -> str:
    """Build a query that aggregates ``tick_table`` into one-minute candles."""
    return f"""
    SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, symbol,
           first(price ORDER BY event_timestamp, {tie_breaker}) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY event_timestamp, {tie_breaker}) AS close_price, count(*) AS trade_count
    FROM (SELECT *, date_trunc('minute', event_timestamp) AS minute FROM {tick_table})
    GROUP BY minute, symbol"""


def _build_parsing_ctes(payload_table: str, prefix: str) -> str:
    """Build the CTEs ``<prefix>_parsed`` (all payloads with ``reject_reason``) and ``<prefix>_ticks`` (valid ticks)."""
    return rf"""
{prefix}_members AS (
    SELECT *, document ->> '$.symbol' AS symbol,
           try_cast(document ->> '$.price' AS DOUBLE) AS price,
           CASE WHEN json_type(document, '$.eventTime') <> 'DOUBLE'
                  OR abs(try_cast(document ->> '$.eventTime' AS DOUBLE)) < 1e7
                THEN try_cast(regexp_extract(regexp_replace(document ->> '$.eventTime', '^\s*[+-]?\.\d', '0.'),
                                             '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)
           END AS number
    FROM (SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS document FROM {payload_table})),
{prefix}_parsed AS (
    SELECT *, make_timestamp(event_time * 1000) AS event_timestamp,
           CASE WHEN payload IS NULL THEN 'null_payload' WHEN document IS NULL THEN 'malformed_json'
                WHEN symbol IS NULL THEN 'bad_symbol' WHEN price IS NULL THEN 'bad_price'
                WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM (SELECT *, CASE WHEN number BETWEEN -62135596800000 AND 253402300799999 THEN number END AS event_time
          FROM {prefix}_members)),
{prefix}_ticks AS (SELECT * FROM {prefix}_parsed WHERE reject_reason IS NULL)"""


def build_watermark_ctes(batch_expr: str) -> str:
    """Build CTEs ending in ``judged``, which adds ``batch``, the batch's watermark and ``is_late`` to topic ticks."""
    return f"""
batched AS (SELECT *, {batch_expr} AS batch FROM topic_ticks),
watermarks AS (
    SELECT batch, max(max(event_timestamp)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 2 MINUTE AS watermark_at
    FROM batched GROUP BY batch),
judged AS (
    SELECT *, coalesce(date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE <= watermark_at, false) AS is_late
    FROM batched JOIN watermarks USING (batch))"""


# DuckDB replaces invalid bytes with "?", so this decoding is correct unless an invalid payload also has a literal "?".
TOPIC_CTES = f"""
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
           coalesce(try(decode(msg_value)), replace(decode(msg_value, 'replace'), '?', chr(65533))) AS payload
    FROM tick_messages),
{_build_parsing_ctes("messages", "topic")}"""

ARCHIVE_CTES = _build_parsing_ctes("raw_payloads", "archive")

QUOTE_CTES = rf"""
bodies AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           CASE WHEN json_valid(body) THEN body END AS document
    FROM quote_responses),
members AS (
    SELECT *, {epoch_ms("received_at")} AS event_time,
           CASE WHEN json_type(document, '$.symbol') = 'VARCHAR' THEN document ->> '$.symbol' END AS symbol,
           CASE WHEN json_type(document, '$.price') = 'VARCHAR'
                 AND regexp_full_match(document ->> '$.price', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(document ->> '$.price' AS DECIMAL(38, 8)) END AS price
    FROM bodies),
responses AS (
    SELECT *, CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error'
                   WHEN document IS NULL THEN 'malformed_json' WHEN symbol IS NULL THEN 'bad_symbol'
                   WHEN price IS NULL THEN 'bad_price' END AS reject_reason
    FROM members),
quotes AS (SELECT * FROM responses WHERE reject_reason IS NULL)"""

TICK_CTES = """
ticks AS (SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM stored_ticks),
usable_ticks AS (SELECT * FROM ticks WHERE isfinite(price) AND price > 0),
points AS (SELECT symbol, event_timestamp, max(price) AS price FROM usable_ticks GROUP BY ALL)"""

CANDLE_CTES = """
log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
                      make_timestamp(epoch_us(window_end)) AS window_end)
    FROM candle_log),
current_candles AS (
    SELECT * FROM log
    QUALIFY row_number() OVER (
        PARTITION BY symbol, window_start
        ORDER BY trade_count DESC, close_price DESC, high_price DESC, low_price DESC, open_price DESC,
                 window_end DESC) = 1),
closes AS (
    SELECT symbol, window_start, close_price FROM current_candles WHERE isfinite(close_price) AND close_price > 0),
returns AS (
    SELECT later.symbol, later.window_start, ln(later.close_price / earlier.close_price) AS log_return
    FROM closes later JOIN closes earlier
      ON earlier.symbol = later.symbol AND earlier.window_start = later.window_start - INTERVAL 1 MINUTE)"""
