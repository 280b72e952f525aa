"""DuckDB SQL queries that reproduce the results of the tick table jobs."""

from tickloom.plans.common_sql import ARCHIVE_CTES, TICK_CTES, TOPIC_CTES, epoch_ms

CLEAN_TICKS = f"WITH {ARCHIVE_CTES} SELECT symbol, price, event_time, event_timestamp FROM archive_ticks"

REJECTED_MESSAGES = f"""
WITH {TOPIC_CTES}
SELECT msg_partition, msg_offset, reject_reason, payload FROM topic_parsed WHERE reject_reason IS NOT NULL"""

RECOVERED_TICKS = f"""
WITH {TOPIC_CTES},
rejected AS (
    SELECT msg_partition, msg_offset, symbol, price, {epoch_ms("broker_time")} AS stored_ms,
           coalesce(document ->> '$.eventTime', document ->> '$.event_time') AS written,
           try_cast(floor(try_cast(written AS DECIMAL(38, 8))) AS BIGINT) AS whole
    FROM topic_parsed WHERE reject_reason = 'bad_time'),
readings AS (
    SELECT *, unnest(['milliseconds', 'microseconds', 'nanoseconds', 'iso_date']) AS time_form,
           unnest([whole, whole // 1000, whole // 1000000, epoch_ms(try_cast(written AS TIMESTAMPTZ))]) AS event_time
    FROM rejected)
SELECT msg_partition, msg_offset, symbol, price, event_time, make_timestamp(event_time * 1000) AS event_timestamp,
       time_form
FROM readings WHERE event_time BETWEEN stored_ms - 172800000 AND stored_ms + 172800000"""

INPUT_NULL_COUNTS = f"""
WITH {ARCHIVE_CTES}
SELECT unnest(['event_time', 'event_timestamp', 'symbol', 'price']) AS column_name,
       count(*) - unnest([count(event_time), count(event_timestamp), count(symbol), count(price)]) AS null_rows,
       count(*) AS offered_rows,
       CASE WHEN count(reject_reason) = 0 THEN count(*) ELSE 0 END AS rows_after_first,
       count(*) - count(reject_reason) AS final_rows
FROM archive_parsed"""

TICKS_PER_DAY = f"""
WITH {TICK_CTES}
SELECT CAST(event_timestamp AS DATE) AS event_date, symbol, count(*) AS row_count, min(event_timestamp) AS first_at,
       max(event_timestamp) AS last_at, min(price) AS low_price, max(price) AS high_price
FROM ticks GROUP BY ALL"""

EPOCH_MISMATCHES = f"""
WITH {TICK_CTES}
SELECT event_time, event_timestamp, symbol, price, {epoch_ms("event_timestamp")} AS repaired_time,
       sign(epoch_us(event_timestamp)) * ((abs(epoch_us(event_timestamp)) + 500000) // 1000000) AS epoch_seconds,
       CASE WHEN event_time = epoch_seconds THEN 'seconds' ELSE 'other' END AS fault
FROM ticks WHERE event_time <> repaired_time"""

MISSING_ARCHIVE_TICKS = f"""
WITH {ARCHIVE_CTES}, {TICK_CTES}
SELECT DISTINCT event_time, event_timestamp, symbol, price
FROM archive_ticks ANTI JOIN ticks USING (symbol, event_timestamp, price)"""

DISTINCT_STORED_TICKS = f"""
WITH {TICK_CTES}
SELECT symbol, event_timestamp, price, count(*) AS copies,
       count(*) OVER (PARTITION BY symbol, event_timestamp) > 1 AS conflicting
FROM ticks GROUP BY symbol, event_timestamp, price"""

RETENTION_RECONCILIATION = f"""
WITH {TICK_CTES}
SELECT symbol, CAST(event_timestamp AS DATE) AS event_date, count(*) FILTER (NOT expires) AS kept_rows,
       count(*) FILTER (expires) AS archived_rows,
       count(DISTINCT date_trunc('minute', event_timestamp)) FILTER (expires) AS candle_rows,
       archived_rows AS candle_ticks,
       min(price) FILTER (expires) AS low_price, max(price) FILTER (expires) AS high_price
FROM (SELECT *, event_timestamp < TIMESTAMP '2024-03-01' AS expires FROM ticks)
GROUP BY symbol, event_date"""
