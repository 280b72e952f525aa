"""DuckDB reference queries for the candle table jobs."""

from tickloom.plans.common_sql import (
    ARCHIVE_CTES,
    CANDLE_COLUMNS,
    CANDLE_CTES,
    TICK_CTES,
    build_candles_query,
)

TICK_CANDLES = f"WITH {TICK_CTES} {build_candles_query('ticks')}"

STORABLE_TICK_CANDLES = f"""
SELECT * FROM ({TICK_CANDLES})
WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)"""

ARCHIVE_CANDLES = f"WITH {ARCHIVE_CTES} {build_candles_query('archive_ticks')}"

COMPACTED_CANDLES = f"""
WITH {CANDLE_CTES},
logged AS (SELECT symbol, window_start, count(*) AS logged_rows, sum(trade_count) AS ticks FROM log GROUP BY ALL)
SELECT {CANDLE_COLUMNS}, logged_rows, CAST(ticks - trade_count AS BIGINT) AS overcount
FROM current_candles JOIN logged USING (symbol, window_start)"""

BACKFILLED_CANDLES = f"""
WITH {CANDLE_CTES}, {TICK_CTES},
rivals AS (
    SELECT {CANDLE_COLUMNS}, false AS is_fresh FROM current_candles
    UNION ALL SELECT {CANDLE_COLUMNS}, true FROM ({build_candles_query("ticks")}))
SELECT {CANDLE_COLUMNS},
       CASE WHEN NOT is_fresh THEN 'kept' WHEN count(*) OVER candle = 1 THEN 'inserted' ELSE 'replaced' END AS outcome
FROM rivals
WINDOW candle AS (PARTITION BY symbol, window_start)
QUALIFY row_number() OVER (candle ORDER BY trade_count DESC, is_fresh DESC) = 1"""

RECONCILIATION = f"""
WITH {CANDLE_CTES}, {TICK_CTES},
verdicts AS (
    SELECT symbol, window_start,
           CASE WHEN s.trade_count IS NULL THEN 'missing' WHEN f.trade_count IS NULL THEN 'orphan'
                WHEN s.trade_count <> f.trade_count THEN 'count'
                WHEN [s.open_price, s.high_price, s.low_price, s.close_price]
                  <> [f.open_price, f.high_price, f.low_price, f.close_price] THEN 'price'
                ELSE 'match' END AS verdict
    FROM current_candles s FULL JOIN ({build_candles_query("ticks")}) f USING (symbol, window_start))
SELECT symbol, CAST(window_start AS DATE) AS candle_date,
       count(*) FILTER (verdict = 'missing') AS missing_candles, count(*) FILTER (verdict = 'orphan') AS orphan_candles,
       count(*) FILTER (verdict = 'count') AS count_mismatches, count(*) FILTER (verdict = 'price') AS price_mismatches,
       count(*) FILTER (verdict = 'match') AS matching_candles
FROM verdicts GROUP BY ALL"""

CANDLE_RULE_VIOLATIONS = f"""
WITH {CANDLE_CTES},
checked AS (
    SELECT *, isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price) AS finite
    FROM log)
SELECT {CANDLE_COLUMNS}, 'unaligned' AS broken_rule FROM checked
WHERE window_start <> date_trunc('minute', window_start)
UNION ALL SELECT {CANDLE_COLUMNS}, 'wrong_width' FROM checked WHERE window_start <> window_end - INTERVAL 1 MINUTE
UNION ALL SELECT {CANDLE_COLUMNS}, 'bad_count' FROM checked WHERE trade_count < 1
UNION ALL SELECT {CANDLE_COLUMNS}, 'bad_price' FROM checked
          WHERE NOT finite OR least(open_price, high_price, low_price, close_price) <= 0
UNION ALL SELECT {CANDLE_COLUMNS}, 'bad_range' FROM checked
          WHERE finite AND (least(open_price, close_price) < low_price
                            OR greatest(open_price, close_price) > high_price)"""

CANDLE_ROLLUPS = f"""
WITH {CANDLE_CTES}
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), window_start) AS bucket_start,
       first(open_price ORDER BY window_start) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY window_start) AS close_price,
       CAST(sum(trade_count) AS BIGINT) AS trade_count, count(*) AS candle_count
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM current_candles)
GROUP BY ALL"""
