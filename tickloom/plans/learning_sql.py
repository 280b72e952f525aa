"""DuckDB reference query for the only closed-form model. The other models are validated by their accuracy."""

from tickloom.plans.common_sql import CANDLE_CTES

RETURN_AUTOREGRESSION = f"""
WITH {CANDLE_CTES},
examples AS (
    SELECT later.symbol, earlier.log_return AS x, later.log_return AS y,
           later.window_start >= TIMESTAMP '2024-02-29' AS is_test
    FROM returns later JOIN returns earlier
      ON earlier.symbol = later.symbol AND earlier.window_start = later.window_start - INTERVAL 1 MINUTE),
lines AS (
    SELECT symbol, count(*) AS train_rows, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM examples WHERE NOT is_test GROUP BY symbol HAVING count(*) >= 20 AND count(DISTINCT x) > 1)
SELECT symbol, train_rows, count(*) FILTER (is_test) AS test_rows, intercept, slope,
       sqrt(avg((y - intercept - slope * x) ^ 2) FILTER (is_test)) AS test_rmse
FROM lines JOIN examples USING (symbol)
GROUP BY symbol, train_rows, intercept, slope"""
