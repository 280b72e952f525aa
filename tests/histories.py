"""Per-symbol time series as sorted lists, for testing jobs against pure Python reference implementations."""

from collections import defaultdict

from tests.comparing import sql_rows
from tickloom.plans.common_sql import CANDLE_CTES, TICK_CTES


def query_grouped_rows(query: str, input_dir: str, keys: int = 1) -> dict:
    """Run a query and group its sorted rows by the first ``keys`` columns. Composite keys are tuples."""
    groups = defaultdict(list)
    for row in sorted(sql_rows(query, input_dir)):
        groups[row[0] if keys == 1 else row[:keys]].append(row[keys:])
    return dict(groups)


def points(input_dir: str) -> dict[str, list[tuple]]:
    return query_grouped_rows(
        f"WITH {TICK_CTES} SELECT symbol, event_timestamp, price FROM points", input_dir
    )


def get_closes_by_symbol(input_dir: str) -> dict[str, list[tuple]]:
    return query_grouped_rows(
        f"WITH {CANDLE_CTES} SELECT symbol, window_start, close_price FROM closes",
        input_dir,
    )


def get_price_ranges_by_symbol(input_dir: str) -> dict[str, list[tuple]]:
    columns = "symbol, window_start, high_price, low_price, close_price"
    return query_grouped_rows(
        f"WITH {CANDLE_CTES} SELECT {columns} FROM current_candles", input_dir
    )


def returns(input_dir: str) -> dict[str, list[tuple]]:
    return query_grouped_rows(
        f"WITH {CANDLE_CTES} SELECT symbol, window_start, log_return FROM returns",
        input_dir,
    )
