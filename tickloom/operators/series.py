"""Skew-resistant window functions that never send a whole series to one task.

``Window.partitionBy("symbol").orderBy(time)`` sorts a symbol's entire history in a single task, and one
symbol may hold a third of all rows. A `Series` partitions each history into fixed-width slices instead. Every
slice receives a few context rows that summarize the rest of the series, a regular window runs within the
slice, and the context rows are then dropped. The results are identical to those of a whole-series window, and
the only step that spans a whole series processes a bounded number of rows per slice.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div, period_number, shift_timestamp

_SLICE_COLUMN = "_slice"
_IS_OWN_ROW_COLUMN = "_own"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_ZERO_DURATION = timedelta(0)

# exp(-746) underflows to 0 in double precision, and a factor of exp(100) won't overflow any realistic value.
_LOG_UNDERFLOW = -746.0
_MAX_LOG_WEIGHT = 100.0

Total = tuple[Callable[[str], Column], Column]
Aggregation = Callable[[str], Column]
SortDirection = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class Series:
    """Defines how rows are partitioned into series, ordered and sliced.

    Attributes:
        keys: The columns that identify a series.
        order: The non-null columns that order a series without ties.
        slice_width: The range of the first order column that one slice covers: a duration for a timestamp,
            a number for an integer.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_width: timedelta | int

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID as a helper column. `rolling` and `decayed_sums` preserve it, so they share one shuffle."""
        # A nullable join key adds a not-null filter to only some plan branches, which prevents scan reuse.
        return (
            df
            if _SLICE_COLUMN in df.columns
            else df.withColumn(_SLICE_COLUMN, F.coalesce(self._slice(), F.lit(0)))
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by slice and series key, so that `running` and `remaining` only shuffle context rows."""
        return self.sliced(df).repartition(_SLICE_COLUMN, *self.keys)

    def running(self, df: DataFrame, **aggregates: Total) -> DataFrame:
        """Add a running aggregate over all preceding rows for each ``name=(aggregate, value)``; null for the first row.

        The aggregate must be able to merge its own partial results: sum, min or max.
        """
        return self._totals(df, aggregates, F.asc_nulls_first)

    def remaining(self, df: DataFrame, **aggregates: Total) -> DataFrame:
        """Like `running`, but over all following rows."""
        return self._totals(df, aggregates, F.desc_nulls_first)

    def previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` from the preceding row, regardless of the gap between them."""
        sliced = self.sliced(df)
        sort_key = (
            F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        )
        last_rows = sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *[F.max_by(name, sort_key).alias(name) for name in columns]
        )
        context = last_rows.withColumns(
            {name: F.lag(name).over(self._across_slices()) for name in columns}
        )
        return self._in_context(
            sliced,
            [context],
            lambda window: {
                f"previous_{name}": F.lag(name).over(window) for name in columns
            },
        ).drop(_SLICE_COLUMN)

    def rolling(
        self, df: DataFrame, *steps: SortDirection, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Add window columns over at most ``before`` preceding and ``after`` following rows, across gaps of any length.

        A step may use the columns of earlier steps, in which case their lookbacks and lookaheads add up.
        """
        sliced = self.sliced(df)
        overlaps = [(before, F.asc, F.desc), (after, F.desc, F.asc)]
        windowed = self._in_context(
            sliced,
            [self._edge_copies(sliced, *overlap) for overlap in overlaps if overlap[0]],
            *steps,
        )
        return windowed if _SLICE_COLUMN in df.columns else windowed.drop(_SLICE_COLUMN)

    def nearby(
        self,
        df: DataFrame,
        build_columns: SortDirection,
        before: timedelta = _ZERO_DURATION,
        after: timedelta = _ZERO_DURATION,
    ) -> DataFrame:
        """Add window columns that look at most ``before`` back and ``after`` ahead in time, in a single scan."""
        time_column = self.order[0]
        first_slice, last_slice = (
            period_number(shift_timestamp(time_column, offset), self.slice_width)
            for offset in (-after, before)
        )
        replicated = df.withColumn(
            _SLICE_COLUMN, F.explode(F.sequence(first_slice, last_slice))
        )
        return (
            replicated.withColumns(build_columns(self._within_slice()))
            .filter(F.col(_SLICE_COLUMN) == self._slice())
            .drop(_SLICE_COLUMN)
        )

    def decayed_sums(self, df: DataFrame, decays: Mapping[str, float]) -> DataFrame:
        """Replace each named column ``u`` with ``s[i] = decay * s[i - 1] + u[i]``, starting from 0.

        Unrolled, ``s[i]`` is ``decay**i`` times a running sum of ``u[j] / decay**j``, which is a window
        function. The sum restarts after every chunk of rows to avoid overflow, and each chunk adds
        the decayed carry-over from earlier chunks.
        """
        chunk_size = max(1, int(_MAX_LOG_WEIGHT / -math.log(min(decays.values()))))
        row_index = F.row_number().over(self._within_slice()) - 1
        chunked = self.sliced(df).withColumns(
            {
                "_chunk": floor_div(row_index, chunk_size),
                "_step": row_index % chunk_size,
            }
        )
        weighted = chunked.withColumns(
            {
                name: F.col(name) / F.pow(decay, "_step")
                for name, decay in decays.items()
            }
        )
        chunk_window = (
            Window.partitionBy(_SLICE_COLUMN, *self.keys, "_chunk")
            .orderBy("_step")
            .rowsBetween(*_CUMULATIVE_FRAME)
        )
        carry_over = F.col("_inherited")[F.col("_chunk")]
        sums = {
            name: (F.sum(name).over(chunk_window) + decay * carry_over[name])
            * F.pow(decay, "_step")
            for name, decay in decays.items()
        }
        joined = weighted.join(
            self._inheritances(weighted, decays), [_SLICE_COLUMN, *self.keys]
        )
        return joined.withColumns(sums).select(df.columns)

    def _totals(
        self, df: DataFrame, aggregates: Mapping[str, Total], direction: Aggregation
    ) -> DataFrame:
        def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(window.rowsBetween(*_PRECEDING_FRAME))
                for name, (agg_fn, _) in aggregates.items()
            }

        sliced = self.sliced(df).withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        slice_totals = sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
        )
        context = slice_totals.withColumns(
            aggregate_preceding(self._across_slices(direction))
        )
        if _SLICE_COLUMN in df.columns:
            # A union preserves partitioning by slice only if both inputs are partitioned that way.
            context = self.gathered(context)
        return self._in_context(
            sliced, [context], aggregate_preceding, direction=direction
        ).drop(_SLICE_COLUMN)

    def _inheritances(
        self, weighted: DataFrame, decays: Mapping[str, float]
    ) -> DataFrame:
        """Build a map per slice from each chunk to its carry-over: the decayed sums at the row before the chunk."""
        local_sums = [
            (F.sum(name) * F.pow(decay, F.max("_step"))).alias(name)
            for name, decay in decays.items()
        ]
        chunks = weighted.groupBy(_SLICE_COLUMN, *self.keys, "_chunk").agg(
            F.count("*").alias("_rows"), *local_sums
        )
        series_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN, "_chunk")
        with_offsets = chunks.withColumn("_end", F.sum("_rows").over(series_window))

        # Chunks more than this many rows back can be skipped: their weight underflows to exactly 0.
        lookback_rows = math.ceil(_LOG_UNDERFLOW / math.log(max(decays.values())))
        lookback_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_end")
            .rangeBetween(-lookback_rows, Window.currentRow)
        )
        with_offsets = with_offsets.withColumn(
            "_past", F.collect_list(F.struct("_end", *decays)).over(lookback_window)
        )

        def sum_at_chunk_end(name: str) -> Column:
            def add_chunk(acc: Column, chunk: Column) -> Column:
                return acc + chunk[name] * F.pow(
                    decays[name], F.col("_end") - chunk["_end"]
                )

            return F.aggregate("_past", F.lit(0.0), add_chunk).alias(name)

        end_sums = with_offsets.select(
            _SLICE_COLUMN, *self.keys, "_chunk", *map(sum_at_chunk_end, decays)
        )
        start_sums = end_sums.withColumn(
            "_sums",
            F.struct(
                *[
                    F.lag(name, 1, 0.0).over(series_window).alias(name)
                    for name in decays
                ]
            ),
        )
        sums_by_chunk = F.map_from_entries(F.collect_list(F.struct("_chunk", "_sums")))
        return start_sums.groupBy(_SLICE_COLUMN, *self.keys).agg(
            sums_by_chunk.alias("_inherited")
        )

    def _slice(self) -> Column:
        if isinstance(self.slice_width, timedelta):
            return period_number(self.order[0], self.slice_width)
        return floor_div(F.col(self.order[0]), self.slice_width)

    def _within_slice(self, direction: Aggregation = F.asc) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(
            *map(direction, self.order)
        )

    def _across_slices(self, direction: Aggregation = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COLUMN))

    def _edge_copies(
        self,
        sliced: DataFrame,
        num_rows: int,
        direction: Aggregation,
        reverse_direction: Aggregation,
    ) -> DataFrame:
        """Replicate each slice's last rows to the slices that start within ``num_rows`` rows, in ``direction``."""
        boundary_window = Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(
            *map(reverse_direction, self.order)
        )
        boundary_rows = sliced.withColumn(
            "_depth", F.row_number().over(boundary_window)
        ).filter(F.col("_depth") <= num_rows)
        row_struct = F.struct(sliced.drop(_SLICE_COLUMN, *self.keys).columns)
        boundaries = boundary_rows.groupBy(_SLICE_COLUMN, *self.keys).agg(
            F.collect_list(row_struct).alias("_edge")
        )

        series_window = self._across_slices(direction)
        with_offsets = boundaries.withColumn(
            "_end", F.sum(F.size("_edge")).over(series_window)
        )
        slice_start = F.struct(
            _SLICE_COLUMN, (F.col("_end") - F.size("_edge")).alias("start")
        )
        with_following = with_offsets.withColumn(
            "_following",
            F.collect_list(slice_start).over(series_window.rowsBetween(1, num_rows)),
        )
        target_slices = F.filter(
            "_following",
            lambda candidate: candidate["start"] - F.col("_end") < num_rows,
        )[_SLICE_COLUMN]
        return with_following.withColumn(
            _SLICE_COLUMN, F.explode(target_slices)
        ).select(_SLICE_COLUMN, *self.keys, F.inline("_edge"))

    def _in_context(
        self,
        sliced: DataFrame,
        contexts: list[DataFrame],
        *steps: SortDirection,
        direction: Aggregation = F.asc,
    ) -> DataFrame:
        """Apply the window steps to each slice plus its context rows. Context rows without order columns sort first."""
        df = sliced.withColumn(_IS_OWN_ROW_COLUMN, F.lit(True))
        for context in contexts:
            df = df.unionByName(
                context.withColumn(_IS_OWN_ROW_COLUMN, F.lit(False)),
                allowMissingColumns=True,
            )
        for build_columns in steps:
            df = df.withColumns(build_columns(self._within_slice(direction)))
        return df.filter(_IS_OWN_ROW_COLUMN).drop(_IS_OWN_ROW_COLUMN)
