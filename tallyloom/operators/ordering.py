"""Window functions over ordered series that are too large for a single task.

A standard window shuffles a whole series, or the whole table if there are no partition keys, to one task. ``Ordered``
range-partitions the sort order at sampled pivots into ranges of similar size. A *piece* is the rows of one series
within one range. Windows are evaluated per piece, and state from neighbouring pieces (a count, a sum, a last value) is
propagated through a small summary table. A row's range depends only on its own values, so nothing has to be
materialized and a retried task gets the same rows.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.functions.evaluation import with_pushdown_barrier
from tallyloom.functions.missing import quoted
from tallyloom.operators.joins import checkpoint_and_join
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.workspace import checkpoint_df

RANGE_COL = "_range"

# Cap the number of ranges at 2^15, which bounds the pivot count and the size of every broadcast summary table.
_MAX_LEVELS = 15
_SAMPLES_PER_RANGE = 8


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _series_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, keys)])})"


@dataclass(frozen=True)
class Pivots:
    """Range partition boundaries.

    ``levels`` holds the levels of a binary search tree as JSON arrays: the median, the two quartiles, and so on.
    ``series`` holds the hashes of the series that contain a pivot. ``flooded`` is true if duplicates of a single row
    would fill a whole range.
    """

    levels: tuple[str, ...]
    series: frozenset[int]
    flooded: bool

    @classmethod
    def sampled(
        cls, df: DataFrame, order_by: Sequence[str], keys: Sequence[str], n_rows: int
    ) -> "Pivots":
        """Pick evenly spaced pivots from a sorted, fixed-size sample. The choice of pivots does not affect results."""
        depth = min(
            _MAX_LEVELS, (4 * get_shuffle_partitions(df.sparkSession) - 1).bit_length()
        )
        sample_size = _SAMPLES_PER_RANGE * 2**depth
        sample_df = df.select(*keys, *order_by).sample(
            fraction=sample_size / max(n_rows, sample_size), seed=0
        )
        row_json = F.to_json(F.struct("*", F.expr(_series_hash(keys)).alias("_series")))
        json_rows = (
            sample_df.orderBy(*keys, *order_by).select(row_json).head(2 * sample_size)
        )
        records = [json.loads(text) for (text,) in json_rows] or [{"_series": 0}]

        sample, counts = zip(
            *((row, len(list(duplicates))) for row, duplicates in groupby(records))
        )
        levels = [
            [
                sample[(2 * node + 1) * len(sample) // 2 ** (level + 1)]
                for node in range(2**level)
            ]
            for level in range(depth)
        ]
        series_hashes = frozenset(
            pivot["_series"] for level in levels for pivot in level
        )
        return cls(
            tuple(map(json.dumps, levels)),
            series_hashes,
            max(counts) >= _SAMPLES_PER_RANGE,
        )

    def assign(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Add each row's range ID by binary search, using one projection per level."""
        pivot_type = ArrayType(df.select(*cols).schema)
        df = df.withColumns({"_place": F.struct(*cols), RANGE_COL: F.lit(0)})
        for level in self.levels:
            in_upper_half = F.col("_place") >= F.get(
                F.from_json(F.lit(level), pivot_type), RANGE_COL
            )
            df = df.withColumn(
                RANGE_COL,
                F.expr(f"2 * {RANGE_COL}") + F.when(in_upper_half, 1).otherwise(0),
            )
        return df.withColumn(RANGE_COL, with_pushdown_barrier(F.col(RANGE_COL))).drop(
            "_place"
        )


@dataclass(frozen=True)
class Ordered:
    """Rows grouped into one series per value of ``keys`` and sorted ascending by ``order``.

    ``order`` must be unique within a series. Create an instance with ``Ordered.long`` or ``Ordered.short``, and
    convert it back to a DataFrame with ``table``.
    """

    rows: DataFrame
    order: tuple[str, ...]
    keys: tuple[str, ...]
    pivots: Pivots | None = None

    @classmethod
    def long(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        n_rows: int | None = None,
    ) -> "Ordered":
        """Create range-partitioned series of any length. Passing ``n_rows``, even an estimate, avoids a count."""
        pivots = Pivots.sampled(
            df, order_by, keys, df.count() if n_rows is None else n_rows
        )
        return cls(df, tuple(order_by), tuple(keys), pivots).arrange(df)

    @classmethod
    def short(
        cls, df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
    ) -> "Ordered":
        """Create series of bounded length, such as one row per calendar day, which need no range partitioning."""
        return cls(df, tuple(order_by), tuple(keys))

    def arrange(self, df: DataFrame) -> "Ordered":
        """Apply the same keys, ordering and pivots to another DataFrame."""
        return self.over(
            self.pivots.assign(df, [*self.keys, *self.order]) if self.split else df
        )

    @property
    def split(self) -> bool:
        """Whether the series are range-partitioned into pieces."""
        return self.pivots is not None

    @property
    def piece(self) -> list[str]:
        """The partition columns that identify a piece."""
        return [*self.keys, RANGE_COL] if self.split else list(self.keys)

    @property
    def forward(self) -> WindowSpec:
        """Ascending window over each piece."""
        return Window.partitionBy(*self.piece).orderBy(*self.order)

    @property
    def backward(self) -> WindowSpec:
        """Descending window over each piece. Avoids unbounded-following frames, which take quadratic time in Spark."""
        return Window.partitionBy(*self.piece).orderBy(*map(F.desc, self.order))

    @property
    def earlier_pieces(self) -> WindowSpec:
        """Window over the preceding pieces of the same series, for a table with one row per piece."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(RANGE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    @property
    def later_pieces(self) -> WindowSpec:
        """Window over the following pieces of the same series, nearest last, for a table with one row per piece."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(RANGE_COL))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def table(self) -> DataFrame:
        """Return the rows as a plain DataFrame without the range column."""
        return self.rows.drop(RANGE_COL)

    def over(self, df: DataFrame) -> "Ordered":
        """Return a copy backed by ``df``, a transformed or filtered version of the same rows."""
        return replace(self, rows=df)

    def with_columns(self, columns: Mapping[str, Column]) -> "Ordered":
        """Add or replace columns."""
        return self.over(self.rows.withColumns(dict(columns)))

    def drop(self, *cols: str) -> "Ordered":
        """Remove columns."""
        return self.over(self.rows.drop(*cols))

    def distinct(self) -> "Ordered":
        """Remove exact duplicates, which are the only rows allowed to tie in the sort order.

        The sort makes duplicates adjacent at no extra cost, so rows are deduplicated before the shuffle only when
        duplicates would fill a whole range.
        """
        if self.split and self.pivots.flooded:
            return self.over(self.rows.distinct())
        ranked = self.rows.withColumn(
            "_first", F.rank().over(self.forward) == F.row_number().over(self.forward)
        )
        return self.over(ranked.filter("_first").drop("_first"))

    def _split_series(self) -> DataFrame:
        """Return the rows of the series that contain a pivot. They form fewer than twice as many pieces as ranges."""
        hashes = ", ".join(f"{value}L" for value in sorted(self.pivots.series))
        return (
            self.rows.filter(f"{_series_hash(self.keys)} IN ({hashes})")
            if self.keys
            else self.rows
        )

    def carry(
        self,
        aggregates: Mapping[str, Column],
        propagate: Callable[[DataFrame], DataFrame],
    ) -> "Ordered":
        """Propagate state between the pieces of range-partitioned series.

        ``aggregates`` are computed per piece. ``propagate`` receives the resulting table and adds columns, usually over
        ``earlier_pieces``. Those columns are joined back to the rows and may be NULL for a series with only one piece.
        """
        pieces = (
            self._split_series()
            .groupBy(*self.piece)
            .agg(*[agg.alias(name) for name, agg in aggregates.items()])
        )
        join_key = F.struct(*self.piece)
        state_df = (
            propagate(pieces)
            .withColumn("_piece", join_key)
            .drop(*self.piece, *aggregates)
        )
        return self.over(
            self.rows.join(
                F.broadcast(state_df), join_key == F.col("_piece"), "left"
            ).drop("_piece")
        )

    def running_sum(
        self, value: Column, output_col: str, total_col: str | None = None
    ) -> "Ordered":
        """Add the running sum of ``value`` and, optionally, the series total as ``total_col``. NULL counts as 0."""
        full_frame = self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        frames = {output_col: cumulative_frame(self.forward)} | (
            {total_col: full_frame} if total_col else {}
        )
        local_sums = {
            name: F.coalesce(F.sum(value).over(frame), F.lit(0))
            for name, frame in frames.items()
        }
        if not self.split:
            return self.with_columns(local_sums)
        state = {
            "_earlier": F.sum("_sum").over(self.earlier_pieces),
            "_later": F.sum("_sum").over(self.later_pieces),
        }
        with_state = self.carry(
            {"_sum": F.sum(value)}, lambda pieces: pieces.withColumns(state)
        )
        offsets = {
            output_col: "coalesce(_earlier, 0)",
            total_col: "coalesce(_earlier, 0) + coalesce(_later, 0)",
        }
        columns = {
            name: F.expr(offsets[name]) + local_sum
            for name, local_sum in local_sums.items()
        }
        return with_state.with_columns(columns).drop(*state)

    def lagged(self, col: str, lags: Mapping[str, int]) -> "Ordered":
        """For each ``{name: k}`` in ``lags``, add ``col`` lagged by ``k`` rows within the series."""
        local_lags = {
            name: F.lag(col, k).over(self.forward) for name, k in lags.items()
        }
        if not self.split:
            return self.with_columns(local_lags)
        max_lag = max(lags.values())
        ranked = self.with_columns({"_age": F.row_number().over(self.backward)})
        last_values = F.sort_array(
            F.collect_list(F.when(F.col("_age") <= max_lag, F.struct("_age", col)))
        )[col]
        nearest_first = F.reverse(
            F.collect_list("_newest").over(
                self.earlier_pieces.rowsBetween(-max_lag, -1)
            )
        )
        history = F.slice(F.flatten(nearest_first), 1, max_lag)
        with_history = ranked.carry(
            {"_newest": last_values},
            lambda pieces: pieces.withColumn("_history", history),
        )
        row_number = F.row_number().over(self.forward)
        columns = {
            name: F.coalesce(local_lags[name], F.get("_history", k - row_number))
            for name, k in lags.items()
        }
        return with_history.with_columns(columns).drop("_age", "_history")

    def numbered(self, output_col: str, length: str | None = None) -> "Ordered":
        """Add each row's zero-based index within its series and, optionally, the series ``length``."""
        return self.running_sum(F.lit(1), output_col, length).with_columns(
            {output_col: F.col(output_col) - 1}
        )

    def with_totals(self, aggregates: Mapping[str, Column]) -> "Ordered":
        """Add aggregates of the whole series to each of its rows."""
        if not self.split:
            series_window = Window.partitionBy(*self.keys)
            return self.with_columns(
                {name: agg.over(series_window) for name, agg in aggregates.items()}
            )
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        if not self.keys:
            totals = checkpoint_df(self.rows.agg(*agg_exprs))
            return self.with_columns(
                {name: totals.select(name).scalar() for name in aggregates}
            )
        df = self.rows.withColumn("_series", F.struct(*self.keys))
        return self.over(
            checkpoint_and_join(
                df, df.groupBy("_series").agg(*agg_exprs), ["_series"]
            ).drop("_series")
        )

    def _lent_rows(self, overlap: int, preceding: bool) -> DataFrame:
        """Replicate the ``overlap`` rows preceding (or following) each piece, tagged with that piece's range ID."""
        edge_window = self.backward if preceding else self.forward
        edges = (
            self._split_series()
            .withColumn("_rank", F.row_number().over(edge_window))
            .filter(F.col("_rank") <= overlap)
        )
        window = Window.partitionBy(*self.keys).orderBy(
            *map(F.asc if preceding else F.desc, self.order)
        )
        target_ranges = F.array_remove(
            F.collect_set(RANGE_COL).over(window.rowsBetween(1, overlap)),
            F.col(RANGE_COL),
        )
        return (
            edges.withColumn("_to", target_ranges)
            .withColumn(RANGE_COL, F.explode("_to"))
            .drop("_rank", "_to")
        )

    def sliding(
        self, columns: Mapping[str, Column], before: int, after: int = 0
    ) -> "Ordered":
        """Add window expressions over ``forward`` that look at most ``before`` rows back and ``after`` rows ahead."""
        if not self.split:
            return self.with_columns(columns)
        df = self.rows.withColumn("_own", F.lit(True))
        for overlap, preceding in ((before, True), (after, False)):
            if overlap:
                df = df.unionByName(
                    self._lent_rows(overlap, preceding).withColumn("_own", F.lit(False))
                )
        return self.over(df.withColumns(dict(columns)).filter("_own").drop("_own"))
