"""Skew-tolerant ranking and window operations for groups that may be too large for one task.

A window partitioned by a key sends all rows of that key to one task. These operators produce the same
results using windows over contiguous ranges of each key's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from matinee.functions.numbers import integer_divide
from matinee.operators.skew import explode_range, estimate_hot_keys
from matinee.session import get_hot_key_threshold, get_shuffle_partitions
from matinee.workspace import materialize

BLOCK = "_block"
LOOKBACK = "_lead_in"

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based rank in ``place``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies a ``row_number`` limit before the shuffle, so each task shuffles at most ``n`` rows
    of a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_before``, each measure's sum over the key's preceding rows, and ``<name>_total``.

    Rows are range-partitioned into slices, which are summed independently. A key that spans several slices is
    then offset by its sums in the others. Rows must be unique on ``keys`` and ``order_by``, and keys must not
    be null. If ``keys`` is empty, all rows form one group.
    """
    group_keys = list(keys) or ["_all"]
    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = materialize(
        partitioned.withColumns({"_all": lit(0), "_slice": spark_partition_id()})
    )
    totals = _window_totals(
        measures, Window.partitionBy(*group_keys, "_slice"), order_by
    )
    summed = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(totals)
    if len(sliced.inputFiles()) > 1:
        summed = _add_slice_offsets(summed, sliced, group_keys, measures)
    return summed.select(*df.columns, *totals)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each key, sorted by ``order_by``.

    Range partitioning cannot split a large group of identical rows, so duplicates are collapsed into counts
    and then exploded back into consecutive row numbers.
    """
    count = col("_copies")
    start = col("_copies_before")
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    with_offsets = running_totals(
        deduplicated, keys, order_by, {"_copies": count}
    ).drop("_copies_total")
    return explode_range(with_offsets, start, start + count - 1, output_col).select(
        *df.columns, output_col
    )


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering for window functions that look back at most ``reach`` rows.

    ``split`` keeps a regular key in one block and splits a hot key into equal-sized blocks. Every block
    after the first starts with copies of the preceding ``reach`` rows, flagged with ``LOOKBACK``. Evaluate window
    functions over ``window()``, then drop the lookback rows.
    """

    key: str
    order: tuple[str, ...]
    reach: int

    def split(
        self, df: DataFrame, hot_keys: Mapping[int, float] | None = None
    ) -> DataFrame:
        """Add ``BLOCK``, the position of the block's first row within its key, and the ``LOOKBACK`` flag.

        Pass ``hot_keys`` to reuse a precomputed result of ``estimate_hot_keys``.
        """
        unsplit = df.withColumns({BLOCK: lit(0).cast("long"), LOOKBACK: lit(False)})
        hot_keys = estimate_hot_keys(df, [self.key]) if hot_keys is None else hot_keys
        if not hot_keys:
            return unsplit
        is_hot = xxhash64(self.key).isin(list(hot_keys))
        return unsplit.filter(~is_hot).unionByName(self._cut(df.filter(is_hot)))

    def window(self) -> WindowSpec:
        """Return the ordered window spec, partitioned by key and block."""
        return Window.partitionBy(self.key, BLOCK).orderBy(*self.order, desc(LOOKBACK))

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort partitions in ``window()`` order. Spark optimizes the sort away when it follows that window."""
        return df.sortWithinPartitions(self.key, BLOCK, *self.order, desc(LOOKBACK))

    def position(self) -> Column:
        """Return each row's 0-based position among all rows of its key."""
        return col(BLOCK) + row_number().over(self.window()) - 1

    def _cut(self, df: DataFrame) -> DataFrame:
        chunk_size = max(get_hot_key_threshold(df.sparkSession), self.reach + 1)
        numbered = number_rows(df, [self.key], self.order, "_position")
        position = col("_position")
        chunk_start = col("_chunk") * chunk_size
        return numbered.withColumn(
            "_chunk", overlapping_chunks(position, chunk_size, self.reach)
        ).select(
            *df.columns,
            greatest(chunk_start - self.reach, lit(0)).alias(BLOCK),
            (position < chunk_start).alias(LOOKBACK),
        )


def overlapping_chunks(position: Column, size: int, overlap: int) -> Column:
    """Explode a position into its chunk index, plus the next index for the last ``overlap`` rows of a chunk."""
    return explode(
        sequence(
            integer_divide(position, size), integer_divide(position + overlap, size)
        )
    )


def _window_totals(
    measures: Mapping[str, Column], window: WindowSpec, order_by: Order
) -> dict[str, Column]:
    preceding_frame = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_frame = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, expr in measures.items():
        totals[f"{name}_before"] = coalesce(F.sum(expr).over(preceding_frame), lit(0))
        totals[f"{name}_total"] = F.sum(expr).over(full_frame)
    return totals


def _add_slice_offsets(
    summed: DataFrame,
    sliced: DataFrame,
    group_keys: list[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    sums = sliced.groupBy(*group_keys, "_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    slice_measures = {"_slices": lit(1), **{name: col(name) for name in measures}}
    totals = _window_totals(slice_measures, Window.partitionBy(*group_keys), ["_slice"])
    # Only the first and last key of a slice can span slices, which bounds the size of this broadcast table.
    boundary_totals = sums.withColumns(totals).filter(col("_slices_total") > 1)
    offsets = broadcast(
        boundary_totals.select(*group_keys, "_slice", struct(*totals).alias("_carry"))
    )
    adjusted = {}
    for name in measures:
        adjusted[f"{name}_before"] = col(f"{name}_before") + coalesce(
            f"_carry.{name}_before", lit(0)
        )
        adjusted[f"{name}_total"] = coalesce(f"_carry.{name}_total", f"{name}_total")
    return summed.join(offsets, [*group_keys, "_slice"], "left").withColumns(adjusted)
