"""Skew-tolerant window functions for groups of any size.

Spark sorts each window group in one task, which fails when a group holds a third of the table.
`sliced_window` first range-partitions the table into equal-sized slices, so a large group spans
many of them. Each function is evaluated within each slice, then corrected using partial aggregates
of the groups that cross a slice boundary.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from docferry.functions.columns import ColumnOrName, column
from docferry.plans.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


class SlicedWindowFunction(NamedTuple):
    """A window function split into three phases for evaluation across slices."""

    summarize: Callable[[Column], Column]
    """Given the sort order, compute the partial aggregate of a group's rows within one slice."""

    carry: Callable[[Column, WindowSpec], Column]
    """Given the partial aggregates and a window over the group's slices, compute the carry-in."""

    finish: Callable[[Column, WindowSpec], Column]
    """Given the carry-in (null if none) and a window within the slice, compute the final result."""


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return SlicedWindowFunction(
        summarize=lambda order: F.count("*"),
        carry=lambda count, slices: F.sum(count).over(_preceding_frame(slices)),
        finish=lambda carry_in, rows: (
            coalesce(carry_in, lit(0)).cast("bigint") + F.row_number().over(rows)
        ),
    )


def sum_preceding(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the running sum over the group's preceding rows, or 0 for its first row."""
    return SlicedWindowFunction(
        summarize=lambda order: F.sum(column(value)),
        carry=lambda total, slices: F.sum(total).over(_preceding_frame(slices)),
        finish=lambda carry_in, rows: (
            coalesce(carry_in, lit(0))
            + coalesce(F.sum(column(value)).over(_preceding_frame(rows)), lit(0))
        ),
    )


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the value from the previous row of the group."""
    return _offset_function(value, max_by, F.lag)


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the value from the next row of the group."""
    return _offset_function(value, min_by, F.lead)


def last_non_null(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null value in the group, up to and including the current row."""
    value_col = column(value)
    return SlicedWindowFunction(
        summarize=lambda order: max_by(value_col, when(value_col.isNotNull(), order)),
        carry=lambda last, slices: F.last(last, ignorenulls=True).over(
            _preceding_frame(slices)
        ),
        finish=lambda carry_in, rows: coalesce(
            F.last(value_col, ignorenulls=True).over(
                _preceding_frame(rows, including_this=True)
            ),
            carry_in,
        ),
    )


def sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: SlicedWindowFunction
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and sorted ascending by `order`.

    `order` must be unique within each group. If `keys` is empty, the whole table is one group. The
    input is materialized in the scratch directory, so pass only the columns you need.
    """
    key_columns = [column(k) for k in keys]
    order_columns = [column(o) for o in order]
    partitioned_df = rows.repartitionByRange(*key_columns, *order_columns)
    # Range boundaries are sampled, so materialize to keep them stable across the reads below.
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    n_slices = len(sliced_df.inputFiles())
    sliced_df = sliced_df.withColumn(
        _GROUP, struct(*key_columns) if keys else col(_SLICE) >= 0
    )

    if n_slices > 1:
        carries_df = _compute_slice_carries(
            sliced_df, struct(*order_columns), functions
        )
        # One task per slice. Hash partitioning would give some tasks several and others none.
        repartitioned_df = sliced_df.repartitionById(n_slices, _SLICE)
        sliced_df = repartitioned_df.join(
            broadcast(carries_df), [_SLICE, _GROUP], "left"
        )
    else:
        sliced_df = sliced_df.withColumns(dict.fromkeys(functions, lit(None)))
    slice_window = Window.partitionBy(_SLICE, _GROUP).orderBy(*order_columns)
    return sliced_df.select(
        *map(column, rows.columns),
        *(
            f.finish(column(name), slice_window).alias(name)
            for name, f in functions.items()
        ),
    )


def whole_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: SlicedWindowFunction
) -> DataFrame:
    """Like `sliced_window`, but in one task without materializing, for input known to be small."""
    window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, order))
    return rows.coalesce(1).withColumns(
        {
            name: function.finish(lit(None), window)
            for name, function in functions.items()
        }
    )


def _compute_slice_carries(
    sliced_df: DataFrame, order: Column, functions: dict[str, SlicedWindowFunction]
) -> DataFrame:
    """Compute each slice's carry-in values for the groups that may span multiple slices.

    Such a group is always the first group of some slice. The result and the broadcast table used to
    build it therefore have at most two rows per shuffle partition, regardless of input size.
    """
    first_groups_df = (
        sliced_df.groupBy(_SLICE).agg(F.min(_GROUP).alias(_GROUP)).drop(_SLICE)
    )
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    return (
        sliced_df.join(broadcast(first_groups_df), _GROUP, "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(*(f.summarize(order).alias(name) for name, f in functions.items()))
        .select(
            _SLICE,
            _GROUP,
            *(
                f.carry(column(name), cross_slice_window).alias(name)
                for name, f in functions.items()
            ),
        )
    )


def _offset_function(
    value: ColumnOrName, boundary_agg: Callable, shift: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null in the adjacent row from no adjacent row in this slice.
    wrapped = struct(column(value).alias("value"))
    return SlicedWindowFunction(
        summarize=lambda order: boundary_agg(wrapped, order),
        carry=lambda boundary_value, slices: shift(boundary_value).over(slices),
        finish=lambda carry_in, rows: coalesce(shift(wrapped).over(rows), carry_in)[
            "value"
        ],
    )


def _preceding_frame(window: WindowSpec, including_this: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if including_this else -1)
