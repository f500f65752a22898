"""Exact running aggregates over groups of any size.

A window function processes each group in a single task, which fails for very large groups such as
a house card, a scoring run or a class of customers. This module range-partitions the rows evenly
by sort order instead. Windows run within each partition, and a group that spans several partitions
combines their partial aggregates. A *slice* is the part of a group within one partition.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewise.sources.scratch import materialize

_RANGE = "_range"
_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate that can be merged from partial results over consecutive slices of rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None

    def over(self, value: Column, frame: WindowSpec) -> Column:
        """Aggregate a column over a window frame, defaulting to ``empty`` for an empty frame."""
        return F.coalesce(self.aggregate(value).over(frame), F.lit(self.empty))


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 for an empty frame."""
    return RunningAggregate(value, F.sum, operator.add, 0)


def running_count() -> RunningAggregate:
    """Return a running row count."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that is null for an empty frame."""
    return RunningAggregate(value, F.max, F.greatest, None)


def with_running_aggregates(
    rows: DataFrame,
    /,
    by: Sequence[str],
    order: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add two columns for each aggregate, computed within the groups defined by ``by``.

    ``<name>_before`` covers the group's preceding rows in ``order``, and ``<name>_overall`` covers
    the whole group. Ties on ``order`` are broken arbitrarily.
    """
    # Range boundaries are sampled, so materialize once to give both consumers the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(_RANGE, F.spark_partition_id()),
        "ranges",
    )
    slice_window = Window.partitionBy(*by, _RANGE).orderBy(*order)
    exprs = {
        f"{name}_{suffix}": agg.over(agg.value, frame)
        for name, agg in aggs.items()
        for suffix, frame in _window_frames(slice_window).items()
    }
    if (num_partitions := len(partitioned.inputFiles())) > 1:
        # Only a partition's first and last groups can extend beyond it, so the broadcast has at
        # most two rows per partition.
        offsets = F.broadcast(_slice_offsets(partitioned, by, aggs))
        partitioned = partitioned.join(
            offsets, F.struct(*by, _RANGE) == F.col(_SLICE), "left"
        )
        partitioned = partitioned.repartitionById(num_partitions, F.col(_RANGE))
        for name, agg in aggs.items():
            before = f"{name}_before"
            overall = f"{name}_overall"
            exprs[before] = agg.combine(
                F.coalesce(before, F.lit(agg.empty)), exprs[before]
            )
            exprs[overall] = F.coalesce(overall, exprs[overall])
    return partitioned.select(
        *rows.columns, *(expr.alias(name) for name, expr in exprs.items())
    )


def _slice_offsets(
    partitioned: DataFrame, by: Sequence[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate preceding slices and the whole group for each slice of a multi-partition group."""
    slices = partitioned.groupBy(*by, _RANGE).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    frames = _window_frames(Window.partitionBy(*by).orderBy(_RANGE))
    return slices.select(
        F.struct(*by, _RANGE).alias(_SLICE),
        (F.count("*").over(frames["overall"]) > 1).alias("_spans_ranges"),
        *(
            agg.over(F.col(name), frame).alias(f"{name}_{suffix}")
            for name, agg in aggs.items()
            for suffix, frame in frames.items()
        ),
    ).where("_spans_ranges")


def _window_frames(window: WindowSpec) -> dict[str, WindowSpec]:
    return {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
