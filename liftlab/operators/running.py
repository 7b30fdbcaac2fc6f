"""Skew-resistant running totals over groups of any size.

A standard window sorts each group in a single task. Here the rows are first range-partitioned
into evenly sized slices. Each slice is aggregated independently and then merged with the totals
of the group's other slices, so even a group that holds most of the table is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.operators.joins import join_null_safe
from liftlab.session import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class WindowFrame(Enum):
    """The frame of a window aggregate within its group; always includes the current row."""

    UP_TO_HERE = auto()
    FROM_HERE = auto()
    WHOLE_GROUP = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """The ``min`` or ``max`` of a SQL expression, or the ``sum`` of a non-null one."""

    function: str
    of: str
    span: WindowFrame = WindowFrame.UP_TO_HERE

    def aggregate(self, expr: str | None = None) -> Column:
        return F.expr(f"{self.function}({expr or self.of})")

    def merge(self, slice_agg: Column, carry_col: str) -> Column:
        """Merge the within-slice aggregate with the carry from other slices, which may be null."""
        if self.span is WindowFrame.WHOLE_GROUP:
            return F.coalesce(carry_col, slice_agg)
        if self.function == "sum":
            return slice_agg + F.zeroifnull(carry_col)
        return (F.least if self.function == "min" else F.greatest)(slice_agg, carry_col)


def _apply_window(
    agg: Column,
    frame: WindowFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    end: int,
) -> Column:
    # Start frames at unboundedPreceding: growing frames take linear time, shrinking ones quadratic.
    window = Window.partitionBy(*partition_by)
    if frame is WindowFrame.FROM_HERE:
        return agg.over(window.orderBy(*map(F.desc, order_by)).rowsBetween(_FIRST, end))
    frame_end = _LAST if frame is WindowFrame.WHOLE_GROUP else end
    return agg.over(window.orderBy(*order_by).rowsBetween(_FIRST, frame_end))


@dataclass(frozen=True)
class SlicedWindow:
    """Grouped rows, range-partitioned into slices. ``order`` should have few ties per group."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int

    @classmethod
    def of(
        cls, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Range-partition ``df`` and materialize it eagerly to keep the sampled bounds stable."""
        partitioned_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
        sliced_df = materialize(partitioned_df)
        # Use at least two tasks, or Spark would plan all downstream steps for a single partition.
        return cls(
            sliced_df,
            tuple(partition_by),
            tuple(order_by),
            tasks=max(2, sliced_df.rdd.getNumPartitions()),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def numbered(self, row_number_col: str, size_col: str) -> SlicedWindow:
        """Add a 1-based row number per group and the group size. The row number breaks ties."""
        aggs = {
            row_number_col: WindowAggregate("sum", "1"),
            size_col: WindowAggregate("sum", "1", WindowFrame.WHOLE_GROUP),
        }
        return replace(self.with_totals(**aggs), order=(row_number_col,))

    def with_totals(self, **aggs: WindowAggregate) -> SlicedWindow:
        """Add a column for each named window aggregate."""
        slice_keys = [*self.by, "_slice"]
        carry_cols = {name: f"_carried_{name}" for name in aggs}
        slice_totals_df = self.sliced.groupBy(*slice_keys).agg(
            *(agg.aggregate().alias(name) for name, agg in aggs.items())
        )
        carry_df = slice_totals_df.select(
            *slice_keys,
            _apply_window(
                F.count("*"), WindowFrame.WHOLE_GROUP, self.by, ["_slice"], 0
            ).alias("_pieces"),
            *(
                _apply_window(
                    agg.aggregate(name), agg.span, self.by, ["_slice"], -1
                ).alias(carry_cols[name])
                for name, agg in aggs.items()
            ),
        )
        # Safe to broadcast: only a slice's first and last groups can span multiple slices, so
        # there are at most two rows per slice.
        boundary_df = F.broadcast(carry_df.filter("_pieces > 1").drop("_pieces"))
        partitioned_df = self.sliced.repartitionById(self.tasks, "_slice")
        result_df = join_null_safe(
            partitioned_df, boundary_df, slice_keys, "left"
        ).withColumns(
            {
                name: agg.merge(
                    _apply_window(agg.aggregate(), agg.span, slice_keys, self.order, 0),
                    carry_cols[name],
                )
                for name, agg in aggs.items()
            }
        )
        return replace(self, sliced=result_df.drop(*carry_cols.values()))
