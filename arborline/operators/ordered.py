"""Running totals, lag and lead over sequences too large for one task.

A window function processes each key in a single task, or the whole table if there is no key. Here the rows are
first range-partitioned by (keys, order) into evenly sized *slices*. Windows run within each slice, and subtotals
and boundary values are carried over between slices through a small summary table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborline.operators.keyed import aggregate, join_dimension
from arborline.scratch import checkpoint_eagerly


@dataclass(frozen=True)
class OrderedSequences:
    """One sequence of rows per key. ``order`` lists ascending sort expressions that uniquely order a key's rows."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # False when Spark put all rows in a single partition, so no values need to be carried between slices.
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedSequences:
        partitioned = df.repartitionByRange(*map(F.expr, [*keys, *order]))
        # Range boundaries are sampled, so checkpoint to give both downstream steps the same partitioning.
        sliced = checkpoint_eagerly(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice")
        )
        return cls(sliced, keys, order, sliced.rdd.getNumPartitions() > 1)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> OrderedSequences:
        filtered = self.sliced.where(condition)
        return replace(
            self, sliced=checkpoint_eagerly(filtered) if self.is_cut else filtered
        )

    def scan(
        self,
        totals: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> OrderedSequences:
        """Add window columns. Each argument maps output column names to SQL expressions.

        ``totals`` are running sums of a non-null expression, including the current row, so summing ``1`` gives a
        row number. ``previous`` and ``following`` are the lag and lead of an expression, null at sequence boundaries.
        """
        slice_keys = [*self.keys, "_slice"]
        sort_key = f"struct({', '.join(self.order)})"
        slice_window = (
            f"PARTITION BY {', '.join(slice_keys)} ORDER BY {', '.join(self.order)}"
        )
        # A key has one summary row per slice, so this window holds no more rows than there are shuffle partitions.
        summary_window = (
            f"PARTITION BY {', '.join(self.keys) or '_slice >= 0'} ORDER BY _slice"
        )

        summary_exprs = []
        carry_exprs = {}
        output_exprs = []
        for name, expr in (totals or {}).items():
            summary_exprs.append(f"sum({expr}) AS _{name}")
            carry_exprs[f"_{name}"] = f"sum(_{name}) OVER ({summary_window}) - _{name}"
            running_sum = f"sum({expr}) OVER ({slice_window} ROWS UNBOUNDED PRECEDING)"
            output_exprs.append(f"{running_sum} + coalesce(_{name}, 0) AS {name}")
        for exprs, offset_func, boundary_agg in (
            (previous, "lag", "max_by"),
            (following, "lead", "min_by"),
        ):
            for name, expr in (exprs or {}).items():
                summary_exprs.append(f"{boundary_agg}({expr}, {sort_key}) AS _{name}")
                carry_exprs[f"_{name}"] = (
                    f"{offset_func}(_{name}) OVER ({summary_window})"
                )
                at_boundary = f"{offset_func}(_slice) OVER ({slice_window}) IS NULL"
                output_exprs.append(
                    f"IF({at_boundary}, _{name}, {offset_func}({expr}) OVER ({slice_window})) AS {name}"
                )

        if self.is_cut:
            has_neighbour = f"coalesce(lag(_slice) OVER ({summary_window}), lead(_slice) OVER ({summary_window})) IS NOT NULL"
            carries = aggregate(self.sliced, slice_keys, *summary_exprs).selectExpr(
                *slice_keys,
                f"{has_neighbour} AS _is_needed",
                *(f"{expr} AS {name}" for name, expr in carry_exprs.items()),
            )
            needed_carries = carries.where("_is_needed")
            # Without keys there is one row per slice. Broadcast it, or Spark would shuffle the whole table first.
            with_carries = join_dimension(
                self.sliced,
                needed_carries if self.keys else F.broadcast(needed_carries),
                slice_keys,
            )
        else:
            with_carries = self.sliced.selectExpr(
                "*", *(f"NULL AS {name}" for name in carry_exprs)
            )
        return replace(
            self, sliced=with_carries.selectExpr(*self.sliced.columns, *output_exprs)
        )
