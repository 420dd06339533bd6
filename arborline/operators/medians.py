"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arborline.functions.sql import literal
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], bin_width: float
) -> DataFrame:
    """Compute the ``median`` of the finite column ``value`` per key, averaging the middle two for an even count.

    Spark's built-in median holds all of a group's values in one task's memory. Instead, a histogram locates the
    one or two bins containing the median, and only their values go through a distributed sort. ``bin_width`` only
    affects performance: a key's histogram has at most (range of values / ``bin_width``) rows. Scans ``df`` twice.
    """
    binned = df.selectExpr(
        *keys, "value", f"floor(value / {literal(bin_width)}) AS bin"
    )
    bin_keys = [*keys, "bin"]
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_count = f"(sum(n) OVER ({partition_clause} ORDER BY bin) - n)"
    median_bins = (
        aggregate(binned, bin_keys, "count(*) AS n")
        .selectExpr(
            "*",
            f"(sum(n) OVER ({partition_clause}) + 1) DIV 2 - {preceding_count} AS lower_rank",
            f"(sum(n) OVER ({partition_clause}) + 2) DIV 2 - {preceding_count} AS upper_rank",
        )
        .where("upper_rank >= 1 AND lower_rank <= n")
        .drop("n")
    )
    candidates = join_dimension(binned, median_bins, bin_keys, "inner")
    value_counts = aggregate(
        candidates, [*bin_keys, "lower_rank", "upper_rank", "value"], "count(*) AS n"
    )
    ranked = (
        OrderedSequences.of(value_counts, bin_keys, ["value"])
        .scan(totals={"last_rank": "n"})
        .rows
    )
    middle_values = ranked.where(
        "last_rank >= lower_rank AND last_rank - n < upper_rank"
    )
    return aggregate(middle_values, keys, "(min(value) + max(value)) / 2 AS median")
