"""Per-key aggregation, deduplication and join helpers that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in the column named by ``rank``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so even a hot key
    shuffles at most ``limit`` rows per input task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").where(
        f"{rank} <= {limit}"
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Nulls rank lowest."""
    return keep_first(df, keys, [f"{expr} DESC NULLS LAST" for expr in order_by])


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on same-named keys, null-safe by default. The fact columns come first.

    No broadcast hint is set: Spark broadcasts the dimension if it measures it as small, and shuffles it otherwise.
    A null-safe join always gets its own shuffles, even when one side was just grouped by the same keys, which
    adaptive query execution requires in order to split a hot key across tasks.

    Facts that were just reduced to one row per key have no skew. With ``null_safe=False`` the join reuses their
    existing partitioning, and null keys never match.
    """
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    join_condition = " AND ".join(
        f"{key} {operator} {alias}" for key, alias in key_aliases.items()
    )
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other``, with null-safe matching as in :func:`join_dimension`."""
    return join_dimension(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not occur in ``other``."""
    return join_dimension(df, other.select(*keys).distinct(), keys, "left_anti")


def mode_expr(value: str, count: str) -> str:
    """Return a SQL aggregate for the non-null ``value`` with the highest ``count``, breaking ties by lowest value."""
    return f"min(IF({value} IS NULL, NULL, named_struct('rarity', -{count}, 'value', {value}))).value"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
