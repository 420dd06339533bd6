"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborline.functions.sql import quoted
from arborline.scratch import materialize_as_parquet

# Assumes narrow rows (a few numbers or short strings), for a broadcast hash table of about 100 MB.
BROADCAST_ROWS = 2_000_000
ROWS_PER_SALT = 100
MAX_SALTS = 10_000
MAX_SALTED_KEYS = 100_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the limit. Otherwise the join shuffles."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving the columns and their order."""
    excluded_ids = materialize_as_parquet(excluded_docs.select("doc_id"))
    return docs.join(
        broadcast_if_small(excluded_ids, excluded_ids.count()), "doc_id", "left_anti"
    ).select(*map(quoted, docs.columns))


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, size: str, row_id: str
) -> DataFrame:
    """Inner join ``df`` to ``groups``, salting hot keys to avoid skew.

    ``groups`` must have one row per ``key``, with that key's row count in the ``size`` column. Rows with a hot key
    are salted by the hash of ``row_id``, and the matching row in ``groups`` is replicated for each salt. Only the
    list of the hottest keys is broadcast. Other keys are not salted, and each accounts for at most
    1 / ``MAX_SALTED_KEYS`` of all rows. ``groups`` is read more than once, so it should be materialized.
    """
    hot_keys = (
        groups.where(f"{size} > {ROWS_PER_SALT}")
        .orderBy(F.desc(size), key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.selectExpr(
            key, f"least({size} DIV {ROWS_PER_SALT} + 1, {MAX_SALTS}) AS _salts"
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side.join(salt_counts, key, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_salts")
        )

    salted_df = add_salt(df, f"pmod(xxhash64({row_id}), coalesce(_salts, 1))")
    replicated_groups = add_salt(
        groups, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_groups, [key, "_salt"]).drop("_salt")


def skew_aware_join(
    df: DataFrame, groups: DataFrame, key: str, size: str, row_id: str
) -> DataFrame:
    """Use a broadcast join if ``groups`` (assumed narrow) is within the row limit, otherwise :func:`salted_join`."""
    if groups.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(groups), key)
    return salted_join(df, groups, key, size, row_id)
