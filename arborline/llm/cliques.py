"""Find cliques of near-duplicates whose pairwise similarity follows from set sizes alone.

Take any set of c shingles as a *core*. Two rows that contain h and k of them share at least h + k - c shingles. So, for
a threshold t, all rows whose size n and core overlap h satisfy (1 + t) * (2h - c) >= 2t * n are pairwise linked. One
pass over the rows finds such a *clique*, and its links can be counted without any pairwise comparison.

Rows are bucketed by their minimum shingle, and the candidate cores are the shingles that occur in most rows of a large
bucket. This heuristic affects only performance, not correctness.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from arborline.llm.joins import skew_aware_join
from arborline.operators.keyed import aggregate
from arborline.scratch import materialize_as_parquet


def _find_core_shingles(df: DataFrame, bucket_size_threshold: int) -> DataFrame:
    """Return each core's shingles with its ``clique`` and size ``n_core``.

    Each shingle is assigned to the bucket in which it occurs most often.
    """
    # Near-duplicates usually share their minimum shingle.
    anchored = df.selectExpr("row_id", "shingles", "array_min(shingles) AS anchor")
    large_buckets = materialize_as_parquet(
        aggregate(anchored, ["anchor"], "count(*) AS n_crowd").where(
            f"n_crowd > {bucket_size_threshold}"
        )
    )
    exploded = skew_aware_join(
        anchored, large_buckets, "anchor", "n_crowd", "row_id"
    ).selectExpr("anchor", "n_crowd", "explode(shingles) AS shingle")
    majority_shingles = aggregate(
        exploded, ["anchor", "n_crowd", "shingle"], "count(*) AS n_rows"
    ).where("2 * n_rows > n_crowd")
    clique_expr = "max_by(anchor, struct(n_rows, anchor)) AS clique"
    cores = materialize_as_parquet(
        aggregate(majority_shingles, ["shingle"], clique_expr, "sum(n_rows) AS n_rows")
    )
    return materialize_as_parquet(
        cores.join(aggregate(cores, ["clique"], "count(*) AS n_core"), "clique")
    )


def find_cliques(
    df: DataFrame, threshold: Fraction, bucket_size_threshold: int
) -> DataFrame:
    """Return ``row_id`` and ``clique`` for the rows that overlap a core enough to belong to its clique.

    Only buckets with more than ``bucket_size_threshold`` rows produce a core. ``df`` must have a unique ``row_id``,
    the set size ``n_shingles``, and all or a subset of each row's ``shingles``.
    """
    exploded = df.selectExpr("row_id", "n_shingles", "explode(shingles) AS shingle")
    core_matches = skew_aware_join(
        exploded,
        _find_core_shingles(df, bucket_size_threshold),
        "shingle",
        "n_rows",
        "row_id",
    )
    core_overlaps = aggregate(
        core_matches, ["row_id", "n_shingles", "clique", "n_core"], "count(*) AS n_held"
    )
    overlap_bound_expr = (
        f"(2 * n_held - n_core) * {threshold.numerator + threshold.denominator}"
    )
    members = core_overlaps.where(
        f"{overlap_bound_expr} >= n_shingles * {2 * threshold.numerator}"
    )
    return aggregate(members, ["row_id"], "min(clique) AS clique")


def build_clique_forest(df: DataFrame) -> DataFrame:
    """Return ``root`` and ``n_links`` for each row that has a ``clique``.

    ``root`` is the clique's minimum ``row_id``, and ``n_links`` is the sum of ``copies`` over its other rows.
    """
    members = df.where("clique IS NOT NULL").select("row_id", "clique", "copies")
    totals = materialize_as_parquet(
        aggregate(members, ["clique"], "min(row_id) AS root", "sum(copies) AS n_docs")
    )
    return skew_aware_join(members, totals, "clique", "n_docs", "row_id").selectExpr(
        "row_id", "root", "n_docs - copies AS n_links"
    )
