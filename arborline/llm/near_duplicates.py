"""Near-duplicate document clustering, using LSH on min-max hash signatures and exact Jaccard verification.

Documents with identical shingle sets are collapsed first. Documents that share a band (see
:mod:`arborline.llm.min_max_hash`) fall in the same *bucket*, and only those are compared. Bucket sizes are not capped,
and a bucket's pairs are never enumerated:

1. Compare each document with the *pivot* of each of its buckets: the member whose own buckets are largest in total, and
   which is therefore closest to the centre of a cluster. This is linear work and connects nearly all near-duplicates.
2. Skip buckets whose members are now all connected. In the others, a new edge must join two components, so only
   shingles that occur in several components matter. Documents with too few of those are pruned, which eliminates the
   buckets caused by a widely quoted passage.
3. Split the remaining documents into blocks of bounded size, and multiply two blocks if they share a bucket and their
   size bounds allow a new edge. The blocks of a hot bucket are first compared within small random *sub-buckets*, after
   which step 2 is repeated. This takes linear work to connect a loose cluster, whose members are far from any pivot but
   each close to some other members.
4. Compute all remaining block products. This is quadratic only in documents whose sizes and shared shingles would allow
   an edge to a large cluster, but which have no such edge.

The resulting clusters are the same as those from an all-pairs comparison within every bucket.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width yields one
shingle; a null or blank text yields none and matches nothing. Texts are never truncated, and the threshold is
inclusive. Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Empty input yields no
clusters, and extra columns are ignored or passed through.
"""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arborline.llm.block_product import overlap_counts
from arborline.llm.joins import (
    broadcast_if_small,
    skew_aware_join,
    salted_join,
    exclude_doc_ids,
)
from arborline.llm.min_max_hash import choose_band_params, compute_document_signatures
from arborline.llm.shingles import shingle_documents
from arborline.llm.tables import load, repartition_small_scan, deduplicate_by_id
from arborline.operators.components import connected_components, find_component_roots
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.scratch import materialize_as_parquet
from arborline.session import run_concurrently

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Applies to a pair exactly at the threshold and drops steeply above it: below 1e-10 at 0.85 for a threshold of 0.8.
FALSE_NEGATIVE_RATE = 1e-7
BLOCK_ROWS = 256
BLOCK_ENTRIES = 250_000
# Initial blocks per sub-bucket, the growth factor per iteration, and the minimum sub-bucket count to split a bucket.
HEAT_BLOCKS, HEAT_GROWTH, FEWEST_HEATS = 4, 8, 4

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words FROM documents
), entries AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    QUALIFY i <= greatest(1, n - 3)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN entries USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM entries a JOIN entries b USING (shingle) GROUP BY ALL
), links AS (
    SELECT o.doc_id, other FROM overlap o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def find_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    Two documents share an edge if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. There are no false positives, and a true edge is missed with probability at most
    ``false_negative_rate``. ``block_rows`` affects performance only.
    """
    if words < 1:
        raise ValueError("a shingle needs a word")
    band_length, num_bands = choose_band_params(threshold, false_negative_rate)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = repartition_small_scan(
        deduplicate_by_id(docs.selectExpr("CAST(doc_id AS bigint)", "text"))
    )
    signatures = materialize_as_parquet(
        compute_document_signatures(texts, words, band_length, num_bands)
    )

    digest_groups = aggregate(
        signatures.where("n_shingles > 0"),
        ["set_digest"],
        "min(doc_id) AS original",
        "count(*) AS copies",
    )
    duplicate_groups = materialize_as_parquet(digest_groups.where("copies > 1"))
    candidates = materialize_as_parquet(
        _find_candidates(
            exclude_doc_ids(
                signatures, _find_identical_sets(signatures, duplicate_groups)
            )
        )
    )
    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    shingle_sets, pivot_pairs = run_concurrently(
        docs.sparkSession,
        lambda: materialize_as_parquet(
            shingle_documents(
                texts.join(candidate_ids, "doc_id", "left_semi"), words
            ).select("doc_id", "shingles")
        ),
        lambda: materialize_as_parquet(_build_pivot_pairs(candidates, exact_threshold)),
    )

    pivot_components = _find_connected_components(
        _verify_pairs(pivot_pairs, shingle_sets, exact_threshold)
    )
    components = _merge_linked_components(
        pivot_components, candidates, shingle_sets, exact_threshold, block_rows
    )

    original_components = components.withColumnRenamed("doc_id", "original")
    exact_duplicates = _find_identical_sets(
        signatures,
        materialize_as_parquet(
            duplicate_groups.join(original_components, "original", "left")
        ),
    )
    assignments = components.union(
        exact_duplicates.selectExpr("doc_id", "coalesce(component_id, original)")
    )
    return (
        signatures.join(assignments, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def _find_identical_sets(
    signatures: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return documents with the same shingle set as a lower-id ``original``, joined to ``duplicate_groups``."""
    doc_digests = signatures.select("doc_id", "set_digest")
    return skew_aware_join(
        doc_digests, duplicate_groups, "set_digest", "copies", "doc_id"
    ).where("doc_id > original")


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared ``buckets`` and those buckets' total size as ``centrality``."""
    doc_buckets = signatures.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = materialize_as_parquet(
        aggregate(doc_buckets, ["bucket"], "count(*) AS n_docs").where("n_docs > 1")
    )
    return aggregate(
        skew_aware_join(doc_buckets, shared_buckets, "bucket", "n_docs", "doc_id"),
        ["doc_id", "n_shingles"],
        "collect_list(bucket) AS buckets",
        "sum(n_docs) AS centrality",
    )


def _meets_threshold(threshold: Fraction, overlap: str, total: str) -> str:
    return f"bigint({overlap}) * {threshold.denominator} >= bigint({total}) * {threshold.numerator}"


def _build_pivot_pairs(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``doc_id`` with each distinct ``pivot`` of its buckets that passes the size filter."""
    doc_buckets = candidates.selectExpr(
        "doc_id", "n_shingles", "centrality", "explode(buckets) AS bucket"
    )
    pivot_expr = "max_by(struct(doc_id AS pivot, n_shingles AS pivot_size), struct(centrality, doc_id)) AS chosen"
    pivots = materialize_as_parquet(
        aggregate(doc_buckets, ["bucket"], "count(*) AS n_docs", pivot_expr).select(
            "bucket", "n_docs", "chosen.*"
        )
    )
    size_filter = _meets_threshold(
        threshold, "least(n_shingles, pivot_size)", "greatest(n_shingles, pivot_size)"
    )
    pairs = skew_aware_join(doc_buckets, pivots, "bucket", "n_docs", "doc_id")
    return (
        pairs.where(f"doc_id <> pivot AND {size_filter}")
        .select("doc_id", "pivot")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs whose exact Jaccard similarity meets the threshold. Hot pivots are salted across tasks."""
    n_pairs = pairs.count()
    pivot_counts = broadcast_if_small(
        aggregate(pairs, ["pivot"], "count(*) AS n_uses"), n_pairs
    )
    pivot_sets = shingle_sets.toDF("pivot", "pivot_shingles").join(
        pivot_counts, "pivot"
    )
    paired_sets = salted_join(
        shingle_sets.join(broadcast_if_small(pairs, n_pairs), "doc_id"),
        pivot_sets,
        "pivot",
        "n_uses",
        "doc_id",
    )
    # A Jaccard similarity of t corresponds to an overlap of t / (1 + t) times the sum of the set sizes.
    overlap = "size(array_intersect(shingles, pivot_shingles))"
    size_sum = "0L + size(shingles) + size(pivot_shingles)"
    return paired_sets.where(
        _meets_threshold(threshold / (1 + threshold), overlap, size_sum)
    ).select("doc_id", "pivot")


def _find_connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id`` and ``component_id`` for every document in ``id_pairs``."""
    edges = materialize_as_parquet(id_pairs.toDF("src", "dst")).selectExpr(
        "*", "dst AS place"
    )
    members = materialize_as_parquet(
        connected_components(edges).withColumnRenamed("node", "doc_id")
    )
    component_ids = materialize_as_parquet(
        aggregate(
            members, ["component"], "min(doc_id) AS component_id", "count(*) AS n_docs"
        )
    )
    return materialize_as_parquet(
        skew_aware_join(members, component_ids, "component", "n_docs", "doc_id").select(
            "doc_id", "component_id"
        )
    )


def _merge_linked_components(
    components: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Merge ``components`` along all remaining edges within each bucket."""
    for iteration in itertools.count():
        remaining_docs = materialize_as_parquet(
            _filter_by_overlap_bound(
                materialize_as_parquet(
                    _find_mixed_bucket_members(candidates, components)
                ),
                shingle_sets,
                threshold,
            )
        )
        if remaining_docs.isEmpty():
            break
        blocks = materialize_as_parquet(_assign_blocks(remaining_docs, block_rows))
        block_bounds = materialize_as_parquet(_compute_block_bounds(blocks))
        sampled_tiles = materialize_as_parquet(
            _find_candidate_tiles(
                _split_hot_buckets(block_bounds, HEAT_BLOCKS * HEAT_GROWTH**iteration)
            )
        )
        is_last = sampled_tiles.isEmpty()
        edges = materialize_as_parquet(
            _block_links(
                remaining_docs,
                blocks,
                _find_candidate_tiles(block_bounds) if is_last else sampled_tiles,
                threshold,
            )
        )
        if not edges.isEmpty():
            components = _find_connected_components(edges.union(components))
        if is_last:
            break
    return components


def _find_mixed_bucket_members(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of ``buckets`` that may contain an undiscovered edge, with their ``component``.

    ``is_outsider`` marks a member that is not in the bucket's largest component, and ``fullest`` is the member's
    largest bucket. ``home`` hashes that bucket's largest component together with ``is_outsider``, so all outsiders of
    one cluster get the same grouping key.
    """
    doc_buckets = candidates.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(component_id, doc_id) AS component",
        "explode(buckets) AS bucket",
    )
    bucket_stats = aggregate(
        aggregate(doc_buckets, ["bucket", "component"], "count(*) AS n"),
        ["bucket"],
        "sum(n) AS n_docs",
        "count(*) > 1 AS is_mixed",
        "max(struct(n, component)).component AS largest",
    )
    mixed_buckets = materialize_as_parquet(
        bucket_stats.where("is_mixed AND n_docs > 2")
    )
    members = skew_aware_join(doc_buckets, mixed_buckets, "bucket", "n_docs", "doc_id")
    return aggregate(
        members.selectExpr("*", "component <> largest AS is_outsider"),
        ["doc_id", "component"],
        "collect_list(struct(bucket, is_outsider)) AS buckets",
        "max(struct(n_docs, bucket)) AS fullest",
        "max_by(xxhash64(largest, is_outsider), struct(n_docs, bucket)) AS home",
    )


def _filter_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``members`` that share enough shingles with other components, with those ``shingles`` and a ``reach``.

    An edge needs an overlap of t / (1 + t) times the sum of the set sizes, and the overlap is bounded by the number of
    shingles either document shares with other components. ``reach`` is the largest partner size this bound allows.
    """
    member_sets = shingle_sets.join(
        broadcast_if_small(members.select("doc_id", "component"), members.count()),
        "doc_id",
    )
    doc_shingles = member_sets.selectExpr(
        "*", "bigint(size(shingles)) AS n_shingles"
    ).selectExpr("doc_id", "component", "n_shingles", "explode(shingles) AS shingle")
    shingle_stats = aggregate(
        doc_shingles,
        ["shingle"],
        "count(*) AS n_docs",
        "min(component) < max(component) AS crosses",
    )
    cross_component_shingles = materialize_as_parquet(
        shingle_stats.where("crosses").drop("crosses")
    )
    shared_sets = aggregate(
        skew_aware_join(
            doc_shingles, cross_component_shingles, "shingle", "n_docs", "doc_id"
        ),
        ["doc_id", "n_shingles"],
        "collect_list(shingle) AS shingles",
        "count(*) AS n_shared",
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    reach_expr = (
        f"{denominator + numerator} * n_shared DIV {numerator} - n_shingles AS reach"
    )
    return (
        shared_sets.where(_meets_threshold(threshold, "n_shared", "n_shingles"))
        .selectExpr("*", reach_expr)
        .join(members, "doc_id")
    )


def _assign_blocks(contenders: DataFrame, block_rows: int) -> DataFrame:
    """Assign each document to a ``block`` of documents with the same ``home`` key, dropping its shingles."""
    # Sort documents that can only match smaller ones by reach, and the rest by size, to reduce block comparisons.
    sort_keys = ["reach >= n_shingles", "least(reach, n_shingles)", "reach", "doc_id"]
    ordered_docs = OrderedSequences.of(contenders.drop("shingles"), ["home"], sort_keys)
    running_totals = ordered_docs.scan(
        totals={"filled": f"greatest(n_shared, {BLOCK_ENTRIES // block_rows})"}
    ).rows
    return running_totals.selectExpr(
        "*", f"xxhash64(home, (filled - 1) DIV {BLOCK_ENTRIES}) AS block"
    )


def _compute_block_bounds(blocks: DataFrame) -> DataFrame:
    """Compute size and reach ``bounds`` per ``bucket``, member ``kind`` and ``block``.

    Every new edge has an endpoint that is an outsider and an endpoint whose reach is at least its own size. ``kind`` is
    a bitmask of these two properties. ``crowds`` is set for a block of outsiders only in its largest bucket, so that
    the block counts towards just one hot-bucket split.
    """
    members = blocks.selectExpr("*", "max(fullest) OVER (PARTITION BY block) AS main")
    return aggregate(
        members.selectExpr("block", "main", "n_shingles", "reach", "inline(buckets)"),
        ["bucket", "2 * int(is_outsider) + int(reach >= n_shingles) AS kind", "block"],
        "struct(min(n_shingles) AS size, max(reach) AS reach, max(reach - n_shingles) AS slack) AS bounds",
        "bool_or(is_outsider AND bucket = main.bucket) AS crowds",
    )


def _split_hot_buckets(
    block_bounds: DataFrame, blocks_per_sub_bucket: int
) -> DataFrame:
    """Return the ``block_bounds`` of hot buckets only, hashed into sub-buckets twice so that the two splits overlap."""
    bucket_sizes = aggregate(
        block_bounds, ["bucket"], "count(*) AS n_sides", "count_if(crowds) AS n_outside"
    )
    hot_bounds = join_dimension(
        block_bounds,
        bucket_sizes.where(f"n_outside > {FEWEST_HEATS * blocks_per_sub_bucket}"),
        ["bucket"],
        "inner",
    )
    sub_bucket_expr = (
        f"pmod(xxhash64(bucket, deal, block), n_sides DIV {blocks_per_sub_bucket})"
    )
    replicated = hot_bounds.selectExpr("*", "explode(array(0, 1)) AS deal")
    return replicated.selectExpr(
        f"xxhash64(bucket, deal, {sub_bucket_expr}) AS bucket",
        "kind",
        "block",
        "bounds",
    )


def _find_candidate_tiles(block_bounds: DataFrame) -> DataFrame:
    """Return the block pairs (tiles) that share a bucket and whose kinds and bounds allow a new edge."""
    partner_kinds = (
        "explode(filter(sequence(0, 3), partner -> (partner | kind) = 3)) AS kind"
    )
    other_bounds = block_bounds.selectExpr(
        "bucket", "block AS other_block", "bounds AS other", partner_kinds
    )
    return (
        other_bounds.join(block_bounds, ["bucket", "kind"])
        .where(
            "bounds.reach >= other.size AND other.reach >= bounds.size AND bounds.slack + other.slack >= 0"
        )
        .where("block <= other_block")
        .selectExpr("block AS left_block", "other_block AS right_block")
        .distinct()
    )


def _block_links(
    contenders: DataFrame, blocks: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare the two blocks of each tile and return id pairs with the same connectivity as the edges found."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        doc_ids, block_ids, sizes = (
            tile[name].to_numpy() for name in ("doc_id", "block", "n_shingles")
        )
        left, right = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("left_block", "right_block")
        )
        shingles = tile["shingles"].combine_chunks()
        overlaps = overlap_counts(shingles.take(left), shingles.take(right))
        unions = np.add.outer(sizes[left], sizes[right]) - overlaps
        left_matches, right_matches = np.nonzero(
            overlaps * threshold.denominator >= unions * threshold.numerator
        )
        roots = doc_ids[
            find_component_roots(left[left_matches], right[right_matches], len(doc_ids))
        ]
        return pa.table({"doc_id": doc_ids, "root": roots}).filter(doc_ids != roots)

    tile_blocks = tiles.selectExpr(
        "*", "explode(array_distinct(array(left_block, right_block))) AS block"
    )
    tile_assignments = materialize_as_parquet(
        blocks.select("doc_id", "block").join(tile_blocks, "block")
    )
    shingle_sets = contenders.select("doc_id", "n_shingles", "shingles")
    tile_rows = shingle_sets.join(
        broadcast_if_small(tile_assignments, tile_assignments.count()), "doc_id"
    )
    return tile_rows.groupBy("left_block", "right_block").applyInArrow(
        build_spanning_forest, "doc_id bigint, root bigint"
    )


def deduplicate_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as ``kept``."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, words, threshold).where("NOT kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), words=4, threshold=0.8
    )
