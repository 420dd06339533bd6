"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, the product A * A^T holds the overlap of every pair. The rows of A are
partitioned into blocks of bounded size, and each *tile* of the product (one block times another) is computed in a task.
Filters based on set sizes prune nearly all rows and tiles up front, with no false negatives. For a threshold t:

* a row with n shingles cannot match if more than (1 - t) * n of them occur in no other row;
* length filter: matching rows of sizes m <= n have m >= t * n and an overlap of at least t * (m + n) / (1 + t);
* prefix filter: with shingles sorted by ascending frequency, the smaller row's first (1 - t) / (1 + t) * m + 1 shingles
  and the larger row's first (1 - t) * n + 1 must intersect (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
  near duplicate detection", 2008). Boilerplate shared by many documents sorts last and generates no candidate tiles.

Documents with identical shingle sets are collapsed into one row. When set sizes prove that a large group of near
duplicates is a clique (see :mod:`arborline.llm.cliques`), its edges are counted without computing any tiles within it.
A less similar group is split into many equally sized tiles. Each tile emits edge counts and a spanning forest, so a
group's pairs are never materialized. When only the components are needed, as in deduplication, tiles between rows that
are already connected are skipped as well.

Texts are never truncated, and the threshold is inclusive. An empty table produces no groups, and extra columns are
ignored or passed through.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.llm.block_product import overlap_counts
from arborline.llm.cliques import build_clique_forest, find_cliques
from arborline.llm.joins import broadcast_if_small, salted_join, exclude_doc_ids
from arborline.llm.shingles import shingle_documents
from arborline.llm.tables import load, repartition_small_scan, deduplicate_by_id
from arborline.operators.components import connected_components, find_component_roots
from arborline.operators.keyed import aggregate
from arborline.scratch import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ROWS = 256
BLOCK_ENTRIES = 250_000
# The prefilter counts each row's unshared shingles in a sample of the matrix columns: 1 - t plus this margin.
PREFILTER_MARGIN = 0.15
# Target number of first-pass candidates for a row in a dense cluster, and the maximum number of blocks it is
# assigned to. Both affect performance only.
DENSE_BLOCK_CANDIDATES = 128
MAX_BLOCKING_ROUNDS = 6

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words FROM documents
), entries AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    QUALIFY i <= greatest(1, n - 2)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM entries
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM entries WHERE entries.doc_id = reach.doc_id) AS n_shingles,
    min(other) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size yields
    one shingle; a null or blank text yields none and never matches. Input is deduplicated with
    :func:`deduplicate_by_id`.
    """

    threshold: Fraction
    # doc_id and n_shingles of the documents pruned by the prefilter.
    unlinked: DataFrame
    # doc_id, n_shingles and set_digest of the remaining documents.
    others: DataFrame
    # One row per set_digest, with the number of copies and their minimum doc_id as row_id.
    classes: DataFrame
    # The candidate classes, with only the shingles that also occur in another class. The last n_common of those
    # shingles occur in more than block_rows rows.
    shared: DataFrame
    block_rows: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        block_rows: int = BLOCK_ROWS,
    ) -> JaccardJoin:
        if not 0 < threshold <= 1 or words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = repartition_small_scan(
            deduplicate_by_id(docs.selectExpr("CAST(doc_id AS bigint)", "text"))
        )
        pruned_docs = materialize_as_parquet(
            _find_prunable_docs(texts, words, exact_threshold)
        )
        candidate_ids = materialize_as_parquet(
            texts.select("doc_id").join(pruned_docs, "doc_id", "left_anti")
        )
        shingle_sets = materialize_as_parquet(
            shingle_documents(
                texts.join(
                    broadcast_if_small(candidate_ids, candidate_ids.count()),
                    "doc_id",
                    "left_semi",
                ),
                words,
            )
        )

        classes = materialize_as_parquet(
            aggregate(
                shingle_sets,
                ["set_digest"],
                "min(doc_id) AS row_id",
                "count(*) AS copies",
            )
        )
        representatives = broadcast_if_small(
            classes.select("row_id", "copies"), classes.count()
        )
        rows = shingle_sets.selectExpr(
            "doc_id AS row_id", "n_shingles", "shingles"
        ).join(representatives, "row_id")
        return cls(
            exact_threshold,
            pruned_docs,
            shingle_sets.drop("shingles"),
            classes,
            _filter_shared_shingles(rows, exact_threshold, block_rows),
            block_rows,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The matrix rows, with a nullable ``clique`` column."""
        return self._placed(
            materialize_as_parquet(
                find_cliques(self.shared, self.threshold, self.block_rows)
            )
        )

    def tiles(self, within_cliques: bool = False) -> DataFrame:
        """Return the rows of each candidate tile, keyed by ``left_block`` and ``right_block``."""
        rows = (
            self.rows.withColumn("clique", F.lit(None).cast("bigint"))
            if within_cliques
            else self.rows
        )
        return _tiles(_assign_blocks(rows, self.block_rows), self.threshold)

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to the ``row_id`` that represents it in :meth:`pairs`."""
        return (
            self._per_document(self.classes)
            .where("n_shingles > 0")
            .select("doc_id", "row_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``row_id`` < ``other_id``, ``overlap`` and ``jaccard``.

        Note that n near duplicates produce n^2 / 2 pairs; :meth:`groups` avoids materializing them.
        """
        schema = "row_id bigint, other_id bigint, overlap bigint, jaccard double"
        return self._per_tile(
            self.tiles(within_cliques=True), _compute_tile_pairs, schema
        )

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` (its component's minimum id) and ``n_links``."""
        return self._groups_of(
            materialize_as_parquet(
                self._forests(self.tiles()).unionByName(build_clique_forest(self.rows))
            )
        )

    def components(self) -> DataFrame:
        """Return :meth:`groups` without ``n_links``, which is much cheaper for large, loosely connected clusters.

        The first pass compares each row in a dense cluster with a few blocks of that cluster, which connects almost
        all near duplicates. More edges within a large component cannot change it, so the second pass treats it as a
        clique. That pass computes all other candidate tiles, so the result does not depend on the first pass's recall.
        """
        initial_components = materialize_as_parquet(
            _find_connected_components(
                materialize_as_parquet(
                    self._forests(_build_dense_tiles(self.shared, self.block_rows))
                )
            )
        )
        large_components = initial_components.where(
            f"n_rows > {self.block_rows}"
        ).selectExpr("row_id", "component_id AS clique")
        remaining_forests = self._forests(
            _tiles(
                _assign_blocks(self._placed(large_components), self.block_rows),
                self.threshold,
            )
        )
        forests = remaining_forests.unionByName(
            initial_components.selectExpr(
                "row_id", "component_id AS root", "0L AS n_links"
            )
        )
        return self._groups_of(materialize_as_parquet(forests)).drop("n_links")

    def _placed(self, cliques: DataFrame) -> DataFrame:
        return materialize_as_parquet(
            self.shared.drop("n_common").join(
                broadcast_if_small(cliques, cliques.count()), "row_id", "left"
            )
        )

    def _forests(self, tiles: DataFrame) -> DataFrame:
        return self._per_tile(
            tiles, _compute_tile_forest, "row_id bigint, root bigint, n_links bigint"
        )

    def _groups_of(self, forests: DataFrame) -> DataFrame:
        component_ids = _find_connected_components(forests).drop("n_rows")
        degrees = aggregate(forests, ["row_id"], "sum(n_links) AS n_links")
        return (
            self._per_document(
                materialize_as_parquet(
                    self.classes.join(component_ids, "row_id", "left").join(
                        degrees, "row_id", "left"
                    )
                )
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                "IF(n_shingles = 0, doc_id, coalesce(component_id, row_id)) AS component_id",
                "IF(n_shingles = 0, 0, coalesce(n_links, 0) + copies - 1) AS n_links",
            )
            .unionByName(
                self.unlinked.selectExpr("*", "doc_id AS component_id", "0L AS n_links")
            )
        )

    def _per_document(self, classes: DataFrame) -> DataFrame:
        return salted_join(self.others, classes, "set_digest", "copies", "doc_id")

    def _per_tile(
        self,
        tiles: DataFrame,
        tile_func: Callable[[pa.RecordBatch, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self.threshold
        by_tile = tiles.groupBy("left_block", "right_block")
        return by_tile.applyInArrow(
            lambda tile: tile_func(tile.combine_chunks().to_batches()[0], threshold),
            schema,
        )


def _max_unmatched_shingles(size: str, min_overlap_ratio: Fraction) -> str:
    """Return a SQL expression for the maximum number of unmatched shingles that ``min_overlap_ratio`` allows."""
    return f"({size} * {min_overlap_ratio.denominator - min_overlap_ratio.numerator} DIV {min_overlap_ratio.denominator})"


def _find_prunable_docs(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Find documents that have too many unshared shingles to match, using only a sample of the matrix columns."""
    sampled_shingles = shingle_documents(
        texts, words, share=1 - threshold + PREFILTER_MARGIN
    )
    shingle_counts = aggregate(
        sampled_shingles.selectExpr(
            "doc_id", "n_shingles", "explode(shingles) AS shingle"
        ),
        ["shingle"],
        "count(*) AS n_docs",
        "max(doc_id) AS doc_id",
        "max(n_shingles) AS n_shingles",
    )
    unshared_counts = aggregate(
        shingle_counts.where("n_docs = 1"),
        ["doc_id", "n_shingles"],
        "count(*) AS n_unshared",
    )
    return unshared_counts.where(
        f"n_unshared > {_max_unmatched_shingles('n_shingles', threshold)}"
    ).drop("n_unshared")


def _filter_shared_shingles(
    rows: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Keep each row's shared shingles, sorted by ascending frequency, and drop rows with too few to match."""
    entries = rows.selectExpr(
        "row_id", "n_shingles", "copies", "explode(shingles) AS shingle"
    )
    shingle_counts = materialize_as_parquet(
        aggregate(entries, ["shingle"], "count(*) AS n_rows").where("n_rows > 1")
    )
    shared = aggregate(
        salted_join(entries, shingle_counts, "shingle", "n_rows", "row_id"),
        ["row_id", "n_shingles", "copies"],
        "sort_array(collect_list(struct(n_rows, shingle))).shingle AS shingles",
        f"CAST(count_if(n_rows > {block_rows}) AS int) AS n_common",
    )
    return materialize_as_parquet(
        shared.where(
            f"n_shingles - size(shingles) <= {_max_unmatched_shingles('n_shingles', threshold)}"
        )
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add a ``block`` column, keyed by clique or else by minimum shingle, so that near duplicates span few blocks."""
    return _split_by_anchor(
        rows, "IF(clique IS NULL, array_min(shingles), xxhash64(clique))", block_rows
    )


def _build_dense_tiles(rows: DataFrame, block_rows: int) -> DataFrame:
    """Build single-block tiles for rows of mostly common shingles, using the lowest of those as blocking keys.

    Each row goes through two blocking rounds, or more when blocks hold few rows, as with long texts. The rounds are
    independent, so rows connect the blocks of one key to those of the next.
    """
    rows_per_block = f"least({block_rows}, {BLOCK_ENTRIES} / size(shingles))"
    n_rounds = f"CAST(least({MAX_BLOCKING_ROUNDS}, greatest(2, ceil({DENSE_BLOCK_CANDIDATES} / {rows_per_block}))) AS int)"
    anchor_expr = f"explode(slice(sort_array(slice(shingles, -n_common, n_common)), 1, {n_rounds}))"
    blocks = _split_by_anchor(
        rows.where("2 * n_common > n_shingles"), anchor_expr, block_rows
    )
    return blocks.selectExpr("*", "block AS left_block", "block AS right_block")


def _split_by_anchor(rows: DataFrame, anchor_expr: str, block_rows: int) -> DataFrame:
    """Hash-partition the rows of each anchor (blocking key) into enough blocks to meet the row and entry limits."""
    keyed_rows = rows.selectExpr("*", f"{anchor_expr} AS anchor")
    n_blocks_expr = f"ceil(greatest(count(*) / {block_rows}, sum(size(shingles)) / {BLOCK_ENTRIES})) AS n_blocks"
    hot_keys = materialize_as_parquet(
        aggregate(keyed_rows, ["anchor"], n_blocks_expr).where("n_blocks > 1")
    )
    return keyed_rows.join(
        broadcast_if_small(hot_keys, hot_keys.count()), "anchor", "left"
    ).selectExpr(
        *rows.columns,
        "xxhash64(anchor, pmod(xxhash64(row_id, anchor), coalesce(n_blocks, 1))) AS block",
    )


def _tiles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each row to every tile of its block that passes the prefix and length filters."""

    def build_prefix_index(min_overlap_ratio: Fraction) -> DataFrame:
        # The unshared shingles already removed from the row are its rarest, so they count towards the prefix length.
        prefix_length = f"CAST(greatest(0, {_max_unmatched_shingles('n_shingles', min_overlap_ratio)} + 1 - n_shingles + size(shingles)) AS int)"
        entries = rows.selectExpr(
            "clique",
            "block",
            "n_shingles",
            f"explode(slice(shingles, 1, {prefix_length})) AS shingle",
        )
        return aggregate(
            entries,
            ["shingle", "clique", "block"],
            "min(n_shingles) AS least",
            "max(n_shingles) AS most",
        )

    small_prefixes = build_prefix_index(2 * threshold / (1 + threshold))
    large_prefixes = build_prefix_index(threshold)
    # Join blocks to cliques before expanding to the cliques' blocks, so intra-clique tiles are never enumerated.
    shingle_cliques = large_prefixes.selectExpr("shingle", "clique AS met").distinct()
    clique_matches = small_prefixes.join(shingle_cliques, "shingle").where(
        "clique IS NULL OR NOT clique <=> met"
    )
    join_condition = "small.shingle = large.shingle AND small.met <=> large.clique"
    length_filter = f"small.least <= large.most AND large.least - {_max_unmatched_shingles('large.least', threshold)} <= small.most"
    candidate_tiles = (
        clique_matches.alias("small")
        .join(
            large_prefixes.alias("large"),
            F.expr(f"{join_condition} AND {length_filter}"),
        )
        .selectExpr(
            "least(small.block, large.block) AS left_block",
            "greatest(small.block, large.block) AS right_block",
        )
        .distinct()
    )
    tile_blocks = materialize_as_parquet(
        candidate_tiles.selectExpr(
            "*", "explode(array_distinct(array(left_block, right_block))) AS block"
        )
    )
    return rows.drop("clique").join(
        broadcast_if_small(tile_blocks, tile_blocks.count()), "block"
    )


def _compute_tile_edges(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct edges in ``tile`` as arrays of source row indices, destination row indices and overlaps."""
    blocks = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    overlaps = overlap_counts(tile["shingles"].take(left), tile["shingles"].take(right))
    scaled_overlaps = overlaps * (threshold.numerator + threshold.denominator)
    is_match = (
        scaled_overlaps >= np.add.outer(sizes[left], sizes[right]) * threshold.numerator
    )
    src, dst = np.nonzero(np.triu(is_match, 1) if left[0] == right[0] else is_match)
    return left[src], right[dst], overlaps[src, dst]


def _compute_tile_pairs(tile: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    src, dst, overlaps = _compute_tile_edges(tile, threshold)
    ids = tile["row_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    return pa.table(
        {
            "row_id": np.minimum(ids[src], ids[dst]),
            "other_id": np.maximum(ids[src], ids[dst]),
            "overlap": overlaps,
            "jaccard": overlaps / (sizes[src] + sizes[dst] - overlaps),
        }
    )


def _compute_tile_forest(tile: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    """Return the spanning tree ``root`` and the number of matching documents for each row with edges in the tile."""
    src, dst, _ = _compute_tile_edges(tile, threshold)
    ids = tile["row_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[find_component_roots(src, dst, len(ids))]
    return pa.table(
        {"row_id": ids, "root": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _find_connected_components(forests: DataFrame) -> DataFrame:
    """Label each ``row_id`` with its component's minimum id (``component_id``) and size (``n_rows``).

    ``forests`` should be materialized.
    """
    edges = forests.selectExpr("row_id AS src", "root AS dst", "root AS place")
    members = materialize_as_parquet(
        connected_components(edges).withColumnRenamed("node", "row_id")
    )
    component_stats = materialize_as_parquet(
        aggregate(
            members, ["component"], "min(row_id) AS component_id", "count(*) AS n_rows"
        )
    )
    return salted_join(members, component_stats, "component", "n_rows", "row_id").drop(
        "component"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each group of near duplicates."""
    components = JaccardJoin.of(docs, words, threshold).components()
    return exclude_doc_ids(
        deduplicate_by_id(docs), components.where("doc_id > component_id")
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin.of(
        load(spark, data_dir, "documents"), words=3, threshold=0.9
    ).groups()
