"""Longest-prefix lookup of geohashes.

Nine prefix lengths would require nine joins. Instead, the index packs three lengths into one row, a *tile*:
a cell with its children and grandchildren, so at most 1 + 32 + 1024 entries. Points are joined once,
many-to-one, to the tiles of the finest tier. Only the distinct cells without such a tile are looked up in the
coarser tiers, and the results serve as fallbacks for the missing tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arborline.functions.geohash import BITS_PER_CHARACTER, PRECISION, geohash_prefix
from arborline.operators.keyed import aggregate, join_dimension
from arborline.scratch import materialize_as_parquet

LENGTHS_PER_TIER = 3


def explode_prefixes(points: DataFrame) -> DataFrame:
    """Explode each row into one row per ``length`` and ``prefix`` of its geohash ``code``, dropping null codes."""
    with_lengths = points.selectExpr(
        "*", f"explode(IF(code IS NULL, NULL, sequence(1, {PRECISION}))) AS length"
    )
    return with_lengths.selectExpr("*", f"{geohash_prefix('code', 'length')} AS prefix")


@dataclass(frozen=True)
class PrefixIndex:
    """Index that maps geohash prefixes to a ``value``, grouped by ``keys``."""

    tiles: DataFrame
    keys: Sequence[str]

    @classmethod
    def build(cls, entries: DataFrame, keys: Sequence[str] = ()) -> PrefixIndex:
        """Index ``entries``, which has one row with a ``value`` per ``keys``, ``length`` and ``prefix``.

        For every prefix in ``entries``, all of its shorter prefixes must also be present.
        """
        depth_in_tile = f"(length - 1) % {LENGTHS_PER_TIER}"
        tile_keys = [
            f"length - {depth_in_tile} AS _tier",
            f"shiftright(prefix, {BITS_PER_CHARACTER} * ({depth_in_tile})) AS _tile",
        ]
        entries_expr = "map_from_entries(collect_list(struct(prefix, struct(value, length)))) AS _entries"
        return cls(
            materialize_as_parquet(
                aggregate(entries, [*keys, *tile_keys], entries_expr), "_tier"
            ),
            keys,
        )

    def longest(
        self, points: DataFrame, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``found``: the ``value`` and ``length`` of the longest indexed prefix of ``code``, or null.

        Scans the keys and codes of ``points`` twice, first to find the distinct cells. If ``points`` is an
        expensive-to-compute subset of another table, pass that table as ``source_df`` to use its cells instead.
        """
        finest_tier, *coarser_tiers = reversed(
            range(1, PRECISION + 1, LENGTHS_PER_TIER)
        )
        tile_expr = geohash_prefix("code", finest_tier)
        cell_source = points if source_df is None else source_df
        cells = aggregate(
            cell_source, [*self.keys, f"{tile_expr} AS _tile"], "min(code) AS code"
        )
        unmatched = join_dimension(
            cells, self._tiles_of(finest_tier), ["_tile", *self.keys], "left_anti"
        ).drop("_tile")
        for tier in coarser_tiers:
            unmatched = self._ask(
                unmatched, self._tiles_of(tier), tier, f"_found_{tier}"
            )
        fallback_match = (
            f"coalesce({', '.join(f'_found_{tier}' for tier in coarser_tiers)})"
        )
        # Points with a null code share one cell, since filtering them out would evaluate every code a second time.
        entries_expr = (
            f"IF(code IS NULL, NULL, map({tile_expr}, {fallback_match})) AS _entries"
        )
        fallback_tiles = unmatched.selectExpr(
            *self.keys, f"{tile_expr} AS _tile", entries_expr
        )
        return self._ask(
            points,
            self._tiles_of(finest_tier).unionByName(fallback_tiles),
            finest_tier,
            "found",
        )

    def _tiles_of(self, tier: int) -> DataFrame:
        return self.tiles.where(f"_tier = {tier}").drop("_tier")

    def _ask(
        self, points: DataFrame, tiles: DataFrame, tier: int, output_column: str
    ) -> DataFrame:
        with_tile = points.selectExpr("*", f"{geohash_prefix('code', tier)} AS _tile")
        lengths = reversed(range(tier, tier + LENGTHS_PER_TIER))
        lookups = ", ".join(
            f"try_element_at(_entries, {geohash_prefix('code', length)})"
            for length in lengths
        )
        # Put the tile first: a sort-merge join sorts fastest when its leading join key has high cardinality.
        joined = join_dimension(with_tile, tiles, ["_tile", *self.keys])
        return joined.selectExpr(
            *points.columns, f"coalesce({lookups}) AS {output_column}"
        )
