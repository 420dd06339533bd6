"""Exact set membership as a SQL expression, using a Bloom filter cascade.

The first level holds the member keys. The second holds the first level's false positives within a known universe, the
third holds the member keys that are false positives of the second, and so on until a level has no false positives. The
first level that rejects a key determines its membership (Larisch et al., "CRLite", 2017). The cascade grows linearly
with the member set but only logarithmically with the universe, and a lookup needs neither a join nor the member set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arborline.llm.joins import broadcast_if_small
from arborline.operators.keyed import aggregate
from arborline.scratch import materialize_as_parquet

# The filters are embedded in the query plan. This 32 MB limit fits about ten million keys; more raise an error.
MAX_BITS = 1 << 28
DEEP_LEVEL_ERROR_RATE = 1 / 16


def _bit_positions(key: str, seed: int, n_hashes: int, n_bits: int) -> str:
    return f"transform(sequence(1, {n_hashes}), _hash -> pmod(xxhash64({seed}, _hash, {key}), {n_bits}))"


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, seed: int, n_hashes: int, n_words: int) -> BloomFilter:
        bits = keys.selectExpr(
            f"explode({_bit_positions('key', seed, n_hashes, 64 * n_words)}) AS bit"
        )
        words = dict(
            aggregate(
                bits, ["bit DIV 64"], "bit_or(shiftleft(1L, CAST(bit % 64 AS int)))"
            ).collect()
        )
        return cls(
            seed, n_hashes, tuple(words.get(index, 0) for index in range(n_words))
        )

    def might_contain(self, key: str) -> str:
        # Spark constant-folds this expression, and parses it much faster than an array of numeric literals.
        words = f"CAST(split('{','.join(map(str, self.words))}', ',') AS array<bigint>)"
        positions = _bit_positions(key, self.seed, self.n_hashes, 64 * len(self.words))
        return f"forall({positions}, _bit -> getbit({words}[CAST(_bit DIV 64 AS int)], CAST(_bit % 64 AS int)) = 1)"


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that is exact for every ``key`` in ``members`` and ``universe``, ignoring duplicates and nulls."""
        level_keys = materialize_as_parquet(
            members.select("key").where("key IS NOT NULL").distinct()
        )
        n_keys = level_keys.count()
        probe_keys = universe.select("key").where("key IS NOT NULL")
        # Size the first level to produce about as many false positives as there are member keys.
        error_rate = min(
            0.5,
            n_keys
            / max(1, probe_keys.selectExpr("approx_count_distinct(key)").first()[0]),
        )
        levels: list[BloomFilter] = []
        while n_keys:
            n_hashes = max(1, round(-math.log2(error_rate)))
            n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
            if 64 * (n_words + sum(len(level.words) for level in levels)) > MAX_BITS:
                raise ValueError(
                    f"the list needs more than {MAX_BITS} bits; split it over several cascades"
                )
            levels.append(BloomFilter.of(level_keys, len(levels), n_hashes, n_words))
            false_positives = probe_keys.where(levels[-1].might_contain("key"))
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    broadcast_if_small(level_keys, n_keys), "key", "left_anti"
                )
            level_keys, probe_keys = materialize_as_parquet(false_positives), level_keys
            n_keys = level_keys.count()
            error_rate = DEEP_LEVEL_ERROR_RATE
        return cls(tuple(levels))

    def contains(self, key: str) -> str:
        """Return a SQL predicate that tests whether the string expression ``key`` is a member.

        Keys outside the universe may be false positives. There are no false negatives.
        """
        rejections = (
            f"WHEN NOT {level.might_contain(key)} THEN {n % 2 == 1}"
            for n, level in enumerate(self.levels)
        )
        return f"CASE WHEN {key} IS NULL THEN false {' '.join(rejections)} ELSE {len(self.levels) % 2 == 1} END"
