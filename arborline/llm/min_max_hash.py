"""Min-max hash signatures and LSH banding for shingle sets (Ji, Li, Yan, Tian and Zhang, "Min-max hash", 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity J, and
the same holds for the maximum. Keeping both gives k unbiased values from k / 2 permutations. An element cannot be both
the minimum and the maximum, so the two are sampled without replacement, and the estimate has slightly lower variance
than MinHash with k permutations.

A *band* is a group of minima, or the maxima of the same permutations, hashed to one key. Two sets collide in a band of
r values with probability J^r, and the false negative rate across b bands is at most (1 - J^r)^b.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from arborline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    split_batches,
)
from arborline.llm.shingles import compute_shingle_sets

# Use the longest band in which a pair at the threshold still collides with at least this probability.
BAND_COLLISION_PROBABILITY = 0.4
MAX_BAND_LENGTH = 16


def choose_band_params(threshold: float, false_negative_rate: float) -> tuple[int, int]:
    """Return the band length and an even band count that meet ``false_negative_rate`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
        raise ValueError(
            "the threshold must lie in (0, 1], and the chance of a miss in (0, 1)"
        )
    band_length = max(
        (
            r
            for r in range(1, MAX_BAND_LENGTH + 1)
            if threshold**r >= BAND_COLLISION_PROBABILITY
        ),
        default=1,
    )
    n_bands = (
        math.log(false_negative_rate) / math.log1p(-(threshold**band_length))
        if threshold < 1
        else 1
    )
    return band_length, 2 * math.ceil(n_bands / 2)


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one signature column per non-empty set of 64-bit hashes: all per-permutation minima, then the maxima."""
    seeds = splitmix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
    # An odd multiplier and an offset permute the 32-bit integers. The inputs are already hashed, so this is sufficient.
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    offsets = (seeds >> np.uint64(32)).astype(np.uint32)
    values = np.concatenate([np.empty(0, np.int64), *shingle_sets]).astype(np.uint32)
    starts = lengths_to_offsets(
        np.array([len(hashes) for hashes in shingle_sets], np.int64)
    )[:-1]
    signatures = np.empty((2, n_permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(values)
    for i in range(n_permutations):
        np.add(
            np.multiply(values, multipliers[i], out=permuted), offsets[i], out=permuted
        )
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * n_permutations, len(shingle_sets))


def compute_band_keys(
    shingle_sets: Sequence[np.ndarray], band_length: int, n_bands: int
) -> np.ndarray:
    """Return one row per non-empty set, with a 64-bit key per band. Each band has its own seed, so its keys differ."""
    banded_signatures = compute_signatures(
        shingle_sets, band_length * n_bands // 2
    ).reshape(n_bands, band_length, len(shingle_sets))
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
    for i in range(band_length):
        keys = splitmix64(keys + banded_signatures[:, i])
    return keys.view(np.int64).T


def compute_document_signatures(
    docs: DataFrame, words: int, band_length: int, n_bands: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, shingle set hash (``set_digest``) and band keys (``buckets``).

    A text with no words has no buckets. The shingles stay local to the task and are never shuffled.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], words)
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            keys = compute_band_keys(
                [shingles for shingles in shingle_sets if len(shingles)],
                band_length,
                n_bands,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": to_list_array(keys.ravel(), n_bands * (sizes > 0)),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>"
    )
    return docs.select("doc_id", "text").mapInArrow(hash_batches, schema)
