"""Word shingling, which represents documents as rows of a document-shingle incidence matrix.

Shingles are identified by a 64-bit hash. For two documents of a million words each, the probability of any hash
collision between their shingles is below one in a million.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from arborline.llm.arrays import (
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_batches,
    split_words,
)

LOWEST_SHINGLE = -(2**63)
HIGHEST_SHINGLE = 2**63 - 1


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words, text_ids = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(text_ids, minlength=len(texts))
    # Zero-pad each text so that one shorter than the shingle width yields exactly one shingle.
    starts = lengths_to_offsets(n_words + width)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = hash_strings(words.dictionary)[
        words.indices.to_numpy()
    ]
    shingles = padded_hashes
    for offset in range(1, width):
        shingles = splitmix64(shingles[:-1]) + padded_hashes[offset:]
    shingles = splitmix64(shingles).view(np.int64)

    shingle_sets = []
    for start, count in zip(
        starts.tolist(),
        np.maximum(n_words - width + 1, n_words > 0).tolist(),
        strict=False,
    ):
        sorted_shingles = np.sort(shingles[start : start + count])
        is_first_occurrence = np.ones(count, bool)
        is_first_occurrence[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
        shingle_sets.append(sorted_shingles[is_first_occurrence])
    return shingle_sets


def shingle_documents(docs: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``set_digest`` of its full shingle set, and ``shingles`` array.

    The array holds only hashes in the lowest ``share`` of the hash space, i.e. one column block of the matrix.
    """
    max_hash = min(HIGHEST_SHINGLE, LOWEST_SHINGLE + int(share * 2**64))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            sampled_sets = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "shingles": to_list_array(
                        np.concatenate(sampled_sets),
                        np.array([len(sample) for sample in sampled_sets]),
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, set_digest binary, shingles array<bigint>"
    )
    return docs.select("doc_id", "text").mapInArrow(shingle_batches, schema)
