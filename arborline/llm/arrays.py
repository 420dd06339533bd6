"""NumPy and Arrow utilities for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The kernels use tens of bytes of memory per byte of text, so their input batches are kept to about this size.
TARGET_BATCH_BYTES = 1 << 20


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous chunks. A chunk exceeds ``target_size`` by less than its last element's size."""
    if len(sizes):
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        yield from map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``TARGET_BATCH_BYTES`` of ``column``. Rows are never split."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), TARGET_BATCH_BYTES
        ):
            yield batch[chunk]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values in which each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's row index. Nulls yield no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word).dictionary_encode(),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
