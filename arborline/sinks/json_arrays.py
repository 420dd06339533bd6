"""Write the JSON strings in the ``entry`` column as JSON arrays. Entries are streamed rather than held in memory."""

import gzip
import io
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from arborline.functions.sql import literal
from arborline.scratch import checkpoint_eagerly
from arborline.storage import AtomicFileWriter, Location

OPENING, SEPARATOR, CLOSING = b"[", b",\n", b"]\n"


def with_constant_path(entries_df: DataFrame, path: str) -> DataFrame:
    """Assign the same output ``path`` to every entry."""
    return entries_df.selectExpr(f"{literal(path)} AS path", "entry")


def with_part_paths(entries_df: DataFrame, folder: str, max_entries: int) -> DataFrame:
    """Assign each task's entries to numbered subfolders of ``folder``, with at most ``max_entries`` per array."""
    partition_row_index = f"monotonically_increasing_id() % {2**33}"
    return entries_df.selectExpr(
        f"concat({literal(folder + '/')}, {partition_row_index} DIV {max_entries}) AS path",
        "entry",
    )


def _gzip_blocks(blocks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = io.BytesIO()
    with gzip.GzipFile(fileobj=buffer, mode="wb", compresslevel=4, mtime=0) as stream:
        for block in blocks:
            stream.write(block)
            yield buffer.getvalue()
            buffer.truncate(buffer.seek(0))
    yield buffer.getvalue()


def _encode_json_array(
    blocks: Iterable[bytes], headers: dict[str, str] | None
) -> Iterator[bytes]:
    uncompressed = itertools.chain([OPENING], blocks, [CLOSING])
    return (
        _gzip_blocks(uncompressed)
        if (headers or {}).get("Content-Encoding") == "gzip"
        else uncompressed
    )


def _concat_entries(entries: pa.Array) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(entries)], entries.cast(pa.binary())),
        SEPARATOR,
    )[0].as_py()


def _insert_separators(blocks: Iterable[bytes]) -> Iterator[bytes]:
    for index, block in enumerate(blocks):
        yield SEPARATOR + block if index else block


def _group_batches_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each ``path`` in a sorted partition with its comma-separated entries, one block per batch."""

    def iter_path_blocks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            ends = runs.run_ends.to_pylist()
            for path, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                yield path, _concat_entries(batch["entry"][start:end])

    for path, group in itertools.groupby(iter_path_blocks(), key=lambda pair: pair[0]):
        yield path, _insert_separators(block for _, block in group)


def write_json_arrays(
    entries_df: DataFrame,
    folder: Location,
    staging: Location,
    one_per_task: bool = True,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Write entries grouped by ``path``, gzipped if ``headers`` specify it, and return each output file's ``path``.

    By default ``path`` is a folder in which each task writes its own array, avoiding a shuffle. Otherwise it is a
    file streamed by a single task: memory use is bounded, but write time grows with the file size.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = AtomicFileWriter(folder, staging)
        written_paths = []
        suffix = (
            f"/part-{TaskContext.get().partitionId():05d}.json" if one_per_task else ""
        )
        for path, blocks in _group_batches_by_path(batches):
            written_paths.append(path + suffix)
            writer.put(written_paths[-1], _encode_json_array(blocks, headers), headers)
        yield pa.record_batch({"path": pa.array(written_paths, pa.string())})

    entries_df = entries_df.select("path", "entry")
    sorted_df = (
        entries_df if one_per_task else entries_df.repartition("path")
    ).sortWithinPartitions("path")
    return checkpoint_eagerly(sorted_df.mapInArrow(write_partition, "path string"))


def build_gzipped_array_files(entries_df: DataFrame) -> DataFrame:
    """Return a files DataFrame with one gzipped JSON array per ``path``. Each array must fit in a single row.

    The output is deterministic: the same entries always produce the same bytes.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, blocks in _group_batches_by_path(batches):
            yield pa.record_batch(
                {
                    "path": [path],
                    "content": [
                        b"".join(_gzip_blocks(_encode_json_array(blocks, None)))
                    ],
                }
            )

    sorted_df = (
        entries_df.select("path", "entry")
        .repartition("path")
        .sortWithinPartitions("path", "entry")
    )
    return sorted_df.mapInArrow(
        compress_partition, "path string, content binary"
    ).selectExpr("*", "'gzip' AS content_encoding")


def write_single_json_array(
    entries_df: DataFrame,
    folder: Location,
    path: str,
    staging: Location,
    headers: dict[str, str] | None = None,
) -> None:
    """Write all entries to one file at ``path``, even if there are none, for consumers that cannot read part files."""
    if write_json_arrays(
        with_constant_path(entries_df, path),
        folder,
        staging,
        one_per_task=False,
        headers=headers,
    ).isEmpty():
        AtomicFileWriter(folder, staging).put(
            path, _encode_json_array([], headers), headers
        )


def write_path_manifest(
    files_df: DataFrame,
    folder: Location,
    path: str,
    staging: Location,
    headers: dict[str, str] | None = None,
) -> None:
    """Write the ``path`` column of ``files_df`` as a JSON array of strings that consumers use to locate the files."""
    entries_df = files_df.selectExpr("to_json(array(path)) AS one").selectExpr(
        "substr(one, 2, length(one) - 2) AS entry"
    )
    write_single_json_array(entries_df, folder, path, staging, headers)
