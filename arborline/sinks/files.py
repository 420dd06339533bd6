"""Write one file per row from the executors, using a column as the file path."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from arborline.scratch import checkpoint_eagerly
from arborline.storage import AtomicFileWriter, Location

# Maps the optional columns of a files DataFrame to HTTP headers.
HEADER_COLUMNS = {
    "cache_control": "Cache-Control",
    "content_encoding": "Content-Encoding",
}


def write_files(
    files: DataFrame, folder: Location, staging: Location, skip_identical: bool = False
) -> DataFrame:
    """Write each row's binary ``content`` to its unique relative ``path``, and return the rejected paths.

    A path that is invalid on the file system, such as one that is too long, does not fail the write. It is returned as
    ``path`` and ``reason`` for the caller to report. With ``skip_identical``, files whose content is unchanged are
    not rewritten.
    """
    header_columns = [column for column in HEADER_COLUMNS if column in files.columns]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = AtomicFileWriter(folder, staging)
        for batch in batches:
            for path, content, *header_values in zip(*batch.to_pydict().values()):
                headers = {
                    HEADER_COLUMNS[column]: value
                    for column, value in zip(header_columns, header_values)
                    if value
                }
                try:
                    if not (skip_identical and writer.holds(path, content)):
                        writer.put(path, content, headers or None)
                except (OSError, pa.ArrowInvalid):
                    if not (reason := writer.refusal(path)):
                        raise
                    yield pa.record_batch({"path": [path], "reason": [reason]})

    contents_df = files.selectExpr("path", "content", *header_columns)
    return checkpoint_eagerly(
        contents_df.mapInArrow(write_partition, "path string, reason string")
    )
