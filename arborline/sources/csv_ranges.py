"""Split CSV files into records by byte range, with support for line breaks in quoted fields.

A task cannot tell from its own bytes whether it starts inside a quoted field. At the start of a line there are only
two possible quote states, so a first pass computes each range's end state and record count for both. A prefix scan
over these summaries gives each range its actual start state and first record number. In a second pass, each task
extracts the records that begin in its range. No text is shuffled, and the result does not depend on the range size.
This is the conservative approach in Ge, Li, Eilebrecht, Chandramouli and Kossmann, "Speculative distributed CSV data
parsing" (2019).

The dialect matches :mod:`arborline.functions.csv_text`: a quote opens a quoted field only at the start of the field,
so an inch mark is treated as a literal. An unclosed quoted field extends to the next unescaped quote or to EOF.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arborline.functions.csv_text import BYTE_ORDER_MARK
from arborline.scratch import materialize_as_parquet
from arborline.sources.files import BYTES_PER_TASK, FILE_OPEN_COST_BYTES
from arborline.storage import Location

RANGE_BYTES = 16 << 20
# A record that extends this far past its range raises an error; the likely cause is an unclosed quote.
MAX_RECORD_BYTES = 256 << 20
RECORDS_PER_BLOCK = 2048
LOOK_AHEAD_BYTES = 16 << 10
BYTES_PER_BATCH = 4 << 20
QUOTE, COMMA, CR, LF = b'",\r\n'

# Each array is indexed by the range's start state: 0 for unquoted, 1 for quoted.
_RANGE_SUMMARY_SCHEMA = "start bigint, end bigint, first_text bigint, ends_quoted array<boolean>, n_records array<bigint>"
_RECORD_BLOCK_SCHEMA = "header binary, first_record_no bigint, records array<binary>"


class _LineBuffer:
    """A buffer of complete CSV lines, with the offset and quote state of each line start and of the buffer's end."""

    def __init__(self, text: bytes) -> None:
        self.text = np.frombuffer(text, np.uint8)
        self.starts = np.unique(
            np.concatenate([[0], np.flatnonzero(self.text == LF) + 1, [len(text)]])
        )
        # An even-length run of quotes preserves the quote state. An odd-length run toggles it where a field could
        # start, and elsewhere resets it to unquoted, whether the run closes a field or is literal text.
        quote_offsets = np.flatnonzero(self.text == QUOTE)
        run_start_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_run_offsets = quote_offsets[
            run_start_indices[
                np.diff(run_start_indices, append=len(quote_offsets)) % 2 == 1
            ]
        ]
        is_toggle = (odd_run_offsets == 0) | np.isin(
            self.text[odd_run_offsets - 1], [COMMA, LF]
        )
        last_reset = np.maximum.accumulate(
            np.arange(len(odd_run_offsets) + 1) * np.append(False, ~is_toggle)
        )
        n_prior_runs = odd_run_offsets.searchsorted(self.starts)
        state_from_unquoted = (n_prior_runs - last_reset[n_prior_runs]) % 2 == 1
        self.is_quoted = (
            state_from_unquoted,
            state_from_unquoted ^ (last_reset[n_prior_runs] == 0),
        )

    def records(self, starts_quoted: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of records that begin here, excluding line terminators and empty lines."""
        boundaries = np.append(
            self.starts[:-1][~self.is_quoted[starts_quoted][:-1]], len(self.text)
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        has_lf = self.text[ends - 1] == LF
        ends = (
            ends
            - has_lf
            - (
                has_lf
                & (ends - starts > 1)
                & (self.text[np.maximum(ends - 2, 0)] == CR)
            )
        )
        return starts[starts < ends], ends[starts < ends]


class _CsvRangeReader:
    """Reads byte ranges of an open CSV file. Each line belongs to the range in which it starts."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream, self._size = stream, stream.size()

    def summary(self, offset: int, length: int) -> dict:
        start = self._next_line(offset, give_up_at=offset + length)
        end = (
            max(start, self._next_line(offset + length))
            if start < offset + length or offset == 0
            else start
        )
        lines = _LineBuffer(self._stream.read_at(end - start, start))
        record_starts = [
            lines.records(starts_quoted)[0] for starts_quoted in (False, True)
        ]
        return {
            "start": start,
            "end": end,
            "first_text": (
                start + int(record_starts[0][0]) if len(record_starts[0]) else None
            ),
            "ends_quoted": [bool(is_quoted[-1]) for is_quoted in lines.is_quoted],
            "n_records": [len(starts) for starts in record_starts],
        }

    def records(self, start: int, end: int, starts_quoted: bool) -> pa.Array:
        """Return the records that begin between line offset ``start`` and ``end``, reading the last one in full."""
        read_end = self._next_line(end + LOOK_AHEAD_BYTES)
        while True:
            text = self._stream.read_at(read_end - start, start)
            lines = _LineBuffer(text)
            if (
                read_end == self._size
                or not lines.is_quoted[starts_quoted][lines.starts >= end - start].all()
            ):
                break
            if read_end - end > MAX_RECORD_BYTES:
                raise ValueError(
                    f"a quote before byte {end} is not closed within {MAX_RECORD_BYTES} bytes"
                )
            read_end = self._next_line(read_end + 3 * (read_end - end))
        starts, ends = lines.records(starts_quoted)
        # The segments between these offsets alternate between records and line terminators.
        offsets = np.append(
            np.column_stack([starts, ends])[starts < end - start], len(text)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return segments.take(np.arange(0, len(segments), 2))

    def header(self, header_offset: int | None) -> bytes | None:
        return (
            None
            if header_offset is None
            else self.records(header_offset, header_offset + 1, False)[0].as_py()
        )

    def _next_line(self, offset: int, give_up_at: float = math.inf) -> int:
        """Return the first line start at or after ``offset``, or the position where the search stopped if none."""
        if offset == 0:
            bom = BYTE_ORDER_MARK.encode()
            return len(bom) * (self._stream.read_at(len(bom), 0) == bom)
        position = offset - 1
        while position < min(self._size, give_up_at):
            if (
                lf_index := self._stream.read_at(LOOK_AHEAD_BYTES, position).find(LF)
            ) >= 0:
                return position + lf_index + 1
            position += LOOK_AHEAD_BYTES
        return min(position, self._size)


def _open_range_readers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, _CsvRangeReader]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = Location(row["uri"]).resolve()
        with filesystem.open_input_file(path) as stream:
            if stream.size() != row["size"]:
                raise OSError(f"{row['uri']} has changed since it was listed")
            yield row, _CsvRangeReader(stream)


def _repartition_ranges(ranges_df: DataFrame, files_df: DataFrame) -> DataFrame:
    n_bytes = files_df.selectExpr(
        f"coalesce(sum(size + {FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return ranges_df.repartition(
        max(
            min(parallelism, n_bytes // FILE_OPEN_COST_BYTES),
            math.ceil(n_bytes / BYTES_PER_TASK),
            1,
        )
    )


def plan_ranges(files_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one row per byte range in which a record begins, or a single row for a file with no records.

    ``files_df`` must have a unique ``uri`` and a ``size`` per file. Each output row has its file's columns plus
    ``range_no``, ``n_records`` and ``first_record_no``. The header is record 0.
    """
    n_ranges_expr = f"greatest(ceil(size / {range_bytes}), 1)"
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, {n_ranges_expr} - 1)) AS range_no"
    )
    schema = StructType([*ranges_df.schema, *StructType.fromDDL(_RANGE_SUMMARY_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarise_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | reader.summary(row["range_no"] * range_bytes, range_bytes)
                for row, reader in _open_range_readers([batch])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # A range either resets the quote state (same end state for both start states), toggles it or preserves it. Its
    # start state is therefore the state after the last reset, flipped by each later toggle. Each window partition
    # holds only one small row per range of a file.
    preceding_window = "OVER (PARTITION BY uri ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    toggled_expr = f"coalesce(sum(int(ends_quoted[0] AND NOT ends_quoted[1])) {preceding_window}, 0) % 2 = 1"
    last_reset_expr = f"last(IF(ends_quoted[0] = ends_quoted[1], ends_quoted[0] <> toggled, NULL), true) {preceding_window}"
    return materialize_as_parquet(
        _repartition_ranges(ranges_df, files_df)
        .mapInArrow(summarise_ranges, schema)
        .selectExpr(
            "*",
            f"{toggled_expr} AS toggled",
            "min(first_text) OVER (PARTITION BY uri) AS header_at",
        )
        .selectExpr(
            "*", f"coalesce({last_reset_expr}, false) <> toggled AS starts_quoted"
        )
        .selectExpr(
            *ranges_df.columns,
            "start",
            "end",
            "starts_quoted",
            "header_at",
            "n_records[int(starts_quoted)] AS n",
        )
        .selectExpr("*", f"coalesce(sum(n) {preceding_window}, 0) AS first_record_no")
        .where("n > 0 OR range_no = 0 AND header_at IS NULL")
        .withColumnRenamed("n", "n_records")
    )


def read_first_header(plan_df: DataFrame) -> str:
    """Return the first header in a :func:`plan_ranges` result, in ``uri`` order, or '' if no file has one."""
    batches = (
        plan_df.where("header_at IS NOT NULL")
        .orderBy("uri")
        .limit(1)
        .toArrow()
        .to_batches()
    )
    return b"".join(
        reader.header(row["header_at"]) for row, reader in _open_range_readers(batches)
    ).decode(errors="replace")


def read_ranges(plan_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Read a :func:`plan_ranges` result as blocks of ``records`` (an array of strings) with their ``first_record_no``.

    Each row also has the plan's ``passthrough_columns`` and its file's ``header`` text, which is null if absent.
    """
    schema = StructType(
        [
            *plan_df.select(*passthrough_columns).schema,
            *StructType.fromDDL(_RECORD_BLOCK_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(StructType(schema.fields[:-1]))

    def build_batch(blocks: list[dict]) -> pa.RecordBatch:
        records = [block["records"] for block in blocks]
        flat_records = pa.concat_arrays(records).cast(pa.binary())
        record_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, records)]), flat_records
        )
        return pa.RecordBatch.from_pylist(blocks, arrow_schema).append_column(
            "records", record_lists
        )

    def read_record_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks, n_bytes = [], 0
        for row, reader in _open_range_readers(batches):
            records = reader.records(row["start"], row["end"], row["starts_quoted"])
            if len(records) != row["n_records"]:
                raise OSError(f"{row['uri']} changed while it was read")
            header = reader.header(row["header_at"])
            for block_start in range(0, max(len(records), 1), RECORDS_PER_BLOCK):
                block_records = records.slice(block_start, RECORDS_PER_BLOCK)
                first_record_no = row["first_record_no"] + block_start
                blocks.append(
                    row
                    | {
                        "header": header,
                        "first_record_no": first_record_no,
                        "records": block_records,
                    }
                )
                if (
                    n_bytes := n_bytes + block_records.nbytes + len(header or b"")
                ) >= BYTES_PER_BATCH:
                    yield build_batch(blocks)
                    blocks, n_bytes = [], 0
        if blocks:
            yield build_batch(blocks)

    return (
        _repartition_ranges(plan_df, plan_df.selectExpr("end - start AS size"))
        .mapInArrow(read_record_blocks, schema)
        .selectExpr(
            *passthrough_columns,
            "make_valid_utf8(string(header)) AS header",
            "first_record_no",
            "transform(records, record -> make_valid_utf8(string(record))) AS records",
        )
    )
