"""Read and write indexed web archives (WARC 1.1, ISO 28500).

Each record is a separate gzip member, and a Parquet index stores its file, offset, length, URL and digest. Readers
select index rows, which are sorted by file and offset so that nearby records are fetched in one byte-range read.
Writing the index also commits the write: a failed task may leave an orphaned file, but no index row references it.

Pages are never truncated. Empty input produces an archive with an empty index, and extra columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from arborline.llm.arrays import split_batches
from arborline.llm.joins import broadcast_if_small, salted_join
from arborline.llm.tables import load, repartition_small_scan, deduplicate_by_id
from arborline.operators.keyed import aggregate
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.storage import AtomicFileWriter, Location, PathLike

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 1 << 30
FILE_RECORDS = 50_000
TASK_BYTES = 128 << 20
# Reading through a gap up to this size is cheaper than issuing a second request.
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMMON_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
INDEX_SCHEMA = pa.schema(
    {
        **_COMMON_FIELDS,
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema({**_COMMON_FIELDS, "payload": pa.binary()})

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, IF(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        IF(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
"""


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block),
        compresslevel=3,
        mtime=0,
    )


def _encode_record(page: dict, archive_id: uuid.UUID, date: str) -> bytes:
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{uuid.uuid5(archive_id, str(page['page_id'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["n_bytes"]
    )
    if page["refers_to"] is not None:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = (
            f"<{uuid.uuid5(archive_id, str(page['refers_to'])).urn}>"
        )
        headers["Refers-To-Page-ID"] = page["refers_to"]
    return _build_gzip_member(headers, http_headers + page["payload"])


def _decode(member: bytes, entry: dict) -> dict:
    raw_headers, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    if headers.get("Page-ID") != str(entry["page_id"]):
        raise ValueError(
            f"{entry['file']} does not hold page {entry['page_id']} at offset {entry['offset']}"
        )
    return {
        "page_id": entry["page_id"],
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "refers_to": (
            int(headers["Refers-To-Page-ID"])
            if "Refers-To-Page-ID" in headers
            else None
        ),
        "payload": body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2],
    }


def _write_file(pages: Iterator[dict], folder: Location, date: str) -> pa.RecordBatch:
    """Stream ``pages`` into a new WARC file up to the size or record limit, and return the file's index entries."""
    file_id = uuid.uuid4()
    archive_id = uuid.uuid5(uuid.NAMESPACE_URL, folder.uri)
    filename, entries = f"{file_id.hex}.warc.gz", []

    def iter_members() -> Iterator[bytes]:
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": date,
            "WARC-Filename": filename,
        }
        yield (
            member := _build_gzip_member(
                {**warcinfo_headers, "Content-Type": "application/warc-fields"},
                b"software: arborline\r\n",
            )
        )
        offset = len(member)
        for page in pages:
            yield (member := _encode_record(page, archive_id, date))
            entries.append(
                {
                    **page,
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": len(member),
                }
            )
            offset += len(member)
            if offset >= TARGET_FILE_BYTES or len(entries) >= FILE_RECORDS:
                return

    AtomicFileWriter(folder / "records", folder / "_staging").put(
        filename, iter_members()
    )
    return pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def coalesce_ranges(
    entries: Iterable[dict],
    gap_bytes: int = MAX_GAP_BYTES,
    read_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that each group can be fetched in one byte-range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap_bytes
            or entry["offset"] + entry["length"] - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _read_ranges(entries: Iterable[dict], folder: Location) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for filename, file_entries in itertools.groupby(entries, itemgetter("file")):
        filesystem, path = (folder / "records" / filename).resolve()
        with filesystem.open_input_file(path) as file:
            for group in coalesce_ranges(file_entries):
                start = group[0]["offset"]
                buffer = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                for entry in group:
                    records.append(
                        _decode(
                            bytes(buffer[entry["offset"] - start :][: entry["length"]]),
                            entry,
                        )
                    )
                    n_bytes += entry["length"] + len(records[-1]["payload"])
                    if n_bytes >= MAX_READ_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


@dataclass(frozen=True)
class WarcArchive:
    spark: SparkSession
    folder: Location

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: PathLike,
        date: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> WarcArchive:
        """Write ``pages`` to an archive in a new ``folder``, with ``date`` as the capture time (default: now).

        The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are stored once, under the largest ``page_id``, and the duplicates become revisit records.
        Record headers contain the percent-encoded URL, or 'about:blank' if it is missing; the index keeps the original
        URL. Pages are first deduplicated with :func:`deduplicate_by_id`.
        """
        folder, timestamp = (
            Location.of(folder),
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        )
        unique_pages = deduplicate_by_id(
            pages.selectExpr("CAST(page_id AS bigint)", "url", "html"),
            "page_id",
            "html",
        )
        payloads = repartition_small_scan(unique_pages).selectExpr(
            "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
        )

        # Compare payloads by SHA-256, because SHA-1 collisions can be crafted deliberately.
        large_payloads = payloads.where(f"length(payload) >= {min_revisit_bytes}")
        hashes = materialize_as_parquet(
            large_payloads.selectExpr("page_id", "unhex(sha2(payload, 256)) AS content")
        )
        duplicate_hashes = materialize_as_parquet(
            aggregate(
                hashes, ["content"], "max(page_id) AS refers_to", "count(*) AS n"
            ).where("n > 1")
        )
        duplicate_pages = salted_join(
            hashes, duplicate_hashes, "content", "n", "page_id"
        )
        revisits = materialize_as_parquet(
            duplicate_pages.where("page_id <> refers_to").select("page_id", "refers_to")
        )
        records = payloads.join(
            broadcast_if_small(revisits, revisits.count()), "page_id", "left"
        ).selectExpr(
            "page_id",
            "make_valid_utf8(url) AS url",
            "IF(refers_to IS NULL, 'response', 'revisit') AS record_type",
            "refers_to",
            "sha1(payload) AS digest",
            "length(payload) AS n_bytes",
            "IF(refers_to IS NULL, payload, X'') AS payload",
        )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in split_batches(batches, "payload")
                for row in batch.to_pylist()
            )
            for first_row in rows:
                yield _write_file(itertools.chain([first_row], rows), folder, timestamp)

        records.mapInArrow(write_files, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
            (folder / "index").uri
        )
        return cls(pages.sparkSession, folder)

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            (self.folder / "index").uri
        )

    def with_originals(self, index_rows: DataFrame) -> DataFrame:
        """Return ``index_rows`` plus the index rows of the responses referenced by their revisit records."""
        page_ids = index_rows.selectExpr(
            "explode(array(page_id, refers_to)) AS page_id"
        ).distinct()
        return self.index.join(page_ids, "page_id", "left_semi")

    def read(self, index_rows: DataFrame) -> DataFrame:
        """Read the records referenced by ``index_rows``.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` (empty for revisits). The job fails
        if a record is corrupt or does not match its index entry.
        """
        folder = self.folder
        n_bytes = index_rows.selectExpr("sum(length)").first()[0] or 0
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism, math.ceil(n_bytes / TASK_BYTES)
        )
        byte_ranges = index_rows.select("page_id", "url", "file", "offset", "length")

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _read_ranges(
                (entry for batch in batches for entry in batch.to_pylist()), folder
            )

        sorted_ranges = byte_ranges.repartitionByRange(
            n_partitions, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return sorted_ranges.mapInArrow(read_records, from_arrow_schema(RECORD_SCHEMA))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute each record's payload size and SHA-1. Revisits take the values of their response in ``records``."""
    payload_stats = materialize_as_parquet(
        records.selectExpr(
            "page_id",
            "CAST(length(payload) AS bigint) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "refers_to",
        )
    )
    responses = payload_stats.where("record_type = 'response'")
    revisits = payload_stats.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    referenced_originals = materialize_as_parquet(
        aggregate(revisits, ["refers_to"], "count(*) AS n").join(originals, "refers_to")
    )
    return responses.unionByName(
        salted_join(revisits, referenced_originals, "refers_to", "n", "page_id").drop(
            "n"
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the records back, and return their payload sizes and digests."""
    archive = WarcArchive.write(
        load(spark, data_dir, "pages"), new_scratch_folder(spark, "archive")
    )
    return describe_payloads(archive.read(archive.index))
