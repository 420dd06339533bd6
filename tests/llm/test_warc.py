import gzip
import re

import pytest
from pyspark.errors import PythonException

from arborline.llm import warc
from arborline.llm.tables import load
from arborline.llm.warc import (
    ARCHIVED_PAGES_SQL,
    WarcArchive,
    archived_pages,
    coalesce_ranges,
)
from tests.builders import read_directory, rows_frame
from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import PAGES_SCHEMA, run_duckdb_query, with_conflicting_columns


def test_archived_pages_match_reference_sql(spark, corpus_dir, empty_dir):
    assert_same_rows(
        archived_pages(spark, corpus_dir),
        run_duckdb_query(ARCHIVED_PAGES_SQL, corpus_dir),
    )
    assert archived_pages(spark, empty_dir).collect() == []


def test_writes_valid_warc_files_and_selected_pages_round_trip(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_RECORDS", 10)
    pages = {row["page_id"]: row for row in read_table_rows(corpus_dir, "pages")}

    archive = WarcArchive.write(load(spark, corpus_dir, "pages"), tmp_path)

    files = read_directory(tmp_path / "records")
    headers = []
    for remaining in map(gzip.decompress, files.values()):
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode("ascii")))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                raw_header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert (
        len(headers_by_id) == len(pages) + len(files) and len(files) >= len(pages) / 10
    )
    assert not any("Injected" in fields for fields in headers)
    originals = [
        headers_by_id[fields["WARC-Refers-To"]]
        for fields in headers
        if "WARC-Profile" in fields
    ]
    assert [fields["WARC-Type"] for fields in originals] == ["response"] * 129

    records = {
        row.page_id: row
        for row in archive.read(
            archive.with_originals(archive.index.where("page_id % 2 = 1"))
        ).collect()
    }
    assert len(records) <= len(pages) / 2 + 2
    for page_id in (page_id for page_id in pages if page_id % 2):
        payload = records[records[page_id].refers_to or page_id].payload
        assert (records[page_id].url, payload.decode()) == (
            pages[page_id]["url"],
            pages[page_id]["html"] or "",
        )


def test_coalesces_only_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": length}
        for offset, length in [(0, 5), (5, 5), (12, 5), (17, 5), (50, 99), (149, 1)]
    ]
    groups = coalesce_ranges(entries, gap_bytes=2, read_bytes=20)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 5, 12],
        [17],
        [50],
        [149],
    ]


def test_write_deduplicates_page_ids_and_read_rejects_mismatched_index(spark, tmp_path):
    pages = rows_frame(
        spark, [(1, "u", "a"), (1, "u", "b"), (None, "u", "c")], PAGES_SCHEMA
    )

    archive = WarcArchive.write(with_conflicting_columns(pages), tmp_path)

    assert archive.read(archive.index).collect() == [(1, "u", "response", None, b"b")]
    with pytest.raises(PythonException, match="does not hold page 2"):
        archive.read(
            archive.index.drop("page_id").selectExpr("*", "2L AS page_id")
        ).collect()
