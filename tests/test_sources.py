"""Tests for reading input files and fetching from a flaky service. The service is stubbed, so no network is used."""

import io
import re
import uuid

import pytest

from arborline.schemas import HERITAGE
from arborline.sources import json_stream
from arborline.sources.paged_csv import DownloadError, download_pages
from arborline.sources.tables import read_csv, read_input
from tests.builders import make_csv_text, rows_frame, write_directory


def test_csv_input_is_cast_to_schema_and_preserves_text(spark, tmp_path):
    heritage_text = '"Known as "Old Tom," it leans.\n\nIt is tall. "'
    csv_text = make_csv_text(
        ["text", "tree_id", "a.note"], [[heritage_text, " 7 ", "x"], ["", "junk", ""]]
    )
    write_directory(tmp_path, {"register.csv": csv_text.encode("utf-8-sig") + b"\n"})

    df = read_input(spark, tmp_path / "register.csv", HERITAGE)

    assert df.columns == ["row_no", "heritage_text", "tree_id", "a.note"]
    assert sorted(df.collect()) == [(1, heritage_text, 7, "x"), (2, None, None, None)]


def test_row_numbers_follow_file_order_when_files_are_split(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    ids_by_file = {
        "a.csv": range(1, 20),
        "b.csv": range(20, 1500),
        "c.csv": range(1500, 1530),
    }
    write_directory(
        tmp_path,
        {
            name: make_csv_text(["tree_id"], zip(ids))
            for name, ids in ids_by_file.items()
        },
    )

    df = read_input(spark, tmp_path / "*.csv", HERITAGE, multi_line=False)

    assert sorted(df.collect()) == [(n, n) for n in range(1, 1530)]


def test_read_csv_infers_types_when_enabled(spark, tmp_path):
    write_directory(tmp_path, {"plain.csv": "a,b,c\n1,2.5,x\n"})
    assert read_csv(spark, tmp_path, infer_types=True).collect() == [(1, 2.5, "x")]


@pytest.mark.parametrize("chunk_chars", [1, 7, 1000])
def test_json_array_parsing_is_independent_of_chunk_boundaries(
    monkeypatch, chunk_chars
):
    monkeypatch.setattr(json_stream, "CHUNK_CHARS", chunk_chars)
    features = [
        '{"a": "]}\\" \\u00e9, and a long way to go", "b": 0.00010}',
        "123456.5e+10",
        "null",
        "[[], {}]",
    ]
    text = f' {{"crs": {{"features": [1]}}, "features" : [\n{" , ".join(features)} ], "n": 12}}'

    assert (
        list(json_stream.iter_array_elements(io.StringIO(text), "features")) == features
    )
    for malformed in [
        text + "}",
        text.replace("null", "nul"),
        *(text[:end] for end in range(len(text))),
    ]:
        with pytest.raises(ValueError):
            list(json_stream.iter_array_elements(io.StringIO(malformed), "features"))


# Truncation points for a page with header "id,name" and lines like "10,tree": after the header, after a complete
# record, mid-record, and in the last field of the final record or of a full page (also after a quoted line break).
@pytest.mark.parametrize(
    ("offset", "n_bytes", "name"),
    [
        *(
            (*truncation, "tree")
            for truncation in [(5, 8), (5, 24), (5, 26), (10, 16), (10, 22), (5, 45)]
        ),
        (5, 50, '"a\nb"'),
    ],
)
def test_truncated_page_is_retried_and_never_stored(
    spark, tmp_path, offset, n_bytes, name
):
    lines = [f"{record_id},{name}\n" for record_id in range(10, 22)]

    def download(n_truncations):
        def fetcher(keys):
            responses = []
            for (url,) in keys.collect():
                limit, start = map(int, re.findall(r"=(\d+)", url))
                body = "".join(["id,name\n", *lines[start : start + limit]]).encode()
                is_target_page = (limit, start) == (5, offset)
                responses.append(
                    (
                        url,
                        200,
                        (
                            body[:n_bytes]
                            if is_target_page and next(truncations, False)
                            else body
                        ),
                    )
                )
            return rows_frame(
                spark, responses, "key string, http_status int, body binary"
            )

        truncations = iter([True] * n_truncations)
        return download_pages(
            spark,
            "https://portal.example/all.csv",
            fetcher,
            tmp_path,
            "id",
            page_size=5,
        )

    with pytest.raises(DownloadError, match=f"offset={offset}"):
        download(n_truncations=99)
    pages = sorted(download(n_truncations=1).collect())

    assert [page.page_text for page in pages] == [
        "".join(["id,name\n", *lines[start : start + 5]]) for start in (0, 5, 10)
    ]
