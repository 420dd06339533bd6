"""Test byte-range CSV splitting against Python's csv reader. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from arborline.schemas import HERITAGE
from arborline.sources import csv_ranges
from arborline.sources.csv_exports import scan_records
from arborline.sources.files import list_landed_files
from arborline.sources.tables import read_csv_table
from tests.builders import make_csv_text, write_directory

# Raw CSV cell text. A reader starting mid-file could mistake several of these for records or a closing quote.
CELLS = [
    "",
    "plain",
    "é😀",
    '12" trunk',
    'a""b',
    '""',
    '""""',
    '"a,b"',
    '"two\nlines"',
    '"\n\n"',
    '"\r\n1,2\r\n"',
    '",""\n"","',
    '"ends with a comma,"',
    '"say ""hi""\n""\n"',
    '"' + "long line\n" * 30 + '"',
]


def make_random_csv(rng):
    lines = [
        ",".join(rng.choices(CELLS, k=rng.randint(1, 4)))
        for _ in range(rng.randint(1, 25))
    ]
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n\n", "\n\r\n"]) for line in lines
    )
    return rng.choice(["", "\ufeff", "\n\r\n"]) + rng.choice(
        [text, text.rstrip("\r\n")]
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 100, 10**6])
def test_records_and_record_numbers_are_independent_of_range_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(csv_ranges, "LOOK_AHEAD_BYTES", 5)
    monkeypatch.setattr(csv_ranges, "RECORDS_PER_BLOCK", 3)
    rng = random.Random(range_bytes)
    texts = [
        *(make_random_csv(rng) for _ in range(12)),
        "",
        "\ufeff",
        "\n\r\n",
        "x",
        '\ufeff"a\nb",c\n1,"never closed\n2',
    ]
    files = {f"{file_no} of 100%.csv": text for file_no, text in enumerate(texts)}

    records_df = scan_records(
        list_landed_files(spark, write_directory(tmp_path, files)), range_bytes
    )

    assert sorted(
        records_df.select("file_path", "record_no", "cells").collect()
    ) == sorted(
        (name, record_no, [cell.replace("never", '"never') for cell in cells])
        for name, text in files.items()
        for record_no, cells in enumerate(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        )
    )


def test_large_csv_is_split_across_partitions_with_rows_numbered_across_files(
    spark, tmp_path
):
    def make_heritage_text(tree_id):
        return f'"Tree {tree_id}"\n\n{tree_id + 1},"is" next' * (tree_id % 4)

    id_ranges = {
        "a.csv": range(1, 9),
        "b.csv": range(9, 4000),
        "c.csv": range(0),
        "d.csv": range(4000, 4020),
    }
    files = {
        name: make_csv_text(["tree_id", "text"], zip(ids, map(make_heritage_text, ids)))
        for name, ids in id_ranges.items()
    }
    write_directory(tmp_path, files | {"empty.csv": ""})

    heritage_df = read_csv_table(spark, tmp_path / "*.csv", HERITAGE, range_bytes=1000)

    assert sorted(heritage_df.collect()) == [
        (n, n, make_heritage_text(n) or None) for n in range(1, 4020)
    ]
    partition_ids_df = (
        heritage_df.where("tree_id BETWEEN 9 AND 3999")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() >= min(4, spark.sparkContext.defaultParallelism)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_directory(
        tmp_path, {"a.csv": "tree_id,text\n1,x\n", "b.csv": "text,tree_id\ny,2\n"}
    )
    with pytest.raises(Exception, match="b.csv has another header"):
        read_csv_table(spark, tmp_path / "*.csv", HERITAGE)
