"""Tests for sink output after reruns and failures."""

import contextlib
import gzip
import json
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from arborline.operators.keyed import aggregate
from arborline.sinks.files import write_files
from arborline.sinks.json_arrays import (
    with_constant_path,
    write_json_arrays,
    write_single_json_array,
)
from arborline.sinks.merge_table import PARTS_PER_COMPACTION, MergeTable
from arborline.sinks.tables import read_output, write_table
from arborline.sinks.versions import read_pointer
from arborline.storage import AtomicFileWriter, Location
from tests.builders import read_directory, rows_frame


def files(spark, contents):
    return rows_frame(spark, contents.items(), "path string, content binary")


@pytest.fixture
def folders(spark, tmp_path):
    return Location.of(tmp_path / "out"), Location.of(tmp_path / "staging")


def test_location_resolution_matches_spark(spark):
    assert Location.of("file:/a/b/").uri == Location.of("/a/b").uri == "file:///a/b"
    assert Location.of("here").path == str(Path.cwd() / "here")
    assert (Location.of("hdfs://host:8020/a") / "b").path == "/a/b"


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    write_table(spark.range(5), tmp_path)
    write_table(spark.range(2), tmp_path)
    with pytest.raises(PySparkException):
        write_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
            tmp_path,
        )

    assert sorted(read_output(spark, tmp_path).collect()) == [(0,), (1,)]


def test_partial_write_is_never_committed(folders):
    def failing_stream():
        yield b"half"
        raise OSError("lost")

    AtomicFileWriter(*folders).put("a/file", b"whole")
    with pytest.raises(OSError):
        AtomicFileWriter(*folders).put("a/file", failing_stream())

    assert read_directory(folders[0].path) == {"a/file": b"whole"}


@pytest.mark.parametrize("name", ["../up", "/rooted", "a//b", "a/./b", ""])
def test_rejects_path_traversal_and_malformed_names(folders, name):
    with pytest.raises(ValueError):
        AtomicFileWriter(*folders).put(name, b"")


def test_unwritable_paths_are_returned_without_blocking_other_files(spark, folders):
    contents = {
        "a": b"1",
        "a/below": b"2",
        "x" * 300: b"3",
        "nul\0": b"4",
        "é?v=1.gz": b"",
    }

    rejected = dict(write_files(files(spark, contents), *folders).collect())

    assert read_directory(folders[0].path) == {"a": b"1", "é?v=1.gz": b""}
    assert rejected.keys() == {"a/below", "x" * 300, "nul\0"}
    assert "folder" in rejected["a/below"] and "too long" in rejected["x" * 300]


def test_task_retries_leave_no_partial_or_duplicate_output(spark, folders, configure):
    def fail_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        yield from batches

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    df = (
        spark.range(0, 90, numPartitions=3)
        .mapInArrow(fail_first_attempt, "id bigint")
        .selectExpr("string(id) AS entry")
    )

    write_files(
        df.selectExpr(
            "concat('each/', entry) AS path",
            "binary(concat('[', entry, ']')) AS content",
        ),
        *folders,
    )
    write_json_arrays(with_constant_path(df, "parts"), *folders)
    write_single_json_array(df, folders[0], "one/all.json", folders[1])

    for name in ("each", "parts", "one"):
        arrays = map(json.loads, read_directory((folders[0] / name).path).values())
        assert sorted(entry for array in arrays for entry in array) == list(range(90))


@pytest.mark.parametrize("size", [0, 300_000])
def test_multiple_partitions_are_written_as_single_gzip_member(spark, folders, size):
    entries_df = spark.range(0, size, numPartitions=2).selectExpr("string(id) AS entry")

    write_single_json_array(
        entries_df, folders[0], "all.json", folders[1], {"Content-Encoding": "gzip"}
    )

    compressed = read_directory(folders[0].path)["all.json"]
    assert zlib.decompress(compressed, wbits=31) == gzip.decompress(compressed)
    assert sorted(json.loads(gzip.decompress(compressed))) == list(range(size))


def test_merge_table_skips_replayed_batches_and_compacts(spark, tmp_path):
    table = MergeTable(
        spark, tmp_path, lambda df: aggregate(df, ["key"], "sum(n) AS n")
    )
    n_batches = PARTS_PER_COMPACTION + 2

    for batch_id in sorted([*range(n_batches)] * 2):
        table.merge(spark.sql(f"SELECT {batch_id % 2} AS key, 1L AS n"), batch_id)

    assert sorted(table.read().collect()) == [(0, n_batches // 2), (1, n_batches // 2)]
    assert table.read_last_batch().collect() == [(1, 1)]
    assert len(read_pointer(tmp_path)["parts"]) == 3
