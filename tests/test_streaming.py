"""Tests for streaming jobs with mid-batch failures, out-of-order updates and duplicate delivery."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arborline import cli
from arborline.plans.spatial.schedules import load_layers
from arborline.schemas import SPECIES, UPDATES
from arborline.sinks.merge_table import MergeTable
from arborline.sources.tables import load
from arborline.streaming.activity import CrewVisits, DistrictActivity
from arborline.streaming.alerts import SpeciesAlerts
from arborline.streaming.enrichment import SpatialEnrichment
from arborline.streaming.job import read_update_stream
from arborline.streaming.replay import replay_updates
from arborline.streaming.upserts import ExportIngest, InventoryUpsert
from arborline.streaming.vacancies import SiteVacancies
from tests.awkward import START_TIME
from tests.builders import make_table_df, make_table_csv, write_directory
from tests.comparing import assert_same_rows, run_reference_sql, read_table_rows


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on two batches, injecting a failure after the second batch's first merge, then restart it."""
    schema = pq.read_schema(f"{awkward_dir}/tree_updates.parquet")
    input_dir = tmp_path / "inbox"
    original_merge = MergeTable.merge
    input_dir.mkdir()

    def merge_and_fail(*args):
        original_merge(*args)
        raise InterruptedError

    def run(job, first_batch, second_batch):
        pq.write_table(
            pa.Table.from_pylist(first_batch, schema), input_dir / "1.parquet"
        )
        job.drain(read_update_stream(spark, input_dir))
        pq.write_table(
            pa.Table.from_pylist(second_batch, schema), input_dir / "2.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(MergeTable, "merge", merge_and_fail)
            job.drain(read_update_stream(spark, input_dir))
        job.drain(read_update_stream(spark, input_dir))
        return job.result()

    return run


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (InventoryUpsert, "latest_updates"),
        (SpeciesAlerts, "species_alerts"),
        (SpatialEnrichment, "update_schedules"),
        (DistrictActivity, "district_activity"),
        (CrewVisits, "crew_visits"),
        (SiteVacancies, "site_vacancies"),
    ],
)
def test_out_of_order_updates_match_batch_result(
    spark, awkward_dir, tmp_path, run_with_a_stop, job_type, statement
):
    updates = read_table_rows(awkward_dir, "tree_updates")
    random.Random(0).shuffle(updates)
    extra_args = {
        SpeciesAlerts: [load(spark, awkward_dir, SPECIES)],
        SpatialEnrichment: [load_layers(spark, awkward_dir)],
    }
    job = job_type(spark, tmp_path / "out", *extra_args.get(job_type, []))

    result_df = run_with_a_stop(job, updates[:350], updates[250:])

    assert_same_rows(result_df, run_reference_sql(awkward_dir, statement))


def test_backfilled_updates_are_counted_or_quarantined(
    spark, awkward_dir, tmp_path, run_with_a_stop
):
    updates = read_table_rows(awkward_dir, "tree_updates")
    job = DistrictActivity(spark, tmp_path / "out")
    older_updates = [
        update
        for update in updates
        if update["received_at"] < START_TIME + timedelta(days=2)
    ]
    newer_updates = [
        update
        for update in updates
        if update["received_at"] > START_TIME - timedelta(days=20)
    ]

    counts_df = run_with_a_stop(job, newer_updates, older_updates)

    assert_same_rows(counts_df, run_reference_sql(awkward_dir, "district_activity"))
    n_counted = sum(row.n_updates for row in counts_df.collect())
    assert n_counted + job.set_aside.read().count() == len(
        {update["update_id"] for update in updates}
    )


def test_counts_updates_with_unix_epoch_timestamps(spark, tmp_path):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    updates_df = make_table_df(
        spark,
        UPDATES,
        {
            "received_at": epoch,
            "modified_at": epoch,
            "district": 1,
            "is_deleted": False,
        },
    )

    counts_df = replay_updates(DistrictActivity(spark, tmp_path), updates_df, batches=1)

    assert counts_df.collect() == [(1, epoch.date(), 1, 0, 0)]


def test_journal_files_have_min_max_statistics_for_received_at(spark, tmp_path):
    updates_df = make_table_df(
        spark,
        UPDATES,
        {
            "received_at": START_TIME,
            "modified_at": START_TIME,
            "district": 1,
            "is_deleted": False,
        },
    )
    job = CrewVisits(spark, tmp_path)

    replay_updates(job, updates_df, batches=1)

    (path,) = tmp_path.glob("journal/*/*.parquet")
    column_metadata = (
        pq.read_metadata(path)
        .row_group(0)
        .column(job.journal.read().columns.index("received_at"))
    )
    assert (
        column_metadata.statistics.min == column_metadata.statistics.max == START_TIME
    )


def test_ingests_landing_directory_incrementally(spark, tmp_path):
    command = [
        "stream",
        "exports",
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    job = ExportIngest(spark, tmp_path / "out")
    assert job.result().isEmpty()

    initial_files = {
        "a@200_1.csv": make_table_csv([{"tree_id": 1, "street": "NEW"}]),
        "bad.csv": "?",
    }
    write_directory(tmp_path / "in/inventory", initial_files)
    cli.main(command)
    late_csv = make_table_csv([{"tree_id": 1, "street": "OLD"}, {"tree_id": 2}])
    write_directory(
        tmp_path / "in/inventory", {"a@100_2.csv": late_csv, "b.csv.tmp": late_csv}
    )
    cli.main(command)
    cli.main(command)

    assert sorted(job.result().select("tree_id", "street", "n_records").collect()) == [
        (1, "NEW", 2),
        (2, None, 1),
    ]
    assert job.quarantine.read().select("file_path").collect() == [
        ("inventory/bad.csv",)
    ]


def test_reingests_overwritten_file(spark, tmp_path):
    job = ExportIngest(spark, tmp_path / "out")
    for street in ("OLD", "NEWER"):
        write_directory(
            tmp_path / "in/inventory",
            {"a.csv": make_table_csv([{"tree_id": 1, "street": street}])},
        )
        job.drain(job.take_in(tmp_path / "in"))

    assert job.result().select("street", "n_records").collect() == [("NEWER", 2)]


@pytest.mark.parametrize(
    ("job_type", "figure", "expected"),
    [
        (SpeciesAlerts, "max(n_trees)", 5),
        (CrewVisits, "count(*)", 4),
        (SiteVacancies, "sum(days_empty)", 5 * 2 * 30),
    ],
)
def test_batch_skips_data_written_by_earlier_batches(
    spark, tmp_path, job_type, figure, expected
):
    """Zero out the data pages of all output files between batches, so only the Parquet footer statistics are readable."""
    job = job_type(
        spark,
        tmp_path / "out",
        *[make_table_df(spark, SPECIES)] * (job_type is SpeciesAlerts),
    )
    original_contents = {}
    for month in range(4):
        timestamp = START_TIME + timedelta(days=30 * month)
        botanical_name = ["Stump", "Elm"][month % 2]
        base_update = {
            "received_at": timestamp,
            "modified_at": timestamp,
            "name_botanical": botanical_name,
            "district": 1,
            "is_deleted": False,
        }
        updates_df = make_table_df(
            spark,
            UPDATES,
            *(
                {**base_update, "update_id": 9 * month + n, "tree_id": n}
                for n in range(5)
            ),
        )
        updates_df.write.parquet(str(tmp_path / "inbox"), mode="append")
        job.drain(read_update_stream(spark, tmp_path / "inbox"))
        for path in set(tmp_path.glob("out/*/*/*.parquet")) - original_contents.keys():
            content = original_contents[path] = path.read_bytes()
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            path.write_bytes(footer.rjust(len(content), b"\0"))
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert job.result().selectExpr(figure).first()[0] == expected


def test_processes_backlog_in_size_limited_batches(spark, tiny_dir, tmp_path):
    load(spark, tiny_dir, UPDATES).repartition(3).write.parquet(str(tmp_path / "inbox"))
    job = InventoryUpsert(spark, tmp_path / "out")

    job.drain(read_update_stream(spark, tmp_path / "inbox", batch_bytes=1))

    assert job.trees.last_batch == 2
    assert_same_rows(job.result(), run_reference_sql(tiny_dir, "latest_updates"))
