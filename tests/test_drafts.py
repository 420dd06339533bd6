"""Test draft batches, which are staged in a RevisableTable and become visible only on commit."""

import pytest

from arborline.sinks.merge_table import PARTS_PER_COMPACTION, RevisableTable
from arborline.sinks.versions import read_pointer


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id int, name string").coalesce(1)


def listed(df):
    return sorted(df.collect(), key=str)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = RevisableTable(spark, tmp_path, ["id"])
    seeded_table.revise(rows(spark, (1, "Ash"), (2, "Elm"), (None, "Oak")), None, 0)
    return seeded_table


def test_draft_with_null_and_duplicate_keys_is_visible_only_after_commit(spark, table):
    table.draft().upsert(rows(spark, (9, "Abandoned")))
    draft = table.draft()
    deleted_df = draft.withdraw(rows(spark, (2, "Elm"), (2, "Elm"), (None, "Oak")))
    upserted_df = draft.upsert(rows(spark, (3, None), (3, None), (None, "Yew")))

    assert listed(deleted_df) == [(2, "Elm"), (2, "Elm"), (None, "Oak")]
    assert listed(upserted_df) == [(3, None), (3, None), (None, "Yew")]
    with pytest.raises(ValueError, match="batch 1"):
        table.revise(draft, None, 2)
    assert listed(table.read()) == [(1, "Ash"), (2, "Elm"), (None, "Oak")]

    table.revise(draft, None, 1)
    assert listed(table.read()) == [(1, "Ash"), (3, None), (None, "Yew")]


def test_empty_drafts_leave_rows_unchanged_and_are_compacted(spark, table, tmp_path):
    for batch_id in range(1, PARTS_PER_COMPACTION + 1):
        draft = table.draft()
        assert draft.withdraw(rows(spark).limit(0)).isEmpty()
        table.revise(draft, None, batch_id)
        table.revise(draft, None, batch_id)

    assert [part["level"] for part in read_pointer(tmp_path)["parts"]] == [1, 0]
    assert listed(table.read()) == [(1, "Ash"), (2, "Elm"), (None, "Oak")]
