"""Tests for the scratch space used by a job that writes one file per tree."""

from pathlib import Path
from arborline.plans.release.site import tree_detail_documents
from arborline.scratch import new_scratch_folder


def track_scratch_usage(spark):
    """Return a function that reports the size in bytes of checkpoints and scratch tables created after this call."""
    scratch_root = Path(new_scratch_folder(spark, "any").path).parent
    existing_paths = set(scratch_root.iterdir())

    def get_added_bytes():
        new_dirs = {
            *scratch_root.glob("rdd-*"),
            *scratch_root.glob("table-*"),
        } - existing_paths
        return sum(
            file.stat().st_size
            for directory in new_dirs
            for file in directory.rglob("part-*")
        )

    return get_added_bytes


def test_scratch_usage_is_much_smaller_than_total_document_size(spark, small_dir):
    get_added_bytes = track_scratch_usage(spark)

    documents_df = tree_detail_documents(spark, small_dir)

    assert (
        0
        < get_added_bytes()
        < documents_df.selectExpr("sum(octet_length(document))").first()[0] / 8
    )
