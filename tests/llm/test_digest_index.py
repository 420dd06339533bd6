import re

from arborline.llm.digest_index import (
    EXACT_DUPLICATES_SQL,
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicates,
    compute_text_digests,
)
from tests.builders import rows_frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_duckdb_query,
    documents,
    with_conflicting_columns,
)


def test_exact_duplicates_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        exact_duplicates(spark, corpus_dir),
        run_duckdb_query(EXACT_DUPLICATES_SQL, corpus_dir),
    )


def test_reopened_index_drops_seen_digests_and_shuffles_only_new_batch(
    spark, tmp_path, capsys
):
    initial_index = DigestIndex.open(spark, tmp_path, buckets=3)
    initial_index.add(compute_text_digests(documents(spark, ["old", "older"])))
    initial_index.close()
    index = DigestIndex.open(spark, tmp_path, buckets=50)
    batch_df = compute_text_digests(
        documents(spark, ["o l d", "new", "n e w"], first_id=10)
    )

    index.unseen(batch_df).explain()
    index.add(batch_df)
    index.add(batch_df)

    assert sorted(row[:4] for row in index.decide(batch_df).collect()) == [
        (10, 0, 1, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
    ]
    assert (index.buckets, spark.table(index.table).count()) == (3, 3)
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan)
    assert "Exchange" not in plan[plan.rindex("+- Sort") :] and "Bucketed: true" in plan


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "lost"),
        (1, "twice"),
        (1, "twice"),
        (2, "a"),
        (2, "b"),
        (3, "b "),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(rows_frame(spark, rows, DOCUMENTS_SCHEMA))

    deduplicated_df = drop_exact_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, row.text, row.digest) for row in deduplicated_df.collect()
    ) == [(1, "twice", "mine"), (3, "b ", "mine"), (4, None, "mine")]


def test_persistent_index_drops_later_duplicates_even_if_higher_ranked(spark, tmp_path):
    def deduplicate_batch(texts, first_id):
        batch_df = documents(spark, texts, first_id)
        return sorted(
            row.doc_id for row in drop_exact_duplicates(batch_df, tmp_path).collect()
        )

    assert deduplicate_batch(["elm", "e lm"], first_id=50) == [51]
    assert (
        deduplicate_batch(["e l m\n", "oak"], first_id=60)
        == deduplicate_batch(["e l m\n", "oak"], first_id=60)
        == [61]
    )
    assert deduplicate_batch(["e lm", "oak"], first_id=1) == []


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert exact_duplicates(spark, empty_dir).isEmpty()
