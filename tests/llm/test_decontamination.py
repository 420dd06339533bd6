import re
from collections import Counter

import pyarrow.parquet as pq

from arborline.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
    find_contamination,
)
from arborline.llm.phrase_index import PhraseIndex
from tests.builders import rows_frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_duckdb_query,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def test_contamination_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, capsys
):
    result_df = benchmark_contamination(spark, corpus_dir)

    assert_same_rows(
        result_df.drop("n_near_items"),
        run_duckdb_query(BENCHMARK_CONTAMINATION_SQL, corpus_dir),
    )
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_proximity_search_matches_brute_force_without_broadcast_joins(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("arborline.llm.joins.BROADCAST_ROWS", 0)
    monkeypatch.setattr("arborline.llm.phrase_index.PUSHED_KEYS", 3)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [make_random_text(seed, 60, vocabulary=9).split() for seed in range(20)]
    phrases = [
        make_random_text(100 + seed, 1 + seed % 5, vocabulary=10).split()
        for seed in range(15)
    ]
    term_counts, expected = Counter(word for words in texts for word in words), []
    for phrase_id, terms in enumerate(phrases):
        rarest_offset = min(
            range(len(terms)), key=lambda offset: term_counts[terms[offset]]
        )
        for doc_id, words in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(words)
                if word == terms[rarest_offset]
            ):
                distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(words)
                            if word == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(terms)
                )
                expected += [(phrase_id, doc_id, start, len(terms), distance)] * (
                    distance <= 2
                )
    PhraseIndex.build(
        documents(spark, [" ".join(words) for words in texts]), tmp_path / "index"
    )

    index = PhraseIndex.open(spark, tmp_path / "index")
    matches_df = index.find(
        rows_frame(spark, enumerate(phrases), "phrase_id bigint, terms array<string>"),
        slack=2,
    )

    assert sorted(matches_df.collect()) == sorted(expected)
    assert {row[-1] for row in expected} == {0, 1, 2}
    keys_per_file = [
        pq.read_table(path)["term_key"].to_pylist()
        for path in tmp_path.glob("index/postings/*.parquet")
    ]
    assert (
        all(keys == sorted(keys) for keys in keys_per_file)
        and sum(map(len, keys_per_file)) == 20 * 61
    )


def test_handles_null_and_duplicate_ids_in_both_inputs(spark):
    docs_df = rows_frame(
        spark,
        [(None, "a b"), (1, "x a b"), (1, "x a b"), (2, "c d"), (3, "a very b")],
        DOCUMENTS_SCHEMA,
    )
    items_df = rows_frame(
        spark, [(7, "a b"), (7, "A, B"), (None, "c d")], "item_id bigint, text string"
    )

    result_df = find_contamination(
        with_conflicting_columns(docs_df), with_conflicting_columns(items_df), slack=1
    )

    assert sorted(result_df.collect()) == [
        (1, 3, 2, ["7"], True, 1),
        (2, 2, 2, [], True, 0),
        (3, 3, 0, [], False, 1),
    ]


def test_search_scans_postings_twice_with_term_filter_pushdown(
    spark, tmp_path, monkeypatch, capsys
):
    index = PhraseIndex.build(documents(spark, ["an old elm tree", "an elm"]), tmp_path)
    original_lists = PhraseIndex.lists
    monkeypatch.setattr(
        PhraseIndex,
        "lists",
        lambda *args: (postings_df := original_lists(*args)).explain("formatted")
        or postings_df,
    )

    matches_df = index.find(
        rows_frame(
            spark,
            [(1, ["old", "elm", "tree"])],
            "phrase_id bigint, terms array<string>",
        )
    )

    pushed_keys = re.findall(
        r"PushedFilters: \[In\(term_key, \[(.*)\]\)", capsys.readouterr().out
    )
    assert matches_df.collect() == [(1, 0, 1, 3, 0)] and [
        len(keys.split(",")) for keys in pushed_keys
    ] == [2, 3]


def test_empty_input_returns_no_matches(spark, empty_dir):
    assert benchmark_contamination(spark, empty_dir).isEmpty()
