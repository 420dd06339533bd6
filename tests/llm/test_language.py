import math
import re
from collections import Counter

import pytest

from arborline.llm import language
from arborline.llm.language import LanguageModel, document_languages
from tests.builders import rows_frame
from tests.comparing import assert_same_rows, rows_of, read_table_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, copy_with_modified_holdout


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(corpus_dir, "documents")
    }

    predictions = rows_of(document_languages(spark, corpus_dir))

    assert sorted(row["doc_id"] for row in predictions) == sorted(docs_by_id)
    is_correct = [
        row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"] and row["doc_id"] < 9000
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
    for row in predictions:
        has_letter = any(
            char.isalpha() for char in docs_by_id[row["doc_id"]]["text"] or ""
        )
        assert (
            0.25 <= row["score"] <= 1
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )


def _count_ngrams(text):
    normalized = re.sub(r"[\W\d_]", " ", f" {text.lower()} ")
    return Counter(
        ngram
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
        if (ngram := normalized[i : i + n]).strip()
    )


def test_scores_match_unhashed_naive_bayes_across_window_boundaries(spark, monkeypatch):
    monkeypatch.setattr(language, "WINDOW_CHARS", 7)
    train_rows = [
        ("xx", "Abba, bab!"),
        ("xx", "Abba, bab!"),
        ("yy", "été bé-bé"),
        ("yy", None),
        (None, "zzz"),
    ]
    counts = {
        label: sum(
            (
                _count_ngrams(text)
                for lang, text in train_rows
                if lang == label and text
            ),
            Counter(),
        )
        for label in ("xx", "yy")
    }
    vocabulary = counts["xx"] + counts["yy"]
    texts = ["b", "ab É", "té\0ba", "q"]
    model = LanguageModel.fit(
        rows_frame(
            spark, [(None, text, lang) for lang, text in train_rows], DOCUMENTS_SCHEMA
        )
    )

    for row in model.predict(documents(spark, texts)).collect():
        class_scores = {
            label: prior
            * math.prod(
                (
                    (counts[label][ngram] + 0.1)
                    / (counts[label].total() + 0.1 * len(vocabulary))
                )
                ** n
                for ngram, n in _count_ngrams(texts[row.doc_id]).items()
                if ngram in vocabulary
            )
            for label, prior in (("xx", 2), ("yy", 1))
        }
        assert row[1:] == (
            max(class_scores, key=class_scores.get),
            pytest.approx(
                max(class_scores.values()) / sum(class_scores.values()), rel=1e-4
            ),
        )


def test_handles_empty_input_and_unlabelled_training_data(spark, empty_dir):
    docs_df = documents(spark, ["word"])

    assert document_languages(spark, empty_dir).collect() == []
    assert LanguageModel.fit(docs_df).predict(docs_df).collect() == [(0, "und", 0.0)]


def test_breaks_ties_by_language_sort_order(spark):
    model = LanguageModel.fit(
        rows_frame(spark, [(1, "same", "yy"), (2, "same", "xx")], DOCUMENTS_SCHEMA)
    )
    assert model.predict(documents(spark, ["same"])).collect() == [(0, "xx", 0.5)]


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    mislabelled_dir = copy_with_modified_holdout(
        corpus_dir, tmp_path, "documents", lambda row: {"lang": "zz"}
    )
    assert_same_rows(
        document_languages(spark, mislabelled_dir),
        rows_of(document_languages(spark, corpus_dir)),
    )
