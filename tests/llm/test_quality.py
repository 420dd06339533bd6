import zlib

import numpy as np
import pyarrow as pa
import pytest

from arborline.llm.quality import (
    NUM_NEIGHBOURS,
    VOTE_WEIGHT_EXPONENT,
    NeighbourClassifier,
    quality_scores,
    extract_term_lists,
    weighted_votes,
)
from tests.builders import rows_frame
from tests.comparing import assert_same_rows, rows_of, read_table_rows
from tests.llm.corpus import documents, make_random_text, copy_with_modified_holdout

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_holdout_predictions_meet_minimum_recall(spark, small_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_dir, "labels")
    }

    rows = rows_of(quality_scores(spark, small_dir))

    assert len(rows) == len(read_table_rows(small_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_weighted_votes_match_full_sort_reference():
    rng = np.random.default_rng(0)
    cosines = rng.uniform(-1, 1, (30, 50))
    labels = rng.integers(0, 2, 50).astype(float)
    nearest = np.argsort(-cosines)[:, :5]

    expected = np.average(
        labels[nearest],
        axis=1,
        weights=np.take_along_axis(cosines, nearest, axis=1) ** VOTE_WEIGHT_EXPONENT,
    )

    assert weighted_votes(cosines, labels, 5) == pytest.approx(expected)
    tied_and_dissimilar = np.array([[0.5, 0.5, 0.1], [0.0, -0.3, -1.0]])
    assert weighted_votes(
        tied_and_dissimilar, np.array([1.0, 0.0, 0.0]), 1
    ) == pytest.approx([1 / 2, 1 / 3])


def test_edge_case_texts_and_labels_get_valid_scores(spark):
    good_text = "A calm and plain sentence, much like any other."
    spam_text = "BUY!! NOW!! BUY!! NOW!!"
    docs = documents(
        spark,
        [
            good_text,
            spam_text,
            None,
            "",
            " \n",
            "中文",
            f"{good_text} {make_random_text(0, 300_000)}",
            good_text,
            spam_text,
        ],
    )
    labels = rows_frame(
        spark,
        [(0, 1), (0, 1), (1, 0), (2, 1), (5, None), (None, 0), (99, 0)],
        LABELS_SCHEMA,
    )

    scores = dict(NeighbourClassifier.fit(docs, labels).score(docs).collect())
    untrained_scores = dict(
        NeighbourClassifier.fit(docs, labels.limit(0)).score(docs).collect()
    )

    assert scores[0] == scores[7] > 0.7 > scores[1] == scores[8]
    assert [scores[n] for n in (2, 3, 4)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert untrained_scores == {n: n not in (2, 3, 4) for n in range(9)}


def test_fit_respects_max_examples(spark):
    docs = documents(spark, [make_random_text(n, 20) for n in range(50)])
    model = NeighbourClassifier.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"), max_examples=12
    )
    assert len(model.examples) == len(model.labels) == 12


def test_scores_match_dense_term_matrix_reference(spark, tiny_dir):
    texts = list(
        dict.fromkeys(row["text"] for row in read_table_rows(tiny_dir, "documents"))
    )
    docs = documents(spark, texts)
    labels = np.arange(150) % 3 > 0
    labels_df = rows_frame(spark, enumerate(labels.astype(int).tolist()), LABELS_SCHEMA)

    model = NeighbourClassifier.fit(
        docs, labels_df, dimensions=12, own_columns=30, shared_columns=20
    )

    vocabulary = model.vocabulary.tolist()
    counts = np.zeros((len(texts), 50))
    for row, text in enumerate(texts):
        for term, count in zip(
            *(lists[0].as_py() for lists in extract_term_lists(pa.array([text])))
        ):
            counts[
                row, vocabulary.index(term) if term in vocabulary else 30 + term % 20
            ] += count
    tfidf = np.sqrt(counts) * np.log1p(150 / (counts[:150] > 0).sum(axis=0))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    latent = tfidf @ np.linalg.svd(tfidf[:150])[2][:12].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    expected = []
    for doc_id, cosines in enumerate(latent @ latent[:150].T):
        nearest = np.argsort(-cosines)[:NUM_NEIGHBOURS]
        expected.append(
            {
                "doc_id": doc_id,
                "score": np.average(
                    labels[nearest], weights=cosines[nearest] ** VOTE_WEIGHT_EXPONENT
                ),
            }
        )
    assert_same_rows(model.score(docs), expected, 1e-4)


def test_holdout_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    def flip_label(label):
        return {"quality": int(not label["quality"])}

    flipped_dir = copy_with_modified_holdout(corpus_dir, tmp_path, "labels", flip_label)
    assert_same_rows(
        quality_scores(spark, flipped_dir), rows_of(quality_scores(spark, corpus_dir))
    )


def test_empty_table_returns_no_scores(spark, empty_dir):
    assert quality_scores(spark, empty_dir).isEmpty()
