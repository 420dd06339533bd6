"""A k-nearest-neighbour document quality classifier in a latent semantic (LSA) space.

A text's *terms* are its words, word shapes (``Hello,`` becomes ``Aa,``), shape bigrams, and markers for new or repeated
words. No term is discarded: the most frequent form the vocabulary and get a column each, and the rest are hashed into a
few out-of-vocabulary buckets. The TF-IDF weights are projected onto the leading singular vectors of the labelled
examples. The example vectors are broadcast, and documents are compared with all of them by exact cosine similarity, one
block of documents at a time. Scoring needs no shuffle.

Texts are never truncated. Every row is scored, including rows with a null or duplicate id, and identical texts get
identical scores. Empty input yields no scores, and extra columns are ignored or passed through.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.llm.arrays import (
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    split_batches,
    split_words,
)
from arborline.llm.joins import exclude_doc_ids
from arborline.llm.tables import (
    HOLDOUT_CONDITION,
    load,
    repartition_small_scan,
    deduplicate_by_id,
)
from arborline.operators.keyed import aggregate
from arborline.scratch import materialize_as_parquet

MAX_EXAMPLES = 10_000
VOCABULARY_SIZE = 1024
NUM_OOV_BUCKETS = 256
DIMENSIONS = 48
NUM_NEIGHBOURS = 9
# Votes are weighted by cosine similarity to this power, so that distant neighbours do not outvote a rare kind of text.
VOTE_WEIGHT_EXPONENT = 8
ACCEPT_THRESHOLD = 0.7
BLOCK_DOCS = 128
NEW_WORD, SEEN_WORD, SAME_WORD, SEEN_PAIR = np.arange(4, dtype=np.uint64)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing every run of capitals, other letters or digits to one class character."""
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    chars = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "U1"
    )
    class_masks = [
        np.strings.isupper(chars),
        np.strings.isalpha(chars),
        np.strings.isdigit(chars),
    ]
    char_classes = (
        np.select(class_masks, ["A", "a", "0"], chars).view(np.uint32).astype(np.uint64)
    )
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[starts] = True
    run_ids = np.cumsum(is_run_start)
    run_positions = (run_ids - np.repeat(run_ids[starts], lengths) + 1).astype(
        np.uint64
    )
    return np.add.reduceat(
        splitmix64(char_classes | run_positions << np.uint64(32)) * is_run_start, starts
    )


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse term count matrix in coordinate (COO) format: text indices, term hashes and counts."""
    words, text_ids = split_words(texts)
    word_ids = words.indices.to_numpy().astype(np.int64)
    shapes, shape_ids = np.unique(
        _hash_word_shapes(words.dictionary), return_inverse=True
    )
    shape_ids = shape_ids[word_ids]
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1

    def count_codes(
        text_indices: np.ndarray, codes: np.ndarray, n_codes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat_indices, counts = np.unique(
            text_indices * n_codes + codes, return_counts=True
        )
        return *np.divmod(flat_indices, max(n_codes, 1)), counts

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    n_words = len(words.dictionary)
    n_shapes = len(shapes)
    word_texts, word_codes, word_counts = count_codes(text_ids, word_ids, n_words)
    shape_texts, shape_codes, shape_counts = count_codes(text_ids, shape_ids, n_shapes)
    shape_bigrams = shape_ids[bigram_ends - 1] * n_shapes + shape_ids[bigram_ends]
    bigram_texts, bigram_codes, bigram_counts = count_codes(
        text_ids[bigram_ends], shape_bigrams, n_shapes**2
    )
    word_bigram_texts, _, _ = count_codes(
        text_ids[bigram_ends],
        word_ids[bigram_ends - 1] * n_words + word_ids[bigram_ends],
        n_words**2,
    )
    marker_counts = {
        NEW_WORD: count_per_text(word_texts),
        SEEN_WORD: count_per_text(text_ids) - count_per_text(word_texts),
        SAME_WORD: count_per_text(
            text_ids[bigram_ends[word_ids[bigram_ends] == word_ids[bigram_ends - 1]]]
        ),
        SEEN_PAIR: count_per_text(text_ids[bigram_ends])
        - count_per_text(word_bigram_texts),
    }
    entries = [
        (word_texts, hash_strings(words.dictionary)[word_codes], word_counts),
        (shape_texts, shapes[shape_codes], shape_counts),
        (
            bigram_texts,
            splitmix64(shapes[bigram_codes // max(n_shapes, 1)])
            + shapes[bigram_codes % max(n_shapes, 1)],
            bigram_counts,
        ),
        *(
            (np.flatnonzero(n), np.full(np.count_nonzero(n), marker), n[n > 0])
            for marker, n in marker_counts.items()
        ),
    ]
    text_indices, term_hashes, counts = map(np.concatenate, zip(*entries, strict=True))
    return text_indices, term_hashes.view(np.int64), counts


def extract_term_lists(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's term hashes and their counts as parallel list arrays."""
    text_indices, term_hashes, counts = _term_counts(texts)
    order = np.argsort(text_indices, kind="stable")
    lengths = np.bincount(text_indices, minlength=len(texts))
    return to_list_array(term_hashes[order], lengths), to_list_array(
        counts[order].astype(np.int32), lengths
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )


def _iter_count_matrices(
    terms: pa.Array, counts: pa.Array, vocabulary: np.ndarray, n_columns: int
) -> Iterator[np.ndarray]:
    """Yield dense count matrices of up to ``BLOCK_DOCS`` rows.

    ``vocabulary`` must be sorted. Out-of-vocabulary terms are hashed into the columns after it.
    """
    for start in range(0, len(terms), BLOCK_DOCS):
        block = terms.slice(start, BLOCK_DOCS)
        term_hashes = block.flatten().to_numpy()
        term_counts = counts.slice(start, BLOCK_DOCS).flatten().to_numpy()
        rows = np.repeat(np.arange(len(block)), block.value_lengths().to_numpy())
        vocab_indices = np.minimum(
            vocabulary.searchsorted(term_hashes), len(vocabulary) - 1
        )
        columns = np.where(
            vocabulary[vocab_indices] == term_hashes,
            vocab_indices,
            len(vocabulary) + term_hashes % (n_columns - len(vocabulary)),
        )
        yield np.bincount(
            rows * n_columns + columns, term_counts, len(block) * n_columns
        ).reshape(-1, n_columns)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalise(np.sqrt(counts, dtype=np.float32) * idf)


def weighted_votes(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each row's nearest neighbours.

    Only positive cosine similarities count. A row with none gets the mean of all labels.
    """
    cutoff_index = max(0, len(labels) - n_neighbours)
    row_indices, example_indices = np.nonzero(
        similarities
        >= np.partition(similarities, cutoff_index)[:, [cutoff_index]].clip(1e-6)
        - 1e-12
    )
    weights = similarities[row_indices, example_indices] ** VOTE_WEIGHT_EXPONENT
    total_weight, weighted_sum = (
        np.bincount(row_indices, votes, len(similarities))
        for votes in (weights, weights * labels[example_indices])
    )
    # Round because the last digits of a matrix product depend on the row's position in its block.
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(similarities), labels.mean()),
        where=total_weight > 0,
    ).round(9)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``quality`` for at most ``max_examples`` labelled documents, sampled by id hash.

    Null labels are ignored. Duplicate texts and repeated labels are merged into one example with their mean label.
    """
    mean_labels = aggregate(
        labels.where("quality IS NOT NULL"), ["doc_id"], "avg(quality) AS quality"
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return aggregate(labelled_texts, ["text"], "avg(quality) AS quality")


@dataclass(frozen=True)
class NeighbourClassifier:
    vocabulary: np.ndarray
    idf: np.ndarray
    # Maps TF-IDF vectors to the latent space.
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        own_columns: int = VOCABULARY_SIZE,
        shared_columns: int = NUM_OOV_BUCKETS,
    ) -> NeighbourClassifier:
        """Fit on the output of :func:`sample_labelled_docs`. ``max_examples`` bounds model size and scoring cost."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                terms, counts = extract_term_lists(batch["text"])
                yield batch.drop_columns("text").append_column(
                    "terms", terms
                ).append_column("counts", counts)

        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        sample = sample_labelled_docs(docs, labels, max_examples).repartition(
            parallelism
        )
        example_terms = materialize_as_parquet(
            sample.selectExpr(
                "xxhash64(text) AS example", "quality", "make_valid_utf8(text) AS text"
            )
            .mapInArrow(
                count_terms,
                "example bigint, quality double, terms array<bigint>, counts array<int>",
            )
            .where("size(terms) > 0")
        )
        term_counts = example_terms.selectExpr(
            "inline(arrays_zip(terms, counts)) AS (term, n)"
        )
        term_weights = aggregate(term_counts, ["term"], "sum(floor(sqrt(n))) AS mass")
        vocabulary = np.sort(
            term_weights.orderBy(F.desc("mass"), "term")
            .limit(own_columns)
            .toArrow()["term"]
            .to_numpy()
        )
        if not len(vocabulary):
            return cls(*[np.empty(0)] * 5)
        n_columns = len(vocabulary) + shared_columns

        def vectorise_and_compress(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = _iter_count_matrices(
                    batch["terms"], batch["counts"], vocabulary, n_columns
                )
                rows = [
                    zlib.compress(row, 1)
                    for block in blocks
                    for row in block.astype(np.uint32)
                ]
                yield batch.select(["example", "quality"]).append_column(
                    "counts", pa.array(rows, pa.binary())
                )

        # Rows are mostly zeros, so collect them to the driver compressed and decompress one block at a time.
        table = example_terms.mapInArrow(
            vectorise_and_compress, "example bigint, quality double, counts binary"
        ).toArrow()
        table = table.sort_by("example")

        def iter_count_blocks() -> Iterator[np.ndarray]:
            for rows in itertools.batched(table["counts"].to_pylist(), BLOCK_DOCS):
                yield np.frombuffer(
                    b"".join(map(zlib.decompress, rows)), np.uint32
                ).reshape(-1, n_columns)

        doc_frequencies = sum(
            np.count_nonzero(block, axis=0) for block in iter_count_blocks()
        )
        idf = np.log1p(len(table) / np.maximum(doc_frequencies, 1)).astype(np.float32)
        # The right singular vectors of the example matrix are the eigenvectors of its Gram matrix.
        gram = sum(
            weights.T @ weights
            for weights in (_tf_idf(block, idf) for block in iter_count_blocks())
        )
        projection = np.linalg.eigh(gram)[1][:, -min(dimensions, len(table)) :].astype(
            float
        )
        embeddings = np.concatenate(
            [_tf_idf(block, idf) @ projection for block in iter_count_blocks()]
        )
        return cls(
            vocabulary,
            idf,
            projection,
            _l2_normalise(embeddings),
            table["quality"].to_numpy(),
        )

    def score(self, docs: DataFrame, n_neighbours: int = NUM_NEIGHBOURS) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the cosine-weighted mean label of its nearest examples.

        All examples tied at the cutoff are included. A null or blank text scores 0. A text similar to no example gets
        the mean example label, or 1 if the model has no examples, since there is then no evidence for rejecting it.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(self))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = NeighbourClassifier(*broadcast_model.value)
            for batch in split_batches(batches, "text"):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": model._votes(batch["text"], n_neighbours),
                    }
                )

        texts = repartition_small_scan(docs.select("doc_id", "text"))
        valid_texts = texts.selectExpr(
            "CAST(doc_id AS bigint)", "make_valid_utf8(text) AS text"
        )
        return valid_texts.mapInArrow(score_batches, "doc_id bigint, score double")

    def _votes(self, texts: pa.Array, n_neighbours: int) -> np.ndarray:
        terms, counts = extract_term_lists(texts)
        has_words = terms.value_lengths().to_numpy() > 0
        if not len(self.labels):
            return has_words.astype(float)
        blocks = _iter_count_matrices(terms, counts, self.vocabulary, len(self.idf))
        embeddings = (
            _l2_normalise(_tf_idf(block, self.idf) @ self.projection)
            for block in blocks
        )
        scores = [
            weighted_votes(vectors @ self.examples.T, self.labels, n_neighbours)
            for vectors in embeddings
        ]
        return np.concatenate(scores) * has_words


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Apply :func:`deduplicate_by_id`, then drop documents that a classifier fit on ``labels`` scores below ``min_score``."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs,
        NeighbourClassifier.fit(docs, labels)
        .score(docs)
        .where(F.col("score") < min_score),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the labels of the 25% holdout set."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    scores = NeighbourClassifier.fit(
        docs, labels.where(f"NOT {HOLDOUT_CONDITION}")
    ).score(docs)
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"CAST(score >= {ACCEPT_THRESHOLD}D AS int) AS predicted",
    )
