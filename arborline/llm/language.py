"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts: each task computes partial counts, which Spark then aggregates.
The log probability matrix, whose size depends only on the number of hash buckets and languages, is broadcast.
Each batch of texts is treated as a sparse count matrix and scored by multiplying it by the log probabilities.

Texts are processed in fixed-size windows and never truncated. Every row gets a prediction, including rows with a null
or duplicate id. An empty table produces no predictions, and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from arborline.llm.arrays import decode_texts, lengths_to_offsets, split_batches
from arborline.llm.tables import HOLDOUT_CONDITION, load, repartition_small_scan
from arborline.operators.keyed import aggregate

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Keeps the matrix within 128 MB. More distinct labels than this suggests bad input and raises an error.
MAX_LANGUAGES = 256
SMOOTHING = 0.1
WINDOW_CHARS = 1 << 16
_SPACE, _BORDER = ord(" "), 0


def _iter_ngram_windows(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams of ``texts`` as sparse matrix rows, one window of characters at a time.

    Each item holds the indices of the texts in the window, their start offsets within it, and the hash bucket for
    each n-gram length and start position. Texts are lowercased, and non-letters are replaced with spaces. N-grams
    that contain no letter or cross a text boundary map to bucket 0, which has zero weight.
    """
    padded = [f" {text.lower()} \0" for text in texts]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    joined = "".join(padded) + "\0" * MAX_NGRAM_LENGTH
    for start in range(0, offsets[-1], WINDOW_CHARS):
        width = min(WINDOW_CHARS, offsets[-1] - start)
        chars = np.frombuffer(
            joined[start : start + width + MAX_NGRAM_LENGTH].encode("utf-32-le"), "U1"
        )
        is_letter = np.strings.isalpha(chars)
        code_points = np.where(is_letter, chars.view(np.uint32), np.uint32(_SPACE))
        text_ends = offsets[
            slice(*offsets.searchsorted([start, start + len(chars)], "right"))
        ]
        code_points[text_ends - 1 - start] = _BORDER

        hashes = np.zeros(width, np.uint32)
        has_letter = np.zeros(width, bool)
        is_within_text = np.ones(width, bool)
        buckets = np.empty((MAX_NGRAM_LENGTH, width), np.intp)
        for i in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ code_points[i : i + width]
            ) * np.uint32(0x9E3779B1)
            has_letter |= is_letter[i : i + width]
            is_within_text &= code_points[i : i + width] != _BORDER
            buckets[i] = np.maximum(hashes >> np.uint32(32 - BUCKET_BITS), 1) * (
                has_letter & is_within_text
            )
        text_indices = np.arange(
            offsets.searchsorted(start, "right") - 1,
            offsets.searchsorted(start + width),
        )
        yield text_indices, np.maximum(offsets[text_indices] - start, 0), buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and hash bucket."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in split_batches(batches, "text"):
        labels = batch["lang"].dictionary_encode()
        for label_index, language in enumerate(labels.dictionary.to_pylist()):
            for _, _, buckets in _iter_ngram_windows(
                decode_texts(
                    batch["text"].filter(labels.indices.to_numpy() == label_index)
                )
            ):
                counts_by_language[language] = np.bincount(
                    buckets.ravel(), minlength=1 << BUCKET_BITS
                ) + counts_by_language.get(language, 0)
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": counts[nonzero_buckets],
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    # One row per language and one column per bucket.
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
        labelled = docs.select("lang", "text").where(
            "lang IS NOT NULL AND text IS NOT NULL"
        )
        doc_counts = dict(
            labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        partial_counts = repartition_small_scan(labelled).mapInArrow(
            _count_ngrams, "lang string, bucket bigint, n bigint"
        )
        bucket_counts = aggregate(
            partial_counts, ["lang", "bucket"], "sum(n) AS n"
        ).toArrow()

        counts = np.zeros((len(doc_counts), 1 << BUCKET_BITS), np.float32)
        language_indices = pc.index_in(
            bucket_counts["lang"], pa.array(list(doc_counts), pa.string())
        ).to_numpy()
        counts[language_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "n"
        ].to_numpy()
        is_seen = counts.any(axis=0)
        totals = counts.sum(axis=1, keepdims=True) + np.float32(
            SMOOTHING * max(1, is_seen.sum())
        )
        # N-grams unseen in training carry no evidence for any language, so give them zero weight.
        log_probabilities = np.log((counts + np.float32(SMOOTHING)) / totals) * is_seen
        return cls(
            list(doc_counts),
            np.log(np.array(list(doc_counts.values()), float)),
            log_probabilities,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language (``lang_pred``) and posterior probability (``score``).

        Ties go to the language that sorts first. Texts that are null or contain no letters are labelled 'und' with
        score 0, as are all texts if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(self))

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = LanguageModel(*broadcast_model.value)
            for batch in split_batches(batches, "text"):
                languages, scores = model._likeliest(decode_texts(batch["text"]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
                )

        texts = repartition_small_scan(
            docs.selectExpr("CAST(doc_id AS bigint)", "text")
        )
        return texts.mapInArrow(
            classify, "doc_id bigint, lang_pred string, score double"
        )

    def _likeliest(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        logits = np.tile(self.log_priors, (len(texts), 1))
        has_letter = np.zeros(len(texts), bool)
        for text_indices, starts, buckets in _iter_ngram_windows(texts):
            has_letter[text_indices] |= np.maximum.reduceat(buckets[0], starts) > 0
            for language_index, weights in enumerate(self.log_probabilities):
                logits[text_indices, language_index] += np.add.reduceat(
                    weights.take(buckets).sum(axis=0), starts, dtype=float
                )
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predicted_indices = np.where(
            has_letter, logits.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted_indices),
            scores * has_letter,
        )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the 25% holdout set."""
    docs = load(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.where(f"NOT {HOLDOUT_CONDITION}")).predict(
        docs
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )
