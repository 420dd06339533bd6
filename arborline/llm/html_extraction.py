"""Extract a page's main text with a conditional random field (CRF) over its DOM leaf blocks.

Each block is classified as main text or boilerplate based on its ancestors, its text and its neighbours' labels. The
model is trained on a bounded sample of labelled pages and has a few hundred weights. Parsing and decoding run inside
the tasks that scan the pages, so extraction needs no shuffle.

Pages are parsed in full, regardless of length, and a block with tied label scores is classified as boilerplate. Every
input row produces an output row, including rows with a null or duplicate id. Empty input returns no rows, and extra
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.llm import crf
from arborline.llm.arrays import decode_texts, split_batches
from arborline.llm.html_blocks import Block, Element, parse
from arborline.llm.html_features import (
    FEATURE_BYTES,
    FEATURES,
    TEXT_TAGS,
    extract_block_features,
)
from arborline.llm.html_layouts import SyntheticLayout
from arborline.llm.tables import load, repartition_small_scan
from arborline.scratch import materialize_as_parquet

# Upper bound on the training sample size.
MAX_TRAINING_PAGES = 2000
# Longer pages are split into several training sequences that are processed in lockstep. No blocks are dropped.
BLOCKS_PER_SEQUENCE = 250
NUM_SAMPLED_PAGES = 200
NUM_SYNTHETIC_LAYOUTS = 1400
# Text without spaces is split into word-sized tokens.
_FILLER_WORD_RE = re.compile(r"\S{1,20}")


def _pack_features(features: list[int]) -> bytes:
    return b"".join(bits.to_bytes(FEATURE_BYTES, "little") for bits in features)


def _unpack_features(packed: bytes) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(-1, FEATURE_BYTES)
    return np.unpackbits(rows, axis=1, count=len(FEATURES), bitorder="little")


def _sample_by_hash(pages: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by their hash, added as ``draw``. Only hashes are sorted, not whole pages."""
    hashed_pages = pages.selectExpr("*", "xxhash64(*) AS draw")
    sampled_hashes = hashed_pages.select("draw").distinct().orderBy("draw").limit(size)
    return hashed_pages.join(
        F.broadcast(sampled_hashes), "draw", "left_semi"
    ).distinct()


def _extract_plain_article(elements: list[Element], blocks: list[Block]) -> list[str]:
    """Return the block texts of the page's only ``article``, or an empty list if the markup is ambiguous.

    The article must contain every ``h1`` on the page, and its descendants must all be text elements without attributes.
    """
    articles = [element for element in elements if element.tag == "article"]
    if len(articles) != 1:
        return []
    subtree = set(articles)
    subtree.update(element for element in elements if element.parent in subtree)
    is_plain = all(
        element.tag in TEXT_TAGS and not element.attributes.strip()
        for element in subtree - set(articles)
    )
    contains_all_h1 = all(
        element in subtree for element in elements if element.tag == "h1"
    )
    return [
        block.text
        for block in blocks[articles[0].start : articles[0].end]
        if is_plain and contains_all_h1
    ]


def generate_pseudo_labels(
    pages: DataFrame,
    n_pages: int = NUM_SAMPLED_PAGES,
    n_layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> DataFrame:
    """Generate labelled training pages for an unlabelled crawl by sampling ``n_pages`` of its ``html`` values.

    A sampled page with an unambiguous ``article`` element is labelled from that markup alone, independently of the
    model's features. Words from all sampled pages are also used to fill about ``n_layouts`` synthetic layouts.
    """
    sample = materialize_as_parquet(
        _sample_by_hash(
            pages.select("html").where(r"html RLIKE r'(^|>)\s*+[^<\s]'"), n_pages
        )
    )
    layouts_per_page = n_layouts // max(1, sample.count())

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            for seed, page in zip(
                batch["draw"].to_pylist(), decode_texts(batch["html"]), strict=True
            ):
                elements, blocks = parse(page)
                words, rng = [
                    word
                    for block in blocks
                    for word in _FILLER_WORD_RE.findall(block.text)
                ], Random(seed)
                layouts = [
                    SyntheticLayout(words, rng)
                    for _ in range(layouts_per_page if words else 0)
                ]
                examples = [(layout.html, layout.main_blocks) for layout in layouts]
                if article_texts := _extract_plain_article(elements, blocks):
                    examples.append((page, article_texts))
                rows = [
                    {"html": page, "main_text": "\n".join(texts)}
                    for page, texts in examples
                ]
                yield pa.RecordBatch.from_pylist(
                    rows, pa.schema({"html": pa.string(), "main_text": pa.string()})
                )

    n_partitions = pages.sparkSession.sparkContext.defaultParallelism
    return materialize_as_parquet(
        sample.repartition(n_partitions).mapInArrow(
            label_batches, "html string, main_text string"
        )
    )


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        features, labels = [], []
        for page, main_text in zip(
            decode_texts(batch["html"]), decode_texts(batch["main_text"]), strict=True
        ):
            elements, blocks = parse(page)
            main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
            features.append(_pack_features(extract_block_features(elements, blocks)))
            labels.append(bytes(block.text in main_lines for block in blocks))
        yield pa.record_batch(
            {"draw": batch["draw"], "features": features, "labels": labels}
        )


@dataclass(frozen=True)
class MainTextExtractor:
    weights: np.ndarray

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> MainTextExtractor:
        """Train on the ``html`` and ``main_text`` columns, where ``main_text`` has one main text block per line.

        Rows with a null in either column are dropped. Up to ``max_pages`` of the rest are sampled and used in full,
        regardless of length. A model trained on no blocks extracts nothing.
        """
        sample = _sample_by_hash(
            labelled_pages.select("html", "main_text").dropna(), max_pages
        )
        training_table = (
            sample.repartition(
                labelled_pages.sparkSession.sparkContext.defaultParallelism
            )
            .mapInArrow(
                _build_training_sequences, "draw bigint, features binary, labels binary"
            )
            .toArrow()
            .sort_by("draw")
        )
        packed = b"".join(training_table["features"].to_pylist())
        labels = training_table["labels"].to_pylist()
        unique_features, inverse_indices = np.unique(
            np.frombuffer(packed, f"V{FEATURE_BYTES}"), return_inverse=True
        )
        sequences = [
            page_labels[start : start + BLOCKS_PER_SEQUENCE]
            for page_labels in labels
            for start in range(0, len(page_labels), BLOCKS_PER_SEQUENCE)
        ]
        lengths = np.array([len(sequence) for sequence in sequences], int)
        return cls(
            crf.fit(
                _unpack_features(unique_features.tobytes()),
                np.frombuffer(b"".join(labels), np.uint8),
                lengths,
                inverse_indices,
            )
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        texts_by_page, features = [], []
        for page in pages:
            elements, blocks = parse(page)
            texts_by_page.append([block.text for block in blocks])
            features += extract_block_features(elements, blocks)
        lengths = np.array([len(block_texts) for block_texts in texts_by_page], int)
        labels = iter(
            crf.viterbi(
                self.weights, _unpack_features(_pack_features(features)), lengths
            ).tolist()
        )
        return [
            " ".join(text for text in block_texts if next(labels))
            for block_texts in texts_by_page
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

        Main text blocks are joined with single spaces in document order. ``html`` that is null, empty or contains no
        text yields an empty string.
        """

        def extract_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "html"):
                texts = pa.array(
                    self.main_texts(decode_texts(batch["html"])), pa.string()
                )
                yield batch.drop_columns("html").append_column("text", texts)

        input_pages = repartition_small_scan(
            pages.selectExpr("CAST(page_id AS bigint)", "url", "html")
        )
        extracted = input_pages.mapInArrow(
            extract_batches, "page_id bigint, url string, text string"
        )
        return extracted.selectExpr("*", "CAST(length(text) AS bigint) AS n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on the crawl itself."""
    pages = load(spark, data_dir, "pages")
    return MainTextExtractor.fit(generate_pseudo_labels(pages)).extract(pages)
