"""Detect benchmark contamination by searching a positional index of documents for the benchmark items' word n-grams.

Texts are indexed in full regardless of length, and equally rare terms are processed in phrase order. An empty documents
table yields no rows, and an empty benchmark yields no hits. Extra columns in either table are ignored or passed through.
"""

from pyspark.sql import DataFrame, SparkSession

from arborline.llm.joins import broadcast_if_small, exclude_doc_ids
from arborline.llm.phrase_index import PhraseIndex, tokenise
from arborline.llm.tables import load, deduplicate_by_id
from arborline.operators.keyed import aggregate
from arborline.scratch import new_scratch_folder, materialize_as_parquet

WINDOW_WORDS = 10

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents)
), windows AS (
    SELECT id AS item_id, least(10, len(words)) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(2, len(words) - 8))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, start, list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts WHERE NOT is_item)
), passages AS MATERIALIZED (
    SELECT id, start, width, array_to_string(run[:width], ' ') AS phrase FROM runs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place FROM passages JOIN windows USING (phrase, width)
)
SELECT id AS doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id) GROUP BY id
"""


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct word n-grams as ``terms`` with a ``phrase_id``.

    An item with fewer than ``ngram_size`` words yields a single n-gram of all its words.
    """
    items = benchmark.selectExpr("item_id", f"{tokenise('text')} AS words").where(
        "size(words) > 0"
    )
    ngrams_expr = f"transform(sequence(1, greatest(1, size(words) - {ngram_size - 1})), first -> slice(words, first, {ngram_size}))"
    ngrams = items.selectExpr("item_id", f"explode({ngrams_expr}) AS terms").distinct()
    return ngrams.selectExpr("*", "xxhash64(terms) AS phrase_id")


def find_benchmark_matches(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Find occurrences of the benchmark's n-grams, returning the rows of :meth:`PhraseIndex.find` with ``item_id``.

    A positive ``slack`` adds proximity matches, which catch quotations with inserted or transposed words.
    """
    ngrams = materialize_as_parquet(build_benchmark_ngrams(benchmark, ngram_size))
    matches = index.find(ngrams.select("phrase_id", "terms").distinct(), slack)
    item_lookup = broadcast_if_small(
        ngrams.select("phrase_id", "item_id"), ngrams.count()
    )
    return matches.join(item_lookup, "phrase_id").drop("phrase_id")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``.

    ``n_hit`` counts how many of its ``n_words`` are covered by an exact n-gram match; any hit marks it ``contaminated``.
    ``item_ids`` lists the exactly matched items, sorted as strings. ``n_near_items`` counts the items that match within
    ``slack``.

    Null and empty texts in either table have no words. An item with a null id counts towards ``n_hit`` but is not
    listed, and items that share an id are listed once. Documents are deduplicated as in :func:`deduplicate_by_id`.
    """
    index = PhraseIndex.build(
        docs, new_scratch_folder(docs.sparkSession, "phrase-index")
    )
    matched_positions = find_benchmark_matches(
        index, benchmark, ngram_size, slack
    ).selectExpr(
        "doc_id",
        "item_id",
        "distance = 0 AS is_exact",
        "explode(sequence(start, start + n_terms - 1)) AS position",
    )
    # The collected sets are bounded by the document's length and the number of benchmark ids.
    hits = aggregate(
        matched_positions,
        ["doc_id"],
        "size(collect_set(position) FILTER (WHERE is_exact)) AS n_hit",
        "array_sort(collect_set(CAST(item_id AS string)) FILTER (WHERE is_exact)) AS item_ids",
        "size(collect_set(item_id)) AS n_near_items",
    )
    return (
        index.lengths()
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(n_hit > 0, false) AS contaminated",
            "coalesce(n_near_items, 0L) AS n_near_items",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate ``docs`` by id and drop the documents that contain any n-gram from ``benchmark``."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_contamination(docs, benchmark, ngram_size).where("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the words that overlap the benchmark and the items matched exactly or approximately."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), slack=2
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near_items",
    )
