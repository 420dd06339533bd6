"""A positional inverted index with phrase and proximity search, implemented in Spark SQL.

The index is partitioned by document: each task sorts its own documents' postings by term and writes them as one
segment. This needs no shuffle, and spreads the posting list of a very frequent term across all segments.

A search starts from the posting list of each phrase's rarest term. Subtracting the term's offset in the phrase from
each position gives the candidate start positions. These are intersected with the second rarest term's postings, and the
few remaining candidates with the postings of all other terms, restricted to the candidate documents. Rarity comes from
a term frequency table stored with the index, so a search scans the postings twice: once for the two rarest terms of all
phrases, and once for the rest. When few terms are queried, predicate pushdown lets both scans skip unrelated pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import literals
from arborline.llm.joins import broadcast_if_small
from arborline.llm.tables import repartition_small_scan, deduplicate_by_id
from arborline.operators.keyed import aggregate
from arborline.scratch import materialize_as_parquet
from arborline.storage import Location, PathLike

POSTINGS_SCHEMA = "term_key int, term string, doc_id bigint, position int"
FREQUENCIES_SCHEMA = "term_key int, frequency bigint"
# Maximum number of keys to push down as a scan filter. More keys would match nearly every page anyway.
PUSHED_KEYS = 400
# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Sentinel appended to each document to record its length. Words are never empty, so it cannot collide with one.
END_TERM = "''"


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only the letters A to Z in ``text``."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def _extract_raw_words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), r'[^{SEPARATORS}]+', 0)"


def tokenise(text: str) -> str:
    """Return a SQL expression that splits ``text`` into normalised index terms. Null gives an empty array."""
    return f"transform({_extract_raw_words(text)}, word -> {ascii_lower('word')})"


@dataclass(frozen=True)
class PhraseIndex:
    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, index_dir: PathLike) -> PhraseIndex:
        """Apply :func:`deduplicate_by_id` to ``docs`` and index every word in a new directory, ``index_dir``."""
        texts = repartition_small_scan(
            deduplicate_by_id(docs.selectExpr("CAST(doc_id AS bigint)", "text"))
        )
        spark = docs.sparkSession
        index_dir = Location.of(index_dir)
        words_with_sentinel = f"concat({_extract_raw_words('text')}, array({END_TERM}))"
        (
            texts.selectExpr(
                "doc_id", f"posexplode({words_with_sentinel}) AS (position, word)"
            )
            .selectExpr(f"{ascii_lower('word')} AS term", "doc_id", "position")
            # Sorting by an integer is several times faster than by a string, and works as well for Parquet page skipping.
            .selectExpr("hash(term) AS term_key", "*")
            .sortWithinPartitions("term_key")
            .write.parquet((index_dir / "postings").uri, compression="zstd")
        )
        postings = spark.read.schema(POSTINGS_SCHEMA).parquet(
            (index_dir / "postings").uri
        )
        aggregate(postings, ["term_key"], "count(*) AS frequency").write.parquet(
            (index_dir / "frequencies").uri
        )
        return cls.open(spark, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: PathLike) -> PhraseIndex:
        schemas = {"postings": POSTINGS_SCHEMA, "frequencies": FREQUENCIES_SCHEMA}
        return cls(
            *(
                spark.read.schema(schema).parquet(f"{index_dir}/{name}")
                for name, schema in schemas.items()
            )
        )

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document, including those with no words."""
        sentinel_postings = self.postings.where(
            f"term_key = hash({END_TERM}) AND term = {END_TERM}"
        )
        return sentinel_postings.selectExpr(
            "doc_id", "CAST(position AS bigint) AS n_words"
        )

    def lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for every ``term_key`` in ``terms``, which should be materialized."""
        keys = terms.select("term_key").distinct()
        if len(key_rows := keys.take(PUSHED_KEYS + 1)) <= PUSHED_KEYS:
            return self.postings.where(
                f"term_key IN ({literals(row.term_key for row in key_rows)})"
                if key_rows
                else "false"
            )
        return self.postings.join(
            broadcast_if_small(keys, terms.count()), "term_key", "left_semi"
        )

    def find(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, which must have a unique ``phrase_id`` and a non-empty ``terms`` array.

        Returns ``phrase_id``, ``doc_id``, ``start`` (a zero-based word position), ``n_terms`` and ``distance``. The
        phrase's rarest term determines the expected position of every other term, and each must occur within ``slack``
        words of that position. ``distance`` is the largest such displacement, so 0 is an exact match. With nonzero
        slack, one word may match several identical terms, and ``start`` may be negative.
        """
        terms = materialize_as_parquet(self._by_rarity(phrases))
        n_terms = terms.count()

        def filter_terms(condition: str) -> DataFrame:
            return broadcast_if_small(terms.where(condition), n_terms)

        rare_postings = materialize_as_parquet(
            self.lists(terms.where("rank <= 1")).drop("term_key")
        )
        starts = rare_postings.join(filter_terms("rank = 0"), "term").selectExpr(
            "phrase_id", "doc_id", "position - term_offset AS start", "n_terms"
        )
        # A single-term phrase has no second term, so it is checked against the first again.
        second_rarest_terms = filter_terms("rank = least(1, n_terms - 1)")
        candidates = materialize_as_parquet(
            _intersect_postings(
                starts, second_rarest_terms, rare_postings, slack
            ).select(*starts.columns)
        )
        candidate_docs = broadcast_if_small(
            candidates.select("doc_id").distinct(), candidates.count()
        )
        matches = _intersect_postings(
            candidates,
            filter_terms("true"),
            self.lists(terms).join(candidate_docs, "doc_id", "left_semi"),
            slack,
        )
        return matches.where("n_found = n_terms").drop("n_found")

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term with its ``rank`` (0 is rarest), dropping phrases with an unindexed term."""
        terms = phrases.selectExpr(
            "phrase_id",
            "size(terms) AS n_terms",
            "posexplode(terms) AS (term_offset, term)",
        )
        terms = terms.selectExpr("*", "hash(term) AS term_key")
        return (
            terms.join(self.frequencies, "term_key")
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY phrase_id ORDER BY frequency, term_offset) - 1 AS rank",
                "count(*) OVER (PARTITION BY phrase_id) AS n_occurring",
            )
            .where("n_occurring = n_terms")
            .select("phrase_id", "n_terms", "rank", "term_offset", "term_key", "term")
        )


def _intersect_postings(
    starts: DataFrame, terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return the ``starts`` where ``postings`` matches any of the phrase's ``terms``, with ``n_found`` and ``distance``."""
    # Bin positions for the range join: all positions within slack of a given one span at most two bins of this width.
    bin_width = 2 * slack + 1
    bins_expr = f"sequence((expected - {slack}) DIV {bin_width}, (expected + {slack}) DIV {bin_width})"
    expected = (
        starts.join(terms.select("phrase_id", "term_offset", "term"), "phrase_id")
        .selectExpr("*", "start + term_offset AS expected")
        .selectExpr("*", f"explode({bins_expr}) AS stretch")
    )
    actual = postings.selectExpr(
        "doc_id", "term", "position", f"position DIV {bin_width} AS stretch"
    )
    matches = expected.join(actual, ["doc_id", "stretch", "term"]).where(
        F.expr(f"abs(position - expected) <= {slack}")
    )
    term_distances = aggregate(
        matches,
        [*starts.columns, "term_offset"],
        "min(abs(position - expected)) AS distance",
    )
    return aggregate(
        term_distances,
        starts.columns,
        "count(*) AS n_found",
        "max(distance) AS distance",
    )
