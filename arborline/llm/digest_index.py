"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch of new documents is deduplicated by digest and
anti-joined with the index using a sort-merge join, and the remaining rows are appended. Bucketing means that only the
batch is shuffled, never the index, and the text itself is not shuffled at all.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as an empty string.

Texts are hashed in full, regardless of length. Ties in length are broken by the smallest id. Empty input adds no
entries and returns no rows. Extra columns are ignored or passed through.
"""

from __future__ import annotations

import hashlib
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import literal
from arborline.llm.joins import salted_join, exclude_doc_ids
from arborline.llm.tables import load, repartition_small_scan, deduplicate_by_id
from arborline.operators.keyed import aggregate, keep_first
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.storage import AtomicFileWriter, Location, PathLike

# Among duplicates, keep the document with the most code points, breaking ties by the smallest id.
DEDUP_ORDER = ["n_chars DESC", "doc_id"]

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    doc_id = first(doc_id) OVER best AS kept, text_sha256
FROM (SELECT *, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents)
WINDOW best AS (PARTITION BY text_sha256 ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``n_chars`` and the SHA-256 ``digest`` per document, after :func:`deduplicate_by_id`."""
    texts = repartition_small_scan(
        deduplicate_by_id(
            docs.selectExpr("CAST(doc_id AS bigint)", "coalesce(text, '') AS text")
        )
    )
    digest_expr = (
        r"unhex(sha2(regexp_replace(text, r'[\x20\x09-\x0D]+', ''), 256)) AS digest"
    )
    return materialize_as_parquet(
        texts.selectExpr(digest_expr, "doc_id", "length(text) AS n_chars")
    )


@dataclass(frozen=True)
class DigestIndex:
    """Persistent mapping from each text digest to its canonical document. Supports only one writer at a time.

    Each batch adds one file per bucket. To compact the files, :meth:`add` the rows of ``table`` to a new index.
    """

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: PathLike, buckets: int | None = None
    ) -> DigestIndex:
        """Open or create the index in ``folder``. A later session needs only this path to reopen it.

        The bucket count is fixed at creation to ``buckets``, which defaults to the number of shuffle partitions.
        """
        folder = Location.of(folder)
        if not (folder / "buckets").is_file():
            initial_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            (folder / "entries").make_folder()
            AtomicFileWriter(folder, folder / "_staging").put(
                "buckets", str(initial_buckets).encode()
            )
        buckets = int(b"".join((folder / "buckets").blocks()))
        table = f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} (digest binary, doc_id bigint, n_chars int) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION {literal((folder / "entries").uri)}"""
        )
        spark.catalog.refreshTable(table)
        return cls(spark, table, buckets)

    def close(self) -> None:
        """Drop the index table from the session catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the entries that :meth:`add` would append for these rows from :func:`compute_text_digests`."""
        deduplicated = keep_first(digests, ["digest"], DEDUP_ORDER).repartition(
            self.buckets, "digest"
        )
        # observe() also prevents Spark from pushing the join below the deduplication and repartitioning.
        observed = deduplicated.observe("delivery", F.count("*").alias("n_texts"))
        return observed.join(
            self.spark.table(self.table).hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the top-ranked document for each new digest. Entries from earlier batches are never replaced.

        Idempotent: rerunning a completed or interrupted batch appends only the missing entries.
        """
        self.unseen(digests).select("digest", "doc_id", "n_chars").write.insertInto(
            self.table
        )

    def decide(self, digests: DataFrame) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for documents already added to the index.

        ``group_size`` counts only the rows of ``digests`` that share the same text.
        """
        keep_id_expr = "min_by(doc_id, struct(-n_chars, doc_id)) AS keep_id"
        canonical_ids = aggregate(
            self.spark.table(self.table), ["digest"], keep_id_expr
        )
        group_sizes = aggregate(
            digests, ["digest"], "count(*) AS group_size"
        ).repartition(self.buckets, "digest")
        groups = materialize_as_parquet(
            group_sizes.join(canonical_ids.hint("merge"), "digest")
        )
        return salted_join(
            digests.select("digest", "doc_id"), groups, "digest", "group_size", "doc_id"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id = keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def find_exact_duplicates(
    docs: DataFrame, index_folder: PathLike | None = None, n_batches: int = 2
) -> DataFrame:
    """Add ``docs`` to an index, by default a new one, and return :meth:`DigestIndex.decide` for all of them.

    A text that is already indexed keeps its existing canonical document. Texts are added in ``n_batches`` evenly sized,
    separately committed batches, which does not affect the result. Null, empty and blank texts form one group. Rows
    with a null id are dropped, and rows with the same id are counted once.
    """
    spark = docs.sparkSession
    digests = compute_text_digests(docs)
    with closing(
        DigestIndex.open(
            spark, index_folder or new_scratch_folder(spark, "digest-index")
        )
    ) as index:
        for batch_id in range(n_batches):
            index.add(
                digests.where(f"pmod(xxhash64(digest), {n_batches}) = {batch_id}")
            )
        return index.decide(digests)


def drop_exact_duplicates(
    docs: DataFrame, index_folder: PathLike | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, index_folder).where("NOT kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document with the same text."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))
