"""Corpus table loading and shared preprocessing helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import quoted
from arborline.llm.joins import broadcast_if_small
from arborline.operators.keyed import keep_first
from arborline.sources.tables import require_columns

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}
# Selects the 25% of documents that are held out from training and used to evaluate model accuracy.
HOLDOUT_CONDITION = "(crc32(CAST(doc_id AS string)) % 4 <=> 2)"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a corpus table from ``data_dir`` and validate that it has the required columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), TABLE_COLUMNS[table], table
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate ``df`` so that ``id_column`` is a unique, non-null join key.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``content`` value is kept. Only the
    ids and the rows with duplicate ids are shuffled.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    duplicate_ids = (
        non_null_df.groupBy(id_column).count().where("count > 1").select(id_column)
    )
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return non_null_df
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    duplicates_df = non_null_df.join(duplicate_ids, id_column, "left_semi").selectExpr(
        "struct(*) AS whole"
    )
    deduped_df = keep_first(
        duplicates_df, [f"whole.{id_column}"], [f"whole.{content} DESC NULLS LAST"]
    ).select("whole.*")
    return (
        non_null_df.join(duplicate_ids, id_column, "left_anti")
        .unionByName(deduped_df)
        .select(*map(quoted, df.columns))
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer non-empty partitions than cores. Large scans are returned unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        len(scan.inputFiles()) >= cores
        or scan.select(F.spark_partition_id()).distinct().count() >= cores
    ):
        return scan
    return scan.repartition(cores)
