"""Download the inventory from the city portal as input for the release and the audit."""

from pyspark.sql import DataFrame, SparkSession

from arborline.plans.ingest.exports import INVENTORY_EXPORTS
from arborline.schemas import INVENTORY
from arborline.scratch import materialize_as_parquet
from arborline.sources.csv_exports import parse_exports
from arborline.sources.fetchers import Fetcher
from arborline.sources.paged_csv import PAGE_SIZE, download_pages
from arborline.sources.tables import ERROR_COLUMNS
from arborline.storage import PathLike
from arborline.strict import raise_if_not_empty


def download_inventory(
    spark: SparkSession,
    url: str,
    fetcher: Fetcher,
    cache_dir: PathLike,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Download the full inventory, with each record's ``page_no`` and ``record_no``.

    Records with the wrong field count or an invalid id get a ``reason`` so that the release can quarantine them. A page
    missing a required header raises an error. Pages are cached in ``cache_dir`` for restarts, so each nightly run
    needs a new directory.
    """
    pages = download_pages(
        spark, url, fetcher, cache_dir, INVENTORY.headers["tree_id"], page_size
    )
    landed_files = pages.selectExpr(
        "page_no AS file_id",
        "page_url AS file_path",
        "timestamp(NULL) AS landed_at",
        "page_text AS file_text",
    )
    parsed = materialize_as_parquet(
        parse_exports(landed_files, INVENTORY, INVENTORY_EXPORTS.required)
    )
    raise_if_not_empty(
        parsed.where("record_no IS NULL").select("file_path", "reason"),
        "unusable pages",
    )
    row_no_expr = f"(file_id - 1L) * {page_size} + record_no AS row_no"
    return parsed.selectExpr(
        row_no_expr,
        "file_id AS page_no",
        "record_no",
        *INVENTORY.headers,
        *ERROR_COLUMNS,
    )
