"""Download a table from a paginated CSV API that does not report the total page count."""

import hashlib
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

from arborline.functions import csv_text
from arborline.functions.sql import with_pushdown_barrier, literal, literals
from arborline.operators.keyed import join_dimension
from arborline.scratch import materialize_as_parquet
from arborline.sinks.merge_table import MergeTable
from arborline.sources.fetchers import Fetcher
from arborline.storage import Location, PathLike

PAGE_SIZE = 50_000
MAX_ATTEMPTS = 3
# Pages are requested in batches that double in size up to this limit, so few requests go past the last page.
FIRST_WAVE, LARGEST_WAVE = 4, 256


class DownloadError(ConnectionError):
    """Raised when a required page cannot be downloaded."""


def build_page_url(base_url: str, limit: int, offset: int) -> str:
    """Return ``base_url`` with the ``$limit`` and ``$offset`` query parameters set, replacing any existing values."""
    parts = urlsplit(base_url)
    other_params = [
        param
        for param in parts.query.split("&")
        if unquote(param).split("=")[0] not in ("", "$limit", "$offset")
    ]
    return parts._replace(
        query="&".join([*other_params, f"$limit={limit}", f"$offset={offset}"])
    ).geturl()


def _fetch_valid_pages(
    spark: SparkSession,
    page_urls: dict[int, str],
    fetcher: Fetcher,
    required_column: str,
) -> DataFrame:
    """Fetch pages, keeping those with status 200, ``required_column`` in the header and no visibly truncated record.

    ``is_closed`` is true if a page ends with an unquoted line break. Otherwise its last field may still be truncated.
    """
    values_sql = ", ".join(
        f"({literals([url, page_no])})" for page_no, url in page_urls.items()
    )
    requests_df = spark.sql(f"VALUES {values_sql}").toDF("key", "page_no")
    responses_df = join_dimension(
        fetcher(requests_df.select("key")).where("http_status = 200"),
        requests_df,
        ["key"],
    )
    pages_df = responses_df.selectExpr(
        "page_no", "key AS page_url", "make_valid_utf8(string(body)) AS page_text"
    )
    headers_expr = csv_text.cells("get(records, 0)")
    last_record_expr = "try_element_at(records, -1)"
    is_complete = rf"endswith(page_text, '\n') OR size({csv_text.cells(last_record_expr)}) >= size({headers_expr})"
    n_quotes_expr = (
        """octet_length(page_text) - octet_length(replace(page_text, '"'))"""
    )
    is_closed = rf"endswith(page_text, '\n') AND ({n_quotes_expr}) % 2 = 0 AS is_closed"
    boundary_hash_exprs = [
        "sha2(get(records, 1), 256) AS first_record",
        f"sha2({last_record_expr}, 256) AS last_record",
    ]
    return (
        pages_df.selectExpr(
            "*", with_pushdown_barrier(csv_text.records("page_text"), "records")
        )
        .where(
            f"array_contains({headers_expr}, {literal(required_column)}) AND ({is_complete})"
        )
        .selectExpr(
            *pages_df.columns,
            "size(records) - 1 AS n_records",
            *boundary_hash_exprs,
            is_closed,
        )
    )


def download_pages(
    spark: SparkSession,
    base_url: str,
    fetcher: Fetcher,
    cache_dir: PathLike,
    required_column: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``page_no``, ``page_url`` and ``page_text`` for all pages, through the first shorter than ``page_size``.

    To avoid mistaking an error page or truncated response for the last page, a short page is accepted only if a probe
    request starting at its last record returns exactly that record. A full page that does not end with an unquoted
    line break also has its last record verified by a probe. Accepted pages are cached in ``cache_dir``, so a rerun
    requests only the missing pages.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one record")

    def get_page_url(page_no: int) -> str:
        return build_page_url(base_url, page_size, (page_no - 1) * page_size)

    def is_last_page(page: Row) -> bool:
        total_records = (page.page_no - 1) * page_size + page.n_records
        probe_df = _fetch_valid_pages(
            spark,
            {0: build_page_url(base_url, 2, max(total_records - 1, 0))},
            fetcher,
            required_column,
        )
        return any(
            probe.n_records == min(total_records, 1)
            and (probe.last_record == page.last_record or not page.n_records)
            for probe in probe_df.select("n_records", "last_record").collect()
        )

    def verify_last_records(unverified_pages: list[Row]) -> list[int]:
        if not unverified_pages:
            return []
        probe_urls = {
            page.page_no: build_page_url(base_url, 2, page.page_no * page_size - 1)
            for page in unverified_pages
        }
        probe_hashes = dict(
            _fetch_valid_pages(spark, probe_urls, fetcher, required_column)
            .select("page_no", "first_record")
            .collect()
        )
        return [
            page.page_no
            for page in unverified_pages
            if probe_hashes.get(page.page_no) == page.last_record
        ]

    def fetch_verified_pages(page_numbers: list[int]) -> DataFrame:
        fetched_df = materialize_as_parquet(
            _fetch_valid_pages(
                spark,
                dict(zip(page_numbers, map(get_page_url, page_numbers))),
                fetcher,
                required_column,
            )
        )
        fetched_pages = sorted(
            fetched_df.select(
                "page_no", "n_records", "last_record", "is_closed"
            ).collect()
        )
        full_pages = [page for page in fetched_pages if page.n_records >= page_size]
        short_pages = [page for page in fetched_pages if page.n_records < page_size]
        verified_page_numbers = [
            *(page.page_no for page in full_pages if page.is_closed),
            *verify_last_records([page for page in full_pages if not page.is_closed]),
            *(page.page_no for page in short_pages[:1] if is_last_page(page)),
        ]
        return fetched_df.where(
            fetched_df["page_no"].isin(verified_page_numbers)
        ).select("page_no", "page_url", "page_text", "n_records")

    page_cache = MergeTable(
        spark,
        Location.of(cache_dir)
        / hashlib.sha256(get_page_url(1).encode()).hexdigest()[:16],
    )
    batch, attempts = range(1, FIRST_WAVE + 1), 0
    while True:
        batch_filter = f"page_no BETWEEN {batch[0]} AND {batch[-1]}"
        record_counts = (
            dict(
                page_cache.read()
                .where(batch_filter)
                .select("page_no", "n_records")
                .collect()
            )
            if page_cache.exists
            else {}
        )
        last_page_no = min(
            (
                page_no
                for page_no in record_counts
                if record_counts[page_no] < page_size
            ),
            default=None,
        )
        if missing_pages := [
            page_no
            for page_no in batch
            if page_no not in record_counts
            and (last_page_no is None or page_no < last_page_no)
        ]:
            if attempts == MAX_ATTEMPTS:
                raise DownloadError(
                    f"no usable answer from {get_page_url(missing_pages[0])}"
                )
            page_cache.merge(fetch_verified_pages(missing_pages))
            attempts += 1
        elif last_page_no:
            return (
                page_cache.read().where(f"page_no <= {last_page_no}").drop("n_records")
            )
        else:
            batch, attempts = (
                range(batch.stop, batch.stop + min(2 * len(batch), LARGEST_WAVE)),
                0,
            )
