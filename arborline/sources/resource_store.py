"""Cache remote resources across nightly runs, using conditional requests to download only those that changed."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literal
from arborline.operators.keyed import semi_join, keep_first, anti_join, join_dimension
from arborline.scratch import materialize_as_parquet
from arborline.sinks.merge_table import MergeTable, latest_by
from arborline.sources.fetchers import NOT_MODIFIED, Fetcher, portions
from arborline.storage import Location, PathLike


class ResourceStore:
    """A cache of the last successful response body for each key, with the version ``tag`` returned by the service.

    ``bodies`` is append-only and deduplicated by checksum. ``states`` has one narrow row per key; it is all that a
    refresh reads and, for an unchanged resource, all that it writes. A body is written before the state row that
    references it, so an interrupted run leaves every key with either a complete body or none.
    """

    def __init__(self, spark: SparkSession, directory: PathLike) -> None:
        directory = Location.of(directory)
        self._bodies = MergeTable(spark, directory / "bodies")
        self._states = MergeTable(
            spark, directory / "states", latest_by(["key"], ["call_no"])
        )

    def refresh(self, keys_df: DataFrame, fetcher: Fetcher, run_date: str) -> DataFrame:
        """Request each distinct ``key`` with its cached tag, skipping keys that already got a response on ``run_date``.

        Returns each key's ``action``: 'new', 'changed' or 'unchanged' on success; on failure, 'stale' if a cached body
        exists and 'failed' otherwise. Also returns ``bytes_sent``, the cached body's SHA-256 as ``checksum``, and the
        ``http_status`` or ``error``. Evaluates ``keys_df`` more than once.
        """
        pending_df = keys_df.selectExpr(
            "key", "string(NULL) AS tag", "string(NULL) AS checksum"
        )
        if self._states.exists:
            key_states_df = join_dimension(
                keys_df.select("key"), self._states.read(), ["key"]
            )
            needs_refresh_df = key_states_df.where(
                f"night IS DISTINCT FROM {literal(run_date)} OR error IS NOT NULL"
            )
            pending_df = materialize_as_parquet(
                needs_refresh_df.select(*pending_df.columns)
            )
        for batch_df in portions(pending_df, fetcher):
            self._request(batch_df, fetcher, run_date)
        states_df = self._states.read(lambda df: semi_join(df, keys_df, ["key"]))
        return states_df.select(
            "key", "action", "bytes_sent", "checksum", "http_status", "error"
        )

    def answer(self, keys_df: DataFrame) -> DataFrame:
        """Act as an offline :data:`Fetcher`: return status 200 with the cached body, or else the last failure."""
        if not self._states.exists:
            raise FileNotFoundError("the store has never been refreshed")
        states_df = join_dimension(
            keys_df.select("key"),
            self._states.read(lambda df: semi_join(df, keys_df, ["key"])),
            ["key"],
        )
        requested_df = materialize_as_parquet(
            states_df.select("key", "checksum", "http_status", "error")
        )
        cache_hits_df = join_dimension(
            self._bodies.read(), requested_df, ["checksum"], "inner"
        )
        error_expr = (
            "IF(http_status IS NULL, coalesce(error, 'not in the store'), NULL)"
        )
        return cache_hits_df.selectExpr(
            "key", "200 AS http_status", "body", "string(NULL) AS error"
        ).union(
            requested_df.where("checksum IS NULL").selectExpr(
                "key", "http_status", "NULL", error_expr
            )
        )

    def through(self, fetcher: Fetcher, run_date: str) -> Fetcher:
        """Return a read-through fetcher that refreshes the requested keys and then serves them from the cache."""

        def refresh_and_read(keys_df: DataFrame) -> DataFrame:
            self.refresh(keys_df, fetcher, run_date)
            return self.answer(keys_df)

        return refresh_and_read

    def _request(self, pending_df: DataFrame, fetcher: Fetcher, run_date: str) -> None:
        raw_responses_df = fetcher(pending_df.select("key", "tag"))
        new_tag_expr = "tag" if "tag" in raw_responses_df.columns else "string(NULL)"
        body_expr = "IF(http_status = 200, coalesce(body, X''), NULL) AS body"
        responses_df = materialize_as_parquet(
            raw_responses_df.selectExpr(
                "key", "http_status", "error", f"{new_tag_expr} AS new_tag", body_expr
            ).selectExpr(
                "*",
                "sha2(body, 256) AS new_checksum",
                "bigint(coalesce(length(body), 0)) AS bytes_sent",
            )
        )
        bodies_df = responses_df.where("body IS NOT NULL").selectExpr(
            "new_checksum AS checksum", "body"
        )
        new_bodies_df = (
            anti_join(bodies_df, self._bodies.read(), ["checksum"])
            if self._bodies.exists
            else bodies_df
        )
        self._bodies.merge(keep_first(new_bodies_df, ["checksum"], ["length(body)"]))

        action_expr = f"""CASE
            WHEN new_checksum = checksum OR http_status = {NOT_MODIFIED} AND checksum IS NOT NULL THEN 'unchanged'
            WHEN new_checksum IS NOT NULL THEN IF(checksum IS NULL, 'new', 'changed')
            ELSE IF(checksum IS NULL, 'failed', 'stale') END"""
        states_df = join_dimension(
            pending_df, responses_df.drop("body"), ["key"]
        ).selectExpr(
            "key",
            "IF(new_checksum IS NULL, tag, new_tag) AS tag",
            "coalesce(new_checksum, checksum) AS checksum",
            f"{action_expr} AS action",
            "bytes_sent",
            "http_status",
            "error",
            f"{literal(run_date)} AS night",
            f"{self._states.last_batch + 1}L AS call_no",
        )
        self._states.merge(states_df)
