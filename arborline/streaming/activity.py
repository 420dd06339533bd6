"""Field activity derived from the update stream: daily edit counts per district and crew visit sessions."""

from pyspark.sql import DataFrame, SparkSession

from arborline.operators.keyed import aggregate, join_dimension
from arborline.schemas import UPDATES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.session import run_concurrently
from arborline.sinks.merge_table import RevisableTable
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.streaming.job import DeduplicatingStreamJob, filter_since_earliest
from arborline.streaming.replay import replay_updates

MAX_DELAY_HOURS = 168
VISIT_GAP_MINUTES = 60

_MINUTE_US = 60_000_000
_GAP_US = f"{VISIT_GAP_MINUTES * _MINUTE_US}L"
_DAY_US = f"{24 * 60 * _MINUTE_US}L"

# Why an update is excluded, or null if it is valid. Lateness depends on the row's two timestamps, never on its batch.
_EXCLUSION_REASON_EXPR = f"""CASE
    WHEN district IS NULL THEN 'no district'
    WHEN modified_at IS NULL THEN 'no modified_at'
    WHEN received_at < modified_at THEN 'modified after it was received'
    WHEN unix_micros(received_at) - unix_micros(modified_at) > {MAX_DELAY_HOURS * 60 * _MINUTE_US}L THEN 'too late'
    END"""


def _epoch_period_expr(timestamp_col: str, period_us: str) -> str:
    """Return SQL for the number of whole periods since the Unix epoch, independent of the session time zone."""
    return f"((unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {period_us})) DIV {period_us})"


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({column}) AS {column}"
        for column in ("n_updates", "n_deletes", "n_delayed")
    )
    return aggregate(counts, ["district", "edit_date"], *sum_exprs)


class DistrictActivity(DeduplicatingStreamJob):
    """Maintains daily ``counts`` per district and writes excluded updates, with the reason, to ``set_aside``.

    Each deduplicated update goes to exactly one of the two tables, so files may arrive late or out of order.
    """

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        super().__init__(spark, output)
        self.counts = self._table("counts", _sum_daily_counts)
        self.set_aside = self._table("set_aside")

    def relevant(self, updates: DataFrame) -> DataFrame:
        return updates.selectExpr("*", f"{_EXCLUSION_REASON_EXPR} AS reason")

    def apply(self, new_updates: DataFrame, batch_id: int) -> None:
        edit_day = _epoch_period_expr("modified_at", _DAY_US)
        arrival_day = _epoch_period_expr("received_at", _DAY_US)
        counts = new_updates.where("reason IS NULL").selectExpr(
            "district",
            f"date_from_unix_date(int({edit_day})) AS edit_date",
            "1L AS n_updates",
            "IF(is_deleted, 1L, 0L) AS n_deletes",
            f"bigint({arrival_day} > {edit_day}) AS n_delayed",
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.merge(counts, batch_id),
            lambda: self.set_aside.merge(
                new_updates.where("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def visits(edits: DataFrame) -> DataFrame:
    """Sessionize each district's edits into visits, which end after more than an hour without an edit.

    Edits in the same clock hour always belong to the same visit, so gap detection runs over hourly buckets. This
    avoids skew: one district may have most of the edits, but its bucket count is bounded by the time range.
    """
    bucketed_edits = edits.selectExpr(
        "*", f"{_epoch_period_expr('modified_at', _GAP_US)} AS hour"
    )
    window_spec = "PARTITION BY district ORDER BY hour"
    is_same_visit = (
        f"unix_micros(first) - unix_micros(lag(last) OVER ({window_spec})) <= {_GAP_US}"
    )
    visit_start_by_hour = (
        aggregate(
            bucketed_edits,
            ["district", "hour"],
            "min(modified_at) AS first",
            "max(modified_at) AS last",
        )
        .selectExpr("*", f"IF({is_same_visit}, NULL, first) AS opening")
        .selectExpr(
            "district", "hour", f"max(opening) OVER ({window_spec}) AS first_edit"
        )
    )
    return aggregate(
        join_dimension(bucketed_edits, visit_start_by_hour, ["district", "hour"]),
        ["district", "first_edit"],
        "max(modified_at) AS last_edit",
        "count(*) AS n_updates",
        "count(DISTINCT tree_id) AS n_trees",
    )


class CrewVisits(DeduplicatingStreamJob):
    """Maintains all visits, including open ones, in ``visits``. A late edit may extend a visit or merge two.

    Spark's session windows would process each district in a single task and emit a visit only after it closes.
    Instead, each batch re-sessionizes a district's journaled edits from the earliest visit it can affect. Visits
    are stored by last edit time and the journal by arrival time, so scans skip the older files of both tables.
    """

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        super().__init__(spark, output)
        self.visits = RevisableTable(
            spark, self.output / "visits", ["last_edit", "district"]
        )

    def relevant(self, updates: DataFrame) -> DataFrame:
        valid_updates = updates.where(f"{_EXCLUSION_REASON_EXPR} IS NULL")
        return valid_updates.selectExpr(
            "update_id", "received_at", "modified_at", "district", "tree_id"
        )

    def apply(self, new_updates: DataFrame, batch_id: int) -> None:
        if not self.visits.exists:
            self.visits.revise(visits(new_updates), None, batch_id)
            return
        earliest_edits = checkpoint_eagerly(
            aggregate(new_updates, ["district"], "min(modified_at) AS earliest")
        )
        cutoffs = earliest_edits.selectExpr(
            "district", f"earliest - INTERVAL {VISIT_GAP_MINUTES} MINUTES AS last_edit"
        )
        candidate_visits = self.visits.read(
            lambda df: filter_since_earliest(df, cutoffs, "last_edit")
        )
        affected_visits = join_dimension(
            candidate_visits, cutoffs.toDF("district", "reach"), ["district"], "inner"
        )
        affected_visits = checkpoint_eagerly(
            affected_visits.where("last_edit >= reach")
        )
        start_times = affected_visits.select("district", "first_edit").union(
            earliest_edits
        )
        recompute_from = aggregate(
            start_times, ["district"], "min(first_edit) AS since"
        )
        recent_edits = filter_since_earliest(
            self.journal.read(),
            start_times.toDF("district", "modified_at"),
            "modified_at",
        )
        edits = join_dimension(
            recent_edits, recompute_from, ["district"], "inner"
        ).where("modified_at >= since")
        self.visits.revise(visits(edits), affected_visits, batch_id)

    def result(self) -> DataFrame:
        return self.visits.read()


def stream_district_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return edit counts per district and day, excluding edits over a week late."""
    return replay_updates(
        DistrictActivity(spark, new_scratch_folder(spark, "activity")),
        load(spark, data_dir, UPDATES),
    )


def stream_crew_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return each district's field crew visits."""
    return replay_updates(
        CrewVisits(spark, new_scratch_folder(spark, "visits")),
        load(spark, data_dir, UPDATES),
    )
