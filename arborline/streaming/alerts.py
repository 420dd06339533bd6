"""Streaming version of the missing-species audit, run on the update stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arborline.operators.keyed import aggregate, join_dimension
from arborline.plans.species.audit import find_missing_species
from arborline.schemas import SPECIES, UPDATES
from arborline.scratch import new_scratch_folder
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.streaming.job import DeduplicatingStreamJob
from arborline.streaming.replay import replay_updates


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return aggregate(
        alerts, ["species_id"], "sum(n_updates) AS n_updates", "min(first) AS first"
    )


def _sum_tree_counts(counts: DataFrame) -> DataFrame:
    return aggregate(counts, ["species_id"], "sum(n_trees) AS n_trees")


class SpeciesAlerts(DeduplicatingStreamJob):
    """Maintains one alert per species ID found in updates but not in the species table. Alerts are never retracted.

    Trees already counted are tracked in keyed state, so a batch looks up only its own (species, tree) pairs.
    """

    def __init__(
        self, spark: SparkSession, output: PathLike, species: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.alerts = self._table("alerts", _merge_alerts)
        self.tree_counts = self._table("tree_counts", _sum_tree_counts)
        self._species = species

    def start(
        self, stream: DataFrame, until_drained: bool = False
    ) -> list[StreamingQuery]:
        distinct_pairs = (
            self.relevant(stream).select("species_id", "tree_id").dropDuplicates()
        )
        increments = distinct_pairs.selectExpr("species_id", "1L AS n_trees")
        count_query = self._merge_stateful(
            increments, "tree_counts", self.tree_counts, until_drained
        )
        return [count_query, *super().start(stream, until_drained)]

    def relevant(self, updates: DataFrame) -> DataFrame:
        unmatched_updates = find_missing_species(
            updates.where("NOT is_deleted"), self._species
        )
        return unmatched_updates.select(
            "update_id", "received_at", "species_id", "tree_id", "name_botanical"
        )

    def apply(self, new_updates: DataFrame, batch_id: int) -> None:
        first_seen_expr = (
            "struct(received_at, update_id, tree_id, name_botanical) AS first"
        )
        self.alerts.merge(
            new_updates.selectExpr("species_id", "1L AS n_updates", first_seen_expr),
            batch_id,
        )

    def result(self) -> DataFrame:
        return join_dimension(
            self.alerts.read(), self.tree_counts.read(), ["species_id"]
        ).selectExpr(
            "species_id",
            "n_updates",
            "n_trees",
            "first.received_at AS first_received_at",
            "first.tree_id AS first_tree_id",
            "first.name_botanical",
        )


def stream_missing_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return one alert per unknown species ID, with its first occurrence."""
    job = SpeciesAlerts(
        spark, new_scratch_folder(spark, "alerts"), load(spark, data_dir, SPECIES)
    )
    return replay_updates(job, load(spark, data_dir, UPDATES))
