"""Streaming version of the spatial stage, which enriches each update as it arrives."""

from pyspark.sql import DataFrame, SparkSession

from arborline.plans.spatial.schedules import (
    SCHEDULE_FIELDS,
    Layers,
    TreeSchedules,
    load_layers,
)
from arborline.schemas import UPDATES
from arborline.scratch import new_scratch_folder
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.streaming.job import DeduplicatingStreamJob
from arborline.streaming.replay import replay_updates


class SpatialEnrichment(DeduplicatingStreamJob):
    """Appends each non-delete update to ``enriched`` exactly once, with its segment, plan, pruning year and zone.

    The layers are indexed when the job is constructed, and every batch joins against those stored indexes.
    """

    def __init__(self, spark: SparkSession, output: PathLike, layers: Layers) -> None:
        super().__init__(spark, output)
        self.enriched = self._table("enriched")
        self._schedules = TreeSchedules(layers)

    def relevant(self, updates: DataFrame) -> DataFrame:
        columns = [
            "update_id",
            "received_at",
            "tree_id",
            "latitude",
            "longitude",
            "location_description",
        ]
        return updates.where("NOT is_deleted").selectExpr(*columns)

    def apply(self, new_updates: DataFrame, batch_id: int) -> None:
        enriched_updates = self._schedules.attach(new_updates, key="update_id")
        self.enriched.merge(
            enriched_updates.selectExpr(
                "update_id", "tree_id", "layer", *SCHEDULE_FIELDS
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.enriched.read()


def stream_spatial_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return each non-delete update with its maintenance schedule."""
    job = SpatialEnrichment(
        spark, new_scratch_folder(spark, "enrichment"), load_layers(spark, data_dir)
    )
    return replay_updates(job, load(spark, data_dir, UPDATES))
