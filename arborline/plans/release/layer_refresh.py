"""Incrementally refresh a stored release to a new snapshot of the map layers, recomputing only the affected trees."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arborline.operators.balance import repartition_scan
from arborline.operators.keyed import semi_join, join_dimension
from arborline.plans.ingest.shapefiles import layers_from_shapefiles, read_shapefiles
from arborline.plans.release.job import SKIPPED_LAYERS
from arborline.plans.release.records import RECORD_FIELDS, Catalogue, load_catalogue
from arborline.plans.release.site import (
    build_document_files,
    documents,
    index_entry_expr,
    keep_last_per_tree,
    write_site,
)
from arborline.plans.spatial.editions import (
    ASSIGNMENT_COLUMNS,
    SITE_COLUMNS,
    LayerSnapshot,
    SnapshotDiff,
    compare_counts,
    feature_changes,
)
from arborline.plans.spatial.schedules import SCHEDULE_FIELDS, Layers, load_layers
from arborline.plans.spatial.segments import TREE_LAYER_EXPR
from arborline.schemas import INVENTORY, RELEASE_LAYER_FILES
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sinks.merge_table import RevisableTable
from arborline.sinks.reports import write_report
from arborline.sinks.tables import read_output, write_table
from arborline.sources.tables import load
from arborline.storage import Location, PathLike


class LayeredRelease:
    """A release that includes the spatial stage, stored so that its layers can be replaced.

    The wide ``records`` table is independent of the layers and is written once. Layer-dependent columns are in the
    narrow ``assignments`` table, to which a refresh appends only the affected trees' rows, as one batch. That batch
    is committed last, and its number identifies the snapshot folder under ``editions`` that the release was built
    from. A refresh is therefore atomic: after an interruption, readers see either the complete old release and
    snapshot or the complete new ones.
    """

    def __init__(self, spark: SparkSession, folder: PathLike) -> None:
        self._spark = spark
        self.folder = Location.of(folder)
        # The key includes all site columns, so that a lookup by position also finds the matching rows' tombstones.
        self._assignments = RevisableTable(
            spark, self.folder / "assignments", [*SITE_COLUMNS, *ASSIGNMENT_COLUMNS]
        )

    @property
    def last_batch(self) -> int:
        """The batch number of the current snapshot, starting at 0."""
        return self._assignments.last_batch

    @property
    def edition_folder(self) -> Location:
        """The folder with the current snapshot's tables and, except for the first snapshot, its refresh reports."""
        if not self._assignments.exists:
            raise FileNotFoundError(f"no release has been started in {self.folder}")
        return self._edition_folder(self.last_batch)

    def start(self, inventory: DataFrame, catalogue: Catalogue, layers: Layers) -> None:
        """Write the initial release of ``inventory`` using ``layers``. Do nothing if a release already exists."""
        if not self._assignments.exists:
            records, snapshot = run_concurrently(
                self._spark,
                lambda: write_table(
                    catalogue.records(inventory), self.folder / "records"
                ),
                lambda: LayerSnapshot.write(layers, self._edition_folder(0)),
            )
            self._assignments.revise(
                snapshot.assign(records.selectExpr("*", TREE_LAYER_EXPR)),
                None,
                0,
                fold=False,
            )

    def refresh(self, layers: Layers) -> DataFrame:
        """Replace all layers, and return each inventory row's schedules whose ``n_before`` and ``n_after`` differ.

        The result is saved as ``schedule_changes`` in the new :attr:`edition_folder`, along with ``feature_changes``
        and a report of how many trees were recomputed.
        """
        old_snapshot = LayerSnapshot.read(self._spark, self.edition_folder)
        batch = self.last_batch + 1
        folder = self._edition_folder(batch)
        new_snapshot = LayerSnapshot.write(layers, folder)
        diff, changed_features = run_concurrently(
            self._spark,
            lambda: SnapshotDiff.between(old_snapshot, new_snapshot),
            lambda: write_table(
                feature_changes(old_snapshot, new_snapshot), folder / "feature_changes"
            ),
        )
        draft = self._assignments.draft()
        before = draft.withdraw(self._assignments.read(diff.affected))
        observation = Observation()
        sites = materialize_as_parquet(
            before.select(*SITE_COLUMNS)
            .distinct()
            .observe(observation, F.expr("count(*) AS n_sites"))
        )
        n_recomputed = observation.get["n_sites"]
        after = (
            draft.upsert(new_snapshot.assign(sites, diff)) if n_recomputed else before
        )
        differences = compare_counts(
            before, after, ["row_no", "tree_id", *SCHEDULE_FIELDS], "n_rows"
        )
        schedule_changes = write_table(differences, folder / "schedule_changes")
        n_added, n_removed = changed_features.selectExpr(
            "coalesce(sum(n_added), 0)", "coalesce(sum(n_removed), 0)"
        ).first()
        write_report(
            folder,
            features_added=n_added,
            features_removed=n_removed,
            trees_recomputed=n_recomputed,
        )
        self._assignments.revise(draft, None, batch)
        return schedule_changes

    def changed_since(self, batch: int) -> DataFrame:
        """Return each distinct ``tree_id`` with an inventory row that was recomputed after ``batch``."""
        return self._assignments.revised_since(batch).select("tree_id").distinct()

    def read(self, trees: DataFrame | None = None) -> DataFrame:
        """Return the records, with ``row_no`` and ``plan_layer``, as if fully rebuilt from the current snapshot.

        If ``trees`` is given, only the records with those ids are shuffled and returned.
        """

        def filter_trees(df: DataFrame) -> DataFrame:
            return df if trees is None else semi_join(df, trees, ["tree_id"])

        schedules = self._assignments.read(filter_trees).select(
            "row_no", *SCHEDULE_FIELDS, "plan_layer", "n_rows"
        )
        joined = join_dimension(
            filter_trees(read_output(self._spark, self.folder / "records")),
            schedules,
            ["row_no"],
            "inner",
        )
        exploded = joined.selectExpr("*", "explode(sequence(1, n_rows)) AS copy_no")
        return exploded.select("row_no", *RECORD_FIELDS, *SCHEDULE_FIELDS, "plan_layer")

    def write_site(self) -> Location:
        """Write the map index and the tree documents as a new version of ``site``."""
        records = materialize_as_parquet(self.read())
        files = build_document_files(documents(keep_last_per_tree(records)))
        return write_site(
            self.folder / "site", records.selectExpr(index_entry_expr(records)), [files]
        )

    def _edition_folder(self, batch: int) -> Location:
        return self.folder / "editions" / str(batch)


def release_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a release from the layer tables, refresh it from the shapefiles, and return the schedule changes."""
    output = new_scratch_folder(spark, "layered-release")
    release = LayeredRelease(spark, output)
    inventory = repartition_scan(load(spark, data_dir, INVENTORY))

    def read_shapefile_layers() -> Layers:
        parsed = read_shapefiles(spark, load(spark, data_dir, RELEASE_LAYER_FILES))
        return layers_from_shapefiles(parsed, output / SKIPPED_LAYERS)

    def start_release() -> None:
        release.start(
            inventory, load_catalogue(spark, data_dir), load_layers(spark, data_dir)
        )

    layers, _ = run_concurrently(spark, read_shapefile_layers, start_release)
    return release.refresh(layers)
