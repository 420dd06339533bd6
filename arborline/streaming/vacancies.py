"""Track when each tree site is reported empty and how long it takes to be replanted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arborline.operators.keyed import aggregate
from arborline.plans.inventory.trees import is_empty_site_expr
from arborline.schemas import UPDATES
from arborline.scratch import new_scratch_folder
from arborline.sinks.merge_table import latest_by
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.streaming.job import StreamJob
from arborline.streaming.replay import replay_updates

_DAY_US = 86_400_000_000


def site_vacancies(updates: DataFrame) -> DataFrame:
    """Return each edited tree's ``n_edits`` and ``vacancies`` (runs of consecutive edits reporting the site empty)."""
    edit_expr = f"struct(modified_at, update_id, name_botanical, {is_empty_site_expr()} AS is_empty)"
    valid_updates = updates.where("NOT is_deleted AND modified_at IS NOT NULL")
    edits_per_site = aggregate(
        valid_updates, ["tree_id"], f"sort_array(collect_set({edit_expr})) AS edits"
    )
    transitions_expr = "filter(edits, (edit, i) -> edit.is_empty <> coalesce(get(edits, i - 1).is_empty, false)) AS turns"
    replanting_expr = "get(turns, i + 1)"
    vacancy_expr = f"""struct(
        turn.update_id,
        turn.modified_at AS emptied_at,
        {replanting_expr}.modified_at AS replanted_at,
        {replanting_expr}.name_botanical AS new_species,
        int((unix_micros({replanting_expr}.modified_at) - unix_micros(turn.modified_at)) DIV {_DAY_US}L) AS days_empty)"""
    vacancies_expr = f"filter(transform(turns, (turn, i) -> {vacancy_expr}), (run, i) -> i % 2 = 0) AS vacancies"
    return edits_per_site.selectExpr("*", transitions_expr).selectExpr(
        "tree_id", "size(edits) AS n_edits", vacancies_expr
    )


class SiteVacancies(StreamJob):
    """Maintains every site's vacancies in ``sites``. A late edit may split, close or backdate a vacancy.

    Each tree's edit history is small and is stored in keyed state with no expiry. A batch reads and recomputes only
    the trees it updates, regardless of the total history size or how late an edit arrives.
    """

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        super().__init__(spark, output)
        self.sites = self._table("sites", latest_by(["tree_id"], ["n_edits"]))

    def start(
        self, stream: DataFrame, until_drained: bool = False
    ) -> list[StreamingQuery]:
        return [
            self._merge_stateful(
                site_vacancies(stream), "sites", self.sites, until_drained
            )
        ]

    def result(self) -> DataFrame:
        return self.sites.read().selectExpr("tree_id", "inline(vacancies)")


def stream_site_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return one row per interval during which a site was empty."""
    return replay_updates(
        SiteVacancies(spark, new_scratch_folder(spark, "vacancies")),
        load(spark, data_dir, UPDATES),
    )
