"""Merge-on-read Parquet tables that ingest batches without a full rewrite."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arborline.operators.keyed import keep_last
from arborline.session import temporary_defaults
from arborline.sinks.tables import read_parts
from arborline.sinks.versions import new_version_name, read_pointer, write_pointer
from arborline.storage import Location, PathLike

# Reduces rows to one per key, preserving the schema. Pre-reducing subsets of the rows must not change the result.
MergeFunction = Callable[[DataFrame], DataFrame]

PARTS_PER_COMPACTION = 8
# Spark's default Parquet timestamp type (INT96) has no statistics, so scans could not skip old files.
_TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def latest_by(keys: Sequence[str], order_by: Sequence[str]) -> MergeFunction:
    """Return an upsert merge function that keeps the latest row per key, ordered by ``order_by``."""
    return lambda df: keep_last(df, keys, order_by)


class MergeTable:
    """A merge-on-read table. The merge function ``fold`` reduces each batch to one part and combines parts on read.

    Merge cost therefore scales with the batch, not the table. Parts at the same level are compacted eight at a
    time, which keeps the part count logarithmic. A part is committed only once the pointer file lists it, so
    after a failure readers see the last complete batch. Without ``fold`` the table is append-only.
    Only one writer is supported at a time. Reads are snapshots, unaffected by later merges.
    Files are sorted by the ``sorted_by`` columns so that filters on them can skip most of a compacted part too.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        fold: MergeFunction | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Location.of(folder)
        self._fold = fold or (lambda df: df)
        self._sorted_by = sorted_by

    @property
    def last_batch(self) -> int:
        """The ID of the last merged batch, or -1 if there is none."""
        return read_pointer(self._folder).get("batch", -1)

    @property
    def exists(self) -> bool:
        return self.last_batch >= 0

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table. ``key_filter`` selects whole keys before parts are merged, to avoid shuffling the rest."""
        state = self._state()
        df = self._scan(state, state["parts"])
        df = key_filter(df) if key_filter else df
        return self._fold(df) if len(state["parts"]) > 1 else df

    def read_last_batch(self) -> DataFrame:
        state = self._state()
        return self._scan(state, state["parts"][-1:])

    def merge(self, df: DataFrame, batch: int | None = None, fold: bool = True) -> None:
        """Merge a batch, skipping it if an equal or higher ID is already committed. ``batch`` defaults to the next ID.

        With ``fold=False`` the batch is stored as is, which avoids a shuffle when it has few duplicate keys. It is
        merged with the other parts on read, so only a table's first batch must then have one row per key.
        """
        state = read_pointer(self._folder) or {
            "batch": -1,
            "parts": [],
            "schema": df.schema.jsonValue(),
        }
        batch = state["batch"] + 1 if batch is None else batch
        if batch > state["batch"]:
            parts = [
                *self._compacted(state),
                self._write_part(self._fold(df) if fold else df, 0),
            ]
            write_pointer(self._folder, {**state, "batch": batch, "parts": parts})

    def stage(self, df: DataFrame, part: str) -> DataFrame:
        """Append ``df`` to an uncommitted ``part`` and return all rows staged in it.

        Staged rows are not reduced or sorted until the part is compacted.
        """
        with temporary_defaults(self._spark, _TIMESTAMP_PUSHDOWN_CONF):
            df.write.parquet((self._folder / part).uri, mode="append")
        return read_parts(self._spark, self._folder, [part], df.schema)

    def merge_staged(self, part: str, batch: int) -> None:
        """Commit a staged ``part`` as a batch, like :meth:`merge`. Cannot be used for the table's first batch."""
        state = self._state()
        if batch > state["batch"]:
            parts = [*self._compacted(state), {"name": part, "level": 0}]
            write_pointer(self._folder, {**state, "batch": batch, "parts": parts})

    def _compacted(self, state: dict[str, Any]) -> list[dict[str, Any]]:
        """Compact the last eight parts while they share a level. Levels are non-increasing, so compare only the ends."""
        parts = list(state["parts"])
        while (
            len(parts) >= PARTS_PER_COMPACTION
            and parts[-PARTS_PER_COMPACTION]["level"] == parts[-1]["level"]
        ):
            merged_df = self._fold(self._scan(state, parts[-PARTS_PER_COMPACTION:]))
            parts[-PARTS_PER_COMPACTION:] = [
                self._write_part(merged_df, parts[-1]["level"] + 1)
            ]
        return parts

    def _state(self) -> dict[str, Any]:
        state = read_pointer(self._folder)
        if not state:
            raise FileNotFoundError(f"nothing has been merged into {self._folder}")
        return state

    def _scan(self, state: dict[str, Any], parts: list[dict[str, Any]]) -> DataFrame:
        part_names = [part["name"] for part in parts]
        return read_parts(
            self._spark, self._folder, part_names, StructType.fromJson(state["schema"])
        )

    def _write_part(self, df: DataFrame, level: int) -> dict[str, Any]:
        part_name = new_version_name()
        sorted_df = df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df
        with temporary_defaults(df.sparkSession, _TIMESTAMP_PUSHDOWN_CONF):
            sorted_df.write.parquet((self._folder / part_name).uri)
        return {"name": part_name, "level": level}


class StagedBatch:
    """An uncommitted batch of a :class:`RevisableTable`, visible only to its writer.

    Rows are written directly to their final location, so no intermediate copy is needed.
    """

    def __init__(self, table: MergeTable, batch: int) -> None:
        self._table = table
        self.batch = batch
        self.part = new_version_name()

    def withdraw(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` as tombstones and return all tombstones in this batch."""
        return self._add(df, "false")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` as upserts, which override tombstones for the same key, and return all upserts in this batch."""
        return self._add(df, "true")

    def _add(self, df: DataFrame, is_active: str) -> DataFrame:
        flagged_df = df.selectExpr(
            "*", f"{is_active} AS _holds", f"{self.batch}L AS _batch"
        )
        return (
            self._table.stage(flagged_df, self.part)
            .where(f"_holds = {is_active}")
            .drop("_batch", "_holds")
        )


class RevisableTable:
    """A :class:`MergeTable` with one row per ``key`` that supports upserts and deletes."""

    def __init__(
        self, spark: SparkSession, folder: PathLike, key: Sequence[str]
    ) -> None:
        self._key = key
        self._table = MergeTable(
            spark, folder, latest_by(key, ["_batch", "_holds"]), sorted_by=key
        )

    @property
    def last_batch(self) -> int:
        return self._table.last_batch

    @property
    def exists(self) -> bool:
        return self._table.exists

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        return self._table.read(key_filter).where("_holds").drop("_batch", "_holds")

    def revised_since(self, batch: int) -> DataFrame:
        """Return the keys upserted or deleted after ``batch``."""
        return self._table.read(lambda df: df.where(f"_batch > {batch}")).select(
            *self._key
        )

    def draft(self) -> StagedBatch:
        """Start staging the next batch of an existing table. Pass it to :meth:`revise` to commit it."""
        return StagedBatch(self._table, self.last_batch + 1)

    def revise(
        self,
        updates: DataFrame | StagedBatch,
        deletes_df: DataFrame | None,
        batch: int,
        fold: bool = True,
    ) -> None:
        """Atomically delete the keys in ``deletes_df`` and upsert ``updates``. A key in both is upserted.

        For ``fold``, see :meth:`MergeTable.merge`. A staged batch includes its own deletes and is committed as is.
        """
        if isinstance(updates, StagedBatch):
            if deletes_df is not None or batch != updates.batch:
                raise ValueError(f"the draft is the whole of batch {updates.batch}")
            self._table.merge_staged(updates.part, batch)
            return
        changes_df = updates.selectExpr("*", "true AS _holds")
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.selectExpr(*self._key, "false AS _holds"),
                allowMissingColumns=True,
            )
        self._table.merge(
            changes_df.selectExpr("*", f"{batch}L AS _batch"), batch, fold
        )
