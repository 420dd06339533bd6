"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage reads the previous stage's output and is materialized to shared storage before the next begins, so losing
an executor reruns only a few tasks of one stage. Every stage accepts an empty table and texts of any length, drops
rows with a null ``doc_id`` and treats rows with the same ID as one document. Extra columns pass through unchanged,
except that the last stage overwrites any named ``slot`` or ``position``.
"""

import argparse
import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arborline.llm.decontamination import drop_contaminated
from arborline.llm.digest_index import drop_exact_duplicates
from arborline.llm.jaccard_join import drop_near_duplicates
from arborline.llm.mixing import (
    TEMPERATURE,
    Source,
    SourceStats,
    sort_by_schedule,
    plan_mix,
    source_shares,
)
from arborline.llm.quality import drop_low_quality
from arborline.llm.tables import HOLDOUT_CONDITION, load
from arborline.operators.keyed import anti_join, union_all
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.session import build_session, temporary_defaults
from arborline.sinks.tables import read_or_build_table, write_table
from arborline.sinks.versions import read_pointer
from arborline.storage import Location, PathLike

# Executors and their idle Python workers retain the buffers of their largest Arrow batch, which causes memory
# pressure when a later stage fills the heap to sort.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    with temporary_defaults(spark, SMALL_ARROW_BATCH_CONF):
        return drop_low_quality(
            docs, load(spark, sf_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")
        )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8). Keep blank texts."""
    with temporary_defaults(spark, SMALL_ARROW_BATCH_CONF):
        return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item. Keep blank texts."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[Source, float] | None = None,
    budget: int | None = None,
    temperature: float = TEMPERATURE,
    shares: PathLike | None = None,
) -> DataFrame:
    """Interleave sources according to :func:`plan_mix`, dropping each one's surplus. Null counts as its own source.

    The result is in training order, with ``slot`` and ``position`` columns. If ``shares`` is given, each source's
    target and actual share of the text is written to that table.
    """
    schedule = plan_mix(SourceStats.of(docs), weights, budget, temperature)
    if shares:
        write_table(source_shares(schedule := materialize_as_parquet(schedule)), shares)
    return sort_by_schedule(docs, schedule)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_near_dedup", deduplicate_near),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    weights: Mapping[Source, float] | None = None,
    budget: int | None = None,
    temperature: float = TEMPERATURE,
    work: PathLike | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the training stream from the ``documents``, ``labels`` and ``benchmark`` tables in ``sf_dir``.

    ``weights`` are the sources' shares of the text and ``budget`` is the stream's length in characters. Without
    weights, large sources are downsampled according to ``temperature``; at 1 the mix drops nothing.

    The ``work`` directory stores each stage's output, ``source_shares``, and ``left_out``, which records the stage that
    dropped each excluded document. Rerunning with the same directory and ``run_id`` reuses completed filter stages,
    so you can resume an interrupted run or try a different mix.
    """
    work = Location.of(work) if work else new_scratch_folder(spark, "pipeline")
    *filter_stages, (mix_stage_name, mix_fn) = STAGES
    docs, input_version, dropped_dfs = (
        load(spark, sf_dir, "documents"),
        f"{run_id or uuid.uuid4().hex} on {sf_dir}",
        [],
    )

    def get_dropped_docs(stage_name: str, retained_docs: DataFrame) -> DataFrame:
        return anti_join(
            docs.select("doc_id").distinct(), retained_docs, ["doc_id"]
        ).selectExpr("*", f"'{stage_name}' AS stage")

    for stage_name, stage_fn in filter_stages:
        retained_docs = read_or_build_table(
            spark,
            work / stage_name,
            input_version,
            partial(stage_fn, spark, docs, sf_dir),
        )
        dropped_dfs.append(get_dropped_docs(stage_name, retained_docs))
        docs, input_version = retained_docs, read_pointer(work / stage_name)["version"]
    mixed_docs = mix_fn(
        spark, docs, sf_dir, weights, budget, temperature, work / "source_shares"
    )
    write_table(
        union_all([*dropped_dfs, get_dropped_docs(mix_stage_name, mixed_docs)]),
        work / "left_out",
    )
    return mixed_docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "sf_dir", metavar="tables", help="the folder with the input tables"
    )
    parser.add_argument(
        "output",
        help="a new folder for the stream, whose files in name order are the training order",
    )
    parser.add_argument(
        "--weights",
        type=json.loads,
        help='shares of the text, such as {"web": 7, "books": 3}',
    )
    parser.add_argument(
        "--budget", type=int, help="the length of the stream in characters"
    )
    parser.add_argument(
        "--temperature",
        type=float,
        default=TEMPERATURE,
        help="without weights; 1 leaves nothing out",
    )
    parser.add_argument(
        "--work", help="a folder for the stages and the account of what they left out"
    )
    parser.add_argument(
        "--run-id", help="pass that of an earlier run to keep its finished stages"
    )
    options = vars(parser.parse_args())
    output = options.pop("output")
    run(build_session(), **options).write.parquet(output)
