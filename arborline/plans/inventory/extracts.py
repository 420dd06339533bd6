"""Deterministic inventory extracts: a row-capped download and a stratified sample for field checks."""

import math

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literal
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.plans.inventory.trees import standing_trees
from arborline.schemas import INVENTORY
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.reports import write_report
from arborline.sinks.tables import write_csv
from arborline.sources.tables import load
from arborline.storage import PathLike

# The city portal's row limit for a single download.
DOWNLOAD_CAP = 50_000
QUANTILE_ACCURACY = 10_000
SAMPLING_INTERVAL = 50
HASH_BUCKET_BITS = 5


def get_first_records(inventory: DataFrame, cap: int, total_rows: int) -> DataFrame:
    """Return the first ``cap`` of the inventory's ``total_rows`` records, ordered by ``tree_id`` and ``row_no``.

    A top-k sends each partition's top ``cap`` rows to a single final task. To reduce that, first compute an upper
    bound on ``tree_id`` from that column alone, then use it to filter the full-row scan.
    """
    cutoff_fraction = literal(
        min(1.0, cap / max(total_rows, 1) + 4 / QUANTILE_ACCURACY)
    )
    quantile_expr = f"coalesce(percentile_approx(double(tree_id), {cutoff_fraction}, {QUANTILE_ACCURACY}), 0)"
    approx_cutoff = inventory.selectExpr(quantile_expr).first()[0]
    # Casting to double may have rounded a very large id down.
    max_id = min(int(math.nextafter(approx_cutoff, math.inf)), 2**63 - 1)
    return (
        inventory.where(f"tree_id <= {max_id}L").orderBy("tree_id", "row_no").limit(cap)
    )


def write_capped_extract(
    inventory: DataFrame, output: PathLike, cap: int = DOWNLOAD_CAP
) -> DataFrame:
    """Write the extract as CSV with the portal's headers, report the number of omitted rows, and return the extract."""
    total_rows = inventory.count()
    extract = checkpoint_eagerly(get_first_records(inventory, cap, total_rows))
    write_csv(extract.select(*INVENTORY.headers), output, INVENTORY.headers)
    write_report(
        output,
        cap=cap,
        rows_written=min(cap, total_rows),
        rows_left_out=max(total_rows - cap, 0),
    )
    return extract


def sample_districts(
    trees: DataFrame, interval: int = SAMPLING_INTERVAL, seed: int = 0
) -> DataFrame:
    """Sample one in ``interval`` trees per district, rounded up, adding ``district_trees`` and ``weight``.

    The trees with the lowest id hash (``lot``) are selected, so the sample depends on ``seed`` but not on storage
    layout. A 32-bucket histogram of each district's hashes identifies the few buckets needed; only those are sorted.
    """
    hashed = checkpoint_eagerly(
        trees.selectExpr("*", f"xxhash64({seed}L, tree_id) AS lot")
    )
    bucketed = hashed.selectExpr(
        "*", f"shiftright(lot, {64 - HASH_BUCKET_BITS}) AS lot_range"
    )
    candidate_buckets = (
        aggregate(bucketed, ["district", "lot_range"], "count(*) AS n")
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY district) AS district_trees",
            "sum(n) OVER (PARTITION BY district ORDER BY lot_range) - n AS n_lower",
        )
        .selectExpr("*", f"(district_trees + {interval - 1}) DIV {interval} AS quota")
        .where("n_lower < quota")
    )
    ordered = OrderedSequences.of(
        join_dimension(bucketed, candidate_buckets, ["district", "lot_range"], "inner"),
        ["district"],
        ["lot", "tree_id"],
    )
    sampled = ordered.scan(totals={"draw_no": "1"}).rows.where("draw_no <= quota")
    return sampled.selectExpr(
        *trees.columns, "district_trees", "district_trees / quota AS weight"
    )


def write_field_sample(
    inventory: DataFrame,
    output: PathLike,
    interval: int = SAMPLING_INTERVAL,
    seed: int = 0,
) -> DataFrame:
    """Sample the standing trees, write them as CSV with location details for field crews, and return the sample."""
    sampled_keys = sample_districts(
        standing_trees(inventory).select("row_no", "tree_id", "district"),
        interval,
        seed,
    )
    details = inventory.select(
        "row_no", "name_botanical", "address", "street", "latitude", "longitude"
    )
    sample = checkpoint_eagerly(sampled_keys.join(details, "row_no").drop("row_no"))
    write_csv(sample, output)
    return sample


def inventory_capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first 50,000 records by tree id: the same size as the portal's download, but deterministic."""
    return write_capped_extract(
        load(spark, data_dir, INVENTORY), new_scratch_folder(spark, "extract")
    )


def field_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two percent of each district's standing trees, with weights that sum to the district total."""
    sample = write_field_sample(
        load(spark, data_dir, INVENTORY), new_scratch_folder(spark, "sample")
    )
    return sample.select(
        "tree_id", "district", "name_botanical", "district_trees", "weight"
    )
