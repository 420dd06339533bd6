"""Read files that each contain a single JSON array of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arborline.functions.json_text import deduplicate_keys, parse_json_strict
from arborline.functions.sql import with_pushdown_barrier
from arborline.operators.balance import repartition_file_records
from arborline.storage import PathLike

_OBJECT_ARRAY_SCHEMA = "array<map<string, variant>>"
# Without this setting, Spark treats a nested object with duplicate keys as invalid JSON.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def read_json_arrays(
    spark: SparkSession, path: PathLike, schema: StructType | str
) -> DataFrame:
    """Read the records of all JSON arrays under ``path`` with an explicit schema, failing on malformed files."""
    return spark.read.schema(schema).json(
        str(path), multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )


def parse_json_arrays(landed_files_df: DataFrame) -> DataFrame:
    """Explode each landed file's JSON array into one row per object, without enforcing a schema.

    ``record_no`` is 1-based. ``fields`` maps each key to its value as a variant, which distinguishes missing from
    null and "12" from 12. A file that is not exactly one array of objects produces a single row with an error
    ``reason``, which is null for all other rows. Evaluate the result with ``ALLOW_DUPLICATE_KEYS_CONF`` set.
    """
    lineage_columns = ["file_id", "file_path", "landed_at"]
    reason_expr = """CASE
        WHEN parsed.valid IS NOT TRUE THEN 'not valid JSON'
        WHEN forall(parsed.value, item -> item IS NOT NULL) IS NOT TRUE THEN 'not an array of objects' END"""
    records_df = (
        landed_files_df.selectExpr(
            *lineage_columns,
            with_pushdown_barrier(
                parse_json_strict("file_text", _OBJECT_ARRAY_SCHEMA), "parsed"
            ),
        )
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *lineage_columns,
            "reason",
            "posexplode_outer(IF(reason IS NULL, parsed.value, NULL)) AS (position, fields)",
        )
        .where("reason IS NOT NULL OR position IS NOT NULL")
    )
    fields_expr = f"{deduplicate_keys('fields')} AS fields"
    return repartition_file_records(records_df, landed_files_df).selectExpr(
        *lineage_columns, "position + 1 AS record_no", fields_expr, "reason"
    )
