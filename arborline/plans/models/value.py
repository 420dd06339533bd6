"""Predict appraised tree values for the whole region, training on the cities that report them.

An appraisal is a product of size and species factors, so the model fits additive effects on the log of the value.
"""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.text import normalise_name
from arborline.operators.effects import fit_effects, fold_expr, with_score
from arborline.plans.cities.harmonise import load_harmonised
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.reports import write_report
from arborline.sinks.tables import write_table
from arborline.storage import Location, PathLike

FEATURES = {
    "trunk": "string(diameter_min_in)",
    "trunk_and_height": "concat(diameter_min_in, ' by ', height_min_ft)",
    "species": f"coalesce({normalise_name('name_botanical')}, {normalise_name('name_common')})",
}
SHRINKAGE = 0.5
# Prevents exp() from overflowing, regardless of the label values.
MAX_LOG_VALUE = 700

_IS_LABELLED_CONDITION = "estimated_value > 0 AND estimated_value < double('inf')"


def train_value_model(harmonised: DataFrame, output: PathLike) -> DataFrame:
    """Save the ``model``, report its held-out error, and return a ``predicted_value`` for every measured tree."""
    # Assign duplicates of a tree to the same fold to prevent leakage between them.
    fold_key = "city, tree_id, IF(tree_id IS NULL, feature_no, NULL)"
    passthrough_columns = ["feature_no", "city", "estimated_value"]
    is_measured_expr = "diameter_min_in >= 0 AND height_min_ft >= 0 AS is_measured"
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    features = harmonised.selectExpr(
        *passthrough_columns,
        fold_expr(fold_key, _IS_LABELLED_CONDITION),
        is_measured_expr,
        *feature_exprs,
    )
    measured = checkpoint_eagerly(features).where("is_measured")
    effects = fit_effects(measured, "ln(estimated_value)", list(FEATURES), SHRINKAGE)
    model = write_table(effects, Location.of(output) / "model")
    prediction_expr = (
        f"IF(score IS NULL, 0D, exp(least(score, {MAX_LOG_VALUE}))) AS predicted_value"
    )
    predictions = checkpoint_eagerly(
        with_score(measured, model, list(FEATURES)).selectExpr(
            *passthrough_columns, prediction_expr
        )
    )

    labelled = predictions.where(_IS_LABELLED_CONDITION)
    median = labelled.selectExpr("percentile_approx(estimated_value, 0.5)").scalar()
    metrics = labelled.withColumn("median", median).selectExpr(
        "count(*) AS labelled_trees",
        "avg(abs(predicted_value - estimated_value)) AS held_out_mean_error",
        "avg(abs(median - estimated_value)) AS median_value_mean_error",
    )
    write_report(output, **metrics.first().asDict())
    return predictions


def tree_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the appraised value of each city tree that has both a trunk class and a height class."""
    return train_value_model(
        load_harmonised(spark, data_dir), new_scratch_folder(spark, "value-model")
    )
