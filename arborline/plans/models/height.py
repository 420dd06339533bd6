"""Predict height classes from trunk size and species: height increases with trunk size, with a per-species offset."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.text import normalise_name
from arborline.operators.effects import (
    UNLABELLED_FOLD,
    fit_effects,
    fold_expr,
    with_score,
)
from arborline.plans.inventory.trees import standing_trees
from arborline.schemas import INVENTORY
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.reports import write_report
from arborline.sinks.tables import read_output, write_table
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

HEIGHT_GROUPS = range(1, 6)
MIDDLE_GROUP = 3
FEATURES = {"trunk": "string(dbh_group)", "species": normalise_name("name_botanical")}
SHRINKAGE = 1.0

_FEATURE_COLUMNS = [f"{expr} AS {name}" for name, expr in FEATURES.items()]


def _predict(trees: DataFrame, model: DataFrame, *extra_columns: str) -> DataFrame:
    nearest_group = f"int(least(greatest(round(coalesce(score, {MIDDLE_GROUP})), {HEIGHT_GROUPS[0]}), {HEIGHT_GROUPS[-1]}))"
    return with_score(trees, model, list(FEATURES)).selectExpr(
        "tree_id", *extra_columns, f"{nearest_group} AS predicted_group"
    )


def train_height_model(trees: DataFrame, output: PathLike) -> DataFrame:
    """Fit and save the model, report held-out accuracy, and return each tree's recorded and predicted height group."""
    is_labelled = f"height_group BETWEEN {HEIGHT_GROUPS[0]} AND {HEIGHT_GROUPS[-1]}"
    label_expr = f"IF({is_labelled}, height_group, NULL) AS height_group"
    dataset = checkpoint_eagerly(
        trees.selectExpr(
            "tree_id", label_expr, fold_expr("tree_id", is_labelled), *_FEATURE_COLUMNS
        )
    )
    model = write_table(
        fit_effects(dataset, "height_group", list(FEATURES), SHRINKAGE),
        Location.of(output) / "model",
    )
    predictions = checkpoint_eagerly(_predict(dataset, model, "height_group"))
    class_frequencies = ", ".join(
        f"avg(int(height_group = {group}))" for group in HEIGHT_GROUPS
    )
    metrics = predictions.selectExpr(
        "count(height_group) AS labelled_trees",
        "avg(int(predicted_group = height_group)) AS held_out_accuracy",
        f"greatest({class_frequencies}) AS most_frequent_group_accuracy",
    )
    write_report(output, **metrics.first().asDict())
    return predictions


def predict_heights(trees: DataFrame, model_dir: PathLike) -> DataFrame:
    """Score another inventory with the model that :func:`train_height_model` saved in ``model_dir``."""
    model = read_output(trees.sparkSession, Location.of(model_dir) / "model")
    return _predict(
        trees.selectExpr("tree_id", f"{UNLABELLED_FOLD} AS fold", *_FEATURE_COLUMNS),
        model,
    )


def height_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a height group for every standing tree, to impute missing values and cross-check recorded ones."""
    return train_height_model(
        standing_trees(load(spark, data_dir, INVENTORY)),
        new_scratch_folder(spark, "height-model"),
    )
