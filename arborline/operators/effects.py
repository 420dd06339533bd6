"""A cross-fitted additive model of categorical features, trained using only aggregations.

A prediction is the sum of one *effect* per feature. Features are fitted sequentially, from general to specific,
each on the residuals of the previous ones. Effects of values with few rows are shrunk towards 0, so
rare and unseen values fall back on the more general features.

A single scan trains ``NUM_FOLDS + 1`` models: one per held-out fold, for out-of-fold predictions without
target leakage, and one on all folds, for unlabelled rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arborline.functions.sql import literal
from arborline.operators.keyed import aggregate, join_dimension, union_all
from arborline.scratch import checkpoint_eagerly

NUM_FOLDS = 10
# The fold assigned to unlabelled rows. Its model is trained on all labelled rows.
UNLABELLED_FOLD = NUM_FOLDS
BASE_FEATURE = "base"


def fold_expr(group_key: str, is_labelled: str) -> str:
    """Return SQL for the ``fold`` column. Labelled rows with equal ``group_key`` expressions get the same fold."""
    return f"IF({is_labelled}, CAST(pmod(xxhash64({group_key}), {NUM_FOLDS}) AS int), {UNLABELLED_FOLD}) AS fold"


def explode_training_folds(df: DataFrame) -> DataFrame:
    """Replicate each row for every model that trains on it, replacing ``fold`` with that model's fold."""
    other_columns = [column for column in df.columns if column != "fold"]
    return df.selectExpr(
        *other_columns,
        f"explode(array_remove(sequence(0, {NUM_FOLDS}), fold)) AS model",
    ).toDF(*other_columns, "fold")


def fit_effects(
    df: DataFrame, target: str, features: Sequence[str], shrinkage: float
) -> DataFrame:
    """Fit the models and return them as rows of ``fold``, ``feature``, ``value`` and ``effect``.

    ``df`` must have ``fold`` and the ``features`` as string columns. ``shrinkage`` is the row count at which a value
    gets half of its observed effect.
    """
    labelled = df.where(f"fold <> {UNLABELLED_FOLD}")
    residuals = checkpoint_eagerly(
        aggregate(
            labelled,
            ["fold", *features],
            "count(*) AS n",
            f"double(sum({target})) AS rest",
        )
    )
    residuals = explode_training_folds(residuals).selectExpr(
        "*", f"'' AS {BASE_FEATURE}"
    )
    effect_dfs = []
    for feature in (BASE_FEATURE, *features):
        # Round to nine decimals to mask floating-point differences caused by summation order.
        effect_expr = f"round(sum(rest) / (sum(n) + {literal(0.0 if feature == BASE_FEATURE else shrinkage)}), 9) AS effect"
        effects = checkpoint_eagerly(
            aggregate(residuals, ["fold", feature], effect_expr)
        )
        effect_dfs.append(
            effects.selectExpr(
                "fold",
                f"{literal(feature)} AS feature",
                f"{feature} AS value",
                "effect",
            )
        )
        with_effect = join_dimension(residuals, effects, ["fold", feature])
        residuals = with_effect.selectExpr(
            "fold", *features, "n", "rest - n * effect AS rest"
        )
    return union_all(effect_dfs)


def with_score(df: DataFrame, model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``score`` using the model for each row's ``fold``. It is null only if that model had no training labels."""
    columns = df.columns
    scored = df.selectExpr("*", f"'' AS {BASE_FEATURE}")
    score_expr = "effect"
    for feature in (BASE_FEATURE, *features):
        effects = model.where(f"feature = {literal(feature)}").selectExpr(
            "fold", f"value AS {feature}", "effect"
        )
        scored = join_dimension(scored, effects, ["fold", feature]).selectExpr(
            *columns, f"{score_expr} AS score"
        )
        score_expr = "score + coalesce(effect, 0)"
    return scored
