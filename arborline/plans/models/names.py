"""Infer botanical names from common names, based on their co-occurrence in the inventory."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.text import normalise_name
from arborline.operators.fuzzy import fuzzy_match_names
from arborline.operators.keyed import aggregate, join_dimension, mode_expr
from arborline.plans.cities.harmonise import load_harmonised
from arborline.schemas import INVENTORY
from arborline.scratch import checkpoint_eagerly
from arborline.session import run_concurrently
from arborline.sources.tables import load

MAX_TYPOS = 2
# Allow one typo per this many characters; otherwise 'Fig' would match 'Fir'.
CHARACTERS_PER_TYPO = 4
# Each typo multiplies the likelihood that a candidate is the intended name by this factor.
TYPO_ODDS = 0.002


def count_name_pairs(inventory: DataFrame) -> DataFrame:
    """Build the model: the record count ``n`` for each pair of normalised common name and botanical name."""
    named_records = inventory.where("name_common <> '' AND name_botanical <> ''")
    raw_counts = aggregate(
        named_records, ["name_common", "name_botanical AS botanical"], "count(*) AS n"
    )
    return aggregate(
        raw_counts,
        [f"{normalise_name('name_common')} AS known_name", "botanical"],
        "sum(n) AS n",
    )


def predict_botanical_names(names: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Predict a botanical name by weighted vote for each distinct normalised ``name`` that fuzzy-matches a known one.

    Each record with a similar common name votes, with a weight that decays with edit distance, so an exact match
    nearly always wins. ``confidence`` is the winner's vote share, penalised for edit distance and small sample size.
    """
    matches = fuzzy_match_names(names, pair_counts, MAX_TYPOS).where(
        f"distance * {CHARACTERS_PER_TYPO} <= length(name)"
    )
    # Integer weights keep the sums, and therefore ties, deterministic.
    weight_expr = f"CAST(n AS decimal(19)) * bigint(pow({round(1 / TYPO_ODDS)}, {MAX_TYPOS} - distance))"
    votes = aggregate(
        join_dimension(matches, pair_counts, ["known_name"], "inner"),
        ["name", "botanical"],
        f"sum({weight_expr}) AS votes",
        "sum(n) AS n",
        "min(distance) AS distance",
    )
    return aggregate(
        votes,
        ["name"],
        f"{mode_expr('botanical', 'votes')} AS predicted_botanical",
        "double(max(votes)) / sum(votes) * sum(n) / (sum(n) + 1) * (1 - min(distance) / length(name)) AS confidence",
    )


def infer_botanical_names(harmonised: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``predicted_botanical`` (null if unmatched) and ``confidence`` for city features with a common name."""
    passthrough_columns = ["feature_no", "city", "name_common", "name_botanical"]
    features, pair_counts = run_concurrently(
        inventory.sparkSession,
        lambda: checkpoint_eagerly(
            harmonised.selectExpr(
                *passthrough_columns, f"{normalise_name('name_common')} AS name"
            )
        ),
        lambda: checkpoint_eagerly(count_name_pairs(inventory)),
    )
    features = features.where(r"name_common RLIKE r'\p{L}'")
    predictions = join_dimension(
        features, predict_botanical_names(features, pair_counts), ["name"]
    )
    return predictions.selectExpr(
        *passthrough_columns,
        "predicted_botanical",
        "coalesce(confidence, 0) AS confidence",
    )


def botanical_name_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer botanical names for city trees so that those with only a common name can join to species attributes."""
    return infer_botanical_names(
        load_harmonised(spark, data_dir), load(spark, data_dir, INVENTORY)
    )
