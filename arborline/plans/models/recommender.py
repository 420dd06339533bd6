"""Recommend replacement species for a segment, based on what planners chose for segments with similar trees.

A segment's features (``cues``) are its two most frequent species. For each feature the model counts how often
each replacement was chosen. It also tracks how often planners retained the existing species, and which
replacements are most frequent overall. A candidate's score is the maximum across these signals, so the top three
are always among some feature's own top three, and no other candidates need to be joined.
"""

from pyspark.sql import DataFrame, SparkSession

from arborline.operators.effects import (
    UNLABELLED_FOLD,
    fold_expr,
    explode_training_folds,
)
from arborline.operators.keyed import (
    aggregate,
    top_n_per_key,
    join_dimension,
    union_all,
)
from arborline.plans.inventory.trees import standing_trees
from arborline.plans.spatial.schedules import get_planting_plans
from arborline.plans.spatial.segments import match_segments, build_segment_index
from arborline.schemas import INVENTORY, PLANTING
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.reports import write_report
from arborline.sources.tables import load
from arborline.storage import PathLike

NUM_SUGGESTIONS = 3
CUES_PER_SEGMENT = 2
# Smoothing term added to a feature's segment count, so that a feature seen once does not get a probability of 1.
SHRINKAGE = 2

_SEGMENT_KEYS = ["layer", "segment"]
# Constant feature shared by every segment, used to learn the most frequent labels overall.
_FALLBACK_CUE_EXPR = "named_struct('rank_no', 0, 'species', '')"


def build_segment_features(inventory: DataFrame, planting: DataFrame) -> DataFrame:
    """Return the ``cues``, ``planned_species`` and ``fold`` of each segment that has standing trees."""
    trees = match_segments(
        standing_trees(inventory), build_segment_index(planting)
    ).where("segment IS NOT NULL")
    counts = aggregate(
        trees,
        [*_SEGMENT_KEYS, "coalesce(name_botanical, '') AS species"],
        "count(*) AS n",
    )
    top_species = top_n_per_key(
        counts, _SEGMENT_KEYS, ["n DESC", "species"], CUES_PER_SEGMENT
    )
    features = aggregate(
        top_species,
        _SEGMENT_KEYS,
        f"array_append(collect_list(struct(rank_no, species)), {_FALLBACK_CUE_EXPR}) AS cues",
    )
    plans = get_planting_plans(planting).selectExpr(
        "plan_layer AS layer", "segment", "replacement_species AS planned_species"
    )
    features_with_labels = join_dimension(
        features, plans.where("planned_species <> ''"), _SEGMENT_KEYS
    )
    return features_with_labels.selectExpr(
        "*", fold_expr("segment", "planned_species IS NOT NULL")
    )


def _score_candidates(segments: DataFrame) -> DataFrame:
    """Return each segment's candidate ``label`` values with a ``score`` from the model for the segment's fold."""
    feature_keys = ["rank_no", "species"]
    features = segments.selectExpr(
        *_SEGMENT_KEYS, "fold", "planned_species AS label", "inline(cues)"
    )
    fold_counts = aggregate(
        features.where(f"fold <> {UNLABELLED_FOLD}"),
        ["fold", *feature_keys, "label"],
        "count(*) AS n",
    )
    counts = checkpoint_eagerly(
        aggregate(
            explode_training_folds(fold_counts),
            ["fold", *feature_keys, "label"],
            "sum(n) AS n",
        )
    )
    features = features.drop("label")

    top_labels = top_n_per_key(
        counts,
        ["fold", *feature_keys],
        ["n DESC", "label"],
        NUM_SUGGESTIONS,
        rank="place",
    )
    totals = aggregate(counts, ["fold", *feature_keys], "sum(n) AS total")
    score_expr = f"n / (total + {SHRINKAGE}) AS score"
    label_scores = join_dimension(
        top_labels, totals, ["fold", *feature_keys]
    ).selectExpr("fold", *feature_keys, "label", score_expr)

    retention_rates = aggregate(
        counts, ["fold", "rank_no"], "sum(IF(label = species, n, 0)) / sum(n) AS score"
    )
    labels = counts.where("rank_no = 0").selectExpr("fold", "label AS species", "label")
    retention_scores = join_dimension(
        join_dimension(features, labels, ["fold", "species"], "inner"),
        retention_rates,
        ["fold", "rank_no"],
    )
    return union_all(
        [
            join_dimension(features, label_scores, ["fold", *feature_keys], "inner"),
            retention_scores,
        ]
    )


def recommend_species(
    inventory: DataFrame, planting: DataFrame, output: PathLike
) -> DataFrame:
    """Return three ``suggestions`` per segment, best first. Report the held-out hit rate and a popularity baseline."""
    segments = checkpoint_eagerly(build_segment_features(inventory, planting))
    # Each feature has only a few candidates, so the collected list stays small.
    ranked_expr = "sort_array(collect_list(struct(-score, label))).label AS ranked"
    ranked = aggregate(_score_candidates(segments), _SEGMENT_KEYS, ranked_expr)
    labels = aggregate(
        segments.where("planned_species IS NOT NULL"),
        ["planned_species AS label"],
        "-count(*) AS rarity",
        "IF(min(segment) = max(segment), min(segment), NULL) AS only_segment",
    )
    top_labels = (
        labels.orderBy("rarity", "label")
        .limit(NUM_SUGGESTIONS)
        .selectExpr("collect_list(label)")
        .scalar()
    )
    # If a fold's model has fewer than three labels, pad the list with labels from other segment ids. To avoid
    # leakage, use an order that the segment's own labels (at most one per layer) cannot affect.
    fallback_labels = labels.orderBy("label").limit(NUM_SUGGESTIONS + 2)
    fallback_labels = fallback_labels.selectExpr(
        "sort_array(collect_list(struct(label, only_segment)))"
    ).scalar()
    padding_expr = (
        "filter(spares, spare -> spare.only_segment IS DISTINCT FROM segment).label"
    )
    suggestions_expr = f"slice(array_union(coalesce(ranked, array()), {padding_expr}), 1, {NUM_SUGGESTIONS}) AS suggestions"
    result = checkpoint_eagerly(
        join_dimension(segments, ranked, _SEGMENT_KEYS)
        .withColumns({"favourites": top_labels, "spares": fallback_labels})
        .selectExpr(
            *_SEGMENT_KEYS,
            "planned_species",
            suggestions_expr,
            "array_contains(favourites, planned_species) AS is_favourite",
        )
    )
    metrics = result.selectExpr(
        "count(planned_species) AS labelled_segments",
        "avg(int(array_contains(suggestions, planned_species))) AS held_out_hit_rate",
        "avg(int(is_favourite)) AS most_frequent_labels_hit_rate",
    )
    write_report(output, **metrics.first().asDict())
    return result.drop("is_favourite")


def replacement_species_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three replacement species for every segment that has trees."""
    output = new_scratch_folder(spark, "recommender")
    return recommend_species(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, PLANTING), output
    )
