"""Instance-based schema matching: map the columns of unknown tables to known roles using their values.

Each column is profiled in several *views*, each a distribution over tokens: whole values, words, character patterns
and so on. The similarity of two columns in a view is the histogram intersection of their distributions, and a column's
score for a role is its highest score against that role's examples. No values are sampled out, and columns are compared
only through an equi-join on tokens. Each table's roles are then assigned one-to-one to maximise the total score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arborline.functions.sql import literal
from arborline.functions.text import normalise_name, to_integer, to_number
from arborline.operators.keyed import aggregate, top_n_per_key, join_dimension
from arborline.scratch import materialize_as_parquet

# The weight of each view in a score.
VIEW_WEIGHTS = {
    "value": 0.1,
    "word": 0.3,
    "shape": 0.2,
    "size": 0.15,
    "distinct": 0.1,
    "serial": 0.15,
}

_WORD_TOKENS_EXPR = r"regexp_extract_all(value, r'\p{L}+|[1-9][0-9]*|0(?![0-9])', 0)"
_WORD_COUNT_EXPR = "concat(least(size(split(value, ' ')), 6), ' words')"
_TOKEN_EXPRS = {
    "value": "array(value)",
    # Two columns of ids or house numbers may have no values in common, so all numbers map to one placeholder token.
    "word": f"IF(number IS NULL, {_WORD_TOKENS_EXPR}, array('#'))",
    "shape": r"array(regexp_replace(regexp_replace(value, r'\p{L}[\p{L} \x27-]*', 'a'), '[0-9]+', '9'))",
    "size": f"array(IF(number IS NULL, {_WORD_COUNT_EXPR}, string(floor(log1p(abs(number))))))",
}


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute the relative frequency (``share``) of each ``token`` per ``source``, ``column`` and ``view``.

    ``cells`` needs a string ``value`` and a count ``n``. Case and whitespace are normalised and blank values are
    ignored. Two views have only the tokens 'yes' and 'no': 'distinct' measures the uniqueness of the values, and
    'serial' measures how closely they resemble an auto-increment sequence.
    """
    column_keys = ["source", "column"]
    raw_counts = aggregate(cells, [*column_keys, "value"], "sum(n) AS n")
    value_counts = aggregate(
        raw_counts, [*column_keys, f"{normalise_name('value')} AS value"], "sum(n) AS n"
    ).where("value IS NOT NULL")
    numeric_exprs = [
        f"{to_number('value')} AS number",
        f"double({to_integer('value')}) AS whole",
    ]
    value_counts = materialize_as_parquet(value_counts.selectExpr("*", *numeric_exprs))

    views = ", ".join(
        f"'{view}', {token_expr}" for view, token_expr in _TOKEN_EXPRS.items()
    )
    tokens = value_counts.selectExpr(
        *column_keys, "n", f"explode(map({views})) AS (view, tokens)"
    ).selectExpr(
        *column_keys, "view", "explode(tokens) AS token", "n / size(tokens) AS weight"
    )
    column_stats = materialize_as_parquet(
        aggregate(
            value_counts,
            column_keys,
            "sum(n) AS n_values",
            "count(*) / sum(n) AS distinct_share",
            "coalesce(count(whole) / greatest(sum(n), max(whole) - min(whole) + 1), 0) AS serial_share",
        )
    )
    token_weights = join_dimension(
        aggregate(tokens, [*column_keys, "view", "token"], "sum(weight) AS weight"),
        column_stats,
        column_keys,
    )
    # Small tables of measurements also have many distinct values. The exponent separates out near-unique columns.
    ratio_map_expr = (
        "map('distinct', pow(distinct_share, 4), 'serial', pow(serial_share, 4))"
    )
    ratios = column_stats.selectExpr("*", f"explode({ratio_map_expr}) AS (view, yes)")
    return token_weights.selectExpr(
        *column_keys, "view", "token", "weight / n_values AS share"
    ).union(
        ratios.selectExpr(
            *column_keys, "view", "explode(map('yes', yes, 'no', 1 - yes))"
        )
    )


def score_against_examples(profiles: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute a similarity ``score``, from 0 to 1, for each profiled column per ``example_source`` and ``example_column``.

    The ``overlap`` struct holds the overlap in each view. Both inputs are outputs of :func:`profile_columns`. The join
    fans each token out to at most one row per example, so keep the number of examples small.
    """
    renamed_examples = examples.withColumnsRenamed(
        {name: f"example_{name}" for name in ("source", "column", "share")}
    )
    weight_cases = " ".join(
        f"WHEN '{view}' THEN {literal(weight)}" for view, weight in VIEW_WEIGHTS.items()
    )
    # Round to nine decimals to remove floating-point differences caused by summation order.
    score_expr = f"round(sum(CASE view {weight_cases} END * least(share, example_share)), 9) AS score"
    view_overlaps = (
        f"round(sum(IF(view = '{view}', least(share, example_share), 0)), 9) AS `{view}`"
        for view in VIEW_WEIGHTS
    )
    overlap_expr = f"struct({', '.join(view_overlaps)}) AS overlap"
    matched_tokens = join_dimension(
        profiles, renamed_examples, ["view", "token"], "inner"
    )
    return aggregate(
        matched_tokens,
        ["source", "column", "example_source", "example_column"],
        score_expr,
        overlap_expr,
    )


def find_max_weight_matching(scores: np.ndarray) -> list[tuple[int, int]]:
    """Return the (row, column) pairs of a maximum-weight bipartite matching, using only positive scores.

    Uses bitmask dynamic programming over column subsets, so the number of columns must be small.
    """
    best_by_mask: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
    for row, row_scores in enumerate(scores):
        for mask, (total, matching) in list(best_by_mask.items()):
            for column in np.flatnonzero(row_scores > 0).tolist():
                new_mask = mask | 1 << column
                if (
                    new_mask != mask
                    and total + row_scores[column]
                    > best_by_mask.get(new_mask, (0.0,))[0]
                ):
                    best_by_mask[new_mask] = total + row_scores[column], [
                        *matching,
                        (row, column),
                    ]
    return max(best_by_mask.values(), key=lambda entry: entry[0])[1]


def assign_roles(scores: DataFrame, n_roles: int) -> DataFrame:
    """Return the one-to-one assignment of ``column`` to ``role`` with the highest total ``score`` per ``source``."""

    def solve_assignment(candidates: pa.Table) -> pa.Table:
        column_idx, role_idx = (
            np.unique(candidates[name].to_pylist(), return_inverse=True)[1]
            for name in ("column", "role")
        )
        score_matrix = np.zeros((column_idx.max() + 1, n_roles))
        row_indices = np.zeros((column_idx.max() + 1, n_roles), np.int64)
        score_matrix[column_idx, role_idx], row_indices[column_idx, role_idx] = (
            candidates["score"].to_numpy(),
            np.arange(len(candidates)),
        )
        return candidates.take(
            pa.array(
                [row_indices[pair] for pair in find_max_weight_matching(score_matrix)],
                pa.int64(),
            )
        )

    # Keeping the top n_roles columns per role is sufficient, since the other roles can take at most n_roles - 1 of them.
    top_candidates = top_n_per_key(
        scores, ["source", "role"], ["score DESC", "column"], n_roles
    ).select(*scores.columns)
    return top_candidates.groupBy("source").applyInArrow(
        solve_assignment, top_candidates.schema
    )
