"""Exact edit-distance join between two sets of names.

Each known name is split into ``max_edits + 1`` segments, so any matching name contains at least one segment unchanged
and at almost the same position. An equi-join on segments generates candidates, which ``levenshtein`` then verifies
(Li, Deng, Wang and Feng, "Pass-Join", 2011). The number of join keys per name is independent of its length.
"""

from pyspark.sql import DataFrame


def fuzzy_match_names(
    names: DataFrame, known_names: DataFrame, max_edits: int
) -> DataFrame:
    """Match each ``name`` to every ``known_name`` within ``max_edits``, with their edit ``distance`` in code points."""
    n_segments = max_edits + 1
    segment_start = f"piece_no * known_length DIV {n_segments}"
    segment_length = f"(piece_no + 1) * known_length DIV {n_segments} - {segment_start}"
    # At least one unchanged segment has no more edits before it than segments before it, and likewise after it.
    alignments = ", ".join(
        f"struct({segment_index}, {prefix_delta}, {prefix_delta + suffix_delta})"
        for segment_index in range(n_segments)
        for prefix_delta in range(-segment_index, segment_index + 1)
        for suffix_delta in range(
            segment_index - max_edits, max_edits - segment_index + 1
        )
    )
    known_segments = (
        known_names.selectExpr("known_name", "length(known_name) AS known_length")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece_no")
        .selectExpr(
            "*", f"substr(known_name, {segment_start} + 1, {segment_length}) AS piece"
        )
    )
    probes = (
        names.select("name")
        .distinct()
        .selectExpr("name", f"inline(array({alignments})) AS (piece_no, moved, grown)")
        .selectExpr("*", "length(name) - grown AS known_length")
        .selectExpr(
            "name",
            "known_length",
            "piece_no",
            f"substr(name, {segment_start} + moved + 1, {segment_length}) AS piece",
        )
    )
    return (
        probes.join(known_segments, ["known_length", "piece_no", "piece"])
        .selectExpr(
            "name",
            "known_name",
            f"levenshtein(name, known_name, {max_edits}) AS distance",
        )
        .where("distance >= 0")
        .distinct()
    )
