"""Test CSV cell casting against reference expressions, and record repartitioning. Malformed text is synthetic."""

import itertools
import re

import pytest

from arborline.functions import text
from arborline.operators.balance import repartition_file_records
from tests.builders import rows_frame


def make_all_strings_df(spark, alphabet, max_length):
    strings = (
        "".join(chars)
        for n in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    )
    return rows_frame(spark, [(value,) for value in strings], "v string")


@pytest.mark.parametrize("sql_type", ["int", "double"])
def test_cast_csv_cell_matches_parsing_the_stripped_text(spark, sql_type):
    stripped = text.strip_whitespace("v")
    expected = (
        text.to_number(stripped)
        if sql_type == "double"
        else text.to_integer(stripped, sql_type)
    )

    cells_df = make_all_strings_df(spark, "9-.ed \n\xa0", 5)

    assert (
        cells_df.where(
            f"{text.cast_csv_cell('v', sql_type)} IS DISTINCT FROM {expected}"
        ).collect()
        == []
    )


def test_repartition_rounds_partition_count_up_to_a_multiple_of_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(1000, numPartitions=n_cores + 1)

    assert (
        repartition_file_records(files_df, files_df).rdd.getNumPartitions()
        == 2 * n_cores
    )
