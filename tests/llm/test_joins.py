from arborline.llm.joins import salted_join
from arborline.operators.keyed import aggregate


def test_salted_join_distributes_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")

    joined_df = salted_join(
        skewed_df, aggregate(skewed_df, ["key"], "count(*) AS n"), "key", "n", "id"
    )

    partition_stats = aggregate(
        joined_df.selectExpr("*", "spark_partition_id() AS task"),
        ["task"],
        "count(*)",
        "sum(n)",
    ).collect()
    assert [sum(row[i] for row in partition_stats) for i in (1, 2)] == [
        90_000,
        30_000**2 + 60_000,
    ]
    assert max(row[1] for row in partition_stats) < 1.25 * 90_000 / len(partition_stats)
