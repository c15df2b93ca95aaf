import pytest
from pyspark.sql import functions as F

from signalmill.operators.joins import (
    broadcast_if_small,
    dimension_join,
    hot_key_join,
    lookup_join,
    with_exists_flag,
)
from tests.compare import assert_rows_equal, get_executed_plan


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = (
        spark.range(90_000).groupBy(F.floor(F.col("id") / 2).alias("key")).count()
    )
    assert "skew=true" not in get_executed_plan(
        df.join(lookup_df, "key", "left").agg(F.max("payload"), F.sum("count"))
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(df, lookup_df, ["key"]).agg(F.max("payload"), F.sum("count"))
    )


def test_null_keys_match_only_with_match_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], "inner", match_nulls=True),
        [(1, "one"), (None, "none")],
    )
    assert_rows_equal(
        with_exists_flag(df, "key", lookup_df.select("key"), "known"),
        [(1, True), (2, False), (None, False)],
    )


def test_hot_key_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id + 1 AS value")
    joined_df = hot_key_join(df, lookup_df, ["key"])
    agg_exprs = [F.count("*"), F.count("value"), F.sum("value")]
    assert_rows_equal(
        joined_df.agg(*agg_exprs), df.join(lookup_df, "key", "left").agg(*agg_exprs)
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5_000
    )


@pytest.mark.parametrize("limit", [60_000, 59_999], ids=["broadcast", "too large"])
def test_dimension_join_avoids_skew_regardless_of_dimension_size(
    spark, as_if_large, configure, limit
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = spark.range(90_000, numPartitions=4).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id + 1 AS value")
    joined_df = dimension_join(df, lookup_df, ["key"], limit=limit)
    baseline_df = df.join(lookup_df, "key", "left")

    def max_hot_rows_per_partition(result) -> int:
        return max(
            row[1]
            for row in result.groupBy(F.spark_partition_id())
            .agg(F.count_if(result.key == 0))
            .collect()
        )

    assert_rows_equal(
        joined_df.agg(F.count("*"), F.sum("value")),
        baseline_df.agg(F.count("*"), F.sum("value")),
    )
    assert (
        max_hot_rows_per_partition(joined_df),
        max_hot_rows_per_partition(baseline_df),
    ) == (7_500, 30_000)


def test_broadcasts_only_tables_within_row_limit(spark, as_if_large):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(broadcast_if_small(lookup_df, 10), "id")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        df.join(broadcast_if_small(lookup_df, 9), "id")
    )
