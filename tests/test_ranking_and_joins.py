"""Ranks, medians and lookup joins stay exact when a group spans many partitions or salt buckets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cotalake.operators.joins import (
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from cotalake.operators.ranking import exact_median, with_rank
from cotalake.operators.smoothing import with_macd
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def values():
    """Return skewed data: a hot group where one value fills several partitions, plus smaller groups."""
    rng = np.random.default_rng(0)
    groups = ["hot"] * 1000 + ["odd"] * 301 + ["pair"] * 2 + ["single"]
    numbers = np.where(
        rng.random(len(groups)) < 0.3, -0.5, rng.normal(size=len(groups)).round(2)
    )
    return pd.DataFrame({"group": groups, "id": range(len(groups)), "value": numbers})


def test_ranks_match_pandas(spark, settings, values):
    expected = values.assign(rank=values.groupby("group").value.rank("min").astype(int))
    with settings(CLUSTER_LIKE_SETTINGS):
        ranked_df = with_rank(
            spark.createDataFrame(values), ["group"], F.col("value"), "rank", "id"
        )
        assert_same_rows(ranked_df, expected.itertuples(index=False))


def test_medians_match_pandas(spark, settings, values):
    expected = values.groupby("group").value.agg(["count", "median"]).itertuples()
    with settings(CLUSTER_LIKE_SETTINGS):
        assert_same_rows(
            exact_median(spark.createDataFrame(values), ["group"], "value", "id"),
            expected,
        )


def test_median_averages_middle_values_across_partitions(spark, settings):
    rows = [("g", n, value) for n, value in enumerate([1.0, 2.0, None, 4.0, 8.0])]
    rows.append(("h", 9, None))
    with settings(CLUSTER_LIKE_SETTINGS):
        df = spark.createDataFrame(rows, "group string, id int, value double")
        assert_same_rows(exact_median(df, ["group"], "value", "id"), [("g", 4, 3.0)])


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, settings):
    join_key = F.when(F.col("id") < 5000, 0).when(F.col("id") < 5990, F.col("id"))
    skewed_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(5500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    with settings(CLUSTER_LIKE_SETTINGS):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
        assert_same_rows(
            joined_df,
            collect_rows(
                skewed_df.join(lookup_df, "key", "left").select(joined_df.columns)
            ),
        )
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id()).toPandas().task
        )
    assert partition_ids.value_counts().max() < 1000


def test_fits_broadcast_enforces_row_and_byte_limits(spark):
    assert fits_broadcast(spark.range(MAX_BROADCAST_ROWS))
    assert not fits_broadcast(spark.range(MAX_BROADCAST_ROWS + 1))
    assert not fits_broadcast(
        spark.range(40).withColumn("text", F.repeat(F.lit("x"), 2**20))
    )


@pytest.mark.parametrize("n_keys", [3, MAX_BROADCAST_ROWS + 1])
def test_lookup_join_returns_same_rows_with_or_without_broadcast(
    spark, settings, n_keys
):
    df = spark.createDataFrame([(1, 2), (2, 2), (3, -1), (4, None)], "row int, id long")
    with settings(CLUSTER_LIKE_SETTINGS):
        joined_df = lookup_join(
            df, spark.range(n_keys).withColumn("found", F.lit(True)), ["id"], ["row"]
        )
        assert_same_rows(
            joined_df, [(1, 2, True), (2, 2, True), (3, -1, None), (4, None, None)]
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == (n_keys == 3)


def test_ema_state_carries_across_arrow_batches(spark, settings, values):
    def compute_ema(series, span):
        return series.groupby(values.group).transform(
            lambda s: s.ewm(span=span, adjust=False).mean()
        )

    expected = values.assign(
        fast=compute_ema(values.value, 3), slow=compute_ema(values.value, 9)
    )
    expected["macd"] = expected.fast - expected.slow
    expected["signal"] = compute_ema(expected.macd, 4)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        unordered_df = spark.createDataFrame(values.sample(frac=1, random_state=1))
        smoothed_df = with_macd(
            unordered_df, "group", "id", "value", fast=3, slow=9, signal=4
        )
        assert_same_rows(smoothed_df, expected.itertuples(index=False))
