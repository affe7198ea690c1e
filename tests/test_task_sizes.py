"""Test that the number of rows aggregated per task stays bounded as the table grows."""

from collections import Counter

from pyspark.sql import functions as F

from cotalake.operators.calendar import count_rows_by_day
from cotalake.operators.partitioning import repartition_by_day
from cotalake.operators.refined import build_daily_summary
from cotalake.operators.snapshots import deduplicate_snapshots, filter_valid_snapshots
from tests.builders import day, make_dataframe, make_snapshot
from tests.comparing import assert_same_rows, get_physical_plan


def test_deduplication_counts_duplicates_in_bounded_partitions(spark, settings):
    template_df = make_dataframe(spark, "fund_snapshots", [make_snapshot(0)]).drop(
        "cotacao"
    )
    prices = spark.range(600_000, numPartitions=1).selectExpr(
        "double(id % 599990) AS cotacao"
    )
    with settings({"spark.sql.shuffle.partitions": "1"}):
        deduplicated_df = deduplicate_snapshots(
            prices.crossJoin(F.broadcast(template_df))
        )
        assert (
            "Aggregate"
            not in get_physical_plan(deduplicated_df).rpartition(
                "Exchange hashpartitioning"
            )[2]
        )
        partition_stats = deduplicated_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("n_copies")
        )
        _, partition_sizes, copy_counts = zip(*partition_stats.collect())
    assert max(partition_sizes) <= 250_000
    assert (sum(partition_sizes), sum(copy_counts)) == (599_990, 600_000)


def test_repartition_splits_skewed_day_evenly_and_colocates_small_days(spark):
    df = spark.range(600_000).selectExpr(
        "date_add(DATE '2024-01-01', int(if(id < 500000, 10, id % 20))) AS dt",
        "string(id) AS papel",
    )
    repartitioned_df = repartition_by_day(df, count_rows_by_day(df), "papel")
    partition_day_counts = (
        repartitioned_df.groupBy(F.spark_partition_id().alias("part"), "dt")
        .count()
        .toPandas()
    )
    partition_sizes = partition_day_counts.groupby("part")["count"].sum()
    assert partition_sizes.max() <= min(250_000, 1.05 * partition_sizes.min())
    assert len(partition_day_counts) < 20 + len(partition_sizes)


def test_repartitioned_summary_uses_one_shuffle_even_with_missing_day_counts(spark):
    rows = [
        make_snapshot(n, t, p)
        for n in range(3)
        for t in ("A", "B", "")
        for p in (1.0, None)
    ]
    snapshots = filter_valid_snapshots(make_dataframe(spark, "fund_snapshots", rows))
    expected = build_daily_summary(snapshots).collect()
    for day_counts in (Counter(), Counter({day(0): 500_000, day(1): 6})):
        summary = build_daily_summary(
            repartition_by_day(snapshots, day_counts, "papel"), dealt_by=["task"]
        )
        plan = get_physical_plan(summary)
        assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
        assert_same_rows(summary, expected)
