"""Tests that skew-resistant operators match their plain equivalents and balance partitions."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators import joins, ordering
from ordermill.operators.joins import HotKeys
from ordermill.operators.merge import latest_per_key
from ordermill.operators.series import count_open_intervals
from tests.support.compare import assert_same_rows


def make_skewed_df(spark, num_rows: int, hot_key: int, value_column: str):
    """Build a DataFrame where a third of the rows have the hot key and a few have a null key."""
    key_expr = f"case when id % 3 = 0 then {hot_key} when id % 100 != 1 then id + {hot_key} end as key"
    return spark.range(num_rows).selectExpr(key_expr, f"id as {value_column}")


def max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffled(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("left_hot, right_hot", [(2, 4), (-1, -3), (4, 2)])
def test_salted_join_matches_plain_join(spark, how, left_hot, right_hot):
    left = make_skewed_df(spark, 18_000, left_hot, "a")
    right = make_skewed_df(spark, 15_000, right_hot, "b")
    assert sorted(joins.find_hot_keys("key", left, right).all) == sorted(
        [left_hot, right_hot]
    )
    salted_df = joins.skew_join(left, right, "key", how)
    plain_df = left.join(right, "key", how)
    assert_same_rows(salted_df.collect(), plain_df.collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, shuffled):
    left = make_skewed_df(spark, 600_000, 5, "a")
    right = spark.range(600_000).toDF("key")
    assert max_partition_share(left.join(right, "key")) > 1 / 3
    assert max_partition_share(joins.skew_join(left, right, "key")) < 1 / 5


def test_weighted_join_counts_pairs_when_key_is_hot_on_both_sides(spark):
    left = make_skewed_df(spark, 900_000, -1, "a").selectExpr("key", "a % 2 as a")
    right = make_skewed_df(spark, 900_000, -1, "b").select("key")
    pairs_df = joins.weighted_join(left, right, "key").filter("key = -1")
    assert sorted(pairs_df.collect()) == [(-1, a, 150_000 * 300_000) for a in (0, 1)]


def test_only_keys_exceeding_task_size_are_hot(spark):
    uniform_df = spark.range(1_500 * 4_000).selectExpr("id % 1500 as key")
    lookup_df = spark.range(1_500).toDF("key")
    hot_df = spark.range(3_000_000).selectExpr("-1L as key")
    assert joins.find_hot_keys("key", uniform_df, lookup_df) == HotKeys()
    assert joins.find_hot_keys("key", uniform_df.union(hot_df), lookup_df).all == [-1]


def test_weighted_join_is_exact_when_hot_keys_exceed_list_limit(spark):
    df = spark.range(200_000).selectExpr("id % 50 as key")
    assert joins.find_hot_keys("key", df, df).repeats_everywhere
    pairs_df = joins.weighted_join(df, df, "key")
    assert sorted(pairs_df.collect()) == [(key, 4_000**2) for key in range(50)]


@pytest.mark.parametrize("hot", [None, HotKeys(left={2: 4}, repeats_everywhere=True)])
def test_pre_aggregated_join_totals_match_plain_join(spark, hot):
    left = make_skewed_df(spark, 9_000, 2, "a").selectExpr(
        "key", "a % 7 as kind", "nullif(a % 5, 0) as day"
    )
    right = make_skewed_df(spark, 9_000, 2, "b").selectExpr("key", "b % 4 as other_day")
    measures = {"pairs": F.lit(1), "gap": F.expr("other_day - day")}
    plain_df = left.join(right, "key").withColumns(measures)
    aggregated_df = joins.pre_aggregated_join(
        left, right, "key", measures, uses="day", hot=hot
    )
    assert aggregated_df.count() < left.count()
    assert_same_rows(
        *(
            df.groupBy("kind").sum(*measures).collect()
            for df in (aggregated_df, plain_df)
        )
    )


def test_lookup_over_row_limit_is_not_broadcast(spark, shuffled, monkeypatch, capsys):
    df = make_skewed_df(spark, 300, 5, "a")
    lookup_df = spark.range(100).selectExpr("id as key", "-id as b")
    for limit, is_broadcast in [(100, True), (99, False)]:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
        joined_df = joins.lookup_join(df, lookup_df, "key", row_count=100)
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) is is_broadcast
        assert_same_rows(
            joined_df.collect(), df.join(lookup_df, "key", "left").collect()
        )


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    df = spark.sql(
        "FROM VALUES (1, null, 'z'), (1, 2, null), (2, null, 'a') AS (key, at, text)"
    )
    assert sorted(latest_per_key(df, ["key"], ["at"]).collect()) == [
        (1, 2, None),
        (2, None, "a"),
    ]


def test_sequential_ids_follow_sort_order_without_gaps(spark, shuffled):
    df = spark.range(5_000).selectExpr("(id * 7919) % 5000 as place")
    numbered_df = ordering.with_sequential_ids(df, ["place"], "serial", start=2**40)
    assert sorted(numbered_df.collect()) == [
        (2**40 + position, position) for position in range(5_000)
    ]


def test_lag_and_lead_over_range_blocks_match_single_window(spark, shuffled):
    df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, id % 500, -(id % 3)) as key", "id as step"
    )
    blocks_df = ordering.with_range_blocks(df, F.col("key") < 0, "step", "block")
    key_window = Window.partitionBy("key").orderBy("step")
    window_exprs = (F.row_number(), F.lag("step"), F.lead("step"))
    expected_df = df.select("*", *(expr.over(key_window) for expr in window_exprs))
    actual_df = ordering.with_lag_and_lead(
        blocks_df, "key", "step", "step", "block"
    ).drop("block")
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert max_partition_share(actual_df.filter("position > 0")) < 1 / 4


def test_count_open_intervals_matches_naive_daily_count(spark):
    endpoints = [None, *(date(2022, 1, day) for day in range(1, 9))]
    intervals = [(start, end, 3) for start in endpoints for end in endpoints]
    df = spark.createDataFrame(intervals, "start date, end date, weight long")
    bounds = {"open": (F.col("start"), F.col("end"))}
    expected = {
        day: sum(
            weight
            for start, end, weight in intervals
            if start and start <= day < (end or date.max)
        )
        for day in endpoints[3:7]
    }
    assert (
        dict(count_open_intervals(df, bounds, endpoints[3], endpoints[6]).collect())
        == expected
    )
