"""Tests for quantiles, running totals and joins when a third of the rows share one key or value."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from gridwear.errors import JoinCardinalityError
from gridwear.models.row_sums import FAN_IN, RowSums
from gridwear.operators import joins, ordering, quantiles

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    keys = rng.choice(["hot", "hot", "hot", "a", "b", "c", "d", "e", None], 3000)
    values = np.where(rng.random(3000) < 1 / 3, 7.0, rng.normal(5, 20, 3000))
    return pd.DataFrame({"id": range(3000), "key": keys, "value": values})


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [0.0, -0.0, 5e-324, -1e300, 1e300, 2.0],
        [1 + step * 2**-52 for step in range(500)] + [1.001],
        np.random.default_rng(1).lognormal(4, 1, 4000).tolist(),
    ],
    ids=["single", "extreme", "adjacent doubles", "many"],
)
def test_quantiles_are_exact(frame, values):
    df = frame("v double", [(v,) for v in [*values, None, math.nan]])
    probabilities = [0, 0.4, 0.5, 0.95, 1]
    actual = quantiles.quantiles(df, col("v"), probabilities)
    assert actual == pytest.approx(
        np.quantile(values, probabilities), rel=1e-13, abs=1e-300
    )
    assert actual[2] == pytest.approx(np.median(values), rel=2**-52, abs=1e-300)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 3000),
    st.sampled_from([1e-9, 1e-3, 1]),
    st.booleans(),
)
def test_median_and_mad_are_exact(frame, seed, size, stddev, two_clusters):
    values = np.random.default_rng(seed).normal(4, stddev, size).round(seed % 12 + 1)
    values[::2] += 3 * two_clusters
    actual = quantiles.median_and_mad(frame("v double", values[:, None]), col("v"))
    expected = np.median(values), np.median(abs(values - np.median(values)))
    assert actual == pytest.approx(expected, rel=0, abs=4e-15)


def test_median_of_all_null_column_is_none(frame):
    assert quantiles.median(frame("v double", [(None,)]), col("v")) is None


@pytest.mark.parametrize("few", [100, 2], ids=["histograms", "ranking"])
def test_medians_by_group(spark, skewed, few):
    actual = quantiles.medians_by_group(
        spark.createDataFrame(skewed), "key", "value", few
    ).collect()
    groups = skewed.groupby("key").value
    assert {row.key: row["values"] for row in actual} == groups.size().to_dict()
    assert {row.key: row.median for row in actual} == pytest.approx(
        groups.median().to_dict()
    )


@pytest.fixture(params=[10_000, 7], ids=["one batch", "many batches"])
def batch_rows(request, spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_running_totals_carry_across_blocks(spark, skewed, batch_rows):
    totals_df = ordering.running_totals(
        spark.createDataFrame(skewed),
        ["key"],
        [desc("value"), "id"],
        {"sum": col("id")},
        with_group_totals=True,
    )
    actual = totals_df.toPandas().sort_values("id")
    groups = skewed.sort_values(["value", "id"], ascending=[False, True]).groupby(
        "key", dropna=False
    )
    assert actual["sum"].tolist() == groups.id.cumsum().sort_index().tolist()
    assert actual.sum_total.tolist() == groups.id.transform("sum").sort_index().tolist()


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 1], ids=["few", "many"]
)
def test_ranks_carry_across_blocks(spark, skewed, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.createDataFrame(skewed)
    order_by = [desc("value"), "id"]
    ranked_df = ordering.with_rank(df, "n", order_by, ["key"], with_group_size=True)
    actual = ranked_df.toPandas().sort_values("id")
    sorted_pdf = skewed.sort_values(["value", "id"], ascending=[False, True])
    groups = sorted_pdf.groupby("key", dropna=False)
    assert ranked_df.columns == [*df.columns, "n", "n_total"]
    assert actual.n.tolist() == (groups.cumcount() + 1).sort_index().tolist()
    assert actual.n_total.tolist() == groups.id.transform("size").sort_index().tolist()


def test_ranks_and_running_totals_handle_empty_input(frame):
    assert ordering.with_rank(frame("id int", []), "n", ["id"]).collect() == []
    assert (
        ordering.running_totals(
            frame("id int", []), [], ["id"], {"n": lit(1)}
        ).collect()
        == []
    )


@pytest.mark.parametrize("max_rows", [None, 100])
def test_range_partition_splits_hot_key_across_blocks(spark, skewed, max_rows):
    partitioned_df = ordering.range_partition(
        spark.createDataFrame(skewed), ["key", "id"], max_rows
    )
    block_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(ordering.BLOCK_COLUMN).count().collect()
    ]
    assert sum(block_sizes) == len(skewed)
    assert max(block_sizes) < (max_rows or (skewed.key == "hot").sum() / 2)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, frame, skewed, how):
    left_df = spark.createDataFrame(skewed)
    right_df = frame(
        "key string, n int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], how, rows_per_slice=100)
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


@pytest.mark.parametrize("key", ["id", "struct(id)"])
def test_salted_join_allows_different_key_types(spark, frame, key):
    left_df = (
        spark.range(90)
        .selectExpr("id AS n", "id % 3 AS id")
        .selectExpr(f"{key} AS key", "n")
    )
    right_df = frame("id int", [(0,), (1,), (2,)]).selectExpr(f"{key} AS key")
    assert (
        joins.salted_join(left_df, right_df, ["key"], "inner", rows_per_slice=5).count()
        == 90
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, frame, skewed):
    right_df = frame("key string", [("hot",)]).hint("merge")
    joined_df = joins.salted_join(
        spark.createDataFrame(skewed), right_df, ["key"], "inner", rows_per_slice=50
    )
    assert joined_df.select(spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize("how", ["left", "inner"])
def test_many_to_many_join_handles_skew_on_both_sides(spark, skewed, how):
    left_df = spark.createDataFrame(skewed[:150])
    right_df = (
        spark.createDataFrame(skewed[150:300])
        .where("key != 'a'")
        .selectExpr("key", "id AS n")
    )
    joined_df = joins.many_to_many_join(
        left_df, right_df, ["key"], how, rows_per_slice=10
    )
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


@pytest.mark.parametrize("limit", [10, 1], ids=["broadcast", "too large"])
def test_lookup_join_is_complete_with_or_without_broadcast(spark, frame, skewed, limit):
    lookup_df = frame("key string, n int", [("hot", 1), ("a", 2), ("b", 3)])
    joined_df = joins.join_lookup(
        spark.createDataFrame(skewed), lookup_df, ["key"], broadcast_rows=limit
    )
    counts = joined_df.agg(count("*"), count("n")).first()
    assert counts == (len(skewed), skewed.key.isin(["hot", "a", "b"]).sum())


def test_lookup_over_broadcast_byte_limit_falls_back_to_salted_join(frame, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "salted_join", lambda *_: "salted")
    lookup_df = frame("key string, note string", [("a", "x" * 2000)])
    assert joins.join_lookup(lookup_df.select("key"), lookup_df, ["key"]) == "salted"


def test_validated_join_is_null_safe_and_suffixes_overlapping_columns(frame):
    left_df = frame("k string, v int", [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    right_df = frame("k string, v int", [("a", 10), (None, 30), ("c", 50)])
    joined_df = joins.validated_join(left_df, right_df, ["k"], how="full")
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert set(joined_df.collect()) == {
        ("a", 1, 10),
        ("a", 2, 10),
        (None, 3, 30),
        ("b", 4, None),
        ("c", None, 50),
    }


@pytest.mark.parametrize("relation", ["one_to_one", "one_to_many", "many_to_one"])
def test_validated_join_raises_on_cardinality_violation(frame, relation):
    duplicate_keys_df = frame("k string", [(None,), (None,)])
    with pytest.raises(JoinCardinalityError):
        joins.validated_join(duplicate_keys_df, duplicate_keys_df, ["k"], relation)


def test_row_sums_tree_aggregates_across_many_partitions(spark):
    sums = RowSums(spark.range(0, 1000, 1, FAN_IN + 5), [lit(1), col("id")])
    ids = np.arange(1000)
    assert sums.gram().tolist() == [[1000, ids.sum()], [ids.sum(), ids @ ids]]
