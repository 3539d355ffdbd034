"""Tests that scans over sliced keys match a sequential reference implementation and distribute the work."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds, when

from tests.support.tables import (
    assert_same_rows,
    column,
    create_df,
    group_rows,
    get_physical_plan,
    rows_of,
)
from tideweir.operators.timeline import (
    SLICE,
    SLICE_ROWS_SETTING,
    Timeline,
    lead_value,
    nearest_non_null,
    first_row_value,
    overall_max,
    lag_value,
    running_count,
    running_max,
    running_sum,
)
from tideweir.session import overridden


def reference_scan(rows):
    values = [row["value"] for row in rows]
    seqs = [row["seq"] for row in rows]

    def drop_nulls(window_values):
        return [value for value in window_values if value is not None] or [None]

    for index, row in enumerate(rows):
        through_current = drop_nulls(values[: index + 1])
        preceding = drop_nulls(values[:index])
        following = drop_nulls(values[index + 1 :])
        yield {
            **row,
            "total": list(accumulate(through_current))[-1],
            "count": index + 1,
            "top": max(through_current),
            "top_after": max(following),
            "top_overall": max(drop_nulls(values)),
            "last_before": preceding[-1],
            "next_onward": drop_nulls(values[index:])[0],
            "seq_before": [None, *seqs][index],
            "seq_after": [*seqs, None][index + 1],
            "first_seq": seqs[0],
        }


@pytest.mark.parametrize("slice_rows", ["1", "9", "100000"])
@pytest.mark.parametrize("key", [["key"], []], ids=["per key", "whole table"])
def test_scans_match_reference_implementation(spark, key, slice_rows):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot"] * 6 + [None] * 3 + [f"cold {seq % 7}"]),
            "name": rng.choice(["", "a", "é", "🙂"]),
            "seq": 2**60 + seq,
            "value": rng.choice([None] * 5 + [rng.randint(-9, 9)]),
        }
        for seq in range(200)
    ]
    with overridden(spark, {SLICE_ROWS_SETTING: slice_rows}):
        timeline = Timeline.of(create_df(spark, rows), key, ["name", "seq"])
    assert (timeline.is_cut is None) == (slice_rows == "100000")
    scanned = timeline.scan(
        total=running_sum("value"),
        count=running_count(),
        top=running_max("value"),
        top_after=running_max("value", ahead=True, inclusive=False),
        top_overall=overall_max("value"),
        last_before=nearest_non_null("value", inclusive=False),
        next_onward=nearest_non_null("value", ahead=True),
        seq_before=lag_value("seq"),
        seq_after=lead_value("seq"),
        first_seq=first_row_value("seq"),
    )
    sorted_rows = sorted(rows, key=lambda row: (row["name"], row["seq"]))
    groups = group_rows(sorted_rows, "key").values() if key else [sorted_rows]
    assert_same_rows(
        scanned.rows, [row for group in groups for row in reference_scan(group)]
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    df = spark.range(600_000).select(
        key.alias("key"), timestamp_seconds(lit(0)).alias("time"), "id"
    )
    with overridden(
        spark, {SLICE_ROWS_SETTING: "5000", "spark.sql.shuffle.partitions": "50"}
    ):
        timeline = Timeline.of(df, "key", ["time", "id"])
    assert max(column(timeline.sliced.groupBy("key", SLICE).count(), "count")) < 15_000
    hot_key_df = timeline.scan(number=running_count()).rows.where("key = -1")
    assert rows_of(
        hot_key_df.agg(count_if(col("id") == 3 * (col("number") - 1)).alias("right"))
    ) == [{"right": 200_000}]


def test_slice_count_is_bounded_by_cluster_parallelism(spark):
    with overridden(spark, {SLICE_ROWS_SETTING: "10"}):
        timeline = Timeline.of(spark.range(200_000), (), "id")
    assert 8 < timeline.sliced.select(SLICE).distinct().count() <= 33


def test_consecutive_scans_share_one_shuffle(spark):
    timeline = Timeline.of(
        spark.range(100).withColumn("key", col("id") % 3), "key", "id"
    )
    scanned = (
        timeline.scan(before=lag_value("id"))
        .where(col("before") > 5)
        .scan(total=running_sum("before"))
    )
    assert get_physical_plan(scanned.rows).count("Exchange") == 1
