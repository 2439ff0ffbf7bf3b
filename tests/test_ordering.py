"""Tests for per-group ordered operators, comparing results on random data with simple in-memory references."""

import itertools
import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of, read_shared_view
from tripflow.operators import quantiles
from tripflow.operators.intervals import daily_peak_concurrency, find_overlapping_pairs
from tripflow.operators.scans import assign_overlapping_blocks, with_running_aggregates
from tripflow.operators.sessions import sessionize
from tripflow.queries import corrections, reports
from tripflow.queries.inputs import read
from tripflow.schemas import WEEKDAY
from tripflow.sources.literals import create_small_dataframe

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
KEYS = st.sampled_from(["hot", "hot", "cold", None])
MIDNIGHT = datetime(2024, 1, 1)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups.items()


def timestamp_at(offset_seconds):
    return MIDNIGHT + timedelta(seconds=offset_seconds)


@few_examples
@given(
    st.lists(
        st.tuples(KEYS, st.floats(-1e100, 1e100) | st.sampled_from([0.0, 2.5, 2.5001])),
        min_size=20,
    )
)
def test_percentiles_are_exact_at_any_scale(spark, rows):
    fractions = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    expected = [
        (key, len(group), *np.quantile(group, list(fractions.values())))
        for key, group in group_by_key(rows)
    ]
    df = create_small_dataframe(
        spark, [*rows, ("hot", None)], "key string, value double"
    )
    assert_same_rows(quantiles.percentiles(df, ["key"], "value", fractions), expected)


def test_values_at_ranks_splits_blocks_that_exceed_sort_limit(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 10)
    rng = np.random.default_rng(1)
    scales = {"wide": 1.0, "narrow": 1e-4, "narrower": 1e-8, None: 1e-13}
    groups = {
        key: np.sort(7 + scale * rng.standard_normal(2000)).tolist()
        for key, scale in scales.items()
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, group in groups.items() for x in group],
        "key string, value double",
    )
    result = quantiles.values_at_ranks(
        df, ["key"], "value", {"low": lambda n: n / 4, "high": lambda n: n - 1}
    )
    assert set(rows_of(result)) == {
        (key, 2000, group[499], group[1998]) for key, group in groups.items()
    }


@few_examples
@given(
    st.dictionaries(
        st.tuples(KEYS, st.integers(-40, 40)), st.integers(-9, 9), min_size=20
    )
)
def test_running_sums_carry_across_blocks(spark, amounts):
    rows = [(*key_and_step, amount) for key_and_step, amount in amounts.items()]
    expected = [
        (key, step, sum(amount for other_step, amount in group if other_step <= step))
        for key, group in group_by_key(rows)
        for step, _ in group
    ]
    df = create_small_dataframe(spark, rows, "key string, step int, amount int")
    result = with_running_aggregates(
        df,
        ["key"],
        ["step"],
        {"total": (F.sum, "amount")},
        block=F.floor(F.col("step") / 7),
    )
    assert_same_rows(result.select("key", "step", "total"), expected)


def test_running_counts_carry_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(3000).select(
        (F.col("id") % 3 > 0).alias("is_hot"), F.col("id").alias("step")
    )
    result = with_running_aggregates(
        df, ["is_hot"], ["step"], {"place": (F.sum, F.lit(1))}
    )
    groups = {
        is_hot: [step for step in range(3000) if (step % 3 > 0) == is_hot]
        for is_hot in (False, True)
    }
    assert_same_rows(
        result,
        [
            (key, step, n)
            for key, group in groups.items()
            for n, step in enumerate(group, 1)
        ],
    )


def test_overlapping_blocks_cover_full_window_of_each_row(spark):
    df = spark.range(-25, 25).toDF("second")
    replicated = rows_of(
        assign_overlapping_blocks(df, "second", block_seconds=10, back=3, ahead=2)
    )
    for second, block in (
        (second, block) for second, block, is_home in replicated if is_home
    ):
        seconds_in_block = {
            other for other, other_block, _ in replicated if other_block == block
        }
        assert seconds_in_block >= set(range(max(second - 3, -25), min(second + 3, 25)))
    assert sum(is_home for *_, is_home in replicated) == 50
    with pytest.raises(ValueError, match="one block"):
        assign_overlapping_blocks(df, "second", block_seconds=10, back=11, ahead=0)


@few_examples
@given(
    st.lists(
        st.tuples(KEYS, st.integers(0, 900), st.integers(0, 10) | st.integers(0, 200)),
        min_size=20,
    )
)
def test_session_stays_open_until_all_intervals_end(spark, rows):
    expected = []
    for key, group in group_by_key(rows):
        sessions = []
        for start, length in sorted(group):
            if not sessions or start > sessions[-1][1] + 20:
                sessions.append([start, start, 0])
            sessions[-1][1:] = max(sessions[-1][1], start + length), sessions[-1][2] + 1
        expected += [
            (key, timestamp_at(start), timestamp_at(end), count)
            for start, end, count in sessions
        ]
    intervals = [
        (key, timestamp_at(start), timestamp_at(start + length), 1)
        for key, start, length in rows
    ]
    df = create_small_dataframe(
        spark, intervals, "key string, start timestamp, end timestamp, spans int"
    )
    assert_same_rows(sessionize(df, ["key"], "start", "end", 20, ["spans"]), expected)


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(-9, 9), st.integers(0, 28)),
        min_size=20,
        max_size=60,
    )
)
def test_finds_overlaps_between_intervals_of_any_length(spark, rows):
    intervals = [
        (1, label, 512 * start, 512 * start + 2**exponent)
        for label, start, exponent in rows
    ]
    expected = {}
    for (_, a, a_start, a_end), (_, b, b_start, b_end) in itertools.product(
        intervals, repeat=2
    ):
        if a < b and (overlap := min(a_end, b_end) - max(a_start, b_start)) > 0:
            expected[a, b] = max(overlap, expected.get((a, b), 0))
    df = create_small_dataframe(
        spark, intervals, "key int, label int, start bigint, end bigint"
    )
    assert_same_rows(
        find_overlapping_pairs(df, ["key"], "label"),
        [(1, *pair, max_overlap) for pair, max_overlap in expected.items()],
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 2), st.integers(1, 9)), min_size=20
    )
)
def test_daily_peak_concurrency_includes_intervals_from_earlier_days(spark, rows):
    intervals = [
        (
            timestamp_at(21_600 * start + 30 * delay),
            timestamp_at(21_600 * (start + length)),
        )
        for start, delay, length in rows
    ]
    peaks = {}
    for timestamp in sorted(start for start, _ in intervals):
        concurrency = sum(start <= timestamp < end for start, end in intervals)
        if concurrency > peaks.get(timestamp.date(), (0,))[0]:
            peaks[timestamp.date()] = concurrency, timestamp
    df = create_small_dataframe(spark, intervals, "start timestamp, end timestamp")
    assert_same_rows(daily_peak_concurrency(df, "start", "end"), list(peaks.values()))


def test_clipped_speeds_match_iterative_sigma_clipping(spark, any_data):
    expected = []
    for weekday, speeds in (
        read_shared_view(any_data, "finite_trips").groupby(WEEKDAY).speed
    ):
        inliers, prev_count = speeds, math.inf
        while len(inliers) < prev_count:
            inliers, prev_count = inliers[
                (inliers - inliers.mean()).abs() <= 3 * inliers.std(ddof=0)
            ], len(inliers)
        expected.append(
            (weekday, len(speeds), len(inliers), inliers.mean(), inliers.std(ddof=0))
        )
    assert_same_rows(reports.clipped_weekday_speed(spark, any_data), expected)


def test_multi_file_export_contains_all_rows_in_weekday_order(
    spark, configure, odd_data
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.files.maxRecordsPerFile", 100)
    rows = sorted(
        rows_of(corrections.trips_sorted_by_weekday(spark, odd_data)),
        key=lambda row: row[0],
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    weekdays = [row[1] or 0 for row in rows]
    assert (
        weekdays
        == sorted(weekdays)
        == [row[3].isoweekday() % 7 + 1 if row[3] else 0 for row in rows]
    )
    assert_same_rows([row[2:] for row in rows], read(spark, odd_data))
