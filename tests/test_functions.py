"""Tests for column expressions using known results and edge cases."""

import json
import math
import random
import uuid
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, struct

from tests.support import by_hand
from tests.support.awkward_tables import INF, NAN
from tests.support.tables import column, create_df
from tideweir.functions import geo, json_values, numbers, text, times
from tideweir.functions.csv_fields import split_csv


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression against the given values of column ``x``."""

    def run(expression, values):
        return column(
            create_df(spark, [{"x": value} for value in values]).select(
                expression.alias("y")
            ),
            "y",
        )

    return run


def test_score_flag_requires_score_strictly_above_threshold(evaluate):
    assert evaluate(numbers.score_flag("x"), [0.5, 0.51, NAN, None]) == [
        0,
        1,
        None,
        None,
    ]


def test_sanitize_count_replaces_invalid_values_with_zero(evaluate):
    assert evaluate(numbers.sanitize_count("x"), [2.5, -1.0, NAN, INF, None]) == [
        2.5,
        0,
        0,
        0,
        0,
    ]


def test_floor_div_rounds_down_without_precision_loss(evaluate):
    values = [-7, -1, 0, 7, 2**62 + 1]
    assert evaluate(numbers.floor_div("x", 7), values) == [
        value // 7 for value in values
    ]


def test_stable_sum_preserves_precision_across_magnitudes(evaluate):
    values = [1e13, *[0.01] * 1_000, -1e13]
    assert evaluate(numbers.stable_sum("x"), values) == [
        pytest.approx(math.fsum(values), abs=1e-9)
    ]


def test_format_decimal_uses_shortest_round_trip_representation(evaluate):
    rng = random.Random(1)
    values = [50.1, 100.0, 0.0, -0.00001, 1e7, 2e23, 1e300, 0.1 + 0.2]
    values += [rng.uniform(50, 100) for _ in range(2_000)] + [
        10 ** rng.uniform(-9, 15) for _ in range(2_000)
    ]
    formatted = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(numbers.format_decimal("x"), values) == [
        digits if "." in digits else f"{digits}.0" for digits in formatted
    ]


def test_parse_iso_returns_null_for_incomplete_or_invalid_timestamps(evaluate):
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00.1234567",
        "2024",
    ]
    timestamps = evaluate(times.parse_iso("x"), ["2024-03-10T02:30:00.5", *invalid])
    assert timestamps == [
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
        *[None] * len(invalid),
    ]


def test_time_functions_use_utc_regardless_of_session_time_zone(evaluate):
    timestamp = times.from_epoch("x", "ns")
    conversions = struct(
        times.format_time(timestamp).alias("text"),
        times.utc_date(timestamp).alias("date"),
        times.to_epoch(timestamp, "ms").alias("ms"),
    )
    assert evaluate(conversions, [1_710_037_800_123_999_999, -1]) == [
        {
            "text": "2024-03-10T02:30:00.123",
            "date": date(2024, 3, 10),
            "ms": 1_710_037_800_123,
        },
        {"text": "1969-12-31T23:59:59.999", "date": date(1969, 12, 31), "ms": -1},
    ]


def test_json_quoting_round_trips(evaluate):
    values = ["", "null", '"\\\n\t\x00', "é🙂", '{"a": 1}']
    assert [
        json.loads(quoted) for quoted in evaluate(json_values.quote_json("x"), values)
    ] == values
    assert (
        evaluate(json_values.unquote_json(json_values.quote_json("x")), values)
        == values
    )


def parsed(spark, texts):
    return json_values.with_json_object(
        create_df(spark, [{"x": text} for text in texts]), "body", "x", ["a"]
    )


def test_duplicate_json_keys_keep_last_value_at_any_depth(spark):
    top_level = col("body")["a"]
    extracted = coalesce(
        *map(
            json_values.json_integer,
            [top_level, json_values.json_member(top_level, "b")],
        )
    )
    texts = [
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
        '{"a": {"b": 3, "c": [{"z": 1, "z": 2}]}}',
    ]
    assert column(
        parsed(spark.newSession(), texts).select(extracted.alias("y")), "y"
    ) == [2, 2, 3]


def test_json_parsing_rejects_trailing_content_and_spoofed_sentinels(spark, evaluate):
    suffixes = [
        " junk",
        "] junk",
        ',{"__end_of_text__":1}] junk',
        ',{"end_":0}] junk',
        ",{}",
    ]
    assert (
        parsed(spark, ['{"a": 1}' + suffix for suffix in suffixes])
        .where("body IS NOT NULL")
        .count()
        == 0
    )
    assert evaluate(
        json_values.unquote_json("x"), ['"a"' + suffix for suffix in suffixes]
    ) == [None] * len(suffixes)


def test_split_csv_does_not_truncate_long_fields(evaluate):
    field = 'a,"' * 50_000
    escaped = field.replace('"', '""')
    assert evaluate(split_csv("x"), [f'"{escaped}",', "", '"a"b']) == [
        [field, ""],
        [""],
        None,
    ]


def test_document_key_pads_without_truncating(evaluate):
    assert evaluate(text.document_key("x"), [7, 12_345_678_901]) == [
        "A0000000007",
        "A12345678901",
    ]


def test_stable_uuid_is_deterministic_and_distinguishes_null_from_empty(evaluate):
    pairs = [["a", None], ["a", ""], [None, "a"], ["a", "null"], ["a", None]]
    uuids = evaluate(text.stable_uuid(col("x")[0], col("x")[1]), pairs)
    assert len(set(uuids)) == 4
    assert uuids[0] == uuids[-1]
    assert {uuid.UUID(value).version for value in uuids} == {3}


@pytest.fixture
def measure(evaluate):
    """Return a helper that applies a distance function to rows of (lat1, lon1, lat2, lon2)."""
    return lambda distance_fn, pairs: evaluate(
        distance_fn(*[col("x")[i] * 1.0 for i in range(4)]), pairs
    )


def test_ellipsoid_km_matches_known_distances(measure):
    expected = {
        (0, 0, 0, 1): 111.319491,
        (0, 0, 1, 0): 110.574389,
        (0, 179.5, 0, -179.5): 111.319491,
        (90, 0, -90, 0): 20_003.931459,
    }
    assert measure(geo.ellipsoid_km, expected) == pytest.approx(
        list(expected.values()), abs=1e-6
    )


def test_ellipsoid_km_matches_numerical_integration_across_scales(measure):
    rng = np.random.default_rng(1)
    starts = rng.uniform([-90, -180], [90, 180], size=(400, 2))
    offsets = rng.uniform(-1, 1, size=(400, 2)) * 10 ** rng.uniform(
        -4, 2.5, size=(400, 1)
    )
    ends = np.clip(starts + offsets, [-90, -180], [90, 180])
    distances = np.array(measure(geo.ellipsoid_km, np.hstack([starts, ends]).tolist()))
    in_range = distances < 19_500
    assert distances[in_range] == pytest.approx(
        by_hand.geodesic_km(starts[in_range], ends[in_range]), abs=1e-6
    )


def test_near_antipodal_distance_is_about_half_the_circumference(measure):
    offsets = (0, 0.01, 0.3)
    pairs = [
        (lat, 0, dlat - lat, 180 - dlon)
        for lat in (0, 1, 30, 89)
        for dlat in offsets
        for dlon in offsets
    ]
    assert measure(geo.ellipsoid_km, pairs) == pytest.approx(
        [20_004] * len(pairs), rel=0.003
    )


@pytest.mark.parametrize("function", [geo.sphere_km, geo.ellipsoid_km])
def test_equivalent_coordinates_have_zero_distance(measure, function):
    pairs = [(90, 0, 90, 77), (5, 180, 5, -180), (30, 0, -30, 180), (None, 0, 0, 0)]
    assert measure(function, pairs) == [0, 0, pytest.approx(20_004, rel=0.001), None]
