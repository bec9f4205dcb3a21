import math

import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, great_circle_m
from wakeline.functions.motion import angle_delta, safe_rate
from wakeline.functions.times import format_hour, message_time, seconds_between
from wakeline.functions.values import (
    clamp,
    constant,
    encode_constant,
    finite_or_null,
    nan_to_null,
    normalize_callsign,
)
from wakeline.limits import CLEAN_VERTICAL_RATE


@pytest.fixture
def apply(spark):
    def run(function, data_type, *cases):
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        exprs = [
            function(*(F.lit(value).cast(data_type) for value in case))
            for case in arguments
        ]
        return list(spark.range(1).select(exprs).first())

    return run


def test_normalize_callsign_trims_only_surrounding_whitespace(apply):
    callsigns = [None, "", "   ", " AB12  ", "\tA B\r\n", " AB　", "AB\n"]
    assert apply(normalize_callsign, "string", *callsigns) == [
        "Unknown",
        "Unknown",
        "",
        "AB12",
        "A B",
        "AB",
        "AB",
    ]


def test_message_time_falls_back_to_server_time(apply):
    assert apply(message_time, "long", (None, 100), (0, 100), (95, 100)) == [
        100,
        100,
        95,
    ]


def test_safe_rate_returns_zero_when_undefined(apply):
    assert apply(
        safe_rate, "double", (30, 30), (None, 30), (30, 0), (30, -5), (30, None)
    ) == [1, 0, 0, 0, 0]


def test_angle_delta_uses_shortest_arc_and_half_turns_are_negative(apply):
    headings = [(10, 350), (350, 10), (180, 0), (0, 180), (None, 10), (360, 0)]
    assert apply(angle_delta, "double", *headings) == [20, -20, -180, -180, 0, 0]


def test_clamp_preserves_nulls(apply):
    assert apply(
        lambda rate: clamp(rate, CLEAN_VERTICAL_RATE), "double", 1257, -60, 12, None
    ) == [50, -50, 12, None]


def test_nan_and_non_finite_values_become_null(apply):
    values = [1.5, math.nan, -math.inf, None]
    assert apply(nan_to_null, "double", *values) == [1.5, None, -math.inf, None]
    assert apply(finite_or_null, "double", *values) == [1.5, None, None, None]


def test_partition_keys_are_zero_padded_and_in_utc(apply):
    hours = apply(
        lambda epoch: format_hour("%s/%s/%s/%s", epoch),
        "long",
        1_775_001_599,
        1_775_001_600,
        -1,
    )
    assert hours == ["2026/03/31/23", "2026/04/01/00", "1969/12/31/23"]


def test_seconds_between_preserves_fractional_seconds(apply):
    assert apply(
        seconds_between,
        "timestamp",
        ("2026-04-01 00:00:00Z", "2026-04-01 00:01:00.25Z"),
    ) == [60.25]


def test_great_circle_distance_handles_antimeridian_and_antipodes(apply):
    degree_m = math.pi * EARTH_RADIUS_M / 180
    point_pairs = [
        (0, 179.5, 0, -179.5),
        (89.5, 0, 89.5, 180),
        (12, 34, -12, -146),
        (5, 5, 5, 5),
    ]
    assert apply(great_circle_m, "double", *point_pairs) == pytest.approx(
        [degree_m, degree_m, 180 * degree_m, 0]
    )


@pytest.mark.parametrize(
    "micros", [1_775_001_600_000_001, 1_775_001_600 * 10**9, -(10**17), -(14 * 10**15)]
)
def test_sort_key_serialization_round_trips(spark, micros):
    fields = {
        "ts": F.timestamp_micros(F.lit(micros)),
        "text": F.lit(' "\\\0é\U0001f6e9'),
        "number": F.lit(0.1 + 0.2),
    }
    keys = spark.range(1).withColumns(fields | {"absent": F.lit(None).cast("long")})
    (encoded,) = keys.select(encode_constant(F.struct("*"))).first()
    assert (
        keys.filter(F.struct(*keys.columns) == constant(encoded, keys.schema)).count()
        == 1
    )
