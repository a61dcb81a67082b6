"""Boundary-value tests for column expressions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_rows_equal
from timepoint.functions import buckets, geo, labels, times
from timepoint.functions.scores import METRIC_COLUMNS
from timepoint.operators.scoring import aggregate_delay_totals, with_metrics


def assert_expression_results(spark, data_type, expression, cases: dict):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", expression(F.col("value"))).collect()) == cases


def test_timetable_seconds(spark):
    valid = {"25:30:00": 91800, " 7:05:09\t": 25509, "00:99:00": 5940, "-1:+2:3": -3477}
    invalid = [
        "08:00",
        "8:0:0:0",
        "aa:00:00",
        "08:00:00.5",
        "08::00",
        "",
        None,
        f"{2**62}:00:00",
    ]
    assert_expression_results(
        spark, "string", times.timetable_seconds, valid | dict.fromkeys(invalid)
    )


def test_valid_date(spark):
    valid = {"20240229": date(2024, 2, 29), "09991231": date(999, 12, 31)}
    invalid = [
        "20230229",
        "2024-1-1",
        "2024011",
        "202401011",
        "2024011 ",
        "+2024011",
        "00000101",
        "",
        None,
    ]
    assert_expression_results(
        spark, "string", times.valid_date, valid | dict.fromkeys(invalid)
    )


def test_positive_epoch(spark):
    null_cases = dict.fromkeys(["0", "-1", "1.5", "1e3", str(2**63), "", None])
    assert_expression_results(
        spark,
        "string",
        times.positive_epoch,
        {"1": 1, " 12 ": 12, str(2**63 - 1): 2**63 - 1} | null_cases,
    )


def test_day_origin_is_one_hour_before_midnight_at_dst_start(spark):
    midnight = 1774742400
    origins = {date(2026, 3, 28): midnight - 86400, date(2026, 3, 29): midnight - 3600}
    assert_expression_results(spark, "date", times.day_origin, origins)


def test_hour_buckets(spark):
    bucket_starts = {
        7: "am_peak",
        10: "midday",
        16: "pm_peak",
        19: "evening",
        23: "night",
    }
    cases = {hour * 3600: name for hour, name in bucket_starts.items()}
    cases |= {
        hour * 3600 - 1: name
        for hour, name in zip(bucket_starts, ["night", *bucket_starts.values()])
    }
    assert_expression_results(
        spark,
        "bigint",
        buckets.hour_bucket,
        cases | {None: "night", -7200: "evening", 2**63 - 1: "midday"},
    )


def test_local_hour_buckets(spark):
    summer_0630_utc = 1719815400
    cases = {summer_0630_utc: "am_peak", 2**63 - 1: "night"}
    assert_expression_results(
        spark,
        "bigint",
        lambda epoch: buckets.hour_bucket(epoch, "Europe/Dublin"),
        cases,
    )
    assert buckets.get_time_bucket(summer_0630_utc) == ("weekday", "am_peak")
    assert buckets.get_time_bucket(summer_0630_utc, "UTC") == ("weekday", "night")
    assert buckets.get_time_bucket(summer_0630_utc - 8 * 3600) == ("sunday", "night")


def test_board_labels(spark):
    eta_cases = {
        -10: "Due",
        30: "Due",
        31: "1 min",
        89: "1 min",
        90: "2 min",
        None: None,
    }
    assert_expression_results(
        spark, "bigint", lambda time: labels.eta_label(time, now=0), eta_cases
    )
    delay_cases = {
        59: "On time",
        -59: "On time",
        60: "1 min late",
        -90: "2 min early",
        None: None,
    }
    assert_expression_results(
        spark, "int", labels.delay_label, delay_cases | {-(2**31): "35791394 min early"}
    )
    assert_expression_results(
        spark,
        "int",
        labels.duration_label,
        {-65: "-1m5s", 0: "0m0s", -5: "-0m5s", None: "n/a"},
    )


def test_score_labels(spark):
    assert_expression_results(
        spark,
        "double",
        labels.score_band,
        {4.0: "green", 3.5: "lime", 2.0: "amber", 1.5: "red", None: "gray"},
    )
    assert_expression_results(
        spark, "double", labels.score_label, {4.0: "4.0", 1.5: "1.5", None: "No data"}
    )


def test_distance_for_antipodal_identical_and_null_points(spark):
    def distance_from_origin(longitude):
        return F.round(
            geo.distance_metres(F.lit(0.0), F.lit(0.0), F.lit(0.0), longitude)
        )

    assert_expression_results(
        spark, "double", distance_from_origin, {180.0: 20015087.0, 0.0: 0.0, None: None}
    )


def compute_group_metrics(spark, groups: list[list[int]]):
    rows = [
        (group_id, delay) for group_id, delays in enumerate(groups) for delay in delays
    ]
    events_df = create_df(spark, "number int, delay_seconds int", rows)
    return with_metrics(aggregate_delay_totals(events_df, ["number"])).select(
        "number", *METRIC_COLUMNS
    )


def test_scores_at_threshold_boundaries(spark):
    cases = [
        ([0] * 30, (4.5, 100.0, 0.0, 0.0)),
        ([0] * 29, (None, 100.0, 0.0, 0.0)),
        ([60], (None, 100.0, 1.0, None)),
        ([-3599] * 30, (4.5, 100.0, -59.98, 0.0)),
        ([0] * 27 + [720] * 3, (4.5, 90.0, 1.2, 3.66)),
        ([0] * 27 + [1800] * 3, (4.0, 90.0, 3.0, 9.15)),
        ([300] * 30 + [301] * 10, (3.5, 75.0, 5.0, 0.01)),
        ([0] * 30 + [1200] * 10, (3.0, 75.0, 5.0, 8.77)),
        ([0] * 18 + [360] * 12, (2.5, 60.0, 2.4, 2.99)),
        ([0] * 18 + [1200] * 12, (2.0, 60.0, 8.0, 9.97)),
        ([0] * 12 + [480] * 18, (1.5, 40.0, 4.8, 3.99)),
        ([0] * 12 + [1200] * 18, (1.0, 40.0, 12.0, 9.97)),
        ([600] * 30, (1.0, 0.0, 10.0, 0.0)),
        ([-300] * 15 + [0] + [300] * 15, (4.0, 100.0, 0.0, 5.0)),
        ([-300] * 15 + [0, 299] + [300] * 14, (4.5, 100.0, 0.0, 5.0)),
    ]
    expected = [(group_id, *metrics) for group_id, (_, metrics) in enumerate(cases)]
    assert_rows_equal(
        compute_group_metrics(spark, [delays for delays, _ in cases]), expected
    )


def test_rounding_matches_exact_decimal_arithmetic(spark):
    def round_half_up(value: Decimal, precision: str) -> float:
        return float(value.quantize(Decimal(precision), ROUND_HALF_UP))

    rng = random.Random(3)
    groups = [
        [rng.choice([-3, -9, 0, 3, 303]) for _ in range(rng.choice([2, 4, 10, 16]))]
        for _ in range(600)
    ]
    expected = [
        (
            group_id,
            None,
            round_half_up(
                Decimal(100 * sum(delay <= 300 for delay in delays)) / len(delays),
                "0.1",
            ),
            round_half_up(Decimal(sum(delays)) / (60 * len(delays)), "0.01"),
            round_half_up(stdev(map(Decimal, delays)) / 60, "0.01"),
        )
        for group_id, delays in enumerate(groups)
    ]
    assert_rows_equal(compute_group_metrics(spark, groups), expected)


@pytest.mark.parametrize("events", [10**6, 10**13])
def test_metrics_do_not_overflow_for_large_groups(spark, events):
    half_late_totals = (
        events,
        events // 2,
        events // 2 * 10799,
        Decimal(events // 2 * 10799**2),
    )
    schema = "sample_size bigint, on_time_count bigint, delay_sum bigint, delay_square_sum decimal(38,0)"
    totals_df = create_df(spark, schema, [half_late_totals])
    assert_rows_equal(
        with_metrics(totals_df).select(*METRIC_COLUMNS), [(1.0, 50.0, 89.99, 89.99)]
    )
