"""Metrics that span multiple runs: headways, transfer reliability and knock-on delays.

To limit skew, visits are first reduced to one or two rows per stop and second. This bounds even the
busiest interchange at twice as many rows per day as there are seconds in a day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import ON_TIME_SECONDS
from timepoint.functions.times import DAY, HOUR, floor_to
from timepoint.operators.ordering import top_n_rows_per_key, with_previous_row
from timepoint.operators.visits import VISIT_KEY
from timepoint.sources.scratch import materialize

BUNCHING_THRESHOLD_SECONDS = 120

_ROUTE_STOP_KEY = ["route_id", "direction_id", "stop_id"]


def _filter_timed_visits(visits: DataFrame) -> DataFrame:
    return visits.filter(F.isnotnull("stop_id") & F.isnotnull("observed_time"))


def _aggregate_headways(
    arrivals: DataFrame,
    keys: list[str],
    time_column: str,
    bunched_seconds: int,
    break_seconds: int,
) -> DataFrame:
    arrival_counts = arrivals.groupBy(*keys, time_column).count()
    gap = F.col(time_column) - F.col("previous")[time_column]
    headway = F.when(gap <= break_seconds, gap)
    zero_headway_count = F.sum(F.col("count") - 1)
    headway_count = F.count(headway) + zero_headway_count
    headway_sum = F.coalesce(F.sum(headway), F.lit(0))
    headway_stats = (
        with_previous_row(arrival_counts, keys, [time_column], [time_column])
        .groupBy(*keys)
        .agg(
            headway_count.alias("headway_count"),
            (F.count_if(headway < bunched_seconds) + zero_headway_count).alias(
                "bunched_count"
            ),
            F.try_divide(headway_sum, headway_count).alias("avg_headway_seconds"),
            F.try_divide(F.sum(headway * headway), headway_sum * 2).alias(
                "expected_wait_seconds"
            ),
        )
    )
    return headway_stats.filter(F.col("headway_count") > 0)


def compute_headway_regularity(
    visits: DataFrame,
    bunched_seconds: int = BUNCHING_THRESHOLD_SECONDS,
    break_seconds: int = HOUR,
) -> DataFrame:
    """Compute bunching and the expected wait of a randomly arriving rider per route, direction and stop.

    Gaps longer than ``break_seconds`` are treated as breaks in service or data collection and excluded.
    """
    return _aggregate_headways(
        _filter_timed_visits(visits),
        _ROUTE_STOP_KEY,
        "observed_time",
        bunched_seconds,
        break_seconds,
    )


def excess_wait_times(
    visits: DataFrame, min_headways: int = 5, break_seconds: int = HOUR
) -> DataFrame:
    """Compute a randomly arriving rider's actual wait minus the scheduled wait for the same vehicles.

    Riders on frequent routes do not consult the timetable, so a uniform delay adds no wait while
    bunching adds a lot. Both waits must be based on at least ``min_headways`` headways.
    """
    observed_time = F.col("observed_time")
    expected_wait = F.col("expected_wait_seconds")
    planned_and_actual_times = F.posexplode(
        F.array(observed_time - F.col("delay_seconds"), observed_time)
    ).alias("is_actual", "time")
    arrivals = _filter_timed_visits(visits).select(
        *_ROUTE_STOP_KEY, planned_and_actual_times
    )
    headway_stats = _aggregate_headways(
        arrivals,
        [*_ROUTE_STOP_KEY, "is_actual"],
        "time",
        BUNCHING_THRESHOLD_SECONDS,
        break_seconds,
    )
    is_actual = F.col("is_actual") == 1
    planned_wait = F.max(F.when(~is_actual, expected_wait))
    actual_wait = F.max(F.when(is_actual, expected_wait))
    wait_stats = (
        headway_stats.filter(F.col("headway_count") >= min_headways)
        .groupBy(_ROUTE_STOP_KEY)
        .agg(
            F.max_by("headway_count", is_actual).alias("headway_count"),
            planned_wait.alias("planned_wait_seconds"),
            actual_wait.alias("actual_wait_seconds"),
            (actual_wait - planned_wait).alias("excess_wait_seconds"),
        )
    )
    return wait_stats.filter(F.isnotnull("excess_wait_seconds"))


def _find_transfer_candidates(
    planned_visits: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Find two candidates per stop and planned time, one of which is the connection for any arriving route.
    ``next`` is the first visit at least ``min_wait`` later; ``other`` is the first after it on a different route.
    """
    stop_time_key = ["stop_id", "planned"]
    visits_by_route = planned_visits.groupBy(*stop_time_key, "route_id").agg(
        F.min(F.struct(*VISIT_KEY, "observed_time")).alias("visit")
    )
    top_visits = top_n_rows_per_key(visits_by_route, stop_time_key, ["visit"], 2)

    planned_time = F.col("planned")
    rank = F.col("row_position")
    candidate = F.struct("planned", "route_id", F.col("visit.observed_time"))

    def build_entry(day, timestamp, tiebreaker, option):
        return F.struct(
            day.alias("day"),
            timestamp.alias("at"),
            tiebreaker.alias("order"),
            option.alias("option"),
        )

    # Candidates just after midnight are copied to the previous day; each second gets one probe row with a null option.
    visit_day = floor_to(planned_time, DAY)
    lookback_day = floor_to(planned_time - max_wait, DAY)
    entries = F.array(
        build_entry(visit_day, planned_time, rank, candidate),
        F.when(
            lookback_day != visit_day,
            build_entry(lookback_day, planned_time, rank, candidate),
        ),
        F.when(
            rank == 1,
            build_entry(visit_day, planned_time + min_wait, F.lit(0), F.lit(None)),
        ),
    )
    timeline = top_visits.select(*stop_time_key, F.inline(entries)).filter(
        F.isnotnull("day")
    )
    lookahead_window = (
        Window.partitionBy("stop_id", "day")
        .orderBy(F.desc("at"), F.desc("order"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_on_other_route = F.when(
        F.col("next.route_id") != F.col("option.route_id"), F.col("next")
    )
    return (
        timeline.withColumn(
            "next", F.last("option", ignorenulls=True).over(lookahead_window)
        )
        .withColumn(
            "other",
            F.last(next_on_other_route, ignorenulls=True).over(lookahead_window),
        )
        .filter(F.isnull("option"))
        .select(*stop_time_key, "next", "other")
    )


def compute_transfer_reliability(
    visits: DataFrame, min_wait: int = 120, max_wait: int = 900, walk_seconds: int = 60
) -> DataFrame:
    """Compute the success rate of the next planned connection to another route, per stop and route.

    Connections are found with one reverse-ordered window per stop and day, avoiding a self-join of visits.
    """
    planned_visits = materialize(
        _filter_timed_visits(visits).select(
            *VISIT_KEY,
            "stop_id",
            "route_id",
            "observed_time",
            (F.col("observed_time") - F.col("delay_seconds")).alias("planned"),
        )
    )
    connection = F.when(
        F.col("next.route_id") != F.col("route_id"), F.col("next")
    ).otherwise(F.col("other"))
    transfers = (
        planned_visits.join(
            _find_transfer_candidates(planned_visits, min_wait, max_wait).hint("merge"),
            ["stop_id", "planned"],
        )
        .withColumn("connection", connection)
        .filter(F.col("connection.planned") <= F.col("planned") + max_wait)
    )
    is_successful = (
        F.col("connection.observed_time") >= F.col("observed_time") + walk_seconds
    )
    counts = transfers.groupBy("stop_id", "route_id").agg(
        F.count("*").alias("connection_count"),
        F.count_if(is_successful).alias("made_count"),
    )
    return counts.withColumn(
        "made_share", F.col("made_count") / F.col("connection_count")
    )


def compute_knock_on_delays(runs: DataFrame, max_layover: int = 1800) -> DataFrame:
    """Count, per route, how often a vehicle that finished one run late also started its next run late."""
    tracked_runs = runs.filter(F.isnotnull("vehicle_id") & F.isnotnull("first_time"))
    vehicle_day_key = ["source_id", "vehicle_id", "service_date"]
    runs_with_previous = with_previous_row(
        tracked_runs,
        vehicle_day_key,
        ["first_time", "trip_id"],
        ["last_time", "last_delay"],
        HOUR,
    )
    turnarounds = runs_with_previous.filter(
        F.col("first_time") <= F.col("previous.last_time") + max_layover
    )
    inbound_delay = F.col("previous.last_delay")
    outbound_delay = F.col("first_delay")
    arrived_late = inbound_delay > ON_TIME_SECONDS
    departed_late = outbound_delay > ON_TIME_SECONDS
    return turnarounds.groupBy("route_id").agg(
        F.count("*").alias("turn_count"),
        F.count_if(arrived_late).alias("late_in"),
        F.count_if(departed_late).alias("late_out"),
        F.count_if(arrived_late & departed_late).alias("passed_on"),
        F.avg(inbound_delay - outbound_delay).alias("avg_recovered_seconds"),
    )
