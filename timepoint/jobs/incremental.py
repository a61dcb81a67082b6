"""Tables that are updated incrementally, reading only new input."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType

from timepoint import schemas
from timepoint.config import DEFAULT_SCORING_RULES, ScoringRules
from timepoint.functions.scores import METRIC_COLUMNS, sum_totals
from timepoint.functions.times import week_start
from timepoint.jobs.layout import DataFolder
from timepoint.operators.scoring import ROUTE_KEY, with_metrics
from timepoint.operators.visits import RUN_KEY
from timepoint.sources.partitioned import PartitionedTable

_LOAD_SCORES_SCHEMA = schemas.struct(
    load_number=schemas.INT,
    **dict.fromkeys(ROUTE_KEY, schemas.STRING),
    new_events=schemas.LONG,
    **dict.fromkeys(METRIC_COLUMNS, schemas.DOUBLE),
    sample_size=schemas.LONG,
    on_time_count=schemas.LONG,
    delay_sum=schemas.LONG,
    delay_square_sum=DecimalType(38, 0),
)

_APPLIED_LOADS_SCHEMA = schemas.struct(
    until_micros=schemas.LONG, snapshot_count=schemas.LONG, load_number=schemas.INT
)
_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_MIN_MICROS = -(2**62)

_DAILY_SKETCHES_SCHEMA = schemas.struct(
    stop_id=schemas.STRING,
    service_date=schemas.DATE,
    report_count=schemas.LONG,
    runs=BinaryType(),
    trips=BinaryType(),
)

# Sketches of 2**14 registers are at most 16 KB and have a standard error under 1%.
HLL_LG_CONFIG_K = 14


class IncrementalRouteScores:
    """Cumulative route scores as of each incremental load of snapshots.

    A load covers the snapshots that landed between the previous watermark and its own. Its scores go to
    a separate partition and its watermark is committed afterwards, so an interrupted load is safe to retry.
    """

    def __init__(self, folder: DataFolder, rules: ScoringRules = DEFAULT_SCORING_RULES):
        self.rules = rules
        self.table = PartitionedTable(
            folder.spark,
            folder.table("route_score_loads"),
            _LOAD_SCORES_SCHEMA,
            "load_number",
        )
        self.applied = PartitionedTable(
            folder.spark,
            folder.table("applied_loads"),
            _APPLIED_LOADS_SCHEMA,
            "load_number",
        )

    def catch_up(
        self,
        snapshots: DataFrame,
        landing_times: DataFrame,
        compute_totals: Callable[[DataFrame], DataFrame],
        cutoffs: Sequence[datetime] = (),
        include_remaining: bool = True,
    ) -> None:
        """Apply one load per new cutoff and, if ``include_remaining``, a final load of all later snapshots.

        ``landing_times`` holds only the ``landed_at`` of every snapshot; no other input of earlier loads is read.
        Raises ValueError if these times or the cutoffs conflict with the loads that are already applied.
        """
        applied_rows = self.applied.read().orderBy("load_number").collect()
        watermarks = [_MIN_MICROS, *(load.until_micros for load in applied_rows)]
        new_cutoffs = sorted(
            {
                (cutoff.astimezone() - _EPOCH) // timedelta(microseconds=1)
                for cutoff in cutoffs
            }
            - set(watermarks)
        )
        if new_cutoffs and new_cutoffs[0] < watermarks[-1]:
            raise ValueError("A cutoff lies inside a load that is already applied")

        def landed_between(start: int, end: int) -> Column:
            return F.col("landed_at").between(
                *(F.timestamp_micros(F.lit(micros)) for micros in (start, end - 1))
            )

        expected_count = sum(load.snapshot_count for load in applied_rows)
        if (
            applied_rows
            and landing_times.filter(
                landed_between(watermarks[0], watermarks[-1])
            ).count()
            != expected_count
        ):
            raise ValueError(
                "Snapshots have come or gone inside loads that are already applied; start in a new folder"
            )
        watermarks += new_cutoffs
        if include_remaining:
            [max_landed_micros] = landing_times.agg(
                F.unix_micros(F.max("landed_at"))
            ).first()
            final_watermark = (
                watermarks[-1]
                if max_landed_micros is None
                else max(max_landed_micros + 1, watermarks[-1])
            )
            if new_cutoffs or final_watermark > watermarks[-1]:
                watermarks.append(final_watermark)
        for load_number in range(len(applied_rows) + 1, len(watermarks)):
            in_load = landed_between(
                watermarks[load_number - 1], watermarks[load_number]
            )
            self._add(load_number, compute_totals(snapshots.filter(in_load)))
            load_record = landing_times.filter(in_load).agg(
                F.lit(watermarks[load_number]).cast("bigint"),
                F.count("*"),
                F.lit(load_number),
            )
            self.applied.replace(
                load_record.toDF(*_APPLIED_LOADS_SCHEMA.names), clustered=True
            )

    def _add(self, load_number: int, totals: DataFrame) -> None:
        new_totals = totals.withColumn("new_events", F.col("sample_size"))
        previous_totals = (
            self.table.read([load_number - 1])
            .withColumn("new_events", F.lit(0))
            .select(new_totals.columns)
        )
        cumulative_totals = (
            previous_totals.union(new_totals)
            .groupBy(*ROUTE_KEY)
            .agg(F.sum("new_events").alias("new_events"), *sum_totals())
        )
        scores = with_metrics(cumulative_totals, self.rules).withColumn(
            "load_number", F.lit(load_number)
        )
        self.table.replace(scores, [load_number], clustered=True)

    def applied_loads(self) -> list[int]:
        """Return the numbers of the committed loads in ascending order."""
        return sorted(map(int, self.applied.partitions()))

    def history(self) -> DataFrame:
        """Return the scores as of each committed load."""
        scores = self.table.read(self.applied_loads())
        return scores.select(
            "load_number", *ROUTE_KEY, "new_events", *METRIC_COLUMNS, "sample_size"
        )

    def current(self) -> DataFrame:
        """Return the scores as of the latest committed load."""
        return self.table.read(self.applied_loads()[-1:]).select(
            *ROUTE_KEY, *METRIC_COLUMNS, "sample_size"
        )


class StopRunSketches:
    """HyperLogLog sketches of the runs and trips seen at each stop on each service date."""

    def __init__(self, folder: DataFolder):
        self.table = PartitionedTable(
            folder.spark,
            folder.table("stop_run_sketches"),
            _DAILY_SKETCHES_SCHEMA,
            "service_date",
        )

    def summarise(self, reports: DataFrame) -> None:
        """Overwrite the sketches for the dates in ``reports``, which must contain all reports for those dates."""
        # Hash the IDs first because sketches ignore empty strings, which are valid IDs.
        daily_sketches = (
            reports.filter(F.isnotnull("stop_id"))
            .groupBy("stop_id", "service_date")
            .agg(
                F.count("*").alias("report_count"),
                F.hll_sketch_agg(F.xxhash64(*RUN_KEY), HLL_LG_CONFIG_K).alias("runs"),
                F.hll_sketch_agg(F.xxhash64("trip_id"), HLL_LG_CONFIG_K).alias("trips"),
            )
        )
        self.table.replace(daily_sketches)

    def distinct_runs(self) -> DataFrame:
        """Estimate distinct runs and trips per stop and week. A null week marks the rollup over all weeks."""
        sketches = self.table.read().withColumn(
            "week_start", week_start(F.col("service_date"))
        )
        return sketches.groupingSets(
            [["stop_id", "week_start"], ["stop_id"]], "stop_id", "week_start"
        ).agg(
            F.sum("report_count").alias("report_count"),
            F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("approx_runs"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("approx_trips"),
        )
