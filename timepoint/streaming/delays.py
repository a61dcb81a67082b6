"""Streaming jobs whose output grows over time: stop visits, delay windows and alerts.

All three are partitioned by short periods of poll time, and a batch rewrites only the partitions it changes.
``period_seconds`` and ``window_seconds`` must not change between runs that use the same folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.feeds import landed_later_than
from timepoint.functions.times import HOUR, floor_to
from timepoint.operators import lateness, visits
from timepoint.operators.entities import explode_feed_entities
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.scratch import materialize
from timepoint.streaming.runner import StreamJob, start_foreach_batch, start


def stream_stop_visits(
    trip_snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    period_seconds: int = HOUR,
) -> StreamJob:
    """Upsert one row per stop visit. A newer report replaces it; an older one only increments ``report_count``.

    Visits are partitioned by their latest report time, so a visit is not rewritten once its vehicle has passed.
    """

    def extract_visits(snapshots: DataFrame) -> DataFrame:
        return visits.get_latest_reports(
            visits.extract_visit_reports(explode_feed_entities(snapshots))
        )

    def with_period(df: DataFrame) -> DataFrame:
        return df.withColumn("period", floor_to(F.col("reported_at"), period_seconds))

    table = PartitionedTable.shaped_like(
        with_period(extract_visits(trip_snapshots)), f"{folder}/visits", "period"
    )

    def upsert_visits(batch_df: DataFrame, batch_id: int) -> None:
        def merge_visits(existing_df: DataFrame) -> DataFrame:
            return materialize(
                with_period(
                    visits.get_latest_reports(
                        existing_df.select(batch_df.columns).union(batch_df)
                    )
                )
            )

        date_filter = F.col("service_date").between(
            *batch_df.agg(F.min("service_date"), F.max("service_date")).first()
        )
        table.revise(
            batch_df.select(*visits.VISIT_KEY), merge_visits, date_filter, batch_id
        )

    query = start_foreach_batch(
        trip_snapshots, folder, interval, upsert_visits, prepare=extract_visits
    )
    return StreamJob(
        [query],
        lambda: table.read().select(
            *visits.VISIT_KEY, *visits.REPORT_COLUMNS, "report_count"
        ),
    )


def stream_late_snapshots(
    snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    max_lateness_seconds: int = HOUR,
) -> StreamJob:
    """Quarantine, unmodified, the snapshots that arrive more than ``max_lateness_seconds`` after their poll."""
    late_df = snapshots.filter(landed_later_than(max_lateness_seconds))
    path = f"{folder}/too_late"
    query = start(
        late_df.writeStream.format("parquet").option("path", path),
        f"{folder}/set_aside",
        interval,
    )
    return StreamJob(
        [query], lambda: late_df.sparkSession.read.schema(late_df.schema).parquet(path)
    )


def stream_route_delay_windows(
    trip_snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    window_seconds: int = 900,
    max_lateness_seconds: int = HOUR,
) -> StreamJob:
    """Aggregate each route's punctuality in tumbling windows of poll time, with one partition per window.

    Snapshots quarantined by ``stream_late_snapshots`` are excluded. Unlike a watermark, the lateness
    check depends only on the file itself, so processing order does not affect the result.
    """

    def compute_partials(snapshots: DataFrame) -> DataFrame:
        return lateness.compute_window_partials(
            explode_feed_entities(snapshots), window_seconds
        )

    template_df = compute_partials(trip_snapshots)
    partials_table = PartitionedTable.shaped_like(
        template_df, f"{folder}/window_parts", "window_start"
    )
    windows_table = PartitionedTable.shaped_like(
        lateness.finalize_delay_windows(template_df),
        f"{folder}/windows",
        "window_start",
    )

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = partials_table.read(
            partials_table.partitions_of(batch_df)
        ).unionByName(batch_df)
        windows_table.replace(
            lateness.finalize_delay_windows(
                partials_table.replace_once(
                    batch_id, lateness.merge_window_partials(combined_df)
                )
            )
        )

    timely_df = trip_snapshots.filter(~landed_later_than(max_lateness_seconds))
    return StreamJob(
        [
            start_foreach_batch(
                timely_df, folder, interval, update_windows, prepare=compute_partials
            )
        ],
        windows_table.read,
    )


def stream_delay_alerts(
    trip_snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    session_gap_seconds: int = 600,
    period_seconds: int = HOUR,
) -> StreamJob:
    """Sessionize each route's delays into alerts. An alert ends after ``session_gap_seconds`` without a delay.

    Alerts are partitioned by end time, so those that ended before a batch's time range are never read.
    """

    def compute_partials(snapshots: DataFrame) -> DataFrame:
        return lateness.compute_alert_partials(explode_feed_entities(snapshots))

    def with_period(df: DataFrame) -> DataFrame:
        return df.withColumn("period", floor_to(F.col("alert_end"), period_seconds))

    template_df = compute_partials(trip_snapshots)
    partials_table = PartitionedTable.shaped_like(
        with_period(template_df), f"{folder}/alert_parts", "period"
    )
    alerts_table = PartitionedTable.shaped_like(
        with_period(lateness.finalize_delay_alerts(template_df)),
        f"{folder}/alerts",
        "period",
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        range_start, range_end = batch_df.agg(
            F.min("alert_start") - session_gap_seconds,
            F.max("alert_end") + session_gap_seconds,
        ).first()
        if range_start is None:
            return

        def find_overlapping_partitions(table: PartitionedTable) -> list[str]:
            candidates_df = table.read(
                period
                for period in table.partitions()
                if int(period) + period_seconds > range_start
            )
            return table.partitions_of(
                candidates_df.filter(
                    (F.col("alert_end") > range_start)
                    & (F.col("alert_start") < range_end)
                )
            )

        # Check both tables: after a failure, one may still hold an alert that the other has moved to a new partition.
        affected_partitions = {
            *find_overlapping_partitions(partials_table),
            *find_overlapping_partitions(alerts_table),
            *partials_table.partitions_of(with_period(batch_df)),
        }
        merged_df = lateness.merge_alert_partials(
            partials_table.read(affected_partitions).unionByName(with_period(batch_df)),
            session_gap_seconds,
        )
        alerts_table.replace(
            with_period(
                lateness.finalize_delay_alerts(
                    partials_table.replace_once(
                        batch_id, with_period(merged_df), affected_partitions
                    )
                )
            ),
            affected_partitions,
        )

    query = start_foreach_batch(
        trip_snapshots, folder, interval, update_alerts, prepare=compute_partials
    )
    return StreamJob([query], lambda: alerts_table.read().drop("period"))
