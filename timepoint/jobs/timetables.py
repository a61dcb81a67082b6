"""Weekly timetable jobs: load each schedule version, rescore against it, and maintain the stop history."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from timepoint import schemas
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.nightly import publish_scores
from timepoint.operators.scoring import (
    ROUTE_KEY,
    STOP_DETAIL_COLUMNS,
    aggregate_feed_totals,
    build_route_scores,
    deduplicate_stops,
)
from timepoint.operators.timetable import VERSION_COLUMN
from timepoint.session import map_concurrently
from timepoint.sources import schedule
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.schedule import SCORING_TABLES, MissingTimetableError, Timetable
from timepoint.sources.scratch import materialize
from timepoint.sources.tables import size_in_memory

_OPEN_PARTITION = "open"
_STOP_HISTORY_SCHEMA = schemas.extend_schema(
    schemas.TIMETABLE["stops"], valid_from=schemas.LONG, closed_by=schemas.STRING
)
_MERGED_VERSIONS_SCHEMA = schemas.struct(
    open_periods=schemas.LONG, schedule_version=schemas.LONG
)


def get_schedule_table(folder: DataFolder, table_name: str) -> PartitionedTable:
    """Return the raw table for one timetable file across all versions and sources, with values stored as strings."""
    schema = schemas.struct(
        source_id=schemas.LONG,
        **dict.fromkeys(schemas.TIMETABLE[table_name].names, schemas.STRING),
        other_columns=MapType(schemas.STRING, schemas.STRING),
        schedule_version=schemas.LONG,
    )
    return PartitionedTable(
        folder.spark, folder.table(f"schedule/{table_name}"), schema, VERSION_COLUMN
    )


def load_schedules(
    folder: DataFolder, records: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Overwrite the partitions for ``versions`` with the CSV ``records``, leaving other versions unchanged.

    Returns the header columns of the loaded files; see ``schedule.extract_header_columns``.
    """
    records = materialize(records)

    def load_table(table_name: str) -> None:
        get_schedule_table(folder, table_name).replace(
            schedule.build_raw_table(records, table_name), versions
        )

    map_concurrently(folder.spark, load_table, schemas.TIMETABLE)
    return schedule.extract_header_columns(records)


def profile_schedules(
    folder: DataFolder, header_columns: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Profile each column in the loaded headers with its file, row, non-null and distinct value counts."""

    def unpivot_table(table_name: str) -> DataFrame:
        """Return one row per cell, plus one row per record with a null column name, used for row counts."""
        declared_columns = schemas.TIMETABLE[table_name].names
        names = F.concat(
            F.lit([None, *declared_columns]), F.map_keys("other_columns")
        ).alias("column_name")
        values = F.concat(
            F.array(F.lit(""), *declared_columns), F.map_values("other_columns")
        ).alias("value")
        raw_df = get_schedule_table(folder, table_name).read(versions)
        return raw_df.select(
            VERSION_COLUMN,
            F.lit(table_name).alias("table_name"),
            F.inline(F.arrays_zip(names, values)),
        )

    table_key = [VERSION_COLUMN, "table_name"]
    column_key = [VERSION_COLUMN, "table_name", "column_name"]
    column_stats = materialize(
        reduce(DataFrame.union, map(unpivot_table, schemas.TIMETABLE))
        .groupBy(*column_key)
        .agg(
            F.count("value").alias("filled_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )
    row_counts = column_stats.filter(F.isnull("column_name")).select(
        *table_key, F.col("filled_count").alias("row_count")
    )
    file_counts = header_columns.groupBy(*column_key).agg(
        F.count("*").alias("file_count")
    )
    profile = file_counts.join(row_counts, table_key, "left").join(
        column_stats, column_key, "left"
    )
    return profile.fillna(0, ["row_count", "filled_count", "distinct_count"])


def read_stored_timetable(folder: DataFolder, version: int) -> Timetable:
    """Read a loaded schedule version with its declared types. Snapshots join only to rows with the same ``source_id``."""
    raw_tables = {name: get_schedule_table(folder, name) for name in SCORING_TABLES}
    if not all(table.exists() for table in raw_tables.values()):
        raise MissingTimetableError(f"No timetable has been loaded into {folder.root}")
    typed_dfs = [
        schedule.cast_to_declared_types(table.read([version]), name).drop(
            "other_columns", VERSION_COLUMN
        )
        for name, table in raw_tables.items()
    ]
    sizes = map_concurrently(folder.spark, size_in_memory, typed_dfs)
    return Timetable.measured(typed_dfs, sizes, str(version))._replace(
        scope=("source_id",)
    )


def rescore_routes(
    folder: DataFolder,
    trip_entities: DataFrame,
    version: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Score all history against a stored schedule version and publish the result.

    Returns a materialized copy that remains valid after the next run overwrites the table.
    """
    totals = aggregate_feed_totals(
        trip_entities, read_stored_timetable(folder, version), ROUTE_KEY
    )
    scores = materialize(build_route_scores(totals, as_of=as_of))
    publish_scores(folder, "route_scores", scores)
    return scores


class StopHistory:
    """A type 2 slowly changing dimension (SCD2) of stop names and locations.

    Validity periods are partitioned by the version that closed them, so merging a version reads and
    rewrites only the open periods.
    """

    def __init__(self, folder: DataFolder):
        self.table = PartitionedTable(
            folder.spark,
            folder.table("stop_history"),
            _STOP_HISTORY_SCHEMA,
            "closed_by",
        )
        self.merged = PartitionedTable(
            folder.spark,
            folder.table("stop_history_versions"),
            _MERGED_VERSIONS_SCHEMA,
            VERSION_COLUMN,
        )

    def merge(self, version: int, stops: DataFrame) -> None:
        """Merge one version's stops. Versions must arrive in order; an already merged version is a no-op."""
        merged_versions = sorted(map(int, self.merged.partitions()))
        if version in merged_versions:
            return
        if merged_versions and version < merged_versions[-1]:
            raise ValueError(
                f"Version {version} is older than version {merged_versions[-1]}, which is already merged"
            )
        incoming = deduplicate_stops(stops).withColumn(
            "valid_from", F.lit(version).cast("bigint")
        )
        combined = (
            self.table.read([_OPEN_PARTITION]).select(incoming.columns).union(incoming)
        )
        periods = combined.groupBy("stop_id", *STOP_DETAIL_COLUMNS).agg(
            F.min("valid_from").alias("valid_from"),
            F.when(F.max("valid_from") == version, _OPEN_PARTITION)
            .otherwise(str(version))
            .alias("closed_by"),
        )
        written_periods = self.table.replace_once(version, periods, [_OPEN_PARTITION])
        version_record = written_periods.agg(
            F.count_if(F.col("closed_by") == _OPEN_PARTITION), F.lit(version)
        )
        self.merged.replace(
            version_record.toDF(*_MERGED_VERSIONS_SCHEMA.names), clustered=True
        )

    def periods(self) -> DataFrame:
        """Return one row per stop and validity period. ``valid_to`` is exclusive, and null for open periods."""
        valid_to = F.col("closed_by").try_cast("bigint").alias("valid_to")
        return self.table.read().select(
            "stop_id", "valid_from", valid_to, *STOP_DETAIL_COLUMNS
        )
