"""Read and write GTFS timetables as CSV.

Column order varies by publisher, but Spark's CSV reader maps columns by position across all files in a
scan. Files are therefore read as lines, which lets large files split across tasks, and column expressions
parse each line against its own file's header. The CSV reader is only used for a network-wide file that is
read on its own.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from timepoint import schemas
from timepoint.session import map_concurrently
from timepoint.sources import files
from timepoint.sources.scratch import materialize
from timepoint.sources.tables import can_broadcast, empty_dataframe, size_in_memory

TIMETABLE_FILES = [f"{name}.txt" for name in schemas.TIMETABLE]
SCORING_TABLES = ("stop_times", "trips", "calendar")

# A cell may start with a quoted section, which can contain commas, line breaks and doubled quotes.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+(?!{_QUOTED_PATTERN})"'
)

_FILE_KEY = ["schedule_version", "source_id", "table_name"]

# A cast alone would also accept strings such as "NaN", "inf" and "5d".
_NUMERIC_PATTERN = r"^[\s\d.eE+-]+$"


class MissingTimetableError(LookupError):
    """No timetable version has been loaded."""


class Timetable(NamedTuple):
    """The lookup tables used to classify stop updates, with a version label.

    ``small_tables`` lists the tables whose measured size is small enough to broadcast. In a national
    timetable, stop times are too large for that, but trips and services rarely are. ``scope`` lists
    additional join key columns shared by all three tables.
    """

    stop_times: DataFrame
    trips: DataFrame
    calendar: DataFrame
    version: str = "unversioned"
    small_tables: frozenset[str] = frozenset()
    scope: tuple[str, ...] = ()

    @classmethod
    def measured(
        cls, tables: Sequence[DataFrame], sizes: Iterable[int], version: str
    ) -> "Timetable":
        """Build a timetable from the ``SCORING_TABLES`` and their in-memory sizes."""
        spark = tables[0].sparkSession
        small_tables = (
            name
            for name, size in zip(SCORING_TABLES, sizes)
            if can_broadcast(spark, size)
        )
        return cls(*tables, version, frozenset(small_tables))

    @property
    def is_small(self) -> bool:
        """Whether all tables can be broadcast, so that updates can be classified without a shuffle."""
        return self.small_tables.issuperset(SCORING_TABLES)

    def for_lookup(self, name: str) -> DataFrame:
        """Return a table for the right side of a join, with a broadcast hint if it is small."""
        table = getattr(self, name)
        return F.broadcast(table) if name in self.small_tables else table


def _split_csv_record(record: Column) -> Column:
    """Split a CSV record into unquoted cells. Most records have no quotes and only need a plain split."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"((?:{_QUOTED_PATTERN})?[^,]*+),")
    )

    def unquote_cell(cell: Column) -> Column:
        inner = F.regexp_replace(cell, r'^"((?:[^"]++|"")*+)"', "$1")
        return F.when(
            cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    return F.when(record.contains('"'), F.transform(raw_cells, unquote_cell)).otherwise(
        F.split(record, ",")
    )


def _select_timetable_files(schedule_files: DataFrame) -> DataFrame:
    body = F.col("body")
    return schedule_files.filter(F.col("file_name").isin(TIMETABLE_FILES)).select(
        "schedule_version",
        "source_id",
        F.substring_index("file_name", ".", 1).alias("table_name"),
        F.when(body.startswith("\ufeff"), F.substr(body, F.lit(2)))
        .otherwise(body)
        .alias("body"),
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the indexes of the ``declared`` columns, and the ``names`` and indexes (``places``) of extra columns.

    A duplicate name resolves to its first occurrence, and a missing column has index -1.
    """

    def get_column_index(name: Column) -> Column:
        return F.array_position(header, name).cast("int") - 1

    table_schemas = schemas.TIMETABLE.items()
    declared_columns = F.coalesce(
        *(
            F.when(F.col("table_name") == name, F.lit(schema.names))
            for name, schema in table_schemas
        )
    )
    extra_columns = F.array_remove(F.array_except(header, declared_columns), "")
    return F.struct(
        F.transform(declared_columns, get_column_index).alias("declared"),
        extra_columns.alias("names"),
        F.transform(extra_columns, get_column_index).alias("places"),
    )


def _parse_csv_lines(lines: DataFrame, is_header: Column) -> DataFrame:
    return lines.select(
        *_FILE_KEY,
        "layout",
        is_header.alias("is_header"),
        _split_csv_record(F.col("line")).alias("cells"),
    )


def parse_file_records(schedule_files: DataFrame) -> DataFrame:
    """Parse file bodies into one row per record, with its ``cells``, file ``layout`` and ``is_header`` flag.

    Records are rebalanced before being split into cells to avoid skew, because one source's file
    may be much larger than the rest.
    """
    with_header_df = _select_timetable_files(schedule_files).withColumn(
        "header", _split_csv_record(F.regexp_extract("body", _RECORD_PATTERN, 0))
    )
    lines = with_header_df.withColumn(
        "layout", _parse_header_layout(F.col("header"))
    ).select(
        *_FILE_KEY,
        "layout",
        F.posexplode(F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0)).alias(
            "place", "line"
        ),
    )
    return _parse_csv_lines(
        lines.hint("rebalance", "table_name", "source_id", "place"), F.col("place") == 0
    )


def extract_header_columns(records: DataFrame) -> DataFrame:
    """Return one row per file and distinct ``column_name`` in its header."""
    column_names = F.array_remove(F.array_distinct("cells"), "")
    return records.filter("is_header").select(
        *_FILE_KEY, F.explode(column_names).alias("column_name")
    )


def build_raw_table(records: DataFrame, table_name: str) -> DataFrame:
    """Build a table of the declared columns as strings, with extras in ``other_columns``. Empty cells become null."""

    def get_cell(index: Column) -> Column:
        return F.nullif(F.get("cells", index), F.lit(""))

    declared_columns = schemas.TIMETABLE[table_name].names
    cell_indexes = F.col("layout.declared")
    return records.filter(
        (F.col("table_name") == table_name) & ~F.col("is_header")
    ).select(
        "schedule_version",
        "source_id",
        *(
            get_cell(F.get(cell_indexes, i)).alias(column)
            for i, column in enumerate(declared_columns)
        ),
        F.map_from_arrays("layout.names", F.transform("layout.places", get_cell)).alias(
            "other_columns"
        ),
    )


def cast_to_declared_types(df: DataFrame, table_name: str) -> DataFrame:
    """Cast string columns to their declared types. Invalid values and missing columns become null."""

    def cast_field(field: StructField) -> Column:
        raw_value = (
            F.col(field.name)
            if field.name in df.columns
            else F.lit(None).cast("string")
        )
        if field.dataType == schemas.DOUBLE:
            raw_value = F.when(raw_value.rlike(_NUMERIC_PATTERN), raw_value)
        return raw_value.try_cast(field.dataType)

    return df.withColumns(
        {field.name: cast_field(field) for field in schemas.TIMETABLE[table_name]}
    )


def read_schedule_records(
    spark: SparkSession,
    root: str,
    version: int | None = None,
    file_names: Sequence[str] = TIMETABLE_FILES,
) -> DataFrame:
    """Read the records in ``<root>/<version>/[<source_id>/]<file_name>`` for one version or all versions.

    The output schema matches ``parse_file_records``. GTFS forbids line breaks inside cells; a file that
    contains them anyway is not splittable and is read whole.
    """
    path_pattern = (
        rf"/{re.escape(root.rstrip('/').rpartition('/')[2])}/(\d+)/(?:(\d+)/)?[^/]+$"
    )
    schedule_version, source_id = (
        F.regexp_extract("_metadata.file_path", path_pattern, n).try_cast("bigint")
        for n in (1, 2)
    )
    metadata_columns = (
        schedule_version.alias("schedule_version"),
        F.coalesce(source_id, F.lit(0)).alias("source_id"),
        "_metadata.file_name",
    )
    line = F.col("value")
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "{" + ",".join(file_names) + "}",
    }
    raw_lines = spark.read.text(
        f"{root}/{'[0-9]*' if version is None else version}", lineSep="\n", **options
    ).select(
        *metadata_columns,
        "_metadata.file_path",
        F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        ).alias("place"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )
    lines = materialize(
        raw_lines.filter(F.isnotnull("schedule_version") & (F.col("line") != ""))
    )
    has_unclosed_quote = F.col("line").contains('"') & F.col("line").rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    first_line = F.min(F.struct("place", "line")).alias("first")
    is_multiline = F.bool_or(has_unclosed_quote).alias("wraps")
    per_file_df = lines.groupBy(
        "file_path", F.substring_index("file_name", ".", 1).alias("table_name")
    ).agg(first_line, is_multiline)
    headers = materialize(
        per_file_df.withColumn(
            "layout", _parse_header_layout(_split_csv_record(F.col("first.line")))
        )
    )
    records = _parse_csv_lines(
        lines.join(headers.filter("NOT wraps"), "file_path"),
        F.col("place") == F.col("first.place"),
    )
    if multiline_paths := [
        unquote(path)
        for (path,) in headers.filter("wraps").select("file_path").collect()
    ]:
        bodies = spark.read.text(multiline_paths, wholetext=True).select(
            *metadata_columns, line.alias("body")
        )
        records = records.union(parse_file_records(bodies))
    return records


def list_schedule_versions(spark: SparkSession, root: str) -> list[int]:
    """List the dated version directories under ``root``, oldest first."""
    versions = sorted(
        int(name) for name in files.list_directory(spark, root) if name.isdecimal()
    )
    if not versions:
        raise MissingTimetableError(f"There is no dated timetable folder in {root}")
    return versions


def read_schedule_table(
    spark: SparkSession, root: str, version: int, table_name: str
) -> DataFrame:
    """Read one version of a table with its declared schema, or return an empty DataFrame if it is missing.

    ``<root>/<version>/<table_name>.txt`` may be a published file, in which GTFS forbids line breaks
    inside cells, or a directory of part files from ``write_schedule_table``. If neither exists, the
    per-source files ``<root>/<version>/<source_id>/<table_name>.txt`` are combined.
    """
    path = f"{root}/{version}/{table_name}.txt"
    schema = schemas.TIMETABLE[table_name]
    reader = spark.read.options(header=True, escape='"')
    if files.is_directory(spark, path):
        # Use a null marker that never occurs so that quoted empty cells stay empty strings.
        return reader.csv(
            path,
            schema,
            multiLine=True,
            lineSep="\n",
            nullValue="\0",
            enforceSchema=False,
        )
    if files.exists(spark, path):
        raw_df = reader.csv(path)
    elif files.has_glob_match(spark, f"{root}/{version}/*/{table_name}.txt"):
        raw_df = build_raw_table(
            read_schedule_records(spark, root, version, [f"{table_name}.txt"]),
            table_name,
        )
    else:
        return empty_dataframe(spark, schema)
    return cast_to_declared_types(raw_df, table_name).select(schema.names)


def read_schedule_versions(
    spark: SparkSession, root: str, table_name: str, only: int | None = None
) -> DataFrame:
    """Read all versions of a table, or just the version ``only``, adding a ``schedule_version`` column."""
    version_dfs = (
        read_schedule_table(spark, root, version, table_name).withColumn(
            "schedule_version", F.lit(version).cast("bigint")
        )
        for version in list_schedule_versions(spark, root)
        if only in (None, version)
    )
    return reduce(DataFrame.union, version_dfs)


def _has_table(spark: SparkSession, root: str, version: int, table_name: str) -> bool:
    return any(
        files.has_glob_match(spark, f"{root}/{version}/{subdir}{table_name}.txt")
        for subdir in ("", "*/")
    )


def find_latest_version_with_table(
    spark: SparkSession, root: str, table_name: str
) -> int | None:
    """Return the latest version that contains the table, using only directory listings."""
    versions = reversed(list_schedule_versions(spark, root))
    return next(
        (
            version
            for version in versions
            if _has_table(spark, root, version, table_name)
        ),
        None,
    )


def require_latest_complete_version(
    spark: SparkSession,
    root: str,
    table_names: Sequence[str] = (*SCORING_TABLES, "stops"),
) -> int:
    """Return the latest version. Raise if it is missing a table, because scores would be silently wrong."""
    version = list_schedule_versions(spark, root)[-1]
    if missing := [
        f"{name}.txt"
        for name in table_names
        if not _has_table(spark, root, version, name)
    ]:
        raise MissingTimetableError(
            f"The newest timetable, {root}/{version}, has no {', '.join(missing)}"
        )
    return version


def read_timetable(
    spark: SparkSession, root: str, version: int | None = None
) -> Timetable:
    """Read one timetable version, defaulting to the latest."""
    if version is None:
        version = require_latest_complete_version(spark, root, SCORING_TABLES)
    tables = [
        read_schedule_table(spark, root, version, name) for name in SCORING_TABLES
    ]
    return Timetable.measured(
        tables, map_concurrently(spark, size_in_memory, tables), str(version)
    )


def write_schedule_table(
    df: DataFrame, root: str, version: int, table_name: str, compression: str = "none"
) -> None:
    """Write one version of a table as CSV part files with headers, preserving values exactly."""
    df.select(schemas.TIMETABLE[table_name].names).write.csv(
        f"{root}/{version}/{table_name}.txt",
        mode="overwrite",
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
