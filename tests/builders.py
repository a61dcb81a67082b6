"""Helpers for building small input tables in tests."""

import json
import os
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timepoint.config import TRIP_UPDATES
from timepoint.schemas import INPUT_TABLES

MONDAY = "20240101"
MONDAY_MIDNIGHT = 1704067200


def moment(epoch: float) -> datetime:
    return datetime.fromtimestamp(epoch, timezone.utc)


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_text_file(root: Path, name: str, text: str) -> None:
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(text.encode())


def write_snapshot_file(root: Path, snapshot: dict, name: str | None = None) -> None:
    """Write a snapshot as JSON, as a collector would, with ``landed_at`` as its modification time."""
    name = name or snapshot["source_file"]
    write_text_file(
        root,
        name,
        json.dumps({"header": snapshot["header"], "entity": snapshot["entity"]}),
    )
    os.utime(root / name, (snapshot["landed_at"].timestamp(),) * 2)


def append_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically append one file to an input table, so a running stream never sees a partial write."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
    pq.write_table(arrow_table, table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_stop_update(
    sequence=1, delay=0, stop_id="S1", time=None, event="arrival"
) -> dict:
    time_str = None if time is None else str(time)
    return {
        "stop_sequence": sequence,
        "stop_id": stop_id,
        event: {"delay": delay, "time": time_str},
    }


def make_trip_entity(*updates, trip_id="T1", route_id="R1", start_date=MONDAY) -> dict:
    descriptor = {"trip_id": trip_id, "route_id": route_id, "start_date": start_date}
    return {
        "id": "E",
        "trip_update": {"trip": descriptor, "stop_time_update": list(updates)},
    }


def make_snapshot(
    *entities, polled=MONDAY_MIDNIGHT, source_id=1, feed=TRIP_UPDATES
) -> dict:
    return {
        "source_file": f"raw/{feed}/{source_id}/{polled}.json",
        "source_id": source_id,
        "run_timestamp": polled,
        "landed_at": moment(polled + 5),
        "header": {"timestamp": str(polled)},
        "entity": list(entities),
    }


def make_delivery(
    delivery_id: int, snapshot: dict, feed=TRIP_UPDATES, **overrides
) -> dict:
    """Build a file delivery record from a snapshot. A higher ``delivery_id`` gives a later ``landed_at``."""
    body = json.dumps({"header": snapshot["header"], "entity": snapshot["entity"]})
    landed_at = moment(snapshot["run_timestamp"] + delivery_id)
    return {
        **snapshot,
        "delivery_id": delivery_id,
        "feed": feed,
        "landed_at": landed_at,
        "body": body,
        **overrides,
    }


def make_stop_time(
    trip_id="T1", sequence=1, time="08:00:00", stop_id="S1", version=1
) -> dict:
    return {
        "schedule_version": version,
        "trip_id": trip_id,
        "stop_sequence": sequence,
        "stop_id": stop_id,
        "arrival_time": time,
        "departure_time": time,
    }
