"""Parsing for single-poll snapshot files: ``<feed>/[<source_id>/]<run_timestamp>*.json``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from timepoint import schemas

POLL_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}

_POLL_PATH_PATTERN = r"(?:^|/)(?:(\d+)/)?(\d+)[^/]*\.json$"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def poll_metadata_columns(feed: str) -> list[Column]:
    """Return poll metadata columns derived from the path and modification time of each file under ``<feed>``."""
    relative_path = F.substring_index("_metadata.file_path", f"/{feed}/", -1)
    source_id, run_timestamp = (
        F.regexp_extract(relative_path, _POLL_PATH_PATTERN, n).try_cast("bigint")
        for n in (1, 2)
    )
    landed_at = F.col("_metadata.file_modification_time")
    return [
        F.concat(F.lit(f"raw/{feed}/"), relative_path).alias("source_file"),
        F.coalesce(source_id, F.lit(0)).alias("source_id"),
        F.coalesce(run_timestamp, F.unix_seconds(landed_at)).alias("run_timestamp"),
        landed_at.alias("landed_at"),
    ]


def parse_bodies(
    bodies: DataFrame, document_schema: StructType, allow_nan: bool = False
) -> DataFrame:
    """Parse each ``body`` into a ``document``, and set ``have_their_types`` if all known fields match the schema.

    The document is null unless the body is exactly one complete JSON object.
    """
    # Spark stops parsing after the first JSON value. Wrapping the body in an envelope turns
    # trailing content or truncation into a syntax error.
    envelope_schema = schemas.struct(
        documents=ArrayType(document_schema),
        closed=BooleanType(),
        unreadable=schemas.STRING,
    )
    wrapped_body = F.concat(F.lit('{"documents":['), "body", F.lit('],"closed":true}'))
    options = _STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": str(allow_nan)}
    # Use a generator so that the JSON is parsed only once, however many expressions reference it.
    parsed_df = bodies.select(
        "*", F.inline(F.array(F.from_json(wrapped_body, envelope_schema, options)))
    )
    is_complete = F.col("closed") & (F.size("documents") == 1)
    return parsed_df.select(
        *bodies.columns,
        F.when(is_complete, F.get("documents", 0)).alias("document"),
        F.isnull("unreadable").alias("have_their_types"),
    )


def parse_error_reason() -> Column:
    """Return why a ``body`` failed to parse: ``missing`` if it is null or blank, otherwise ``corrupt``."""
    return F.when(F.col("body").rlike(r"(?U)\S"), "corrupt").otherwise("missing")
