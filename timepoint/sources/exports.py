"""Write and read score tables as CSV, the format that the serving layer consumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_scores_csv(scores: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single CSV file of all scores, with one header row. Nulls become empty cells.

    A single task writes the file, so ``scores`` should be a materialized table. The file is staged next to
    the destination and then renamed, so a server that opens it by name never sees a partial export.
    """
    spark = scores.sparkSession
    staging_dir = files.new_temp_directory(
        spark, path.rpartition("/")[0] or ".", "_draft-"
    )
    try:
        scores.coalesce(1).write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            staging_dir.path
        )
        [part_file] = (
            name
            for name in files.list_directory(spark, staging_dir.path)
            if name.startswith("part-")
        )
        staging_dir.publish(part_file, path)
    finally:
        staging_dir.remove()


def read_scores_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export as the serving layer does: empty cells are null if numeric and empty strings if text."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"There is no score export at {path}; run the scoring job first"
        )
    scores = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, enforceSchema=False)
    )
    return scores.filter(F.col("day_type").isNotNull()).fillna("")
