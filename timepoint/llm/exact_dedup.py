"""Exact deduplication against a persistent index of all previously seen texts.

The index is a regular Spark table, bucketed and sorted by digest. New documents are aggregated to one
row per digest, shuffled into the index's buckets and sort-merge joined with it. The index itself,
which may be far larger than an incremental load, is never shuffled.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.expressions import ascii_lower, text_or_empty
from timepoint.operators.spreading import look_up, get_parallelism
from timepoint.sources import files
from timepoint.sources.scratch import materialize


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the SHA-256 ``digest`` of its ASCII-lowercased text."""
    digest = F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))
    return materialize(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
        )
    )


class DigestIndex:
    """Persistent index mapping the ``digest`` of each added text to the ``keep_id`` of the retained document.

    The index is stored in the directory ``path`` and registered in the session catalog for the duration
    of a ``with`` block. ``buckets`` is fixed at creation; allow roughly one bucket per ten million
    texts, and use ``compact_into`` to rebucket a larger index. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        layout_path = f"{path}/_layout.json"
        if not files.exists(spark, layout_path):
            files.create_text_file(
                spark,
                layout_path,
                json.dumps({"buckets": buckets or get_parallelism(spark)}),
            )
        self.buckets = json.loads(files.read_text(spark, layout_path))["buckets"]

    def __enter__(self) -> "DigestIndex":
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=self.path,
        )
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Return the full index, hinted for sort-merge joins on ``digest``."""
        return self.spark.table(self.table).hint("merge")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the digests that are not yet indexed, each with its highest id as ``keep_id``."""
        incoming = (
            digests.filter(F.col("doc_id").isNotNull())
            .groupBy("digest")
            .agg(F.max("doc_id").alias("keep_id"))
        )
        existing = self.entries()
        # Referencing the aggregate column stops the optimizer from pushing the anti join below the
        # aggregation, which would send all duplicates of a text to one task.
        return incoming.join(
            existing,
            (incoming["digest"] == existing["digest"])
            & incoming["keep_id"].isNotNull(),
            "left_anti",
        )

    def append(self, digests: DataFrame) -> None:
        """Insert the ``unseen`` digests. Idempotent, so a completed or failed load can safely be rerun."""
        self.unseen(digests).repartition(self.buckets, "digest").write.insertInto(
            self.table
        )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to the new directory ``path``, with one sorted file per bucket. The original is unchanged.

        Every load adds a file to each bucket, so after many loads, opening small files dominates the join.
        """
        with DigestIndex(self.spark, path, buckets or self.buckets) as compacted:
            compacted.append(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return compacted

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each appended row.

        ``group_size`` counts only the rows in ``digests``.
        """
        group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        joined = look_up(
            digests, group_sizes.join(self.entries(), "digest", "left"), ["digest"]
        )
        is_kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
        return joined.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def add(self, docs: DataFrame, loads: int = 1) -> DataFrame:
        """Deduplicate new documents against the index and each other, append them, and return their ``verdicts``.

        An already indexed text keeps its existing document; among new duplicates, the highest id is
        kept. A large backfill can be split by id range into ``loads`` separately committed batches.
        Batches run in descending id order, so their number does not affect the result.

        Null and empty texts are treated as equal. Duplicate rows are each counted and get the same
        result. Rows with a null id are counted too, but are never kept.
        """
        digests = compute_text_digests(docs)
        min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        if min_id is not None:
            ids_per_load = (max_id - min_id) // loads + 1
            for upper_id in range(max_id, min_id - 1, -ids_per_load):
                self.append(
                    digests.filter(
                        F.col("doc_id").between(
                            max(upper_id - ids_per_load + 1, min_id), upper_id
                        )
                    )
                )
        return self.verdicts(digests)
