"""Compressed on-disk storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, so all documents share a zstandard dictionary::

    dictionary.zdict    trained on the token id arrays of a sample
    shards/*.zst        a skippable frame with the dictionary's SHA-256, then one frame per document
    index/              Parquet: each document's shard, byte offset, length and global token offset
    manifest.json       the dictionary's hash and the token id dtype; written last

Documents are sorted by ``doc_id``, both within each shard and across shards in file name order.
"""

import hashlib
import json
import struct
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from timepoint.llm.batches import (
    WorkerSingleton,
    rows_to_batches,
    split_batches,
    start_offsets,
)
from timepoint.llm.expressions import text_or_empty
from timepoint.llm.frames import sample_documents
from timepoint.llm.shards import SHARD_BYTES, ShardWriter, create_output_dir, open_shard
from timepoint.llm.token_ids import TokenIdEncoder
from timepoint.operators.spreading import repartition_across_cluster
from timepoint.sources import files
from timepoint.sources.scratch import materialize

# Dictionary training sample: number of documents and characters per document. Only affects the compression ratio.
DICTIONARY_SAMPLE_DOCUMENTS = 1000
DICTIONARY_SAMPLE_CHARACTERS = 1500
DICTIONARY_BYTES = 32 << 10

_BATCH_BYTES = 3 << 20
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_INT64 = pa.int64()
_INDEX_SCHEMA = pa.schema(
    dict(
        doc_id=_INT64,
        shard=pa.string(),
        offset=_INT64,
        length=_INT64,
        n_tokens=_INT64,
        start=_INT64,
    )
)
_DOCUMENT_SCHEMA = pa.schema(dict(doc_id=_INT64, start=_INT64, ids=pa.binary()))


def _train_dictionary(
    texts: DataFrame, encoder: TokenIdEncoder, end_token: bytes
) -> bytes:
    excerpts = texts.withColumn(
        "text", F.substring("text", 1, DICTIONARY_SAMPLE_CHARACTERS)
    )
    sample = sample_documents(excerpts, DICTIONARY_SAMPLE_DOCUMENTS)
    id_arrays = [
        ids + end_token
        for ids in encoder.encode(
            pa.array([row.text for row in sample.collect()], pa.string())
        )
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, id_arrays).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw content dictionary, which can be any bytes.
        return (bytes(8) + b"".join(id_arrays))[:DICTIONARY_BYTES]


def _build_shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Add the token count of all preceding tasks to each ``start``. The global window sees only one row per task."""
    task_totals = index.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offsets = task_totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("earlier"),
    )
    shifted = index.join(F.broadcast(task_offsets), "task").withColumn(
        "start", F.col("start") + F.col("earlier")
    )
    return shifted.drop("task", "earlier")


def write_token_store(
    docs: DataFrame,
    output_dir: str,
    tokenizer_json: bytes,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode each text with ``tokenizer_json``, append ``end_id``, and write the ids to a new ``output_dir``.

    A null or empty text is stored as just ``end_id``. No rows are dropped: rows with the same
    ``doc_id`` are ordered by text, and rows with a null ``doc_id`` come first.
    """
    spark = docs.sparkSession
    shards_uri = create_output_dir(spark, f"{output_dir}/shards")
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    encoder = WorkerSingleton(spark, TokenIdEncoder, tokenizer_json)
    id_type = encoder.get().id_type
    end_token = np.array([end_id], id_type).tobytes()
    dictionary = _train_dictionary(texts, encoder.get(), end_token)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        tokens_written = 0
        with ShardWriter(
            shards_uri, ".zst", lambda _: _build_shard_header(dictionary), shard_bytes
        ) as writer:
            for batch in split_batches(batches, _BATCH_BYTES):
                id_arrays = [
                    ids + end_token for ids in encoder.get().encode(batch["text"])
                ]
                frames = list(map(compressor.compress, id_arrays))
                shard_names, offsets = zip(*map(writer.append, frames))
                token_counts = np.array(
                    [len(ids) // id_type.itemsize for ids in id_arrays]
                )
                columns = (
                    batch["doc_id"],
                    shard_names,
                    offsets,
                    list(map(len, frames)),
                    token_counts,
                    tokens_written + start_offsets(token_counts),
                )
                yield pa.record_batch(
                    dict(zip(_INDEX_SCHEMA.names, columns)), _INDEX_SCHEMA
                )
                tokens_written += token_counts.sum()

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    index = sorted_texts.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).withColumn("task", F.spark_partition_id())
    _with_global_offsets(materialize(index)).write.parquet(f"{output_dir}/index")
    files.create_binary_file(spark, f"{output_dir}/dictionary.zdict", dictionary)
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type.str,
        "end_id": end_id,
    }
    files.create_text_file(spark, f"{output_dir}/manifest.json", json.dumps(manifest))


def read_token_store(
    spark: SparkSession, input_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` and ``ids`` (packed as little-endian uint32).

    ``predicate`` filters on the index columns, and only the frames of matching documents are read.
    """
    manifest = json.loads(files.read_text(spark, f"{input_dir}/manifest.json"))
    dictionary = files.read_bytes(spark, f"{input_dir}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {input_dir} is not the one that the store was written with"
        )
    shards_uri = files.get_qualified_uri(spark, f"{input_dir}/shards")
    header = _build_shard_header(dictionary)

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for shard_name, shard_entries in groupby(entries, lambda entry: entry["shard"]):
            with open_shard(f"{shards_uri}/{shard_name}") as shard:
                if shard.read(len(header)) != header:
                    raise ValueError(
                        f"{shard_name} was written with another dictionary"
                    )
                for entry in shard_entries:
                    id_bytes = decompressor.decompress(
                        shard.read_at(entry["length"], entry["offset"])
                    )
                    yield entry | {
                        "ids": np.frombuffer(id_bytes, manifest["id_type"])
                        .astype("<u4")
                        .tobytes()
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(iter_documents(batches), _DOCUMENT_SCHEMA, "ids")

    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{input_dir}/index"
    )
    filtered_index = index if predicate is None else index.where(predicate)
    # Index rows are tiny but each expands to a whole document, so repartition by byte range within each shard.
    repartitioned = repartition_across_cluster(
        filtered_index.withColumn("stretch", F.shiftright("offset", 22)),
        "shard",
        "stretch",
    )
    return repartitioned.sortWithinPartitions("shard", "offset").mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )
