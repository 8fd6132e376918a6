"""Read and write a corpus as compact token id files.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte, and the ranks
are encoded with ``varbyte``. A token folder contains:

- ``shards/``: uncompressed Parquet files in ascending ``doc_id`` order, with one row of ``doc_id``, ``n_tokens``,
  ``control`` and ``data`` per document. Each column is one stream on disk, and Spark's commit protocol prevents
  partial files on any storage backend when tasks fail.
- ``manifest.json``: the counts and ``ids_by_rank``. It is written last and is empty while a write is in progress.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotmill.functions.batches import split_into_blocks, limit_arrow_batch_size
from ballotmill.functions.memory import release_freed_memory
from ballotmill.llm import varbyte
from ballotmill.llm.blocks import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    cache_per_worker,
)
from ballotmill.llm.texts import KEY_TYPE, select_keyed_texts
from ballotmill.llm.tokenizing import TextEncoder
from ballotmill.operators.ordering import running_sum, with_window_columns
from ballotmill.operators.reuse import materialize
from ballotmill.sources.folders import SharedPath, scratch_folder
from ballotmill.sources.sinks import FileFormat, overwrite

FORMAT = "ranked-stream-vbyte-1"

_ENCODED_SCHEMA = "n_tokens bigint, control binary, data binary"
_STAGING_FORMAT = FileFormat("parquet", {"compression": "zstd"})
_SHARD_FORMAT = FileFormat("parquet", {"compression": "none"})


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenise each text with a ``tokenizers`` file, append ``eos_id``, and overwrite the token files in ``folder``.

    A null or empty text produces only ``eos_id``. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text hash. Texts are tokenised once, and only the encoded bytes are shuffled.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    release_freed_memory()
    id_type = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    manifest = SharedPath(spark, f"{folder}/manifest.json")

    with scratch_folder(spark) as staging_dir:
        tokenized = overwrite(
            _tokenize_documents(docs, tokenizer_json, id_type, eos_id),
            f"{staging_dir}/ids",
            _STAGING_FORMAT,
        )
        frequencies = _count_token_frequencies(tokenized, id_type, vocab_size)
        ids_by_rank = np.argsort(-frequencies, kind="stable")
        encoded = _encode_token_ids(
            tokenized, id_type, np.argsort(ids_by_rank).astype(varbyte.VALUE)
        )
        # Salt with the source partition id so a skewed key can be split across range partitions.
        partitioned = encoded.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange("key", "origin")
        manifest.write_text("")
        shards = partitioned.sortWithinPartitions("key").select(
            "key.doc_id", "n_tokens", "control", "data"
        )
        overwrite(shards, f"{folder}/shards", _SHARD_FORMAT)

    used_ids = ids_by_rank[: np.count_nonzero(frequencies)].tolist()
    manifest.write_text(
        json.dumps(
            {
                "format": FORMAT,
                "n_tokens": int(frequencies.sum()),
                "ids_by_rank": used_ids,
            }
        )
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``doc_id``, ``place`` (file position), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    limit_arrow_batch_size(spark)
    manifest = json.loads(
        SharedPath(spark, f"{folder}/manifest.json").read_text() or "{}"
    )
    if manifest.get("format") != FORMAT:
        raise FileNotFoundError(f"{folder} holds no finished token files")
    ids_by_rank = np.array(manifest["ids_by_rank"], varbyte.VALUE)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "data"):
            counts = block["n_tokens"].to_numpy()
            ids = ids_by_rank.take(
                varbyte.decode(block["control"], block["data"], counts)
            )
            yield block.drop_columns(["control", "data"]).append_column(
                "ids", to_binary_array(ids, lengths_to_offsets(counts))
            )

    shard = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    position = F.struct(
        shard.alias("shard"), "_metadata.file_name", "_metadata.row_index"
    )
    encoded = spark.read.schema(f"doc_id bigint, {_ENCODED_SCHEMA}").parquet(
        f"{folder}/shards"
    )
    return encoded.select(
        "doc_id", position.alias("place"), "n_tokens", "control", "data"
    ).mapInArrow(
        decode,
        "doc_id bigint, place struct<shard: int, file_name: string, row_index: bigint>, n_tokens bigint, ids binary",
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as an index of ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids_crc32``."""
    checksums = materialize(
        read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    with_offsets = with_window_columns(
        checksums, [], ["place"], end=running_sum(F.col("n_tokens"))
    )
    return with_offsets.select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, id_type: np.dtype, eos_id: int
) -> DataFrame:
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, tokenizer_json, id_type
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            ids, offsets = get_encoder().encode(block["text"])
            ids_with_eos = to_binary_array(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"key": block["key"], "ids": ids_with_eos})

    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(tokenize, f"key {KEY_TYPE}, ids binary")


def _count_token_frequencies(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for block in split_into_blocks(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(block["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[total_counts["id"].to_numpy()] = total_counts["n"].to_numpy()
    return frequencies


def _encode_token_ids(
    tokenized: DataFrame, id_type: np.dtype, ranks_by_id: np.ndarray
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "ids"):
            ids, byte_offsets = flatten_bytes(block["ids"])
            offsets = byte_offsets // id_type.itemsize
            control, data = varbyte.encode(ranks_by_id.take(ids.view(id_type)), offsets)
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_tokens": np.diff(offsets),
                    "control": control,
                    "data": data,
                }
            )

    return tokenized.mapInArrow(encode, f"key {KEY_TYPE}, {_ENCODED_SCHEMA}")
