"""Write and read a tokenized corpus as Huffman-coded files sorted by document id.

Directory layout::

    documents/     Parquet shards, globally sorted by ascending doc_id:
                   doc_id, shard, offset (token offset within the shard), n_tokens, checkpoints, payload
    header.json    block size, code length per token id, and token count per shard; written last

The payload holds a document's token ids, encoded with the canonical Huffman code for those lengths. A checkpoint
is the bit offset of a block of tokens, so a reader can start decoding at any block.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)
from tokenizers import Tokenizer

from offspan import storage
from offspan.llm import ragged
from offspan.llm.corpus import sanitize_text
from offspan.llm.huffman import EncodedRows, HuffmanCode, limited_code_lengths
from offspan.llm.tokenizing import BatchTokenizer
from offspan.llm.vocabulary import read_tokenizer

TOKENS_PER_SHARD = 1 << 26

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, offset long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_length: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``.

    The Huffman code is built from corpus-wide token counts. A null or empty text produces only ``end_id``. Rows are
    sorted by ``doc_id`` (nulls last), then by payload. Texts are tokenized once and shuffled only in encoded form.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(spark, tokenizer_path)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with storage.temporary_table(
        _tokenize_documents(docs, tokenizer_json, end_id, id_dtype), compression="zstd"
    ) as tokens:
        counts = _count_ids(tokens, vocab_size, id_dtype)
        code = HuffmanCode.canonical(
            limited_code_lengths(counts, max_code_length), block_size
        )
        n_shards = max(
            math.ceil(counts.sum() / TOKENS_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        )
        sort_keys = [asc_nulls_last("doc_id"), "payload"]
        # "arrival" is unique per row, so duplicates (which are interchangeable) can span partitions, avoiding skew.
        partitioned = (
            _huffman_encode(tokens, code, id_dtype)
            .repartitionByRange(n_shards, *sort_keys, "arrival")
            .drop("arrival")
        )
        shards = partitioned.sortWithinPartitions(*sort_keys).withColumn(
            "shard", spark_partition_id()
        )
        stored = storage.write_table(
            shards.mapInArrow(_with_offsets, _STORED_SCHEMA), f"{folder}/documents"
        )

    shard_sizes = dict(stored.groupBy("shard").sum("n_tokens").collect())
    header = {
        "block_size": block_size,
        "code_lengths": code.lengths.tolist(),
        "shard_tokens": [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        ],
    }
    storage.write_bytes(spark, f"{folder}/header.json", json.dumps(header).encode())


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is true, a binary value of little-endian unsigned 32-bit integers.
    """
    header = json.loads(storage.read_bytes(spark, f"{folder}/header.json"))
    code = HuffmanCode.canonical(
        np.array(header["code_lengths"], np.uint8), header["block_size"]
    )
    shard_starts = ragged.offsets(np.array(header["shard_tokens"], np.int64))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoding_table = code.decoding_table()
        for chunk in ragged.split_batches(batches, "payload"):
            payload = chunk["payload"]
            n_tokens = chunk["n_tokens"].to_numpy()
            checkpoints = chunk["checkpoints"].flatten().to_numpy()
            encoded = EncodedRows(
                ragged.flat_bytes(payload), ragged.lengths(payload), checkpoints
            )
            ids = code.decode(encoded, n_tokens, decoding_table).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": shard_starts[chunk["shard"].to_numpy()]
                    + chunk["offset"].to_numpy(),
                    "n_tokens": n_tokens,
                    "ids": (
                        ragged.to_binary_array(ids, n_tokens)
                        if packed
                        else ragged.to_list_array(ids, n_tokens)
                    ),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return (
        spark.read.schema(_STORED_SCHEMA)
        .parquet(f"{folder}/documents")
        .mapInArrow(decode, schema)
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_json)
        for batch in batches:
            row_offset = 0
            for token_lists in tokenizer.encode(batch["text"]):
                sizes = ragged.lengths(token_lists)
                ids = np.insert(
                    token_lists.flatten().to_numpy().astype(id_dtype),
                    np.cumsum(sizes),
                    end_id,
                )
                doc_ids = batch["doc_id"].slice(row_offset, len(token_lists))
                row_offset += len(token_lists)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": ragged.to_binary_array(ids, sizes + 1)}
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize, "doc_id long, ids binary").withColumn(
        "arrival", monotonically_increasing_id()
    )


def _count_ids(tokens: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in ragged.split_batches(batches, "ids"):
            counts += np.bincount(
                ragged.flat_bytes(chunk["ids"]).view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _huffman_encode(
    tokens: DataFrame, code: HuffmanCode, id_dtype: np.dtype
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.split_batches(batches, "ids", 1 << 18):
            n_tokens = ragged.lengths(chunk["ids"]) // id_dtype.itemsize
            encoded = code.encode(
                ragged.flat_bytes(chunk["ids"]).view(id_dtype), n_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": n_tokens,
                    "checkpoints": ragged.to_list_array(
                        encoded.checkpoints, code.n_blocks(n_tokens)
                    ),
                    "payload": ragged.to_binary_array(encoded.payload, encoded.n_bytes),
                    "arrival": chunk["arrival"],
                }
            )

    return tokens.mapInArrow(encode, f"{_ENCODED_SCHEMA}, arrival long")


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + ragged.offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
