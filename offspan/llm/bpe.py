"""Byte-level BPE encoding and decoding that produces the same token ids as the ``tokenizers`` library.

Spark computes word counts over the corpus, and the most frequent words are compiled with their token ids into a
lexicon that executors memory-map. Other words go through exact BPE merging on the fly, so the lexicon is only a cache:
it affects performance but never the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from offspan import storage
from offspan.functions.scores import apply_arrow_udf
from offspan.llm import ragged
from offspan.llm.corpus import sanitize_text
from offspan.llm.lexicon import Lexicon
from offspan.llm.vocabulary import Vocabulary, read_tokenizer
from offspan.llm.word_counts import count_words, collect_most_frequent

MAX_LEXICON_WORD_BYTES = 48


class BpeCodec:
    """Encoder and decoder for the byte-level BPE tokenizer defined in a ``tokenizer.json`` file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self.spark = spark
        self.vocabulary = Vocabulary.from_json(read_tokenizer(spark, tokenizer_path))

    def compile_lexicon(self, docs: DataFrame, max_words: int = 1 << 16) -> Lexicon:
        """Build a lexicon of the most frequent short words in ``docs``, limited to ``max_words`` entries."""
        vocabulary = self.vocabulary
        with storage.temporary_table(
            count_words(docs, lambda texts: vocabulary.split(texts)[0])
        ) as counts:
            words = collect_most_frequent(counts, max_words, MAX_LEXICON_WORD_BYTES)[
                "word"
            ].combine_chunks()
        return Lexicon.compile(
            zip(
                words.cast(pa.binary()).to_pylist(), vocabulary.merge(words).to_pylist()
            )
        )

    def encode(
        self, docs: DataFrame, lexicon: Lexicon | None = None, round_trip: bool = False
    ) -> DataFrame:
        """Tokenize each document and return its ``doc_id`` and token ``ids``. Null or empty text yields no tokens.

        No extra tokens, padding or truncation are applied, and special token strings map to their token ids.
        ``lexicon`` must come from this tokenizer. If given, encoding is map-only; otherwise one is first compiled
        from ``docs``. With ``round_trip``, the same task also decodes the ids into a ``decoded`` column.
        """
        vocabulary = self.vocabulary
        file_name = self._distribute(lexicon or self.compile_lexicon(docs))

        def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mmap_lexicon = Lexicon.open(SparkFiles.get(file_name))
            for chunk in ragged.split_batches(batches, "text"):
                words, n_words = vocabulary.split(chunk["text"])
                dict_encoded = words.dictionary_encode()
                is_cached, cached_ids = mmap_lexicon.lookup(dict_encoded.dictionary)
                uncached_ids = vocabulary.merge(
                    dict_encoded.dictionary.filter(~is_cached)
                )
                positions = (
                    np.where(
                        is_cached,
                        is_cached.cumsum(),
                        len(cached_ids) + (~is_cached).cumsum(),
                    )
                    - 1
                )
                ids = pa.concat_arrays([cached_ids, uncached_ids]).take(
                    positions[dict_encoded.indices.to_numpy()]
                )
                ids_by_doc = ragged.to_list_array(
                    ids.flatten(), ragged.row_sums(ragged.lengths(ids), n_words)
                )
                encoded = pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids_by_doc}
                )
                yield (
                    encoded.append_column("decoded", vocabulary.decode(ids_by_doc))
                    if round_trip
                    else encoded
                )

        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        schema = "doc_id long, ids array<int>"
        return texts.mapInArrow(
            encode_texts, f"{schema}, decoded string" if round_trip else schema
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        return apply_arrow_udf(self.vocabulary.decode, "string", ids)

    def _distribute(self, lexicon: Lexicon) -> str:
        """Write the lexicon to shared storage so that all executors, including those added later, can fetch it."""
        file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
        path = f"{storage.new_scratch_path(self.spark, 'lexicon')}/{file_name}"
        storage.write_bytes(self.spark, path, lexicon.to_bytes())
        self.spark.sparkContext.addFile(storage.qualify_path(self.spark, path))
        return file_name
