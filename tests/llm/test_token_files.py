import itertools
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offspan.llm import jobs
from offspan.llm.huffman import EncodedRows, HuffmanCode, limited_code_lengths
from offspan.llm.token_files import read_token_files, write_token_files
from offspan.llm.tokenizing import BatchTokenizer
from offspan.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import assert_rows, create_documents_df, generate_text


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def by_word():
    return BatchTokenizer(Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).read_text())


def test_token_files_store_reference_ids_in_document_order(spark, corpus, library):
    expected = []
    for doc in corpus.docs:
        ids = np.array(
            [*library.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc.doc_id, len(ids), zlib.crc32(ids)))
    rows = sorted(
        jobs.token_file_index(spark, corpus.path).collect(), key=lambda row: row.start
    )
    assert_rows(rows, "doc_id n_tokens ids_crc32", expected)
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aΣ 's\ń\xa0\x1c<|>1"), min_size=1, max_size=3))
def test_per_word_encoding_matches_reference_tokenizer(by_word, library, texts):
    assert by_word.by_word
    encoded = [
        ids for chunk in by_word.encode(pa.array(texts)) for ids in chunk.to_pylist()
    ]
    assert encoded == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_latin_character_encoding_matches_reference_tokenizer(by_word, library):
    texts = [
        f"{chr(code)} {chr(code)}b Ab{chr(code)} a{chr(code)}., a.{chr(code)}"
        for code in range(0x180)
    ]
    (encoded,) = by_word.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_bit_layout_matches_format_specification(spark, out):
    texts = [generate_text(seed, 10 * seed) for seed in range(20)]
    path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    write_token_files(
        create_documents_df(spark, texts),
        out,
        path,
        end_id=70_000,
        max_code_length=10,
        block_size=16,
    )
    expected = [
        [*encoding.ids, 70_000]
        for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert [
        row.ids for row in read_token_files(spark, out).orderBy("start").collect()
    ] == expected

    lengths = json.loads(Path(out, "header.json").read_text())["code_lengths"]
    codes, next_code, previous_length = {}, 0, 0
    for length, token in sorted(
        (length, token) for token, length in enumerate(lengths) if length
    ):
        next_code <<= length - previous_length
        codes[token], next_code, previous_length = (
            f"{next_code:0{length}b}",
            next_code + 1,
            length,
        )
    assert previous_length == 10
    rows = [
        row
        for file in sorted(Path(out).glob("documents/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    for row, ids in zip(rows, expected, strict=True):
        bits = "".join(f"{byte:08b}" for byte in row["payload"])
        for checkpoint, block in zip(
            row["checkpoints"], itertools.batched(ids, 16), strict=True
        ):
            assert bits.startswith("".join(map(codes.get, block)), checkpoint)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_limited_code_lengths_are_optimal(counts, max_length):
    lengths = limited_code_lengths(np.array(counts), max_length).tolist()
    candidates = itertools.product(range(1, max_length + 1), repeat=len(counts))
    decodable = [
        list(candidate)
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    ]
    assert lengths in decodable
    assert np.dot(lengths, counts) == np.dot(decodable, counts).min()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 29), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_rows_round_trip_and_blocks_decode_independently(rows, block_size):
    code = HuffmanCode.canonical(
        limited_code_lengths(1 << np.arange(30), 17), block_size
    )
    ids = np.concatenate(rows)
    sizes = np.array(list(map(len, rows)))
    table = code.decoding_table()
    encoded = code.encode(ids, sizes)
    assert code.decode(encoded, sizes, table).tolist() == ids.tolist()
    last_index = (sizes[0] - 1) // block_size
    last_block = EncodedRows(
        encoded.payload,
        encoded.n_bytes[:1],
        encoded.checkpoints[last_index : last_index + 1],
    )
    assert (
        code.decode(last_block, sizes[:1] - last_index * block_size, table).tolist()
        == rows[0][last_index * block_size :]
    )


def test_max_length_codes_round_trip():
    code = HuffmanCode.canonical(limited_code_lengths(1 << np.arange(40), 24), 8)
    ids = np.random.default_rng(0).integers(0, 40, 3000)
    sizes = np.full(1000, 3)
    assert code.lengths.max() == 24
    assert (
        code.decode(code.encode(ids, sizes), sizes, code.decoding_table()).tolist()
        == ids.tolist()
    )


def test_rejects_code_length_limit_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="room"):
        limited_code_lengths(np.ones(9, int), 3)
