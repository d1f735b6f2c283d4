import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offspan.llm import jobs
from offspan.llm.bpe import BpeCodec
from offspan.llm.lexicon import Lexicon
from offspan.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpora import assert_rows, create_documents_df, generate_text


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec(spark):
    return BpeCodec(spark, Path(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)).as_uri())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_reference_tokenizer(spark, corpus, library):
    encoded = [
        (doc.doc_id, library.encode(doc.text, add_special_tokens=False).ids)
        for doc in corpus.docs
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(
        jobs.bpe_round_trip(spark, corpus.path),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        expected,
    )


@settings(deadline=None, derandomize=True)
@given(
    st.text()
    | st.text("ab '\n=sé1", max_size=200)
    | st.text("aeth", min_size=45, max_size=120)
)
def test_split_and_merge_match_reference_tokenizer(codec, library, text):
    words, _ = codec.vocabulary.split(pa.array([text]))
    assert (
        codec.vocabulary.merge(words).flatten().to_pylist() == library.encode(text).ids
    )


def test_unicode_splitting_matches_reference_tokenizer(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 7)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    words, _ = codec.vocabulary.split(pa.array(texts))
    expected = [
        token_id
        for encoding in library.encode_batch(texts)
        for token_id in encoding.ids
    ]
    assert codec.vocabulary.merge(words).flatten().to_pylist() == expected


@pytest.mark.parametrize("max_words", [0, 20])
def test_lexicon_preserves_token_ids(spark, codec, library, max_words):
    texts = [generate_text(1, 300), generate_text(2, 300)]
    docs_df = create_documents_df(spark, texts)
    encoded = (
        codec.encode(docs_df, codec.compile_lexicon(docs_df, max_words))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in encoded] == [library.encode(text).ids for text in texts]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices(range(limit), k=30)
        for limit in (256, 400, 60_000)
        for _ in range(30)
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": [*id_sequences, [], None, [None, -1, 64]]})
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        *expected,
        "",
        "",
        "a",
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.text("abé", max_size=6),
)
def test_lexicon_accepts_exactly_the_compiled_words(entries, extra_word):
    lexicon = Lexicon.compile((word.encode(), ids) for word, ids in entries.items())
    query_words = [extra_word, *entries]
    accepted, ids = lexicon.lookup(pa.array(query_words))
    assert accepted.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_lexicon_shares_suffixes_and_uses_zero_copy_mmap(tmp_path):
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"": [], "s": [7], "ing": [8]}
    entries = [
        ((stem + suffix).encode(), [stem_id, *suffix_ids])
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    ]
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    allocated_before = pa.total_allocated_bytes()
    lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    assert pa.total_allocated_bytes() <= allocated_before
    # Initial state, one state per stem letter, one per letter of "ing", and the final state.
    assert lexicon.n_states == 1 + 4 + 3 + 1
    assert lexicon.lookup(pa.array(["talking"]))[1].to_pylist() == [[2, 8]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(
            Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).read_text()
        )
