"""Small corpora, and helpers for plain Python accounts of the operators. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "key words size start ids kept n_words n_lines flips pii fingerprint bits position count rank shard".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


class Corpus(NamedTuple):
    """A directory of Parquet tables and its documents, with null texts read as empty strings."""

    path: str
    docs: list[Doc]

    @classmethod
    def read(cls, path: str) -> Corpus:
        rows = pq.read_table(f"{path}/documents.parquet").to_pylist()
        return cls(
            path, [Doc(row["doc_id"], row["text"] or "", row["source"]) for row in rows]
        )


def lower(text: str) -> str:
    return text.translate(_LOWER)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "in", "ou", "st", "le", "ré", "ion", "ka"]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in random_words
    ).strip()


def create_documents_df(spark, texts: list[str | None]):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table)


def assert_rows(result, columns: str, expected) -> None:
    """Assert that the given columns of a DataFrame or list of rows equal the expected rows, ignoring row order."""
    rows = result if isinstance(result, list) else result.collect()
    actual_counts = Counter(
        tuple(row[name] for name in columns.split()) for row in rows
    )
    expected_counts = Counter(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def write_corpus(
    output_dir: Path, docs: list[Doc], labels: list[tuple[int | None, int | None]]
) -> Corpus:
    columns = {
        "doc_id": pa.array([doc.doc_id for doc in docs], pa.int64()),
        "text": pa.array([doc.text for doc in docs], pa.string()),
        "lang": pa.nulls(len(docs), pa.string()),
        "source": pa.array([doc.source for doc in docs], pa.string()),
        "n_chars": pa.nulls(len(docs), pa.int64()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(docs), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    pq.write_table(pa.table(columns | extra_columns), output_dir / "documents.parquet")
    label_schema = pa.struct({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.Table.from_struct_array(pa.array(labels, label_schema)),
        output_dir / "labels.parquet",
    )
    return Corpus.read(str(output_dir))


def write_edge_case_corpus(output_dir: Path) -> Corpus:
    """Write a corpus with nulls, duplicate rows and IDs, boundary IDs, unusual characters and various long texts."""
    footer = "This Footer Stands In Many Documents"
    long_text = generate_text(0, 30_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "\n\n",
        "one",
        "Two words",
        "İstanbul \u212aelvin ΣΊΣΥΦΟΣ ẞ é \u0301x \ufeff\ufeff \x00\x1c\x85\xa0  no\xa0break \U0010ffff",
        "😀😀 emoji 👩\u200d👩\u200d👧 漢字かな交じり文 ٣٤٥ ² it's we'll I'M ''s  \n\n  x\r\n",
        "a<|endoftext|>b <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext",
        f"{footer}\n\t {footer.upper()} \r\n{footer}",
        f"{footer}\nexactly twenty chars\nnineteen characters",
        f"exactly twenty chars\nnineteen characters\n{footer}\n",
        "nineteen characters\nEXACTLY twenty chars",
        "😀 a@b.c_d@e.f x@@y.z .@-.- 1.2.3.4.5.6.7.8 256.1.1.1 0255.00.1.1 +4111111111111111 +1 (020) 555-0100.",
        "4111 1111-1111 1111, 4111111111111112, 41111111111111110000, 1.2.3.4@5.6.7.8 +30569309025904 +123456789",
        "CC-BY cc by by; General\nPublic LICENSE's all rights reserved all rights éreserved cc",
        long_text,
        long_text + " end",
        "x" * 60_000,
        "7" * 30_000 + " 1" * 10_000,
        "a." * 20_000 + "@b" + ".c" * 10_000,
        "+1" + " " * 30_000,
        "la " * 5_000,
        "All rights reserved, write to me@example.org\n" * 2_000,
    ]
    sources = ["web", "Web", None, "", "😀", "～", "web", "web"]
    docs = [
        Doc(10 * index, text, sources[index % len(sources)])
        for index, text in enumerate(texts)
    ]
    high_quality_docs = [
        Doc(1000 + seed, f"{generate_text(seed, 150)}\n{footer}", sources[seed % 3])
        for seed in range(1, 41)
    ]
    low_quality_docs = [
        Doc(2000 + seed, generate_text(seed, 150).replace(" ", "$$$ "))
        for seed in range(41, 61)
    ]
    id_edge_cases = [
        *[Doc(3000, generate_text(70, 80))] * 3,
        Doc(3001, generate_text(71, 80)),
        Doc(3001, f"{generate_text(72, 80)}\n{footer}", "tiny"),
        *[Doc(None, f"{generate_text(73, 80)}\n{footer}")] * 2,
        Doc(None, None, None),
        Doc(-(1 << 63), generate_text(70, 80)),
        Doc((1 << 63) - 1, generate_text(74, 80)),
        Doc(-5, "", "only empty"),
    ]
    labels = [(doc.doc_id, 1) for doc in high_quality_docs] + [
        (doc.doc_id, 0) for doc in low_quality_docs
    ] * 2
    labels += [
        (None, 1),
        (3000, None),
        (3001, 1),
        (10, 0),
        (10, 1),
        (999_999, 0),
        (0, 0),
    ]
    return write_corpus(
        output_dir, docs + high_quality_docs + low_quality_docs + id_edge_cases, labels
    )
