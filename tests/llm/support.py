"""Helpers for building small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import get_data_dir, make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row original lines kept unique n_near shard score spans found overlap features fingerprint root number "
    "label bytes tokens high part slot strength query_id"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(rows: Iterable[Document]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns that collide with the operators' column names."""
    return (
        make_df("doc_id long, text string", rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Generate text with Zipf-distributed words, including some uppercase letters, accents and punctuation."""
    rng = random.Random(seed)
    word_ids = rng.choices(
        range(vocabulary), [1 / (rank + 1) for rank in range(vocabulary)], k=n_words
    )
    syllables = "ka lo mé Ti ru sa ne vo pi du".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return "".join(
        word + rng.choice([" ", " ", " ", " ", ", ", ". "]) for word in words
    ).strip()


def make_edge_case_documents(long_text_words: int = 30_000) -> list[Document]:
    """Return documents with null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "Naïve 😀 CAFÉ\r\nİstanbul x \x00 y"),
        (904, generate_text(904, long_text_words)),
        (None, generate_text(905, 30)),
        (None, generate_text(906, 30)),
        (None, None),
        (907, generate_text(907, 30)),
        (907, generate_text(907, 30)),
        (907, generate_text(908, 30)),
        (-5, generate_text(909, 30)),
    ]


def stored_rows(
    table_name: str, scale: str = "sf0.001", columns: int = 2
) -> list[tuple]:
    """Read a Parquet test table and return its first ``columns`` columns as row tuples."""
    table = pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*[column.to_pylist() for column in table.columns[:columns]]))


def write_corpus_with_flipped_labels(
    target_dir: Path, label_col: str, should_flip: Callable[[int], bool]
) -> str:
    """Symlink the stored documents into ``target_dir`` and write their labels, flipping ``label_col`` for selected IDs."""
    (target_dir / "documents.parquet").symlink_to(
        f"{get_data_dir('sf0.01')}/documents.parquet"
    )
    labels = pq.read_table(f"{get_data_dir('sf0.01')}/labels.parquet").to_pandas()
    labels[label_col] ^= labels["doc_id"].map(should_flip)
    labels.astype({label_col: "int32"}).to_parquet(target_dir / "labels.parquet")
    return str(target_dir)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def split_words(text: str | None) -> list[str]:
    return [match[0] for match in find_word_matches(text)]


def sort_rows(rows: Iterable) -> list:
    """Sort rows by ``repr`` for a deterministic order even when they contain nulls and lists."""
    return sorted(rows, key=repr)
