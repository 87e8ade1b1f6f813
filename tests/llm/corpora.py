"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "Zażółć gęślą jaźń 😀 \x00 \x0b\x0c İ",
    "\n\nfirst\r\nsecond\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "data words lines kept key row hash score size count fingerprint n_lines rank others stays salt".split()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words with occasional line breaks."""
    return "".join(
        f"w{rng.randrange(vocabulary):x}{rng.choice(' ' * 12 + chr(10))}"
        for _ in range(num_words)
    ).strip()


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀 "
) -> str:
    """Apply up to ``num_edits`` random insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def assign_shuffled_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair the texts with shuffled IDs, including negative and very large values."""
    ids = [*range(-3, len(texts) - 4), 2**62][: len(texts)]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns that collide with internal column names."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other")))
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def encode_utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, treating null as empty to match the operators."""
    return (text or "").encode()


def find_true_runs(flags) -> list[tuple[int, int]]:
    """Return the half-open index range of each maximal run of true values."""
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
