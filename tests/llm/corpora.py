"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "anchor copies count digest doc end fingerprint group kept no number piece scan score size "
    "spans start target text_hash words _salt odd.name"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``extra_ddl`` columns and clashing columns."""
    return with_clashing_columns(
        create_df(
            spark, rows, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Sample words uniformly from a vocabulary in which a third contain a non-ASCII letter."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(f"{'wéx'[word_id % 3]}{word_id}" for word_id in word_ids)


def generate_corpus_with_duplicates(seed: int, size: int = 60) -> list[Document]:
    """Generate exact and near duplicates, shared passages, repeats and edge cases, unsorted."""
    rng = random.Random(seed)
    passages = [generate_text(rng, length) for length in (8, 12, 13, 14, 45, 80)]
    texts: list[str] = []
    for _ in range(size):
        random_value = rng.random()
        if texts and random_value < 0.15:
            texts.append(rng.choice(texts))
        elif texts and random_value < 0.4:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
        else:
            parts = [generate_text(rng, rng.randrange(1, 50)) for _ in range(2)]
            parts += rng.choices(passages, k=rng.randrange(3))
            rng.shuffle(parts)
            texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [generate_text(rng, 150, vocabulary=2) for _ in range(6)]
    texts += ["a " * 300, "a " * 20, "ab" * 400, "", " \n ", "x y \U0001f600 \x00"]
    ids = rng.sample(range(-20, 1000), len(texts))
    duplicate_row = (2000, generate_text(rng, 60))
    null_id_text = generate_text(rng, 60)
    edge_cases = [
        (1001, None),
        (None, None),
        (None, null_id_text),
        (2**63 - 1, null_id_text),
        duplicate_row,
        duplicate_row,
    ]
    return [
        *zip(ids, texts),
        *edge_cases,
        (2000, passages[-1]),
        (-(2**63), passages[-2]),
    ]


def find_contiguous_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` spans."""
    position_set = set(positions)
    starts = sorted(p for p in position_set if p - 1 not in position_set)
    return list(
        zip(starts, sorted(p + 1 for p in position_set if p + 1 not in position_set))
    )
