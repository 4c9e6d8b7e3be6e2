"""Test word-level seed-and-extend substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random

import pytest

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    generate_corpus_with_duplicates,
    find_contiguous_spans,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, min_words):
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for i in range(len(words) - min_words + 1):
            min_id_by_ngram.setdefault(tuple(words[i : i + min_words]), doc_id)
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for i in range(len(words) - min_words + 1):
            if (
                doc_id is not None
                and min_id_by_ngram[tuple(words[i : i + min_words])] < doc_id
            ):
                removed_positions.update(range(i, i + min_words))
        yield doc_id, len(words), find_contiguous_spans(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize("length", [13, 6])
def test_edge_case_and_repetitive_rows_match_brute_force(spread_spark, length):
    rows = generate_corpus_with_duplicates(seed=length)
    actual = remove_repeats(
        make_documents_df(spread_spark, rows), min_words=length
    ).collect()
    assert_same_rows(
        [(*row[:3], row.text.encode().split()) for row in actual],
        brute_force_substring_dedup(rows, length),
    )
    unchanged_rows = {(row.doc_id, row.text) for row in actual if not row.removed}
    assert unchanged_rows <= {(doc_id, text or "") for doc_id, text in rows}


def test_extends_match_in_both_directions_in_very_long_text(spark):
    rng = random.Random(2)
    passage, long_text, *filler = (
        generate_text(rng, n, 10**9) for n in (500, 100_000, 30, 30, 30)
    )
    rows = [
        (1, f"{filler[0]} {passage} {filler[1]}"),
        (2, f"{long_text} {passage}\n{filler[2]}"),
    ]
    actual_df = find_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "start", "end", "source_id"
    )
    assert_same_rows(actual_df, [(2, 100_000, 100_500, 1)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_repeated_words_query_matches_brute_force(spark, medium_folder):
    rows = (
        read_table(spark, medium_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, n_words, _, retained_words in brute_force_substring_dedup(rows, 13)
    ]
    assert_same_rows(queries.repeated_words(spark, medium_folder), expected)
