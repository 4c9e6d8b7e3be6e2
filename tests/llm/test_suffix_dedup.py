"""Test suffix arrays, winnowing and byte-level deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.suffix_array import suffix_array
from coverlake.llm.suffix_dedup import remove_repeated_bytes
from coverlake.llm.winnowing import winnow
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    generate_corpus_with_duplicates,
    find_contiguous_spans,
)
from tests.support import assert_same_rows


def brute_force_suffix_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), find_contiguous_spans(
            np.flatnonzero(duplicate_mask).tolist()
        ), retained_bytes


@settings(deadline=None, max_examples=500)
@given(st.text("ab", max_size=60) | st.text("abcd\0", max_size=200))
def test_suffix_array_is_in_lexicographic_order(text):
    assert suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 5), st.integers(0, 6))
def test_winnowing_selects_same_anchor_within_identical_windows(
    symbols, anchor_length, max_offset
):
    window_length = anchor_length + max_offset
    anchor_by_window = {}
    starts = []
    for anchor, position, first_start, last_start in zip(
        *winnow(np.array(symbols), anchor_length, window_length)
    ):
        for start in range(first_start, last_start + 1):
            selection = (anchor, position - start)
            assert (
                anchor_by_window.setdefault(
                    tuple(symbols[start : start + window_length]), selection
                )
                == selection
            )
            assert 0 <= position - start <= max_offset
            starts.append(start)
    assert starts == list(range(len(symbols) - window_length + 1))


@pytest.mark.parametrize(("length", "max_variants"), [(200, 4096), (25, 2)])
def test_edge_case_and_repetitive_rows_match_brute_force(
    spread_spark, length, max_variants
):
    rows = generate_corpus_with_duplicates(seed=length)
    docs_df = make_documents_df(spread_spark, rows)
    actual_df = remove_repeated_bytes(
        docs_df, min_bytes=length, max_variants=max_variants
    )
    assert_same_rows(actual_df, brute_force_suffix_dedup(rows, length))


def test_length_threshold_is_exact_and_matches_stop_at_document_boundaries(spark):
    rng = random.Random(1)
    below_threshold, at_threshold, text_to_split = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (199, 200, 300)
    )
    long_text = generate_text(rng, 200_000, vocabulary=10**9)
    texts = [
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        f"{long_text}<{at_threshold}>",
        f"[{at_threshold}]",
        text_to_split,
    ]
    actual_df = remove_repeated_bytes(
        make_documents_df(
            spark, enumerate([*texts, text_to_split[:150], text_to_split[150:]])
        )
    )
    start = len(long_text.encode()) + 1
    removed_spans = {
        row.doc_id: row.removed for row in actual_df.collect() if row.removed
    }
    assert removed_spans == {2: [(start, start + 200)], 3: [(1, 201)]}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, small_folder):
    rows = (
        read_table(spark, small_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_suffix_dedup(
            rows, 200
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_folder), expected)
