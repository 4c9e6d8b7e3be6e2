"""Test the suffix automaton and benchmark decontamination against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.decontamination import LeakScanner, drop_contaminated, remove_leaks
from coverlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    find_contiguous_spans,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df

# Synthetic benchmark items, not taken from a real benchmark.
QUESTION = (
    "Which of the nine small ferries leaves the northern pier first on a foggy Tuesday?"
)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"Now: {QUESTION}"),
    (3, "Café Olé"),
    (3, "Café Olé"),
    (4, None),
]
BENCHMARK_ITEMS += [(5, "?!"), (None, "nameless item")]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(texts, items, ngram_size=10):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + ngram_size]), set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids - {None}
        yield len(words), find_contiguous_spans(matched_positions), sorted(
            map(str, matched_ids)
        )


def make_benchmark_df(spark, items):
    return with_clashing_columns(create_df(spark, items, "item_id long, text string"))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    for end, (_, match_length) in enumerate(SuffixAutomaton(items).matches(text), 1):
        lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        ]
        assert match_length == max(lengths, default=0)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=9), max_size=6), st.text("abcd"), st.integers(1, 5)
)
def test_scanner_matches_ngrams_and_complete_short_items(items, text, ngram_size):
    items, text = [(str(i), " ".join(item)) for i, item in enumerate(items)], "-".join(
        text
    )
    n_words, _, leaks, item_ids = LeakScanner(
        [(i, t.encode()) for i, t in items], ngram_size
    ).scan(text.encode())
    assert [(n_words, leaks, item_ids)] == list(
        brute_force_contamination([text], items, ngram_size)
    )


@pytest.mark.parametrize("shard_bytes", [1_000_000, 70])
def test_edge_case_rows_match_brute_force_regardless_of_shard_size(
    spread_spark, shard_bytes
):
    long_text = generate_text(random.Random(1), 100_000)
    contaminated_row = (1, f"Before. {QUESTION.upper()} After, café-olé!")
    rows = [
        contaminated_row,
        contaminated_row,
        (2, None),
        (3, ""),
        (None, "A nameless item"),
        (4, "CAFÉ OLÉ"),
    ]
    rows += [(5, " ".join(QUESTION.split()[:9])), (6, f"{long_text} {QUESTION}")]
    docs_df = make_documents_df(spread_spark, rows)
    benchmark_df = make_benchmark_df(spread_spark, BENCHMARK_ITEMS)
    actual = remove_leaks(docs_df, benchmark_df, shard_bytes=shard_bytes).collect()
    expected = zip(
        rows, brute_force_contamination([text for _, text in rows], BENCHMARK_ITEMS)
    )
    assert_same_rows(
        [(row.doc_id, row.n_words, row.leaks, row.item_ids) for row in actual],
        [(row[0], *scan) for row, scan in expected],
    )
    cleaned = {(row.longest_match, row.text) for row in actual if row.doc_id == 1}
    assert cleaned == {(15, "Before. ? After, !")}


def test_drops_documents_above_max_coverage(spark):
    rows = [
        (1, QUESTION),
        (2, f"{'word ' * 100}{QUESTION}"),
        (3, "clean"),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    for coverage, expected in ((0.0, rows[2:]), (0.5, rows[1:])):
        actual_df = drop_contaminated(docs_df, benchmark_df, max_coverage=coverage)
        assert_same_rows(actual_df, [(*row, *CLASHING_NAMES) for row in expected])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        remove_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual_df = remove_leaks(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_same_rows(actual_df, [(1, 2, 0, [], [], "a b")])


def test_benchmark_leaks_query_matches_brute_force(spark, medium_folder):
    rows = read_table(spark, medium_folder, "documents").collect()
    items = read_table(spark, medium_folder, "benchmark").collect()
    expected = []
    for row, (n_words, leaks, item_ids) in zip(
        rows, brute_force_contamination([r.text for r in rows], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        n_leaked = sum(end - start for start, end in leaks)
        expected.append(
            (row.doc_id, n_words, n_leaked, len(item_ids), digest, n_leaked > 0)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_folder).drop("longest_match"), expected
    )
