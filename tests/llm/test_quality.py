"""Test quality metrics (against brute force), the quantile sketch and adaptive thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.quality import evaluate_quality
from coverlake.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_sketch,
)
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    generate_corpus_with_duplicates,
)
from tests.support import assert_same_rows, create_df

GROUP_SCHEMA = "lang string, source string"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_quality_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < max(
        10, 5 * n_repeated
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sketches_merge_exactly_and_stay_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 4, 1700).tolist()
    values_df = create_df(
        spark, [*enumerate(values), (0, None)], "id long, value double"
    )
    values_df = values_df.selectExpr("'all' AS group", "id % 7 AS batch", "value")
    batch_sketches_df = build_sketch(values_df, "value", ["group", "batch"])
    assert_same_rows(
        merge(batch_sketches_df, ["group"]),
        build_sketch(values_df, "value", ["group"]).collect(),
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    _, count, *estimates = estimate_quantiles(
        batch_sketches_df, ["group"], probabilities
    ).first()
    assert count == 2000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_edge_case_metrics_match_brute_force(spread_spark):
    long_text = generate_text(random.Random(2), 60_000)
    rows = [
        *generate_corpus_with_duplicates(seed=3),
        (7, f"{long_text} {long_text[:90]}"),
        (8, "a\n \n \na\na \n<é>\r\n"),
    ]
    rows += [(9, "a a a a a"), (10, "a a a a a a")]
    docs_df = make_documents_df(
        spread_spark, [(*row, None, None) for row in rows], GROUP_SCHEMA
    )
    actual = evaluate_quality(docs_df).select(*BASE_COLUMNS, "kept").collect()
    assert_same_rows(
        [r[:-1] for r in actual],
        [(i, *brute_force_quality_metrics(t or "")) for i, t in rows],
    )
    assert {row.kept for row in actual if row.base_failed} == {False}


def test_detects_outliers_using_per_group_thresholds(spark):
    rng = random.Random(4)

    def make_text(suffix):
        return " ".join(word + suffix for word in generate_text(rng, 30).split())

    suffix_by_group = {
        ("en", "news"): "",
        ("en", "maths"): "$",
        ("de", None): "ungsgesetz",
    }
    rows = [
        (0, make_text(suffix), *group)
        for group, suffix in suffix_by_group.items()
        for _ in range(100)
    ]
    rows += [
        (1, make_text("$"), "en", "news"),
        (2, make_text("ungsgesetz"), "en", "news"),
    ]
    rows += [
        (3, make_text(""), "de", "tiny"),
        (0, make_text("ungsgesetz"), "de", "tiny"),
    ]
    rows += [
        (4, make_text("").upper() + "A" * 150, "rare", "tiny"),
        (0, make_text(""), "rare", "tiny"),
    ]
    rejected_df = evaluate_quality(make_documents_df(spark, rows, GROUP_SCHEMA)).filter(
        "NOT kept"
    )
    expected = [
        (1, ["symbols"]),
        (2, ["word_length"]),
        (3, ["word_length"]),
        (4, ["capitals"]),
    ]
    assert_same_rows(rejected_df.select("doc_id", "outliers"), expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [], GROUP_SCHEMA)).collect() == []


def test_quality_verdicts_query_agrees_with_labels(spark, medium_folder):
    actual = queries.quality_verdicts(spark, medium_folder).collect()
    rows = read_table(spark, medium_folder, "documents").collect()
    assert_same_rows(
        [r[:7] for r in actual],
        [(r.doc_id, *brute_force_quality_metrics(r.text)) for r in rows],
    )
    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, medium_folder, "labels").collect()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert (
        confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]
    )
