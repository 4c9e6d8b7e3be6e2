"""Test trigram queries and secret scanning against brute force. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.secret_scan import (
    DEFAULT_RULES,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from coverlake.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.corpora import CLASHING_NAMES, make_documents_df, generate_text
from tests.support import assert_same_rows

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "TEST" * 4
TEXTS = [
    None,
    "",
    f'\U0001f600 é API_Key" :  "{HEX}" and {ACCESS}, but not {ACCESS[:-1]} or {HEX[1:]}',
    "token=token:abcdefgh PASSWD=abcde passwd=abcdef İ ſecret=abcdefgh",
    f"ghp_{'Z' * 36} xoxb-{'Z' * 20} eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ db://me:made-up@host",
    f"-----BEGIN PRIVATE KEY-----\n{'Z' * 64}\n-----END PRIVATE KEY-----",
    f"{HEX} " * 3000,
    f"{generate_text(random.Random(1), 20_000)} {ACCESS}",
]
ROWS = [*enumerate(TEXTS), (2, TEXTS[2]), (2, TEXTS[3]), (None, ACCESS)]

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "abc", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)", "(?i:c)"]
    ),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.lists(parts, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.builds(
            "(?:{}){}".format, parts, st.sampled_from(["?", "*", "+", "{2}", "{1,2}"])
        ),
    ),
    max_leaves=8,
)


def brute_force_matches(text, whole=()):
    def get_span_start(match, rule):
        return match.start(0 if rule.kind in whole else rule.group)

    matches = [
        (get_span_start(match, rule), rule_index, match.end(rule.group), rule.kind)
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@settings(deadline=None, max_examples=500)
@given(PATTERNS, st.lists(st.text("abcC ", max_size=10), min_size=10))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    for text in filter(re.compile(pattern).search, texts):
        assert query == MATCH_ALL or query.holds(text.lower().__contains__)


def test_trigram_query_extracts_required_trigrams():
    query = build_trigram_query(r"(Goo|bin)g\d+x[yz]z")
    assert query.trigrams() == {"goo", "oog", "bin", "ing", "xyz", "xzz"}
    assert query.holds({"bin", "ing", "xzz"}.__contains__)
    assert not query.holds({"goo", "ing", "xzz"}.__contains__)
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("full_index", [False, True])
def test_edge_case_rows_match_brute_force(spread_spark, full_index):
    docs_df = make_documents_df(spread_spark, ROWS)
    actual = find_secrets(
        docs_df, index=build_trigram_index(docs_df) if full_index else None
    ).collect()
    assert_same_rows(
        actual, [(doc_id, brute_force_matches(text)) for doc_id, text in ROWS]
    )
    assert {s.kind for row in actual for s in row.secrets} == {
        r.kind for r in DEFAULT_RULES
    }
    assert dict(actual)[3] == [("assign", 41, 47)]


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    docs_df = make_documents_df(spark, [(1, f"{HEX} {ACCESS}")])
    actual_df = find_secrets(
        docs_df, index=build_trigram_index(docs_df).filter("trigram != 'kia'")
    )
    assert actual_df.first().secrets == [("hex", 0, 24)]


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    docs_df = make_documents_df(spark, [(*row, -1) for row in ROWS], "n_chars long")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    rows = redacted_df.collect()
    assert len(rows) == len(ROWS) and {row[3:] for row in rows} == {
        tuple(CLASHING_NAMES)
    }
    assert not any(brute_force_matches(row.text) for row in rows)
    assert all(
        row.n_chars == (-1 if row[:2] in ROWS else len(row.text)) for row in rows
    )
    expected = TEXTS[2].replace(HEX, "[SECRET]").replace(ACCESS, "[SECRET]")
    assert {None, "", expected, "[SECRET] " * 3000} <= {row.text for row in rows}


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_secret_spans_query_matches_brute_force(spark, medium_folder):
    expected = []
    for row in read_table(spark, medium_folder, "documents").collect():
        matches = brute_force_matches(row.text, whole=["assign"])
        spans = ",".join(":".join(map(str, secret)) for secret in matches)
        counts = [
            sum(s[0] == kind for s in matches) for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert_same_rows(queries.secret_spans(spark, medium_folder), expected)


def test_secret_spans_query_includes_key_name_in_assignment_span(spark, tmp_path):
    # Fake credentials. The first value is too short, even though its full match is long enough.
    text = f"\U0001f600 passwd=abcde Token: '{HEX}' db://me:made-up@host"
    make_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:15:47,hex:23:47"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},url_password:57:64",
    )
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), [expected])
