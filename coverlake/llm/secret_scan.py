"""Detect and redact credentials in native Spark using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields a
small set of candidate documents, and the regex runs only on those. A rule with no required
trigrams, such as a run of hexadecimal digits, falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.corpus import null_to_empty, pack_docs, store, unpack_with_text
from coverlake.llm.expressions import slice_text, let, make_struct, prefix_scan
from coverlake.llm.trigram_query import MATCH_ALL, Query, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: a regex that behaves identically in Java and Python and never matches the empty
            string. Matches are leftmost and non-overlapping.
        group: the capture group containing the secret. It must end where the match ends.
        min_length: minimum secret length. Shorter secrets are dropped, but their matches still
            consume input.
        whole_match: whether the span includes the matched prefix, such as the secret's name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]{40,})", group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@\[]+)(?=@)", group=1),
)

# Audits report the whole assignment, including the name, while redaction replaces only the value.
AUDIT_RULES = tuple(
    replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, document)`` postings from lowercased text, limited to ``trigrams`` if set.

    A full index is about as large as the corpus and pays off when stored and reused across scans.
    ``document`` is a hash of the id and text; collisions only cause extra regex verification.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is not None:
            return F.filter(
                F.lit(sorted(trigrams)).cast("array<string>"), text.contains
            )
        return let(F.split(text, ""), distinct_trigrams)

    def distinct_trigrams(chars: Column) -> Column:
        all_trigrams = F.transform(
            chars,
            lambda char, i: F.concat(F.get(chars, i - 2), F.get(chars, i - 1), char),
        )
        return F.array_compact(F.array_distinct(all_trigrams))

    postings = F.explode(let(F.lower("text"), extract_trigrams))
    return docs.select(postings.alias("trigram"), _document_hash().alias("document"))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and all its ``secrets`` as ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions with an exclusive end. Secrets are sorted by start
    offset, then rule order, and matches from different rules may overlap. Null text has no secrets.
    Rows are scanned independently, regardless of id. Other columns are ignored. Empty input
    produces empty output.

    Args:
        index: stored output of :func:`build_trigram_index` for these documents. If omitted,
            postings are built for just the trigrams the rules need.
    """
    return _scan_for_secrets(docs, rules, index).select("doc.doc_id", "secrets")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    index: DataFrame | None = None,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets detected by :func:`find_secrets` with ``placeholder``.

    All rows and columns are preserved. Overlapping or adjacent secrets share one placeholder.
    Null text stays null.
    """
    text = F.col("doc.text")
    secrets = F.col("secrets")

    def redact_text(max_ends: Column) -> Column:
        def redact_segment(secret: Column, i: Column) -> Column:
            previous_end = F.zeroifnull(F.get(max_ends, i - 1))
            segment = F.concat(
                slice_text(text, previous_end, secret["start"]), F.lit(placeholder)
            )
            return F.when((i == 0) | (secret["start"] > previous_end), segment)

        suffix = slice_text(text, F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, redact_segment), ""), suffix)

    redacted_text = let(prefix_scan(secrets["end"], F.greatest), redact_text)
    output_text = F.when(F.size(secrets) > 0, redacted_text).otherwise(text)
    return unpack_with_text(_scan_for_secrets(docs, rules, index), output_text)


def _scan_for_secrets(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return the packed documents with their detected ``secrets``."""
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    queries = {
        i: q
        for i, r in enumerate(rules)
        if (q := build_trigram_query(r.pattern)) != MATCH_ALL
    }
    packed = pack_docs(docs).withColumn("document", _document_hash("doc."))
    if queries:
        packed = packed.join(_find_candidates(docs, queries, index), "document", "left")

    def apply_rule(rule_id: int, rule: Rule) -> Column:
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in queries else F.lit(True)
        )
        return F.when(
            is_candidate, _match_rule(null_to_empty("doc.text"), rule_id, rule)
        ).otherwise(F.array())

    matches = F.sort_array(
        F.concat(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    secrets = F.transform(
        matches, lambda s: make_struct(kind=s["kind"], start=s["start"], end=s["end"])
    )
    return packed.select("doc", secrets.alias("secrets"))


def _find_candidates(
    docs: DataFrame, queries: dict[int, Query], index: DataFrame | None
) -> DataFrame:
    """Return each ``document`` that satisfies a query, with the matching rule ids in ``rules``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = (
        store(build_trigram_index(docs, query_trigrams)) if index is None else index
    )
    candidate_rule_ids = (
        F.when(query.holds(lambda trigram: F.array_contains("held", trigram)), rule_id)
        for rule_id, query in queries.items()
    )
    return store(
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("document")
        .agg(F.collect_set("trigram").alias("held"))
        .select(
            "document", F.array_compact(F.array(*candidate_rule_ids)).alias("rules")
        )
        .filter(F.size("rules") > 0)
    )


def _match_rule(text: Column, rule_id: int, rule: Rule) -> Column:
    """Find one rule's secret spans, deriving offsets from cumulative match and gap lengths."""

    def span_length(match: Column, value: Column) -> Column:
        span_text = match if rule.whole_match else value
        return F.when(F.length(value) >= rule.min_length, F.length(span_text))

    def make_span(length: Column, end: Column) -> Column:
        return make_struct(
            start=end - length, rule=F.lit(rule_id), end=end, kind=F.lit(rule.kind)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m))
        )
        spans = F.zip_with(
            F.zip_with(matches, extract(rule.group), span_length), ends, make_span
        )
        valid_spans = F.filter(spans, lambda s: s["start"].isNotNull())
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    def extract(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), group)

    return let(extract(0), locate_matches)


def _document_hash(prefix: str = "") -> Column:
    return F.xxhash64(f"{prefix}doc_id", f"{prefix}text")
