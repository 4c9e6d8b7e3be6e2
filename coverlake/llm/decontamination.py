"""Benchmark decontamination of training documents using a suffix automaton of the test items.

Documents and items are normalised the same way: A-Z are lower-cased, and every non-alphanumeric
ASCII character is a word delimiter. Each document's words are streamed through the automaton, which
tracks the longest match at each position. A match is a *leak* if it reaches the length threshold or
covers an entire item. Documents are not shuffled as long as the benchmark fits in one automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.batches import flat_map, map_values
from coverlake.llm.corpus import pack_docs, store, to_utf8
from coverlake.llm.spans import (
    SPANS_SCHEMA,
    Span,
    remove_word_spans,
    merge_spans,
    total_length,
    find_true_runs,
)
from coverlake.llm.suffix_automaton import ROOT, SuffixAutomaton
from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import rank_rows
from coverlake.operators.summaries import union_by_name
from coverlake.session import register_module_by_value

register_module_by_value(__name__)

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SCAN_SCHEMA = f"struct<n_words: long, longest_match: long, leaks: {SPANS_SCHEMA}, item_ids: array<string>>"


class LeakScanner:
    """Scans individual texts for leaks of the given ``(item_id, text)`` benchmark items."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], min_words: int):
        tokenized = [
            (item_id, words) for item_id, text in items if (words := _tokenize(text))
        ]
        self._automaton = automaton = SuffixAutomaton(words for _, words in tokenized)
        self._min_words = min_words
        self._shortest_leak = min([min_words, *(len(words) for _, words in tokenized)])

        # Map each state to the items it matches, either on a ``min_words`` window or in full.
        self._items: dict[int, set[str | None]] = {}
        window_lookup = automaton.nearest_marked(
            state
            for state, link in enumerate(automaton.link)
            if state != ROOT
            and automaton.length[link] < min_words <= automaton.length[state]
        )
        for (item_id, words), end_state in zip(tokenized, automaton.ends):
            window_states = [
                window_lookup[state] for state, _ in automaton.matches(words)
            ][min_words - 1 :]
            for state in window_states or [end_state]:
                self._items.setdefault(state, set()).add(item_id)
        self._telltale = automaton.nearest_marked(self._items)

    def scan(self, text: bytes) -> tuple[int, int, list[Span], list[str]]:
        """Return the word count, longest leak length, leaked word spans and matched item ids."""
        words = _tokenize(text)
        automaton = self._automaton
        longest, leaks, matched_states = 0, [], set()
        for start, stop in self._stretches_of_known_words(words):
            for end, (state, match_len) in enumerate(
                automaton.matches(words[start:stop]), start + 1
            ):
                while (state := self._telltale[state]) != ROOT:
                    min_len = min(automaton.length[state], self._min_words)
                    if match_len >= min_len:
                        longest = max(
                            longest,
                            match_len if match_len >= self._min_words else min_len,
                        )
                        leaks.append((end - min_len, end))
                        matched_states.add(state)
                    state = automaton.link[state]
        item_ids = {
            item_id
            for state in matched_states
            for item_id in self._items[state]
            if item_id is not None
        }
        return len(words), longest, merge_spans(leaks), sorted(item_ids)

    def _stretches_of_known_words(self, words: list[bytes]) -> list[Span]:
        """Return the spans of in-vocabulary words that are long enough to contain a leak.

        An out-of-vocabulary word resets the automaton, so shorter spans can be skipped.
        """
        in_vocabulary = self._automaton.moves[ROOT].__contains__
        runs = find_true_runs(np.frombuffer(bytes(map(in_vocabulary, words)), bool))
        return runs[runs[:, 1] - runs[:, 0] >= self._shortest_leak].tolist()


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 10,
    shard_bytes: int = 2_000_000,
) -> DataFrame:
    """Remove spans matching ``min_words`` consecutive words of an item, or an entire shorter item.

    Null text is treated as empty in both inputs, and an item with no words matches nothing. Items
    with a null id are matched but not reported, and reported ids are deduplicated. Each row of
    ``docs`` is processed independently, regardless of its id. Other columns are ignored. Empty
    ``docs`` produce an empty result, and an empty benchmark produces no leaks.

    Args:
        benchmark: benchmark items with ``item_id`` and ``text`` columns.
        shard_bytes: approximate maximum bytes of item text per automaton, which bounds the
            broadcast size. A larger benchmark needs one pass over the documents per shard, and
            gives the same result.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``longest_match`` (longest leak, in
        words), ``item_ids`` (sorted strings), ``leaks`` (merged word spans) and the cleaned
        ``text``.
    """

    def clean_document(doc_id: int | None, text: bytes, scan: dict) -> list[tuple]:
        leaks = [(leak["start"], leak["end"]) for leak in scan["leaks"]]
        cleaned_text = (
            remove_word_spans(text, leaks, text.translate(_NORMALIZATION_TABLE))
            if leaks
            else text
        )
        return [(doc_id, scan, cleaned_text)]

    scanned = _scan_for_leaks(docs, benchmark, min_words, shard_bytes)
    inputs = scanned.select(
        F.col("doc.doc_id").cast("long"), to_utf8("doc.text"), "scan"
    )
    cleaned = flat_map(
        inputs, clean_document, f"doc_id long, scan {_SCAN_SCHEMA}, text binary"
    )
    return cleaned.select("doc_id", "scan.*", F.col("text").cast("string"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 10,
    max_coverage: float = 0.0,
    shard_bytes: int = 2_000_000,
) -> DataFrame:
    """Drop rows whose fraction of leaked words exceeds ``max_coverage``, preserving all columns.

    Leak detection and edge cases follow :func:`remove_leaks`. By default any leak drops the
    document, because the text around a test question often contains its answer. Documents with no
    words are kept.
    """
    within_limit = total_length("scan.leaks") <= F.col("scan.n_words") * max_coverage
    return (
        _scan_for_leaks(docs, benchmark, min_words, shard_bytes)
        .filter(within_limit)
        .select("doc.*")
    )


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Return each packed document with its ``scan`` result against the full benchmark."""
    if min_words < 1 or shard_bytes < 1:
        raise ValueError("min_words and shard_bytes must be positive.")

    def build_scan_column(shard: DataFrame) -> Column:
        scanner = LeakScanner(
            [(item_id, bytes(text)) for item_id, text in shard.collect()], min_words
        )
        return map_values(scanner.scan, to_utf8("doc.text"), _SCAN_SCHEMA).alias("scan")

    packed = pack_docs(docs)
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    if not other_shards:
        return packed.select("doc", build_scan_column(first_shard))

    keyed = packed.withColumn("digest", F.sha2(to_utf8("doc.text"), 256))
    shard_matches = [
        store(
            keyed.select("digest", build_scan_column(shard))
            .filter("size(scan.leaks) > 0")
            .distinct()
        )
        for shard in other_shards
    ]
    matches = store(
        union_by_name(*shard_matches)
        .groupBy("digest")
        .agg(F.collect_list("scan").alias("scans"))
    )
    scanned = lookup_join(keyed, matches, "digest", probe=keyed).select(
        "doc", "scans", build_scan_column(first_shard)
    )
    scans = F.array_append(F.coalesce("scans", F.array()), F.col("scan"))
    return scanned.select(
        "doc", map_values(_merge_scans, scans, _SCAN_SCHEMA).alias("scan")
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into shards that exceed ``shard_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8().alias("text")
    ).distinct()
    sized_items = items.withColumn("size", F.length("text")).filter("size > 0")
    ranking = rank_rows(sized_items, ["item_id", "text"], accumulating="size")
    for offset in range(0, max(ranking.total, 1), shard_bytes):
        in_shard = F.col("running_total").between(offset + 1, offset + shard_bytes)
        yield ranking.rows.filter(in_shard).select("item_id", "text")


def _merge_scans(scans: list[dict]) -> tuple[int, int, list[Span], list[str]]:
    """Merge the per-shard scan results for a single text."""
    return (
        scans[0]["n_words"],
        max(scan["longest_match"] for scan in scans),
        merge_spans(
            (leak["start"], leak["end"]) for scan in scans for leak in scan["leaks"]
        ),
        sorted({item_id for scan in scans for item_id in scan["item_ids"]}),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
