"""Utilities for merging half-open byte or word spans and removing them from text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

Span = tuple[int, int]

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def total_length(spans: str) -> Column:
    """Return the total length of the disjoint spans in an array column."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``(start, end)`` row for each run of consecutive true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def remove_byte_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove the given sorted, disjoint byte spans from ``text``."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def remove_word_spans(
    text: bytes, spans: Sequence[Span], normalized: bytes | None = None
) -> bytes:
    """Remove sorted, disjoint word spans from ``text``, preserving the surrounding separators.

    Word boundaries come from ``normalized``, a copy of the text with the same length and every
    separator byte replaced by whitespace. It defaults to ``text`` itself.
    """
    if not spans:
        return text
    codes = np.frombuffer(text if normalized is None else normalized, np.uint8)
    bounds = find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))
    return remove_byte_spans(
        text, [(bounds[start, 0], bounds[end - 1, 1]) for start, end in spans]
    )
