"""A reversible chat template with a loss mask, as native expressions.

A conversation reads ``<s>[INST]question[/INST][ANSWER]answer</s>``. A control string inside a text
gains a backslash after its first character, as in ``<\\/s>``, and so does whatever already looks
like an escaped one. No text can thus open or close a turn, and all other text stays as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.llm.expressions import slice_text, let, make_struct, prefix_scan

_BOS_TOKEN = "<s>"
_TRAINED_ROLE = "assistant"

# What opens and closes the turns of the usual roles.
_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}

# Any other role is spelt out between the first two of these, and the third closes its turn.
_FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")

CONTROL_STRINGS = (
    _BOS_TOKEN,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    *_FALLBACK_ROLE_MARKERS,
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPABLE_CONTROL_PATTERN = "|".join(
    rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """``text`` with its control strings disarmed."""
    return F.regexp_replace(
        text, rf"(?=[<\[])(?={_ESCAPABLE_CONTROL_PATTERN})(.)", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(
        text, rf"(?=[<\[])(?={_ESCAPABLE_CONTROL_PATTERN})(.)\\", "$1"
    )


def render(turns: Column, *, continues: Column | bool = False) -> Column:
    """An array of non-null ``role`` and ``text`` as a struct of ``text`` and ``loss_spans``.

    There is one span per assistant turn. It covers that turn's escaped text and no marker, in code
    points from ``start``, counted from 0, up to but without ``end``. A text that ``continues``
    another has no start marker, so the two can be joined as they are.
    """
    start = F.when(F.lit(continues), "").otherwise(_BOS_TOKEN)

    def marked(turn: Column) -> Column:
        def enclosed(body: Column) -> Column:
            usual = (
                F.when(
                    turn["role"] == role, F.concat(F.lit(opening), body, F.lit(closing))
                )
                for role, (opening, closing) in _ROLE_MARKERS.items()
            )
            before, between, after = map(F.lit, _FALLBACK_ROLE_MARKERS)
            return F.coalesce(
                *usual, F.concat(before, escape(turn["role"]), between, body, after)
            )

        return make_struct(role=turn["role"], text=let(escape(turn["text"]), enclosed))

    def loss_span(part: Column, length_so_far: Column) -> Column:
        (opening, closing), end = (
            _ROLE_MARKERS[_TRAINED_ROLE],
            F.length(start) + length_so_far,
        )
        span = make_struct(
            start=end - F.length(part["text"]) + len(opening), end=end - len(closing)
        )
        return F.when(part["role"] == _TRAINED_ROLE, span)

    def joined(parts: Column) -> Column:
        ends = prefix_scan(F.transform(parts["text"], F.length))
        return make_struct(
            text=F.concat_ws("", start, parts["text"]),
            loss_spans=F.array_compact(F.zip_with(parts, ends, loss_span)),
        )

    return let(F.transform(turns, marked), joined)


def parse(text: Column) -> Column:
    """The turns of a rendered conversation: the inverse of :func:`render`."""

    def turns(pieces: Column) -> Column:
        def opened(control: Column, i: Column) -> Column:
            usual = (
                F.when(control == opening, role)
                for role, (opening, _) in _ROLE_MARKERS.items()
            )
            role = F.coalesce(
                *usual,
                F.when(control == _FALLBACK_ROLE_MARKERS[1], unescape(pieces[i])),
            )
            return make_struct(role=role, text=unescape(pieces[i + 1]))

        candidates = F.transform(
            F.regexp_extract_all(text, F.lit(_CONTROL_PATTERN), 0), opened
        )
        return F.filter(candidates, lambda turn: turn["role"].isNotNull())

    return let(F.split(text, _CONTROL_PATTERN), turns)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """What lies under each span of the loss mask, unescaped."""
    return F.transform(
        loss_spans, lambda s: unescape(slice_text(text, s["start"], s["end"]))
    )
