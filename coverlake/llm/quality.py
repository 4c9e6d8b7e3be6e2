"""Quality filters with adaptive thresholds per language and source, in native Spark.

Long words are normal in German, and symbols are normal in mathematical text. Each signal therefore
gets a quantile sketch per language and source, and a document is rejected if it falls outside its
group's interquartile range (IQR) fences. Unlike a percentile cutoff, these fences remove nothing
from a group that contains only good documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns, ratio
from coverlake.llm.corpus import WORD_PATTERN, null_to_empty, store, split_words
from coverlake.llm.expressions import let, make_struct
from coverlake.llm.quantile_sketch import estimate_quantiles, build_sketch
from coverlake.operators.joins import lookup_join

_GROUP_KEYS = ["lang", "source"]
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts from :func:`measure`, where unusually high values suggest low quality.

    Attributes:
        min_spread: lower bound on the IQR. Most texts contain no symbols, and a single symbol must
            not make a text an outlier.
        two_sided: whether unusually low values are also outliers.
    """

    part: str
    whole: str
    min_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "capitals": Signal("n_capitals", "word_chars", 0.08),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
}


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with metrics over its full text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of an earlier
    line) and ``n_repeat_words`` (words in a repeated 5-gram). All counts are 0 for null text.
    """
    text = null_to_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        "doc_id",
        *_GROUP_KEYS,
        *alias_columns(text=text, words=split_words(text), lines=lines),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    return tokenized.select(
        "doc_id", *_GROUP_KEYS, *(c.cast("long").alias(n) for n, c in counts.items())
    )


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal``.

    Sketches from separate batches can be unioned.
    """
    values = metrics.select(
        *_GROUP_KEYS, F.explode(_signal_value_map(signals)).alias("signal", "value")
    )
    return build_sketch(values, "value", [*_GROUP_KEYS, "signal"])


def compute_adaptive_limits(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    *,
    fence: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute each signal's ``limits`` per language and source: ``low`` (nullable) and ``high``.

    Args:
        fence: maximum distance beyond the quartiles, as a multiple of the IQR.
        min_documents: minimum group size. Smaller groups fall back to their language's quartiles,
            from the merged sketches, and smaller languages fall back to the corpus quartiles.
    """
    sketches = store(sketches)

    def estimate_quartiles(name: str, keys: list[str], min_count: int) -> DataFrame:
        estimates = estimate_quantiles(sketches, keys, {"lower": 0.25, "upper": 0.75})
        valid_quartiles = F.when(
            F.col("count") >= min_count, F.struct("lower", "upper")
        )
        return estimates.select(*keys, valid_quartiles.alias(name))

    groups = estimate_quartiles("own", [*_GROUP_KEYS, "signal"], min_documents)
    for name, group_cols, min_count in (
        ("language", ["lang"], min_documents),
        ("corpus", [], 0),
    ):
        keys = [*group_cols, "signal"]
        groups = lookup_join(
            groups,
            estimate_quartiles(name, keys, min_count),
            keys,
            null_safe=True,
            probe=sketches,
        )

    quartiles = F.coalesce("own", "language", "corpus")

    def build_limit(name: str, signal: Signal) -> Column:
        margin = fence * F.greatest(
            quartiles["upper"] - quartiles["lower"], F.lit(signal.min_spread)
        )
        low = F.when(F.lit(signal.two_sided), quartiles["lower"] - margin)
        bounds = make_struct(signal="signal", low=low, high=quartiles["upper"] + margin)
        return F.when(F.col("signal") == name, bounds)

    limits = F.collect_list(
        F.coalesce(*(build_limit(*entry) for entry in signals.items()))
    )
    return groups.groupBy(*_GROUP_KEYS).agg(F.sort_array(limits).alias("limits"))


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    fence: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return each row's :func:`measure` metrics with ``base_failed``, ``outliers`` and ``kept``.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. The
    remaining rows feed :func:`compute_adaptive_limits` and are kept unless a signal falls strictly
    outside its limits; such signals are listed in ``outliers``. A null language or source forms its
    own group. Every row is counted, regardless of its id. Other columns are ignored, and empty
    input produces an empty result.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    metrics = store(measure(docs)).withColumn("base_failed", base_failed)
    sketches = sketch_signals(metrics.filter("NOT base_failed"), signals)
    limits = store(
        compute_adaptive_limits(
            sketches, signals, fence=fence, min_documents=min_documents
        )
    )

    def is_outlier(limit: Column) -> Column:
        value = _signal_value_map(signals)[limit["signal"]]
        return (value > limit["high"]) | (value < limit["low"])

    outliers = F.coalesce(F.filter("limits", is_outlier)["signal"], F.array()).alias(
        "outliers"
    )
    joined = lookup_join(metrics, limits, _GROUP_KEYS, null_safe=True, probe=metrics)
    evaluated = joined.select(*metrics.columns, outliers)
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _signal_value_map(signals: Mapping[str, Signal]) -> Column:
    pairs = (
        (F.lit(name), ratio(signal.part, signal.whole))
        for name, signal in signals.items()
    )
    return F.create_map(*(column for pair in pairs for column in pair))


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort if all hashes are distinct."""
    starts = F.sequence(F.lit(0), F.size(text_words) - _REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(_REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts, lambda i: make_struct(text=F.concat_ws(" ", *get_ngram(i)), start=i)
    )
    return (
        F.when(F.size(text_words) <= _REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(text_words) - _REPEAT_WINDOW + 1,
            0,
        )
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
