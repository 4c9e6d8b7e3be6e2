"""Mix sources to target weights using entropy balancing (Hainmueller, 2012) in native Spark.

Among all sampling rates that meet each source's target word count, those with the lowest relative
entropy to a uniform rate of 1 are ``exp(tilt * size)``, capped at the maximum number of copies. The
tilts minimise a convex dual whose gradient is each source's word count minus its target. Long
documents therefore absorb most of the upsampling or downsampling, and as few documents as possible
are affected.

Spark aggregates the corpus into one size histogram per source, with at most 1,700 classes. The dual
is separable by source, so Newton's method runs in the task that holds each histogram. Rates are
then rounded to integer copy counts: each class rounds up the documents with the lowest hashes. The
cutoff is computed from the hashes alone, which avoids shuffling text to rank it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import count_sum, alias_columns
from coverlake.llm.corpus import null_to_empty, pack_docs, store, split_words
from coverlake.llm.expressions import let, make_struct
from coverlake.operators.joins import HotKeyDetector, join_on, lookup_join
from coverlake.operators.ranking import with_row_number

Weights = Mapping[str | None, float] | Sequence[float]

# Sizes are truncated to this many leading bits to form classes that share a sampling rate.
_CLASS_BITS = 7

# Relative tolerance and step limit for Newton's method. The second half of the steps only bisect.
_TOLERANCE = 1e-9
_MAX_STEPS = 200

# Number of bits of a class's hash cutoff resolved by each pass of the search.
_DIGIT_BITS = 8

_CLASS_KEYS = ["source", "size_class"]


def plan_mix(docs: DataFrame, weights: Weights, *, max_copies: int = 3) -> DataFrame:
    """Compute per-document copy counts that give each source its share of the corpus word count.

    Each source is capped at ``max_copies`` times its size, and any shortfall is redistributed to
    the others by weight. A null ``source`` is a separate source, and null text has size 0. A
    document with no words gets one copy, unless its source's target is 0. Every row is counted,
    regardless of its id. Rounding uses a hash of id and text, so it is deterministic. Other columns
    are ignored, and empty input produces an empty result.

    Args:
        weights: a mapping from source name to weight, with 0 for unlisted sources; or a sequence
            that is cycled over the sources in code point order, nulls last.

    Returns:
        One row per input row with ``doc_id``, ``source``, ``size`` (in words), the source's
        ``source_size`` and ``target``, the tilted ``rate``, and ``copies`` (the rate rounded up or
        down).
    """
    sizes = store(
        _with_size_class(docs).select("doc.doc_id", *_CLASS_KEYS, "size", "draw")
    )
    plan = _with_copy_counts(
        sizes, _build_class_plan(sizes, weights, max_copies), sizes
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, weights: Weights, *, max_copies: int = 3) -> DataFrame:
    """Resample rows according to :func:`plan_mix`, adding a zero-based ``copy_index``.

    All columns are preserved, except that an existing ``copy_index`` is overwritten.
    """
    copies = F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias(
        "copy_index", "zero"
    )
    indexed_doc = F.col("doc").withField("copy_index", F.col("copy_index")).alias("doc")
    sized_docs = _with_size_class(docs)
    sizes = store(sized_docs.drop("doc"))
    plan = _with_copy_counts(
        sized_docs, _build_class_plan(sizes, weights, max_copies), sizes
    )
    return plan.select("doc", copies).select(indexed_doc).select("doc.*")


def _build_class_plan(sizes: DataFrame, weights: Weights, max_copies: int) -> DataFrame:
    """Return the sampling rate and hash cutoff, if any, for each source and size class.

    See :func:`_compute_class_rates` and :func:`_find_sampling_cutoffs`.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if max_copies < 1 or not weight_values or min(weight_values) < 0:
        raise ValueError(
            "A mix needs weights, none negative, and max_copies of 1 or more."
        )
    class_rates = _compute_class_rates(
        _with_targets(_build_size_histograms(sizes), weights, max_copies), max_copies
    )
    cutoffs = reduce(DataFrame.union, _find_sampling_cutoffs(sizes, class_rates)).hint(
        "merge"
    )
    return store(
        join_on(
            class_rates.drop("wanted"), cutoffs, _CLASS_KEYS, "left", null_safe=True
        )
    )


def _find_sampling_cutoffs(
    sizes: DataFrame, class_rates: DataFrame
) -> Iterator[DataFrame]:
    """Find the hash (``draw``) of the last row to round up in each class, using radix selection.

    If ``wanted`` is less than ``tied``, the cutoff (``cut``) is shared by ``tied`` duplicate rows,
    and only ``wanted`` of them are rounded up.
    """
    probe = HotKeyDetector(sizes)
    n_round_up = F.col("wanted")
    n_tied = F.col("tied")
    is_resolved = (n_round_up == n_tied) | (F.col("low") == F.col("cut"))
    n_preceding = (
        F.sum(n_tied).over(Window.partitionBy(*_CLASS_KEYS).orderBy("low")) - n_tied
    )
    full_hash_range = alias_columns(low=F.lit(-(2**63)), cut=F.lit(2**63 - 1))
    ranges = class_rates.filter(n_round_up > 0).select(
        *_CLASS_KEYS, n_round_up, *full_hash_range
    )
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        narrowed = store(
            lookup_join(
                sizes, ranges, _CLASS_KEYS, "inner", null_safe=True, probe=probe
            )
            .filter(F.col("draw").between(F.col("low"), F.col("cut")))
            .groupBy(*_CLASS_KEYS, n_round_up, F.shiftright("draw", shift))
            .agg(
                *alias_columns(tied=F.count("*"), low=F.min("draw"), cut=F.max("draw"))
            )
            .select(
                *_CLASS_KEYS,
                (n_round_up - n_preceding).alias("wanted"),
                n_tied,
                "low",
                "cut",
            )
            .filter(n_round_up.between(1, n_tied))
        )
        yield narrowed.filter(is_resolved).drop("low")
        ranges = narrowed.filter(~is_resolved).drop("tied")
        if ranges.isEmpty():
            return


def _with_copy_counts(
    df: DataFrame, class_plan: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Join each row to its class plan and add its ``copies`` count."""

    def round_rate(subset: DataFrame, round_up: Column) -> DataFrame:
        return subset.withColumn(
            "copies", (F.floor("rate") + F.when(round_up, 1).otherwise(0)).cast("int")
        )

    joined = lookup_join(df, class_plan, _CLASS_KEYS, null_safe=True, probe=sizes)
    within_cutoff = F.col("draw") <= F.col("cut")
    needs_tiebreak = F.col("wanted") < F.col("tied")
    if class_plan.filter(needs_tiebreak).isEmpty():
        return round_rate(joined, within_cutoff)

    # Duplicates share a hash, so break ties at the cutoff with consecutive global row numbers.
    is_tied = F.col("draw").eqNullSafe(F.col("cut")) & needs_tiebreak
    duplicates = store(
        joined.filter(is_tied).withColumn("row", F.monotonically_increasing_id())
    )
    numbered = with_row_number(duplicates, [*_CLASS_KEYS, "row"], "place")
    resolved_ties = round_rate(
        numbered, F.col("place") % F.col("tied") < F.col("wanted")
    )
    return round_rate(joined.filter(~is_tied), within_cutoff).unionByName(
        resolved_ties.drop("row", "place")
    )


def _with_size_class(docs: DataFrame) -> DataFrame:
    size = F.col("size")
    text = null_to_empty("doc.text")
    class_width = F.pow(
        2, F.greatest(F.length(F.bin(size)) - _CLASS_BITS, F.lit(0))
    ).cast("long")
    measures = alias_columns(
        size=F.size(split_words(text)).cast("long"), draw=F.xxhash64("doc.doc_id", text)
    )
    sized_docs = pack_docs(docs).select("doc", "doc.source", *measures)
    return sized_docs.withColumn("size_class", size - size % class_width)


def _build_size_histograms(sizes: DataFrame) -> DataFrame:
    """Return one row per source with its ``source_size`` and size ``classes``, largest first."""
    classes = sizes.groupBy(*_CLASS_KEYS).agg(
        *alias_columns(documents=F.count("*"), words=F.sum("size"))
    )
    histogram = F.sort_array(
        F.collect_list(F.struct("size_class", "documents", "words")), asc=False
    )
    return store(
        classes.groupBy("source").agg(
            *alias_columns(source_size=F.sum("words"), classes=histogram)
        )
    )


def _with_targets(sources: DataFrame, weights: Weights, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Words per unit of weight are increased until the uncapped sources absorb the remainder.
    """
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        sources = with_row_number(sources, [F.asc_nulls_last("source")], "number")
        weight = F.lit([float(w) for w in weights])[
            (F.col("number") - 1) % len(weights)
        ]
    max_words = F.col("source_size") * max_copies

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        n_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            count_sum("source_size") - count_sum(max_words, is_capped),
            count_sum(weight, ~is_capped),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_capped = n_capped


def _compute_class_rates(sources: DataFrame, max_copies: int) -> DataFrame:
    """Compute the tilted ``rate`` and round-up count (``wanted``) per source and size class."""
    class_rates = let(
        _solve_tilt(max_copies), lambda tilt: _round_class_copies(tilt, max_copies)
    )
    source_rates = store(
        sources.select("source", "source_size", "target", class_rates.alias("classes"))
    )
    return source_rates.select("source", "source_size", "target", F.inline("classes"))


def _sampling_rate(tilt: Column, size_class: Column, max_copies: int) -> Column:
    capped_rate = F.least(F.exp(tilt * size_class), F.lit(float(max_copies)))
    return F.when(F.col("target") > 0, capped_rate).otherwise(0.0)


def _solve_tilt(max_copies: int) -> Column:
    """Find the tilt that minimises a source's dual, by Newton's method with bisection fallback."""
    target = F.col("target")
    source_size = F.col("source_size")

    def compute_derivatives(tilt: Column) -> Column:
        def add_class(acc: Column, class_stats: Column) -> Column:
            rate = _sampling_rate(tilt, class_stats["size_class"], max_copies)
            rate_derivative = F.when(
                rate < max_copies, rate * class_stats["size_class"]
            ).otherwise(0.0)
            return make_struct(
                gradient=acc["gradient"] + rate * class_stats["words"],
                curvature=acc["curvature"] + rate_derivative * class_stats["words"],
            )

        return F.aggregate(
            "classes", make_struct(gradient=-target, curvature=F.lit(0.0)), add_class
        )

    def step(state: Column, iteration: Column) -> Column:
        def update_state(derivatives: Column) -> Column:
            tilt = state["tilt"]
            gradient = derivatives["gradient"]
            low = F.when(gradient < 0, tilt).otherwise(state["low"])
            high = F.when(gradient > 0, tilt).otherwise(state["high"])
            newton_tilt = tilt - F.try_divide(gradient, derivatives["curvature"])
            use_newton = (
                (newton_tilt > low)
                & (newton_tilt < high)
                & (iteration < _MAX_STEPS // 2)
            )
            converged = F.abs(gradient) <= _TOLERANCE * target
            next_tilt = (
                F.when(converged, tilt)
                .when(use_newton, newton_tilt)
                .otherwise((low + high) / 2)
            )
            return make_struct(tilt=next_tilt, low=low, high=high, solved=converged)

        return F.when(state["solved"], state).otherwise(
            let(compute_derivatives(state["tilt"]), update_state)
        )

    def extract_tilt(state: Column) -> Column:
        convergence_error = F.raise_error("The tilt of a source did not converge.")
        return F.when(state["solved"], state["tilt"]).otherwise(convergence_error)

    # Initial bracket: even one-word documents are undersampled at ``low`` and capped at ``high``.
    low = F.least(F.log(F.try_divide(target, source_size)), F.lit(0.0))
    high = F.lit(math.log(max_copies))
    initial_tilt = F.when(target >= source_size * max_copies, high).otherwise(0.0)
    initial_state = make_struct(
        tilt=initial_tilt, low=low, high=high, solved=F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_STEPS)), initial_state, step, extract_tilt
    )


def _round_class_copies(tilt: Column, max_copies: int) -> Column:
    """Round each class's copy count, carrying the error in words over to smaller size classes."""

    def round_class(state: Column, class_stats: Column) -> Column:
        n_docs = class_stats["documents"]
        rate = _sampling_rate(tilt, class_stats["size_class"], max_copies)
        adjusted_rate = rate + F.zeroifnull(
            F.try_divide(state["owed"], class_stats["words"])
        )
        clamped_rate = F.least(F.greatest(adjusted_rate, F.floor(rate)), F.ceil(rate))
        copies = F.round(clamped_rate * n_docs).cast("long")
        n_round_up = copies - F.floor(rate) * n_docs
        entry = make_struct(
            size_class=class_stats["size_class"], rate=rate, wanted=n_round_up
        )
        residual = state["owed"] + (rate - copies / n_docs) * class_stats["words"]
        return make_struct(owed=residual, done=F.array_append(state["done"], entry))

    fields = "size_class: long, rate: double, wanted: long"
    initial_state = make_struct(
        owed=F.lit(0.0), done=F.array().cast(f"array<struct<{fields}>>")
    )
    return F.aggregate("classes", initial_state, round_class)["done"]
