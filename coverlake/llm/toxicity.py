"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic documents but rarely confirm clean ones, so no document is used as a
negative example. The features are the words of the full text, their prefixes (which generalise to
other forms of a word), and the text length. Term counts are scaled up in short texts but never
scaled down in long ones, so an insult at the end of a long text is not diluted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.batches import flat_map, map_values
from coverlake.llm.corpus import store, to_utf8
from coverlake.llm.pu_learning import Examples, fit, sigmoid
from coverlake.llm.winnowing import keyed_texts
from coverlake.session import register_module_by_value

register_module_by_value(__name__)

_WORD = re.compile(r"\w{1,40}")
_PREFIX_LENGTHS = range(3, 8)

# A term is selected if it is over-represented in toxic texts, scored by the sum of five
# log-likelihood ratios: for at least 1, 2 or 4 occurrences, and for at least 1 or 2 occurrences at
# a density of at least one word in 200. Repetition and density separate rare insults from noise.
_REPETITIONS = (1, 2, 4)
_DENSE_REPETITIONS, _DENSE_WORDS = (1, 2), 200
_MIN_EVIDENCE = 7.0

# Minimum odds ratio for a log-likelihood ratio to count. In a large sample, even a slightly
# over-represented common word is statistically significant.
_MIN_ODDS_RATIO = 4

# If a text's padded word count is below this reference length, its counts are scaled up to match.
_USUAL_WORDS, _PADDING_WORDS = 300, 50

# L1 penalty per unit of term weight, as a fraction of the loss from one false negative.
_SPARSITY = 0.05


class Vocabulary:
    """Converts texts to feature vectors: an intercept, the length, and one feature per term."""

    def __init__(self, terms: Iterable[str]):
        self.columns = {term: index for index, term in enumerate(terms, 2)}
        self._heads = {term.rstrip("*")[: _PREFIX_LENGTHS[0]] for term in self.columns}

    def features(self, text: bytes) -> tuple[list[int], list[float]]:
        """Return the sparse feature vector of a text as column indices and values."""
        words = _tokenize(text)
        prefixes = self._heads
        prefix_length = _PREFIX_LENGTHS[0]
        candidates = _term_counts(
            [word for word in words if word[:prefix_length] in prefixes]
        )
        counts = {
            self.columns[term]: n
            for term, n in candidates.items()
            if term in self.columns
        }
        scale = max(1.0, _USUAL_WORDS / (len(words) + _PADDING_WORDS))
        values = (math.log2(1 + scale * n) for n in counts.values())
        return [0, 1, *counts], [1.0, math.log1p(len(words) / 500), *values]


class ToxicityModel:
    """A logistic model over words, prefixes (written ``prefix*``) and text length, with a bias."""

    def __init__(
        self, term_weights: Mapping[str, float], bias: float, length_weight: float = 0.0
    ):
        self.term_weights = dict(term_weights)
        self._vocabulary = Vocabulary(term_weights)
        self._weights = np.array([bias, length_weight, *term_weights.values()])

    def score(self, column: str = "text") -> Column:
        """Return the probability that each full text is toxic. Null is scored as empty text."""
        vocabulary = self._vocabulary
        weights = self._weights

        def predict_probability(text: bytes) -> float:
            indices, values = vocabulary.features(text)
            return float(sigmoid(weights[indices] @ values))

        return map_values(predict_probability, to_utf8(column), "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_positive: int = 5_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Train a model with ``toxic = 1`` documents as positives and all documents as unlabelled.

    Texts are deduplicated, with null treated as empty, so duplicates add no weight. A text is
    positive if any of its rows is labelled toxic. Null labels, null IDs, labels with no matching
    document and extra columns are ignored. If there are no positives, as with empty input, the
    model scores every text as 0.

    Args:
        prior: the fraction of toxic texts in ``docs``. Defaults to their fraction of the labelled
            texts, or of all texts if no label is 0.
        max_positive: the maximum number of positive texts to train on, sampled by hash.
        max_unlabelled: the maximum number of unlabelled texts to train on, sampled by hash.
        max_terms: the maximum number of candidate terms. Together with the two limits above, it
            bounds the size of the training matrix.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1.")
    text_labels = _get_text_labels(docs, labels)
    n_toxic, n_labelled, n_total = text_labels.agg(
        F.count_if(F.col("toxic")), F.count("toxic"), F.count("*")
    ).first()
    if not n_toxic:
        return ToxicityModel({}, -math.inf)
    prior = prior or n_toxic / (n_labelled if n_labelled > n_toxic else n_total + 1)

    n_positive = min(n_toxic, max_positive)
    n_unlabelled = min(n_total, max_unlabelled)
    sample = _sample_training_texts(docs, text_labels, n_positive, n_unlabelled)
    terms = _select_discriminative_terms(sample, n_positive, n_unlabelled, max_terms)
    init_weights, penalties = np.zeros((2, len(terms) + 2))
    init_weights[0], penalties[2:] = (
        math.log(prior / (1 - prior)),
        _SPARSITY * prior / n_positive,
    )
    bias, length_weight, *weights = fit(
        _build_examples(sample, terms), prior, init_weights, penalties
    ).tolist()
    return ToxicityModel(
        {t: w for t, w in zip(terms, weights) if w > 0}, bias, length_weight
    )


def _get_text_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``toxic`` label for each distinct ``text_hash``, or null if it is unlabelled."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    joined = (
        keyed_texts(docs).drop("text").join(doc_labels.hint("merge"), "doc_id", "left")
    )
    return store(joined.groupBy("text_hash").agg(F.bool_or("toxic").alias("toxic")))


def _sample_training_texts(
    docs: DataFrame, text_labels: DataFrame, n_positive: int, n_unlabelled: int
) -> DataFrame:
    """Sample distinct texts by hash, flagging each as ``positive``, ``unlabelled`` or both."""

    def sample_by_hash(candidates: DataFrame, size: int, flag_col: str) -> DataFrame:
        lowest_hashes = candidates.orderBy("text_hash").limit(size)
        return lowest_hashes.select("text_hash", F.lit(True).alias(flag_col))

    sample_flags = sample_by_hash(
        text_labels.filter("toxic"), n_positive, "positive"
    ).join(sample_by_hash(text_labels, n_unlabelled, "unlabelled"), "text_hash", "full")
    sampled = keyed_texts(docs).join(
        F.broadcast(sample_flags.fillna(False)), "text_hash"
    )
    return store(sampled.select("positive", "unlabelled", "text").distinct())


def _select_discriminative_terms(
    sample: DataFrame, n_positive: int, n_unlabelled: int, limit: int
) -> list[str]:
    """Return the terms that are most significantly over-represented among the positives."""

    def count_terms(positive: bool, unlabelled: bool, text: bytes) -> list[tuple]:
        words = _tokenize(text)
        return [(positive, unlabelled, len(words), list(_term_counts(words).items()))]

    def log_likelihood_ratio(condition: Column) -> Column:
        pos_rate = F.count_if(F.col("positive") & condition) / n_positive
        base_rate = (F.count_if(F.col("unlabelled") & condition) + 1) / (
            n_unlabelled + 2
        )
        absence_llr = F.zeroifnull(
            (1 - pos_rate) * F.log((1 - pos_rate) / (1 - base_rate))
        )
        is_enriched = pos_rate * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (
            1 - pos_rate
        )
        return F.when(
            is_enriched, pos_rate * F.log(pos_rate / base_rate) + absence_llr
        ).otherwise(0.0)

    count = F.col("count")
    is_dense = count >= F.col("words") / _DENSE_WORDS
    conditions = [count >= n for n in _REPETITIONS]
    conditions += [is_dense & (count >= n) for n in _DENSE_REPETITIONS]
    evidence = n_positive * sum(map(log_likelihood_ratio, conditions))
    schema = (
        "positive boolean, unlabelled boolean, words int, "
        "terms array<struct<term: string, count: int>>"
    )
    significant_terms = (
        flat_map(sample, count_terms, schema)
        .select("positive", "unlabelled", "words", F.inline("terms"))
        .groupBy("term")
        .agg(F.when(F.count_if("positive") > 1, evidence).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in significant_terms.orderBy(F.desc("evidence"), "term").take(limit)
    ]


def _build_examples(sample: DataFrame, terms: list[str]) -> Examples:
    vocabulary = Vocabulary(terms)
    table = (
        flat_map(
            sample.select(F.xxhash64("text"), "*"),
            lambda *row: [(*row[:-1], *vocabulary.features(row[-1]))],
            "key long, positive boolean, unlabelled boolean, at array<int>, value array<float>",
        )
        .toArrow()
        .sort_by("key")
    )
    indices = table["at"].combine_chunks()
    values = table["value"].combine_chunks()
    return Examples(
        rows=indices.value_parent_indices().to_numpy(),
        columns=indices.flatten().to_numpy().astype(np.intp),
        values=values.flatten().to_numpy(),
        positive=table["positive"].to_numpy(),
        unlabelled=table["unlabelled"].to_numpy(),
    )


def _tokenize(text: bytes) -> list[str]:
    return _WORD.findall(text.decode(errors="replace").lower())


def _term_counts(words: list[str]) -> dict[str, int]:
    counts = dict(Counter(words))
    for word, count in list(counts.items()):
        for length in _PREFIX_LENGTHS:
            if length < len(word):
                prefix = word[:length] + "*"
                counts[prefix] = counts.get(prefix, 0) + count
    return counts
