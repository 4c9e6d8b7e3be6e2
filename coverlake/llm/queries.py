"""Audit queries that run the corpus operators on the tables in a directory.

Each query runs an operator on a full table with production parameters. Texts and spans are reduced
to counts and digests, so two runs can be compared row by row without storing the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns
from coverlake.llm import chat_template
from coverlake.llm.corpus import WHITESPACE_PATTERN, read_table
from coverlake.llm.decontamination import remove_leaks
from coverlake.llm.mixing import plan_mix
from coverlake.llm.quality import evaluate_quality
from coverlake.llm.reply_trees import format_best_branches, turns_to_reply_trees
from coverlake.llm.secret_scan import AUDIT_RULES, BASE_RULES, find_secrets
from coverlake.llm.simhash import near_duplicate_groups
from coverlake.llm.site_templates import extract_main_text
from coverlake.llm.spans import total_length
from coverlake.llm.substring_dedup import remove_repeats
from coverlake.llm.suffix_dedup import remove_repeated_bytes
from coverlake.llm.toxicity import ToxicityModel, train_toxicity

# Production mix weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the production toxicity classifier, excluding holdout texts and labels."""
    return train_toxicity(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", *alias_columns(held_out=is_held_out(), score=model.score())
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Render a turn log, then parse each conversation and its loss mask back from the output.

    Digests need the full text, so the parts of a long conversation are concatenated here.
    """
    text = F.col("text")
    loss_text = F.array_join(
        chat_template.extract_loss_texts(text, F.col("loss_spans")), ""
    ).alias("trained")
    parsed = (
        format_best_branches(turns_to_reply_trees(turns))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", text, loss_text))).alias(
                "parts"
            )
        )
        .withColumns(
            {name: F.array_join(f"parts.{name}", "") for name in ("text", "trained")}
        )
        .withColumn("turns", chat_template.parse(text))
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        *alias_columns(
            n_turns=_array_size("turns"),
            turns_sha256=F.sha2(F.array_join(lines, ""), 256),
            loss_chars=F.length("trained").cast("long"),
            loss_sha256=F.sha2("trained", 256),
            formatted_chars=F.length(text).cast("long"),
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix and its source's target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), AUDIT_RULES).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_by_kind(*base_kinds)), 256),
            spans=format_spans("secrets"),
        ),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 200-byte substrings duplicated in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=total_length("removed"),
            n_spans=_array_size("removed"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, filter result and outlier signals."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "outliers"
    ).withColumn("outliers", F.array_join("outliers", ","))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: leaked words and matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return remove_leaks(docs, benchmark).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_hit=total_length("leaks"),
            n_items=_array_size("item_ids"),
            items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
            contaminated=F.size("leaks") > 0,
        ),
        "longest_match",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams that occur in an earlier document."""
    normalized_text = F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_removed=total_length("removed"), kept_sha256=F.sha2(normalized_text, 256)
        ),
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
