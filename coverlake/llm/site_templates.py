"""Extract the main text of web pages by removing site-wide templates.

Each page is parsed once into text blocks and hashed DOM subtrees. Subtrees are counted per host,
and those that occur on many pages are removed as the site's template. Frequency cannot detect ads
or comments that differ on every page, or anything on a single-page host, so elements that the
markup identifies as boilerplate are also excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns
from coverlake.llm.batches import flat_map
from coverlake.llm.corpus import store, to_utf8
from coverlake.llm.expressions import let
from coverlake.llm.html_outline import parse_outline
from coverlake.operators.joins import lookup_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.25,
    prose_share: float = 0.85,
) -> DataFrame:
    """Extract each page's article text, joining blocks and collapsing whitespace to single spaces.

    Null or empty pages produce empty text. Pages without a parseable host have no template. Pages
    with the same article count once in template detection, so copies and duplicate rows are
    preserved with their text, regardless of id. Other columns are ignored. Empty input produces
    empty output.

    Args:
        pages: ``page_id``, ``url`` and ``html``.
        min_pages: minimum number of a host's pages a subtree must occur on to count as template.
        min_share: minimum fraction of the host's pages it must also occur on.
        prose_share: minimum fraction for paragraphs, headings and content marked up as an article,
            since authors also repeat sentences.

    Returns:
        One row per input row, with ``page_id``, ``url``, ``text`` and ``n_template_blocks`` (the
        number of blocks that matched the template).
    """
    outlines = store(parse_page_outlines(pages))
    frequent_subtrees = find_site_templates(
        outlines, min_pages=min_pages, min_share=min(min_share, prose_share)
    )
    # Each host's list is bounded by its mean subtrees per page divided by the share threshold.
    templates = frequent_subtrees.groupBy("host").agg(
        *(
            F.collect_list(F.when(F.col("share") >= threshold, F.col("subtree"))).alias(
                name
            )
            for name, threshold in (("layout", min_share), ("boilerplate", prose_share))
        )
    )
    joined = lookup_join(outlines, store(templates), "host", probe=outlines)
    annotated = joined.withColumn("deleted", _template_blocks())
    return annotated.select(
        "page_id",
        "url",
        *alias_columns(text=_remaining_text(), n_template_blocks=F.size("deleted")),
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into an :class:`~coverlake.llm.html_outline.Outline`.

    Returns:
        ``page_id``, ``url``, ``host`` and the outline fields.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    return flat_map(
        pages.select(F.col("page_id").cast("long"), "url", host, to_utf8("html")),
        lambda *page: [
            (*page[:-1], *parse_outline(page[-1].decode("utf-8-sig", "replace")))
        ],
        "page_id long, url string, host string, blocks array<string>, "
        "subtrees array<struct<hash: long, first: int, end: int, prose: boolean>>, "
        "declared boolean",
    )


def find_site_templates(
    outlines: DataFrame, *, min_pages: int, min_share: float
) -> DataFrame:
    """Find each frequent ``subtree`` per ``host``, with its distinct ``pages`` count and ``share``.

    The share adds one to its denominator, so hosts with few pages provide weaker evidence.
    """
    articles = store(
        outlines.filter("host IS NOT NULL")
        .groupBy("host", F.xxhash64("blocks").alias("article"))
        .agg(F.min(F.array_distinct("subtrees.hash")).alias("subtrees"))
    )
    host_counts = store(articles.groupBy("host").agg(F.count("*").alias("host_pages")))
    frequent_subtrees = (
        articles.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    share = (F.col("pages") / (F.col("host_pages") + 1)).alias("share")
    subtree_stats = lookup_join(frequent_subtrees, host_counts, "host").select(
        "host", "subtree", "pages", share
    )
    return subtree_stats.filter(F.col("share") >= min_share)


def _template_blocks() -> Column:
    """Return the indices of the blocks inside the host's template subtrees."""

    def is_template(subtree: Column) -> Column:
        template_hashes = F.when(subtree["prose"], F.col("boilerplate")).otherwise(
            F.col("layout")
        )
        return F.array_contains(template_hashes, subtree["hash"])

    matches = F.filter("subtrees", is_template)
    ranges = F.transform(
        matches, lambda subtree: F.sequence(subtree["first"], subtree["end"] - 1)
    )
    return F.array_distinct(F.flatten(ranges))


def _remaining_text() -> Column:
    """Concatenate the non-template blocks.

    A marked-up article that is mostly template is treated as a near duplicate and kept in full.
    """
    blocks = F.col("blocks")
    full_text = F.array_join("blocks", " ")
    content_indices = F.array_except(F.transform(blocks, lambda _, i: i), "deleted")

    def select_text(remaining: Column) -> Column:
        is_near_duplicate = F.col("declared") & (
            2 * F.octet_length(remaining) < F.octet_length(full_text)
        )
        return F.when(is_near_duplicate, full_text).otherwise(remaining)

    return let(
        F.array_join(F.transform(content_indices, lambda i: blocks[i]), " "),
        select_text,
    )
