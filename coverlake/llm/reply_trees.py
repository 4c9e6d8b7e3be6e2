"""Build training conversations from reply trees in native Spark.

Pointer jumping uses self-joins to link each message to its ancestors 1, 2, 4, ... levels up while
accumulating scores. This scores every root-to-leaf path in O(log depth) joins. Only the selected
paths are then expanded, using the same pointers. Message text is excluded from these joins, and
no tree is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import alias_columns
from coverlake.llm.chat_template import render
from coverlake.llm.corpus import null_to_empty, store, stored_step
from coverlake.llm.expressions import make_struct
from coverlake.operators.ranking import with_row_number

_PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert a log of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply trees.

    Each row replies to the previous one, ordered by ``turn`` (nulls last), then role and text.
    Duplicate rows are kept as consecutive turns. Rows are numbered globally to spread long
    conversations across tasks, so a first turn references a parent outside its own tree.
    """
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    numbered = with_row_number(
        turns.select("conv_id", "turn", "role", "text"), sort_keys, "message_id"
    )
    return numbered.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


@stored_step
def format_best_branches(
    messages: DataFrame, *, branches: int = 1, part_turns: int = 1024
) -> DataFrame:
    """Render each conversation's top-ranked root-to-leaf paths with the chat template.

    Paths are ranked by mean message score, then length (longest first), then leaf id. A message
    with a null or missing parent is a root. Messages in or below a cycle are excluded. A null
    ``conv_id`` or ``message_id`` is a valid id, a null score counts as 0, and a null role or text
    is treated as empty. Rows with the same ids are deduplicated, keeping the highest score. Other
    columns are ignored. Empty input produces empty output.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
        branches: number of paths to keep per conversation.
        part_turns: maximum turns per output row. Longer paths are split across multiple rows.

    Returns:
        One row per path and zero-based ``part``, with ``conv_id``, ``branch`` (the path's rank),
        ``leaf_id``, ``score``, and the ``text`` and ``loss_spans`` from
        :func:`~coverlake.llm.chat_template.render`.
    """
    keyed = _with_node_keys(messages)
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "up", "hash")
    )
    nodes = store(
        keyed.drop("role", "text").withColumn("number", row_number).filter("number = 1")
    )
    pointers, paths = _build_ancestor_pointers(nodes)

    parents = nodes.select(F.col("up").alias("node")).dropna().distinct()
    leaves = paths.join(parents.hint("merge"), "node", "left_anti").select(
        "node.conv_id",
        *alias_columns(
            leaf_id="node.message_id", score=F.col("total") / F.col("length")
        ),
        "node",
        "length",
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(rank_window))

    return (
        _expand_paths(ranked.filter(F.col("branch") <= branches), pointers)
        .join(nodes.select("node", F.col("hash").alias("chosen")).hint("merge"), "node")
        .join(keyed.drop("up", "score").hint("merge"), "node")
        .filter("hash = chosen")
        .groupBy(
            *_PATH_COLUMNS, F.floor((F.col("length") - 1) / part_turns).alias("part")
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("length", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("rendered", render(F.col("turns"), continues=F.col("part") > 0))
        .select(*_PATH_COLUMNS, "part", "rendered.*")
    )


def _with_node_keys(messages: DataFrame) -> DataFrame:
    """Give each message a ``node`` key, a parent key ``up`` and a ``hash`` of its role and text."""
    id_type = messages.schema["message_id"].dataType

    def node_key(id_column: str) -> Column:
        return make_struct(conv_id="conv_id", message_id=F.col(id_column).cast(id_type))

    return messages.select(
        *alias_columns(
            node=node_key("message_id"),
            up=F.when(F.isnotnull("parent_id"), node_key("parent_id")),
            score=F.zeroifnull(F.col("score").cast("double")),
            role=null_to_empty("role"),
            text=null_to_empty(),
        )
    ).withColumn("hash", F.xxhash64("role", "text"))


def _build_ancestor_pointers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return pointers 1, 2, 4, ... levels up, and each path's ``length`` and ``total`` score.

    Each iteration resolves at least one message as long as any pending message can reach a root.
    If an iteration makes no progress, only messages in or below cycles remain.
    """
    state = nodes.select(
        "node", "up", *alias_columns(length=F.lit(1).cast("long"), total="score")
    )
    pointers, previous_count = [], None
    while True:
        pending = state.filter("up IS NOT NULL")
        resolved = state.filter("up IS NULL")
        if (pending_count := pending.count()) in (0, previous_count):
            return pointers, resolved
        pointers.append(pending.select("node", "up"))
        ancestors = state.toDF("up", "further", "length_above", "total_above").hint(
            "merge"
        )
        advanced = pending.join(ancestors, "up", "left").select(
            "node",
            "further",
            F.col("length") + F.zeroifnull("length_above"),
            F.col("total") + F.zeroifnull("total_above"),
        )
        state = store(resolved.union(advanced))
        previous_count = pending_count


def _expand_paths(path_nodes: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per message on its path, with ``length`` as its position."""
    for level, level_pointers in reversed(list(enumerate(pointers))):
        current = make_struct(node="node", length="length")
        ancestor = make_struct(node="up", length=F.col("length") - 2**level)
        path_nodes = (
            path_nodes.join(level_pointers.hint("merge"), "node", "left")
            .select(*_PATH_COLUMNS, F.inline(F.array(current, ancestor)))
            .filter("length > 0")
        )
    return path_nodes
