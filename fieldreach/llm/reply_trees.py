"""Build training conversations from reply trees by ranking root-to-leaf paths and formatting the best ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.llm.chat_template import ASSISTANT, BEGIN, END, format_turn
from fieldreach.llm.corpus import sanitize_text
from fieldreach.llm.workspace import Workspace, checkpoint_result
from fieldreach.operators.frames import union_all


def format_best_branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Format each tree's top-ranked root-to-leaf paths, returning one conversation per row.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``tree_id``, ``branch`` (1 is the best), ``leaf_id``, ``score``, ``n_turns``, the formatted
    ``text``, and ``loss_spans``: the start and exclusive end offsets, in code points, of each assistant message.

    A branch's score is the mean of its message scores, ignoring null and non-finite values. Unscored branches rank
    last; ties go to the longer branch, then to the smaller leaf id. A message with a null or missing parent is a root.
    Messages in or below a reply cycle have no root and are excluded. Messages are deduplicated by ``tree_id`` and
    ``message_id``, keeping the highest score; null is a valid id. A null role or text is treated as an empty string.

    Paths are stored as one narrow row per node, and text is joined only to the selected paths. Wide trees are
    distributed across tasks: a task never has to collect more than a single path for an output row.
    """
    with Workspace(messages.sparkSession) as workspace:
        nodes = workspace.table(
            _deduplicate_messages(messages).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        edges = workspace.table(_build_parent_edges(nodes))
        paths = _expand_leaf_paths(nodes, edges, workspace)
        branches = workspace.table(
            _select_best_branches(paths, nodes, edges, branches_per_tree)
        )
        turns = paths.join(branches, "leaf").join(
            nodes.select("node", "role", "text"), "node"
        )
        return checkpoint_result(_format_branches(turns))


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply chains of unscored messages.

    All rows are preserved. Rows with a null turn sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_number = F.row_number().over(turn_window).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        turn_number.alias("message_id"),
        "role",
        "text",
    ).withColumns(
        {
            "parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)),
            "score": F.lit(None).cast("double"),
        }
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    # Decimal sums are order-independent, so floating-point error cannot break ties.
    score = F.col("score").try_cast("decimal(24, 9)").alias("score")
    content = F.struct(
        score,
        "parent_id",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    deduplicated = messages.groupBy("tree_id", "message_id").agg(
        F.max(content).alias("best")
    )
    return deduplicated.select("tree_id", "message_id", "best.*")


def _build_parent_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each non-root ``node`` to its parent, ``ancestor``."""
    replies = nodes.filter(F.col("parent_id").isNotNull())
    replies = replies.select(
        "node", F.struct("tree_id", F.col("parent_id").alias("message_id")).alias("key")
    )
    parents = nodes.select(
        F.col("node").alias("ancestor"), F.struct("tree_id", "message_id").alias("key")
    )
    return replies.join(parents, "key").drop("key")


def _expand_leaf_paths(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each ``leaf`` with every ``node`` on its path to the root and that node's ``height`` above the leaf.

    Uses pointer jumping: each iteration extends all paths, then self-joins the jump table to double the jump length,
    so a depth of d takes log2(d) iterations. If doubling leaves the number of jumps unchanged, only paths that lead
    into a cycle remain and the loop stops.
    """
    leaves = nodes.select("node").join(
        edges.select(F.col("ancestor").alias("node")).distinct(), "node", "left_anti"
    )
    paths = [
        workspace.table(
            leaves.select(
                F.col("node").alias("leaf"),
                "node",
                F.lit(0).cast("long").alias("height"),
            )
        )
    ]
    jumps = edges
    jump_length = 1
    n_jumps = edges.count()
    prev_n_jumps = None
    while n_jumps not in (0, prev_n_jumps):
        ancestors = (
            union_all(paths)
            .join(jumps, "node")
            .select("leaf", "ancestor", F.col("height") + jump_length)
        )
        paths.append(workspace.table(ancestors.toDF("leaf", "node", "height")))
        doubled = jumps.toDF("node", "halfway").join(
            jumps.toDF("halfway", "ancestor"), "halfway"
        )
        jumps = workspace.table(doubled.drop("halfway"))
        jump_length, n_jumps, prev_n_jumps = 2 * jump_length, jumps.count(), n_jumps
    return union_all(paths)


def _select_best_branches(
    paths: DataFrame, nodes: DataFrame, edges: DataFrame, branches_per_tree: int
) -> DataFrame:
    scored_nodes = nodes.select("node", "tree_id", "message_id", "score").join(
        edges, "node", "left"
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "leaf_id"
    )
    return (
        paths.join(scored_nodes, "node")
        .groupBy("tree_id", "leaf")
        .agg(
            F.min_by("message_id", "height").alias("leaf_id"),
            F.avg("score").alias("score"),
            F.count("*").alias("n_turns"),
            F.bool_or(F.col("ancestor").isNull()).alias("has_root"),
        )
        .filter("has_root")
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches_per_tree)
        .select(
            "leaf",
            "tree_id",
            "branch",
            "leaf_id",
            F.col("score").cast("double"),
            "n_turns",
        )
    )


def _format_branches(turns: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("leaf").orderBy(F.desc("height"))
    start = F.col("end") - F.length("turn")
    end = F.col("end") - len(END)
    loss_span = F.when(
        F.col("role") == ASSISTANT, F.struct(start.alias("start"), end.alias("end"))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"]
    return (
        turns.withColumn("turn", format_turn(F.col("role"), F.col("text")))
        .withColumn("end", len(BEGIN) + F.sum(F.length("turn")).over(running_window))
        .groupBy("leaf", "tree_id", "branch", "leaf_id", "score", "n_turns")
        .agg(
            F.concat(F.lit(BEGIN), F.array_join(sorted_turns, "")).alias("text"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .drop("leaf")
    )
