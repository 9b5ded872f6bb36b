"""Converts reply trees into training conversations, one for each top-ranked root-to-leaf path.

Ancestors are found by pointer jumping: each self-join doubles the jump distance and accumulates scores, so depth ``d``
takes ``log2(d)`` iterations. The leaves are then ranked, and only the selected ones are expanded to their messages by
applying the jump tables in reverse. These steps operate on links, which carry a content hash instead of the text. Texts
are never materialized and are shuffled once, by tree. For a tree too large for one task, they are instead shuffled by
message and then by path.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlake.llm.chat_template import ChatTemplate
from commentlake.llm.frames import (
    detect_hot_keys,
    store,
    stores_result,
    with_struct_fields,
)
from commentlake.operators.ranking import first_per_group

_PATH_COLUMNS = ["tree_id", "leaf_id", "place", "score"]


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    links: DataFrame | None = None,
) -> DataFrame:
    """Render the paths from :func:`select_best_paths`, replacing ``turns`` with ``formatted`` and ``loss_spans``."""
    return with_struct_fields(
        select_best_paths(messages, paths_per_tree, links), template.render("turns")
    ).drop("turns")


def select_best_paths(
    messages: DataFrame, paths_per_tree: int | None = 1, links: DataFrame | None = None
) -> DataFrame:
    """Return the top ``paths_per_tree`` paths of each tree, or all paths if it is ``None``.

    ``messages`` has ``tree_id``, ``message_id`` (scoped to its tree), ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Each output row has ``tree_id``, ``leaf_id``, ``place`` (rank within the tree), ``score``
    (mean message score) and ``turns`` in root-to-leaf order. Ties go to the longer path, then to the smaller leaf id.

    If ids, parents or scores come from a join or window, pass them as ``links``, with :func:`content_key` in place
    of role and text, to keep the texts out of that shuffle. ``messages`` then needs only tree id, role and text.

    A message whose parent is null or missing is a root. A null score is treated as 0. A null id is valid, but cannot be
    referenced as a parent. Rows with the same ids are deduplicated, keeping the highest score. Messages in or below a
    cycle are unreachable from a root and are dropped. Texts are never truncated, and null texts stay null. Empty input
    produces empty output.
    """
    if links is None:
        links = messages.select(
            "tree_id", "message_id", "parent_id", "score", content_key()
        )
    steps = _chosen_steps(links, paths_per_tree)
    turns = messages.select(
        "tree_id", content_key(), F.struct("role", "text").alias("turn")
    )
    is_hot = detect_hot_keys(
        turns.select("tree_id").union(steps.select("tree_id")), "tree_id"
    )
    if is_hot is None:
        return _collect_turns_by_tree(steps, turns)
    non_hot_paths = _collect_turns_by_tree(steps.filter(~is_hot), turns.filter(~is_hot))
    return non_hot_paths.union(
        _collect_turns_by_message(steps.filter(is_hot), turns.filter(is_hot))
    )


def content_key() -> Column:
    """Return the ``content`` column, a hash of ``role`` and ``text`` used as a join key within a tree."""
    return F.xxhash64(F.isnull("role"), "role", "text").alias("content")


def _collect_turns_by_tree(steps: DataFrame, turns: DataFrame) -> DataFrame:
    """Attach each step's turn and collect the turns of each path, reusing a single partitioning by tree."""
    combined = steps.unionByName(turns, allowMissingColumns=True).repartition("tree_id")
    turn = F.first("turn", ignorenulls=True).over(
        Window.partitionBy("tree_id", "content")
    )
    return _aggregate_turns(
        combined.withColumn("turn", turn).filter("height IS NOT NULL")
    )


def _collect_turns_by_message(steps: DataFrame, turns: DataFrame) -> DataFrame:
    join_key = F.struct("tree_id", "content").alias("key")
    return _aggregate_turns(
        steps.select("*", join_key).join(
            turns.select(join_key, "turn").distinct().hint("merge"), "key"
        )
    )


def _aggregate_turns(steps: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct("height", "turn")), asc=False)
    return steps.groupBy(_PATH_COLUMNS).agg(sorted_turns["turn"].alias("turns"))


@stores_result
def _chosen_steps(links: DataFrame, paths_per_tree: int | None) -> DataFrame:
    """Return one row per message of each selected path, with its ``content`` hash and ``height`` above the leaf."""
    links = links.select(
        F.struct("tree_id", "message_id").alias("node"),
        F.expr(
            "if(parent_id IS NULL, NULL, struct(tree_id, parent_id AS message_id)) AS parent"
        ),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        "content",
    )
    links = store(first_per_group(links, ["node"], "score DESC, parent, content"))
    jump_tables = _build_jump_tables(links)
    parents = (
        jump_tables[0]
        .filter("above IS NOT NULL")
        .select(F.col("above").alias("node"))
        .distinct()
    )
    leaves = jump_tables[-1].filter("above IS NULL").join(parents, "node", "left_anti")
    leaves = leaves.withColumn("score", F.col("total") / F.col("length"))
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        F.desc("score"), F.desc("length"), "node"
    )
    leaves = leaves.withColumn("place", F.row_number().over(rank_window))
    top_leaves = (
        leaves
        if paths_per_tree is None
        else leaves.filter(F.col("place") <= paths_per_tree)
    )

    path = F.struct(
        "node.tree_id", F.col("node.message_id").alias("leaf_id"), "place", "score"
    )
    path_nodes = _with_ancestors(
        store(top_leaves.select(path.alias("path"), "node", F.expr("0L AS height"))),
        jump_tables[:-1],
    )
    return path_nodes.join(links, "node").select("path.*", "height", "content")


def _build_jump_tables(links: DataFrame) -> list[DataFrame]:
    """Build the pointer-jumping tables.

    Table ``r`` holds each node's ancestor ``2**r`` levels ``above``, with the jump's ``length`` and ``total`` score.
    """
    candidate_parents = links.select(F.col("node").alias("above"))
    # Roots use their own id as the join key to avoid skew on null. The null check stops them from matching themselves.
    is_parent = (F.coalesce("parent", "node") == F.col("above")) & F.col(
        "parent"
    ).isNotNull()
    with_parents = links.join(candidate_parents, is_parent, "left")
    tables = [
        store(
            with_parents.selectExpr("node", "above", "1L AS length", "score AS total")
        )
    ]
    pending_count = None
    while True:
        table = tables[-1]
        pending = table.filter("above IS NOT NULL")
        # Each iteration resolves at least one node to its root, unless only cycles remain.
        pending_count, previous_count = pending.count(), pending_count
        if pending_count in (0, previous_count):
            return tables
        joined = pending.join(
            table.toDF("above", "further", "further_length", "further_total"), "above"
        )
        next_jumps = joined.selectExpr(
            "node", "further", "length + further_length", "total + further_total"
        )
        tables.append(store(table.filter("above IS NULL").union(next_jumps)))


def _with_ancestors(path_nodes: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Add a row for every ancestor of each path's leaf, with its ``height`` above the leaf."""
    for level, table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor = f"array(struct(node, height), struct(above AS node, height + {2**level} AS height))"
        joined = path_nodes.join(
            table.filter("above IS NOT NULL").select("node", "above"), "node", "left"
        )
        path_nodes = joined.selectExpr(
            "path",
            f"inline(filter({node_and_ancestor}, member -> member.node IS NOT NULL))",
        )
    return path_nodes
