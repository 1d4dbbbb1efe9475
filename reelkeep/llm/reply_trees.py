"""Select conversations from reply trees.

Pointer jumping computes the length and score of every root-to-leaf path. Each self-join doubles the
distance covered towards the root, so a tree of depth d takes log2(d) joins. The same pointers then
reconstruct the selected paths. These joins carry only IDs and scores; text is attached at the end.

Very long conversations are split into consecutive parts so that no task has to hold one in full.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.chat_template import format_turns
from reelkeep.operators.joins import BatchKeys, join_skewed
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.ranking import RANK, top_n_per_group
from reelkeep.workspace import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]
_PART_KEYS = ["tree_id", "branch", "part"]
_SORTED_CHARACTERS = 16


def format_reply_trees(
    messages: DataFrame, *, branches: int = 1, part_turns: int = 1024
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree as conversations.

    Only `tree_id`, `message_id`, `parent_id`, `score`, `role` and `text` are read from `messages`.
    Returns `tree_id`, `branch` and `branch_score` from `find_best_paths`, plus the columns of
    `format_turns`. Messages are deduplicated by ID within a tree, keeping the row that sorts last.

    Each path produces one row per `part_turns` turns, indexed by a zero-based `part`. Concatenating
    their texts gives the conversation. `is_spread` flags trees large enough to have multiple parts.
    """
    max_record = F.max(F.struct("score", "parent_id", "role", "text")).alias("facts")
    deduped = (
        messages.groupBy(*_MESSAGE_KEYS)
        .agg(max_record)
        .select(*_MESSAGE_KEYS, "facts.*")
    )
    deduped = materialize(deduped, "messages")
    edges = deduped.withColumn("copies", F.lit(1))
    return _format_best_paths(edges, deduped, branches, part_turns)


def format_conversations(turns: DataFrame, *, part_turns: int = 1024) -> DataFrame:
    """Format flat conversations, treating each as a tree with a single branch.

    Only `conv_id`, `turn`, `role` and `text` are read from `turns`. Returns `conv_id`, the columns
    of `format_turns`, and `part` and `is_spread` as in `format_reply_trees`. Every row counts as a
    turn, including duplicates. Null turn numbers sort last. Ties are broken by role, then by text
    prefix, then by a hash of the full text. Rows with a null `conv_id` are dropped.
    """
    role, text = (F.nvl(name, F.lit("")).alias(name) for name in ("role", "text"))
    tiebreakers = role, F.substring(text, 1, _SORTED_CHARACTERS), F.xxhash64(text)
    sort_key = F.struct(F.isnull("turn"), "turn", *tiebreakers)
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), sort_key.alias("place"), role, text
    )
    messages = messages.withColumn("message_id", F.xxhash64("place"))
    edges = messages.dropna(subset="tree_id").groupBy(*_MESSAGE_KEYS, "place").count()
    ordered = OrderedGroups.of(edges, ["tree_id"], ["place"])
    edges = ordered.with_previous("parent_id", F.col("message_id")).rows
    edges = edges.selectExpr(
        *_MESSAGE_KEYS, "parent_id", "0D AS score", "count AS copies"
    )
    formatted = _format_best_paths(edges, messages, 1, part_turns)
    return formatted.withColumnRenamed("tree_id", "conv_id").drop(
        "branch", "branch_score"
    )


def find_best_paths(edges: DataFrame, branches: int) -> DataFrame:
    """Return the messages on each tree's best paths: `tree_id`, `message_id`, `position` (0 at the
    root), `branch` (the path's one-based rank) and `branch_score`.

    `edges` has one row per `tree_id` and `message_id`, with `parent_id`, `score` and the number of
    consecutive `copies`; `position` refers to the last copy. Paths are ranked by mean message
    score, treating null and NaN as 0. Ties go to the longer path, then to the lower leaf ID. A
    message with a null or unknown parent is a root. Messages with a null tree or message ID are
    dropped, as are those in or descended from a cycle, since they have no root.
    """
    score = F.nanvl(F.nvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    ancestor = F.col("parent_id").cast(edges.schema["message_id"].dataType)
    copies = F.col("copies").cast("long")
    pointers = edges.dropna(subset=_MESSAGE_KEYS).select(
        *_MESSAGE_KEYS, ancestor, copies, copies * score
    )
    levels = _build_ancestor_levels(
        materialize(
            pointers.toDF(*_MESSAGE_KEYS, "ancestor", "length", "total"), "replies"
        )
    )

    rooted = reduce(DataFrame.union, levels).filter(F.isnull("ancestor"))
    parents = (
        levels[0].select("tree_id", "ancestor").dropna().distinct().toDF(*_MESSAGE_KEYS)
    )
    leaves = join_skewed(rooted, parents, _MESSAGE_KEYS, "left_anti")
    leaves = leaves.withColumn("branch_score", F.col("total") / F.col("length"))
    order_by = [F.desc("branch_score"), F.desc("length"), "message_id"]
    paths = top_n_per_group(leaves, ["tree_id"], order_by, branches).selectExpr(
        *_MESSAGE_KEYS, "length - 1 AS position", f"{RANK} AS branch", "branch_score"
    )
    for level in reversed(levels[:-1]):
        paths = _add_ancestors(paths, level)
    return paths


def _build_ancestor_levels(parent_pointers: DataFrame) -> list[DataFrame]:
    """Build pointer-jumping levels. Level k advances unresolved messages by up to 2^k hops in all.

    Each row has the `length` and score `total` of the path segment from its message upwards, and
    the next `ancestor`, which is null (resolved) once the segment includes the root. When few
    trees remain unresolved, the rest are filtered out before the join.
    """
    levels, previous_count = [parent_pointers], None
    while True:
        unresolved = levels[-1].filter(F.isnotnull("ancestor"))
        # Each join resolves at least one message, until only those in or below cycles remain.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return levels
        previous_count = unresolved_count
        resolved = [level.filter(F.isnull("ancestor")) for level in levels[:-1]]
        ancestors = reduce(DataFrame.union, [*resolved, levels[-1]])
        ancestors = BatchKeys(unresolved, "tree_id").narrow(ancestors)
        ancestors = ancestors.toDF(
            "tree_id", "ancestor", "beyond", "more_length", "more_total"
        )
        next_level = join_skewed(
            unresolved, ancestors, ["tree_id", "ancestor"], "left"
        ).selectExpr(
            *_MESSAGE_KEYS,
            "beyond AS ancestor",
            "length + nvl(more_length, 0) AS length",
            "total + nvl(more_total, 0) AS total",
        )
        levels.append(materialize(next_level, "replies"))


def _add_ancestors(paths: DataFrame, level: DataFrame) -> DataFrame:
    """Extend `paths` with the ancestor that each of its messages points to at this level."""
    pointers = level.filter(F.isnotnull("ancestor")).drop("total")
    expand_expr = """inline(array(
        struct(message_id, position), struct(ancestor AS message_id, position - length AS position)
    ))"""
    joined = join_skewed(paths, pointers, _MESSAGE_KEYS, "left")
    return joined.selectExpr("tree_id", expand_expr, "branch", "branch_score").filter(
        "position >= 0"
    )


def _format_best_paths(
    edges: DataFrame, messages: DataFrame, branches: int, part_turns: int
) -> DataFrame:
    """Format the best paths. A small tree is colocated with its paths in one task, so its text is
    shuffled only once. A large tree is partitioned by message, then repartitioned by part.
    """
    tree_sizes = messages.groupBy("tree_id").count()
    large_trees = materialize(
        tree_sizes.filter(F.col("count") > part_turns).drop("count"), "large-trees"
    )
    path_entry = F.struct("branch", "branch_score", "position").alias("stop")
    path_entries = materialize(
        find_best_paths(edges, branches).select(*_MESSAGE_KEYS, path_entry), "paths"
    )
    texts = messages.dropna(subset=_MESSAGE_KEYS).select(*_MESSAGE_KEYS, "role", "text")
    combined = texts.unionByName(path_entries, allowMissingColumns=True)

    small_tree_rows = join_skewed(
        combined, large_trees, "tree_id", "left_anti"
    ).repartition("tree_id")
    large_tree_rows = join_skewed(combined, large_trees, "tree_id", "left_semi")
    small_formatted = _format_parts(
        _compute_position_ranges(small_tree_rows, part_turns), is_spread=False
    )
    large_formatted = _format_parts(
        _compute_position_ranges(large_tree_rows, part_turns).repartition(*_PART_KEYS),
        is_spread=True,
    )
    return small_formatted.union(large_formatted)


def _compute_position_ranges(df: DataFrame, part_turns: int) -> DataFrame:
    """Return each selected message's `role`, `text`, and `first` and `last` position per part."""
    messages = df.groupBy(*_MESSAGE_KEYS).agg(
        *(F.any_value(name, ignoreNulls=True).alias(name) for name in ("role", "text")),
        F.count_if(F.isnull("stop")).alias("copies"),
        F.collect_list("stop").alias("stops"),
    )
    first = "position - copies + 1"
    last = "position"
    start = f"part * {part_turns}"
    parts_expr = f"explode(sequence(({first}) div {part_turns}, {last} div {part_turns})) AS part"
    return (
        messages.selectExpr("tree_id", "role", "text", "copies", "inline(stops)")
        .selectExpr("*", parts_expr)
        .withColumn("first", F.expr(f"greatest({first}, {start})"))
        .withColumn("last", F.expr(f"least({last}, {start} + {part_turns - 1})"))
    )


def _format_parts(position_ranges: DataFrame, *, is_spread: bool) -> DataFrame:
    turns = position_ranges.withColumn(
        "position", F.explode(F.sequence("first", "last"))
    )
    parts = format_turns(turns, _PART_KEYS, carried=["branch_score"])
    return parts.withColumn("is_spread", F.lit(is_spread))
