"""Convert reply trees to training conversations by ranking root-to-leaf paths and formatting the best ones.

Paths are resolved by pointer jumping: each self-join uses only ids and scores and doubles the distance covered,
so a thread of a thousand replies needs ten joins. Text is shuffled twice for trees (to join it to the selected
paths and to group it into conversations) and once for linear threads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.llm.chat_template import ChatTemplate
from signalmill.llm.texts import sanitize_text
from signalmill.operators.execution import materialize, union_all
from signalmill.operators.joins import hot_key_join
from signalmill.operators.ordering import first_per_group, top_k

_BRANCH_KEYS = ["conv_id", "branch"]


def format_reply_trees(
    messages: DataFrame, max_branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top ``max_branches`` paths of each reply tree in ``messages``.

    Expects ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``branch`` (the 1-based rank), ``score``, ``formatted`` and ``loss_spans``.
    Paths are ranked by highest mean message score, then greatest length, then smallest leaf id.

    A message with a null or missing parent is a root; messages whose ancestors form a cycle are excluded.
    Null or NaN scores are treated as 0, null roles and texts as empty, and null ids as regular ids. Duplicate
    ids resolve to the highest-scoring row. Text is never truncated. Empty input produces empty output.
    """
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    nodes = messages.select(
        _node_key(F.col("message_id")).alias("node"),
        F.when(parent_id.isNotNull(), _node_key(parent_id)).alias("above"),
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("total"),
        "role",
        "text",
    )
    dedup_order = [F.desc("total"), "above"]
    path_nodes = select_best_paths(
        first_per_group(nodes.drop("role", "text"), ["node"], dedup_order), max_branches
    )
    texts = first_per_group(
        _align_key_schema(nodes, path_nodes, "node"),
        ["node"],
        [*dedup_order, "role", "text"],
    )
    return template.format(path_nodes.join(texts, "node"), _BRANCH_KEYS, ["score"])


def format_threads(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as single-branch reply trees.

    Each row replies to the previous one in ``turn`` order, nulls last, with ties broken by role and then by
    text hash. Duplicate rows are kept as separate turns. Otherwise behaves like ``format_reply_trees``.
    """
    messages = turns.select(
        "conv_id",
        "turn",
        *(sanitize_text(F.col(name)).alias(name) for name in ("role", "text"))
    )
    turn_id = F.col("number")
    turn_ids = (
        messages.groupBy("conv_id")
        .count()
        .withColumn("number", F.explode(F.sequence(F.lit(1), "count")))
    )
    edges = turn_ids.select(
        _node_key(turn_id).alias("node"),
        F.when(turn_id > 1, _node_key(turn_id - 1)).alias("above"),
        F.lit(0.0).alias("total"),
    )
    path_node = F.struct("node.message_id", "branch", "score", "position")
    path_nodes = select_best_paths(edges, 1).select("conv_id", path_node.alias("step"))
    # Each thread becomes one row, so partitioning by conversation co-locates text and path nodes without a join.
    combined = messages.unionByName(path_nodes, allowMissingColumns=True).repartition(
        "conv_id"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        "step.message_id", F.asc_nulls_last("turn"), "role", F.md5("text")
    )
    numbered_turns = (
        combined.withColumn(
            "number", F.coalesce("step.message_id", F.row_number().over(turn_window))
        )
        .withColumn(
            "step",
            F.first("step", ignorenulls=True).over(
                Window.partitionBy("conv_id", "number")
            ),
        )
        .filter(F.isnotnull("text"))
    )
    return template.format(
        numbered_turns.select("conv_id", "step.*", "role", "text"),
        _BRANCH_KEYS,
        ["score"],
    )


def select_best_paths(edges: DataFrame, max_branches: int) -> DataFrame:
    """Return every ``node`` on each tree's top paths, with ``conv_id``, ``branch``, ``score`` and 1-based ``position``.

    ``edges`` must have one row per ``node``, with its parent in ``above`` and its own score in ``total``.
    """
    paths, jump_tables = _compute_root_paths(
        edges.select("node", "above", "total", F.lit(1).cast("bigint").alias("length"))
    )
    if jump_tables:
        parent_nodes = jump_tables[0].select(F.col("above").alias("node")).distinct()
        paths = paths.join(parent_nodes, "node", "left_anti")
    scored_paths = paths.select(
        "node",
        "node.conv_id",
        (F.col("total") / F.col("length")).alias("score"),
        "length",
    )
    top_paths = top_k(
        scored_paths,
        ["conv_id"],
        [F.desc("score"), F.desc("length"), "node"],
        max_branches,
        "branch",
    )
    path_nodes = top_paths.withColumnRenamed("length", "position")
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node = F.struct("node", "position")
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("position") - 2**level).alias("position"),
        )
        expanded = path_nodes.join(jump_table, "node", "left").select(
            *_BRANCH_KEYS, "score", F.inline(F.array(node, ancestor))
        )
        path_nodes = expanded.filter(F.col("position") > 0)
    return path_nodes


def _compute_root_paths(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each root-to-node path's ``total`` and ``length``, plus ancestor tables for distances 1, 2, 4, etc."""
    state = materialize(edges)
    resolved = []
    jump_tables = []
    previous_count = None
    while True:
        resolved.append(state.filter(F.isnull("above")))
        unresolved = state.filter(F.isnotnull("above"))
        unresolved_count = unresolved.count()
        # If no node reached a root in the last iteration, the remaining nodes are in or descend from a cycle.
        if unresolved_count in (0, previous_count):
            return union_all(resolved), jump_tables
        jump_tables.append(unresolved.select("node", "above"))
        ancestors = union_all([*resolved, unresolved]).toDF(
            "above", "further", "total_above", "length_above"
        )
        joined = hot_key_join(unresolved, ancestors, ["above"]).select(
            "node",
            F.col("further").alias("above"),
            (F.col("total") + F.coalesce("total_above", F.lit(0))).alias("total"),
            (F.col("length") + F.coalesce("length_above", F.lit(0))).alias("length"),
        )
        state = materialize(joined)
        previous_count = unresolved_count


def _align_key_schema(df: DataFrame, materialized_df: DataFrame, key: str) -> DataFrame:
    """Cast the join key to the materialized key's nullable type. An implicit cast in the join would add a shuffle."""
    return df.withColumn(key, F.col(key).cast(materialized_df.schema[key].dataType))


def _node_key(message_id: Column) -> Column:
    """Build a null-safe join key: structs compare equal even when their fields are null."""
    return F.struct("conv_id", message_id.alias("message_id"))
