"""Select the highest-scoring root-to-leaf paths in reply trees using only DataFrame operations.

Each message has a `conv_id`, `message_id`, `parent_id` and `score`. Pointer-doubling self-joins compute the length
and score of every message's path from the root in O(log depth) passes. Only the selected leaves are expanded into
paths, which avoids quadratic cost on deep threads. These steps use only ids and scores. The text of the selected
messages is then shuffled once to colocate the messages of each path.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.rows import split_by_bloom_filter, with_tiebreak_text
from tripflow.llm.tasks import stored, stores_result
from tripflow.operators.joins import join_salted
from tripflow.operators.scans import with_running_aggregates

_MESSAGE_KEY = ["conv_id", "message_id"]
_BODY_KEY = ["conv_id", "content"]


class ReplyTrees(NamedTuple):
    """Messages split into two DataFrames that are linked by the `content` hash.

    `links` is materialized and has one row per message, with its ids and `score`. `bodies` holds `role` and `text`.
    """

    links: DataFrame
    bodies: DataFrame


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build reply trees from messages, treating null or NaN scores as 0 and dropping messages with a null id.

    Rows with the same ids are deduplicated by highest score, then smallest parent id, then smallest content hash.
    """
    valid_messages = messages.dropna(subset=_MESSAGE_KEY)
    rows = valid_messages.select(
        *_MESSAGE_KEY, "parent_id", "score", "role", "text", _content_hash("message_id")
    )
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    version = F.row_number().over(
        Window.partitionBy(_MESSAGE_KEY).orderBy(
            F.desc("score"), "parent_id", "content"
        )
    )
    links = rows.select(
        *_MESSAGE_KEY, "parent_id", score.alias("score"), "content"
    ).withColumn("version", version)
    return ReplyTrees(
        stored(links.filter("version = 1").drop("version")),
        rows.select(*_BODY_KEY, "role", "text"),
    )


def thread_turns(turns: DataFrame) -> ReplyTrees:
    """Convert a log of `conv_id`, `turn`, `role` and `text` into threads where each row replies to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    Rows with a null `conv_id` belong to no conversation and are dropped.
    """
    rows = turns.select(
        "conv_id", "turn", "role", "text", _content_hash("turn")
    ).dropna(subset="conv_id")
    return ReplyTrees(
        _link_consecutive_turns(rows), rows.select(*_BODY_KEY, "role", "text")
    )


def select_best_paths(messages: DataFrame | ReplyTrees, branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top `branches` paths, with `branch`, `branch_score` and `position`.

    Paths are ranked by mean message score, then by longest path, then by smallest leaf id. A message with a null
    or missing parent is a root, and one whose ancestors form a cycle is excluded. The result is partitioned by
    `conv_id`, so formatting it needs no further shuffle.
    """
    links, bodies = (
        build_reply_trees(messages) if isinstance(messages, DataFrame) else messages
    )
    path_messages = _select_path_messages(links, branches)
    candidate_bodies, _ = split_by_bloom_filter(bodies, path_messages.select(_BODY_KEY))
    # Each body sorts before its messages, so its text can be forward-filled. A join would need an extra shuffle.
    fill_window = (
        Window.partitionBy(_BODY_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        path_messages.unionByName(candidate_bodies, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumns(
            {name: F.first(name).over(fill_window) for name in ("role", "text")}
        )
        .dropna(subset="position")
        .drop("content")
    )


def _content_hash(place: str) -> Column:
    return F.xxhash64(place, F.isnull("role"), "role", F.isnull("text"), "text").alias(
        "content"
    )


@stores_result
def _link_consecutive_turns(turns: DataFrame) -> DataFrame:
    rows = with_tiebreak_text(turns, ["conv_id", "turn", "role"]).withColumn(
        "unplaced", F.col("turn").isNull()
    )
    counts = stored(rows.groupBy(rows.columns).count())
    numbered = with_running_aggregates(
        counts,
        ["conv_id"],
        ["unplaced", "turn", "role", "text"],
        {"last": (F.sum, "count")},
    )
    message_id = F.explode(F.sequence(F.col("last") - F.col("count") + 1, "last"))
    return numbered.select(
        "conv_id", message_id.alias("message_id"), "content"
    ).withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


@stores_result
def _select_path_messages(links: DataFrame, branches: int) -> DataFrame:
    """Return the ids and `content` hashes of the messages on the selected paths."""
    root_paths, jump_tables = _compute_root_paths(links)
    parents = links.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    mean_score = F.col("total") / F.col("position")
    branch_rank = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(
            mean_score.desc(), F.desc("position"), "message_id"
        )
    )
    path_messages = (
        root_paths.join(parents, _MESSAGE_KEY, "left_anti")
        .select(
            *_MESSAGE_KEY,
            branch_rank.alias("branch"),
            mean_score.alias("branch_score"),
            "position",
        )
        .filter(F.col("branch") <= branches)
    )
    # Starting from the longest jump, each join adds the ancestors halfway between the messages already on a path.
    # Sort-merge joins avoid building a broadcast hash table on the driver for every level.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("message_id", "position")
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        path_messages = (
            path_messages.join(jump_table.hint("merge"), _MESSAGE_KEY, "left")
            .select(
                "conv_id",
                "branch",
                "branch_score",
                F.inline(F.array(current, ancestor)),
            )
            .filter("position > 0")
        )
    return path_messages.join(links.select(*_MESSAGE_KEY, "content"), _MESSAGE_KEY)


def _compute_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's depth (`position`) and path score (`total`), plus jump tables of 2**n-th ancestors (`above`)."""
    initial_paths = messages.select(
        *_MESSAGE_KEY, "parent_id", F.lit(1).cast("long"), "score"
    )
    state = initial_paths.toDF(*_MESSAGE_KEY, "above", "position", "total")
    resolved = []
    jump_tables = []
    previous_count = None
    while True:
        resolved.append(state.filter(F.col("above").isNull()))
        unresolved = state.filter(F.col("above").isNotNull())
        # Each pass resolves at least one message on every unresolved path, so no progress means only cycles remain.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return reduce(DataFrame.union, resolved), jump_tables
        jump_tables.append(unresolved.select(*_MESSAGE_KEY, "above"))
        ancestors = reduce(DataFrame.union, resolved, unresolved).toDF(
            "conv_id", "above", "beyond", "steps", "gain"
        )
        joined = join_salted(
            unresolved, ancestors, ["conv_id", "above"], how="left"
        ).select(
            *_MESSAGE_KEY,
            F.col("beyond").alias("above"),
            (F.col("position") + F.coalesce("steps", F.lit(0))).alias("position"),
            (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
        )
        state = stored(joined)
        previous_count = unresolved_count
