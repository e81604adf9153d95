"""Convert reply trees into formatted training conversations.

Each message row has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
"""

import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    desc,
    floor,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slotbook.llm.columns import (
    extract_spans,
    let,
    null_to_empty,
    running_sums,
    with_cumulative_offset,
)
from slotbook.operators.frames import union_all
from slotbook.operators.joins import splittable_join
from slotbook.scratch import materialize

_TURNS_PER_BUCKET = 1024


class ChatTemplate(NamedTuple):
    """Chat format that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These delimiters and the ``reserved`` strings are special tokens. Each must have at least two
    characters and no backslash. Roles and texts are escaped by inserting a backslash after the
    first character of each special token and doubling existing backslashes. This prevents turn
    injection and is reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def escape(self, text: Column) -> Column:
        """Escape special tokens and backslashes, treating null as an empty string."""
        special_tokens = (
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        )
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return regexp_replace(
            null_to_empty(text), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""
        turn_start, text_start, turn_end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = lit(f"(?s){turn_start}(.*?){text_start}(.*?){turn_end}")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_loss_text(self, formatted: Column | str, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated."""
        span_texts = extract_spans(split(formatted, ""), loss_spans)
        return array_join(transform(span_texts, lambda text: self.unescape(text)), "")


def turns_to_messages(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    Each message's parent is the previous row of its conversation, ordered by turn, role and text
    with nulls last. Duplicate rows are preserved.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    order_by = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    indexed = with_cumulative_offset(
        turns, "conv_id", floor(turns.turn / _TURNS_PER_BUCKET), order_by, lit(1)
    )
    return indexed.selectExpr(
        *(
            "conv_id AS tree_id",
            "offset AS message_id",
            "nullif(offset, 0) - 1 AS parent_id",
        ),
        *("role", "text", "0D AS score"),
    )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    Paths are ranked by highest mean score, then greatest length, then smallest leaf id. Returns
    ``tree_id``, ``leaf_id``, ``rank`` (1-based), ``score``, ``formatted`` and ``loss_spans``. The
    spans locate the ``trained_role`` texts in ``formatted`` as 0-based, end-exclusive code point
    offsets. Trees can be any size, but each selected path is one output row and must fit in a task.

    Null roles and texts are treated as empty, null scores are ignored, and all rows with a null
    ``tree_id`` form one tree. A message with a null or missing parent is a root. Duplicate ids are
    resolved by keeping the highest score. Messages with a null id, in a cycle or descended from a
    cycle are dropped. Empty input produces empty output.
    """
    nodes = materialize(_build_nodes(messages), "messages")
    path_nodes = splittable_join(
        _build_leaf_paths(nodes), nodes.select("node", "score"), ["node"]
    )
    rank_window = Window.partitionBy("leaf.tree").orderBy(
        desc("score"), desc("turns"), "leaf"
    )
    top_paths = (
        path_nodes.groupBy("leaf")
        .agg(F.round(avg("score"), 9).alias("score"), F.count("*").alias("turns"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= branches)
    )
    turn = struct(
        (-col("height")).alias("place"),
        concat(
            lit(template.turn_start),
            template.escape(col("role")),
            lit(template.text_start),
        ).alias("header"),
        template.escape(col("text")).alias("body"),
        col("role").eqNullSafe(trained_role).alias("trained"),
    )
    conversations = (
        splittable_join(path_nodes.drop("score"), top_paths, ["leaf"])
        .join(nodes.select("node", "role", "text"), "node")
        .groupBy("leaf", "rank", "score")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    turns = conversations.turns
    turn_end = template.turn_end
    formatted_turns = transform(
        turns, lambda t: concat(t["header"], t["body"], lit(turn_end))
    )
    return conversations.select(
        *(
            col("leaf.tree").alias("tree_id"),
            col("leaf.id").alias("leaf_id"),
            "rank",
            "score",
        ),
        array_join(formatted_turns, "").alias("formatted"),
        _loss_spans(turns, len(turn_end)).alias("loss_spans"),
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    def node_key(id_col: str) -> Column:
        return struct(col("tree_id").alias("tree"), col(id_col).alias("id"))

    parent = when(isnotnull("parent_id"), node_key("parent_id")).alias("parent")
    return (
        messages.where("message_id IS NOT NULL")
        .groupBy(node_key("message_id").alias("node"))
        .agg(F.max(struct("score", parent, "role", "text")).alias("message"))
        .select("node", "message.*")
    )


def _build_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf`` with itself and every ancestor ``node``, at its ``height`` above the leaf.

    Uses pointer jumping, with the pointers stored as rows with a null height. Each self-join
    advances every row by one pointer, which extends the paths and doubles the pointer distance,
    so a tree of depth d takes log2(d) iterations.
    """
    replies = nodes.where("parent IS NOT NULL")
    leaves = nodes.join(replies.selectExpr("parent AS node").distinct(), "node", "anti")
    paths = leaves.selectExpr("node AS leaf", "node", "0L AS height")
    checkpoints = [
        materialize(paths.union(replies.selectExpr("node", "parent", "NULL")), "paths")
    ]
    prev_pointer_count = None
    for level in count():
        paths = union_all(checkpoints).where("height IS NOT NULL")
        pointers = checkpoints[-1].where("height IS NULL")
        pointer_count = pointers.count()
        if not pointer_count:
            return paths
        if pointer_count == prev_pointer_count:
            # No pointer was resolved, so the remaining ones lead into cycles and never reach a root.
            return paths.join(pointers, "leaf", "anti")
        joined = paths.union(pointers).join(
            pointers.selectExpr("leaf AS node", "node AS above"), "node"
        )
        ancestors = joined.selectExpr(
            "leaf", "above AS node", f"height + {2**level} AS height"
        )
        checkpoints.append(materialize(ancestors, "paths"))
        prev_pointer_count = pointer_count


def _loss_spans(turns: Column, turn_end_length: int) -> Column:
    def body_span(turn: Column, end: Column) -> Column:
        bounds = (end - turn_end_length - length(turn["body"])).alias("start"), (
            end - turn_end_length
        ).alias("end")
        return when(turn["trained"], struct(*bounds))

    lengths = transform(
        turns, lambda t: length(t["header"]) + length(t["body"]) + turn_end_length
    )
    return let(
        running_sums(lengths),
        lambda ends: array_compact(zip_with(turns, ends, body_span)),
    )
