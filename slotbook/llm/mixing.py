"""Mix sources by target weight into shards of fixed-length blocks, treating words as tokens.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. The number of slots per source is sampled for each output shard. The counts are multinomial,
   conditioned on the source totals. Independent sampling would miss a small source's target by a
   wide margin and could exceed its epoch limit.
3. A source's n-th slot maps to a block through a pseudorandom permutation that changes each epoch,
   so no block is repeated until all the others have been used.
4. Slots and blocks are joined by index.

Only offsets are shuffled, never text. All randomness is hash-based, so results are deterministic.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from slotbook.llm.columns import (
    WORD,
    extract_spans,
    let,
    null_to_empty,
    row_key,
    lookup_rows_by_key,
    with_cumulative_offset,
)
from slotbook.operators.joins import broadcast_if_small
from slotbook.scratch import materialize

_ROWS_PER_BUCKET = 256
_TICKETS_PER_TASK = 4096
_SHUFFLE_ROUNDS = 40


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    ``documents`` holds each document's ``key``, ``source``, ``size``, ``source_size`` and its
    source's ``target``. ``pieces`` maps document spans to blocks. Each row places ``n_words`` words
    of document ``key``, starting at ``first_word``, at word offset ``at`` of the block identified
    by ``shard`` and ``slot``. ``epoch`` is the index of the pass over the source.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count, including repeats, as ``taken``."""
        sampled_counts = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(sampled_counts, "key", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus from the ``docs`` used to create the plan, keeping their columns.

        A document appears once per epoch that samples it. Fully sampled documents are unchanged;
        otherwise ``text`` contains only the sampled words.
        """
        span = expr(
            "struct(int(first_word) AS start, int(first_word + n_words) AS end)"
        )
        spans_by_epoch = self.pieces.groupBy("key", "epoch").agg(
            (F.sum("n_words") == F.max("size")).alias("whole"),
            sort_array(collect_list(span)).alias("spans"),
        )
        words = regexp_extract_all("row.text", lit(rf"{WORD}\s*"), 0)
        sampled_text = array_join(extract_spans(words, col("spans")), "")
        text = when(col("whole"), col("row.text")).otherwise(sampled_text)
        sampled_docs = lookup_rows_by_key(docs, _document_key(), spans_by_epoch)
        return sampled_docs.select(
            sampled_docs.row.withField("text", text).alias("row")
        ).select("row.*")


def repeating_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources in name order."""
    return lit(list(weights))[col("rank") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weight`` is an expression over ``source``, ``source_size`` and ``rank`` (the source's 0-based
    index in code point order, nulls last). Targets are capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight. Each source contributes
    its target rounded to a whole word, so its last block may be partial. Targets are computed in
    a single task, with one row per source.

    Null is a valid source, and a null weight is treated as 0. Null or blank texts have size 0 and
    are never sampled. Rows are deduplicated on id, text and source; ids may be null. Empty input
    produces an empty mix.
    """
    size = regexp_count(null_to_empty("text"), lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(_document_key().alias("key"), "source", size).distinct(), "sizes"
    )
    targets = _compute_source_targets(doc_sizes, weight, share, max_epochs)
    sources = materialize(_compute_source_quotas(targets, block_words), "quotas")
    source_lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    documents = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))

    slot_counts = materialize(
        _count_slots_per_shard(sources, shard_blocks, seed), "shard-counts"
    )
    # Force a sort-merge join: Spark would size the slots from the small counts table and broadcast them.
    slots = _assign_blocks_to_slots(slot_counts, source_lookup, block_words, seed).hint(
        "merge"
    )
    pieces = slots.join(
        _assign_documents_to_blocks(documents, block_words, seed), ["rank", "block"]
    ).selectExpr(
        *("shard", "slot", "epoch", "at", "key", "size", "first_word"),
        "least(n_words, wanted - at) AS n_words",
    )
    return MixPlan(
        documents.select("key", "source", "size", "source_size", "target"),
        pieces.where("n_words > 0"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 .. size - 1 determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, size) - position, size)
        should_swap = xxhash64(round_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    round_keys = let(
        key, lambda base_key: transform(rounds, lambda n: xxhash64(base_key, n))
    )
    return aggregate(round_keys, index.cast("long"), swap_or_not)


def _document_key() -> Column:
    return row_key(null_to_empty("text"), "source")


def _repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, since Spark would keep such a small input in one partition."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by non-iterative water-filling.

    Sources reach their caps in order of cap / weight. Capping a prefix of that order gives the
    remaining sources a level, in words per unit of weight. The correct prefix maximizes that level.
    """
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "rank"
    )
    capped_words = F.sum("cap").over(saturation_window) - col("cap")
    uncapped_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    budget = share * F.sum("source_size").over(global_window)
    level = coalesce(F.max("level").over(global_window), lit(0))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .withColumn(
            "rank",
            row_number().over(global_window.orderBy(asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", max_epochs * col("source_size"))
        .withColumn("level", try_divide(budget - capped_words, uncapped_weight))
        .withColumn("target", least("cap", level * col("weight")))
        .select("source", "rank", "source_size", "n_docs", "target")
    )


def _compute_source_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's word quota, slot count and range of global slot indices (tickets)."""

    def block_count_sql(word_count_sql: str) -> str:
        return f"(({word_count_sql} + {block_words - 1}) DIV {block_words})"

    slot_count_sql = (
        f"(quota DIV source_size) * n_blocks + {block_count_sql('quota % source_size')}"
    )
    return (
        targets.selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr("*", f"{block_count_sql('source_size')} AS n_blocks")
        .selectExpr("*", f"if(quota = 0, 0, {slot_count_sql}) AS n_slots")
        .selectExpr(
            "*",
            "sum(n_slots) OVER (ORDER BY rank) - n_slots AS first_ticket",
            "sum(n_slots) OVER () AS all_slots",
        )
    )


def _assign_documents_to_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's documents into blocks, returning one word span per document and block."""
    sort_hash = xxhash64("key", lit(seed))
    n_buckets = ceil(least(col("n_docs") / _ROWS_PER_BUCKET, 8 * sqrt("n_docs")))
    non_empty_docs = documents.where("size > 0").select("key", "rank", "size", "n_docs")
    with_offsets = with_cumulative_offset(
        non_empty_docs,
        "rank",
        pmod(sort_hash, n_buckets),
        [sort_hash, "key"],
        col("size"),
    )
    block_range_sql = (
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    return (
        with_offsets.selectExpr("*", f"explode({block_range_sql}) AS block")
        .selectExpr("*", f"offset - block * {block_words} AS begins")
        .selectExpr(
            *("rank", "block", "key", "size"),
            "greatest(begins, 0) AS at",
            "greatest(-begins, 0) AS first_word",
            f"least(begins + size, {block_words}) - greatest(begins, 0) AS n_words",
        )
    )


def _count_slots_per_shard(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Count the slots per source and shard after pseudorandomly permuting the global slot indices."""
    last_index_sql = f"least(first + {_TICKETS_PER_TASK}, n_slots) - 1"
    slots = (
        sources.where("n_slots > 0")
        .selectExpr(
            "*", f"explode(sequence(0, n_slots - 1, {_TICKETS_PER_TASK})) AS first"
        )
        .transform(_repartition_for_fan_out, "rank", "first")
        .selectExpr("*", f"explode(sequence(first, {last_index_sql})) AS ticket")
    )
    position = permute_index(
        slots.first_ticket + slots.ticket, slots.all_slots, lit(seed)
    )
    permuted_slots = slots.select("rank", position.alias("place"))
    return permuted_slots.groupBy(
        "rank", expr(f"place DIV {shard_blocks}").alias("shard")
    ).count()


def _assign_blocks_to_slots(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each slot, with the source's remaining word quota as ``wanted``."""
    draws = (
        with_cumulative_offset(
            slot_counts,
            "rank",
            expr(f"shard DIV {_ROWS_PER_BUCKET}"),
            ["shard"],
            col("count"),
        )
        .join(sources, "rank")
        .transform(_repartition_for_fan_out, "shard")
        .selectExpr("*", "explode(sequence(offset, offset + count - 1)) AS draw")
        .selectExpr("*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS turn")
    )
    # A source's partial block goes last in each epoch, so the word count before any draw is known.
    n_full_blocks = expr(f"source_size DIV {block_words}")
    permuted_block = permute_index(
        draws.turn, n_full_blocks, xxhash64("rank", "epoch", lit(seed))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("rank", "draw"), "rank", "draw"
    )
    return draws.select(
        *("shard", "rank", "epoch", "draw"),
        when(draws.turn < n_full_blocks, permuted_block)
        .otherwise(draws.turn)
        .alias("block"),
        expr(f"quota - epoch * source_size - turn * {block_words}").alias("wanted"),
    ).withColumn("slot", row_number().over(shard_window) - 1)
