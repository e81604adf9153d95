"""Report queries that run each operator with standard settings on a folder of Parquet tables.

Large outputs such as texts and tokens are reduced to counts and digests, which can be used to
compare two runs or two copies of a corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from slotbook.llm import (
    chat,
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    secret_scan,
    toxicity,
)
from slotbook.llm.license_templates import LICENSE_NAMES

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").where(~is_held_out())


def pack_words(docs: DataFrame) -> DataFrame:
    """Pack sequences of up to 2,048 tokens using the word-level tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_path = packing.tokenizer_file("word_bpe_49k.json")
    return packing.pack_by_powers_of_two(
        docs, tokenizer_path, END_OF_DOCUMENT, word_by_word=True
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting examples."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.jaccard_join(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's packed position. A chunk fills a whole sequence, so its offset is 0."""
    return pack_words(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "start",
            "length",
            crc32("tokens").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", lit(0).cast("long").alias("offset"), "bucket_index", "batch"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures, a too-short-or-repetitive flag, and ``kept``."""
    measures = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    evaluated = quality.evaluate_quality(
        read_table(spark, folder, "documents"), report=measures
    )
    return evaluated.selectExpr(
        "* EXCEPT (kept, rejected_by)",
        f"n_words < {quality.MIN_WORDS} OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of known-pattern matches."""
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_mix(docs, mixing.repeating_weights(*SOURCE_WEIGHTS)).usage()


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, then parse their turns and loss text back from the output alone."""
    template = chat.ChatTemplate()
    formatted = chat.format_reply_trees(chat.turns_to_messages(conversations), template)
    parsed = formatted.select(
        col("tree_id").alias("conv_id"),
        template.read_turns("formatted").alias("turns"),
        template.read_loss_text("formatted", col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return positions of common license names, all labels and the top similarity per document."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    findings = licenses.find_licenses(read_table(spark, folder, "documents"))
    return findings.withColumn(
        "named", F.filter("matches", lambda m: m.template < len(LICENSE_NAMES))
    ).select(
        *("doc_id", "n_words", size("named").cast("long").alias("n_base")),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each row whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), k=20
    )
