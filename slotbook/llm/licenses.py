"""Detect license notices by diagonal voting.

When the n-gram at word i of a document matches the n-gram at word j of a template, it votes for
the template starting at word i - j, the *diagonal*. A real notice gets many votes on one diagonal,
or on a few nearby ones if words were inserted or deleted. Only these candidate spans are compared
with the template.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from slotbook.llm.columns import select_id_and_text, row_key
from slotbook.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from slotbook.operators.frames import small_frame
from slotbook.operators.joins import broadcast_if_small
from slotbook.scratch import materialize

# List each character: Java regexes use a lookup table for these, but test ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_NGRAM_SCHEMA = (
    "template int, length int, drift int, min_votes double, at int, words array<string>"
)
_MAX_DRIFT = 4
_MIN_VOTE_SHARE = 0.25


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    k: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and verified license ``matches`` in text order.

    Each match has the ``template`` index and ``label``, 0-based ``start`` and exclusive ``end``
    word offsets, and ``similarity`` (1 minus the normalized Levenshtein distance). Words are runs
    of ASCII alphanumerics and non-ASCII characters, and only A to Z are case-insensitive. Voting
    uses ``k``-grams; a template shorter than ``k`` words is a single n-gram.

    A null text has no words and no matches. Each input row produces one output row, even if its
    id is null or duplicated. Empty input produces empty output.
    """
    template_tokens = [_tokenize_template(template) for template in templates]
    keyed = select_id_and_text(docs).select(row_key("text").alias("key"), "text")
    votes = _count_diagonal_votes(
        keyed,
        _build_template_ngrams(docs.sparkSession, templates, k),
        template_tokens,
        k,
    )
    candidates = materialize(_merge_diagonals(votes), "license-candidates")

    span = struct("start", "template", "end")
    spans_by_doc = candidates.groupBy("key").agg(
        sort_array(collect_set(span)).alias("places")
    )
    joined = keyed.join(
        broadcast_if_small(spans_by_doc, candidates.count()), "key", "left"
    )
    tokenized = joined.select(
        "key.doc_id", "places", _split_words(col("text")).alias("words")
    )
    return tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _verify_matches(coalesce("places", array()), tokenized.words, templates).alias(
            "matches"
        ),
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _fold_case(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Build a lookup table of template n-grams by hash. Exact-match templates allow no drift."""
    records = []
    for template_id, template in enumerate(templates):
        words, is_exact = _tokenize_template(template), template.min_similarity >= 1
        starts = range(max(len(words) - k, 0) + 1)
        metadata = {
            "template": template_id,
            "length": len(words),
            "drift": 0 if is_exact else _MAX_DRIFT,
            "min_votes": len(starts) * (1 if is_exact else _MIN_VOTE_SHARE),
        }
        records += [
            {**metadata, "at": start, "words": words[start : start + k]}
            for start in starts
        ]
    ngrams = small_frame(spark, records, StructType.fromDDL(_NGRAM_SCHEMA))
    return broadcast_if_small(
        ngrams.withColumn("gram", xxhash64("words")), len(records)
    )


def _count_diagonal_votes(
    docs: DataFrame,
    template_ngrams: DataFrame,
    template_tokens: Sequence[list[str]],
    k: int,
) -> DataFrame:
    """Count the votes per diagonal. Only the few matching n-grams are shuffled, not the texts."""
    tokenized = docs.select("key", _split_words(_fold_case(docs.text)).alias("words"))
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"word{i}") for i in range(k)
    )
    doc_ngrams = tokenized.select(
        "key", posexplode(arrays_zip(*shifted)).alias("position", "window")
    )
    # xxhash64 gives the same result for an array as for its elements passed as separate arguments.
    hashes = (
        xxhash64(*(f"window.word{i}" for i in range(size)))
        for size in sorted({min(len(words), k) for words in template_tokens})
    )
    return (
        doc_ngrams.select("key", "position", explode(array(*hashes)).alias("gram"))
        .join(template_ngrams, "gram")
        .withColumn("diagonal", col("position") - col("at"))
        .groupBy("key", "template", "length", "drift", "min_votes", "diagonal")
        .agg(
            count("*").alias("votes"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return the span of each band with enough total votes."""
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    return (
        votes.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy("key", "template", "length", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            expr("greatest(min_by(diagonal, (first, diagonal)), 0)").alias("start"),
            expr("max_by(diagonal, (last, diagonal)) + length").alias("end"),
        )
        .where("votes >= min_votes AND start < end")
        .select("key", "template", "start", "end")
    )


def _verify_matches(
    spans: Column, words: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    labels = lit([template.label for template in templates])
    template_texts = lit(
        [" ".join(_tokenize_template(template)) for template in templates]
    )
    thresholds = lit([float(template.min_similarity) for template in templates])

    def score_span(span: Column) -> Column:
        template_id = span["template"]
        start = span["start"]
        end = least(span["end"], F.size(words))
        span_text = _fold_case(array_join(F.slice(words, start + 1, end - start), " "))
        max_length = greatest(length(span_text), length(template_texts[template_id]))
        return struct(
            *(template_id.alias("template"), labels[template_id].alias("label")),
            *(start.alias("start"), end.alias("end")),
            (
                1 - levenshtein(span_text, template_texts[template_id]) / max_length
            ).alias("similarity"),
        )

    matches = transform(spans, score_span)
    return F.filter(
        matches, lambda match: match["similarity"] >= thresholds[match["template"]]
    )
