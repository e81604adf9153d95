"""Text quality rules, applied as a cascade that short-circuits at a text's first rejection.

Rule order affects the cost but not which texts are kept. Each rule is therefore profiled on a
sample, and the rules with the most rejections per second run first. The default thresholds largely
follow Rae et al., "Scaling Language Models" (2021), without the English-specific rules.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, isnull

from slotbook.llm.arrays import (
    group_sums,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    find_runs,
    splitmix64_mix,
)
from slotbook.llm.columns import select_id_and_text
from slotbook.llm.texts import (
    NOT_WHITE_SPACE,
    Tokens,
    byte_lookup_table,
    ngram_hashes,
    raw_bytes,
    split_tokens,
    text_batches,
)

_UTF8_START_BYTES = ~byte_lookup_table(bytes(range(0x80, 0xC0)))
_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_REPEAT_WINDOW = 3


class Texts:
    """A batch of texts. ``texts[measure]`` computes a measure for each text and caches it."""

    def __init__(self, values: pa.Array, cache: dict | None = None):
        self.values = values
        self._known = cache or {}

    def __getitem__(self, measure: "Measure") -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self)
        return self._known[measure]

    def only(self, mask: np.ndarray) -> "Texts":
        """Return the texts selected by ``mask``, keeping their cached measures."""
        cache = {measure: values[mask] for measure, values in self._known.items()}
        return Texts(self.values.filter(mask), cache)

    @cached_property
    def words(self) -> Tokens:
        return split_tokens(self.values)

    @cached_property
    def lines(self) -> tuple[pa.Array, np.ndarray]:
        """The non-blank lines and the index of the text that each belongs to."""
        line_lists = pc.split_pattern(self.values, "\n")
        non_blank = pc.match_substring_regex(line_lists.flatten(), r"[^ \t-\r]")
        text_indices = pc.list_parent_indices(line_lists).filter(non_blank).to_numpy()
        return line_lists.flatten().filter(non_blank), text_indices

    def count_bytes(self, lookup_table: np.ndarray) -> np.ndarray:
        data, offsets = raw_bytes(self.values)
        return group_sums(lookup_table.take(data), offsets)

    def count_lines(self, pattern: str) -> np.ndarray:
        lines, text_indices = self.lines
        is_match = pc.match_substring_regex(lines, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.bincount(text_indices[is_match], minlength=len(self.values))


Measure = Callable[[Texts], np.ndarray]


def n_words(texts: Texts) -> np.ndarray:
    """Count words, delimited by ASCII whitespace."""
    return texts.words.counts


def word_chars(texts: Texts) -> np.ndarray:
    """Count the Unicode code points in words."""
    return texts.count_bytes(NOT_WHITE_SPACE & _UTF8_START_BYTES)


def n_symbols(texts: Texts) -> np.ndarray:
    """Count characters that are typical of markup and spam."""
    return texts.count_bytes(_SYMBOLS)


def n_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines."""
    return np.bincount(texts.lines[1], minlength=len(texts.values))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines, text_indices = texts.lines
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    return texts[n_lines] - np.bincount(
        distinct_keys >> 32, minlength=len(texts.values)
    )


def _count_occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the frequency of each hash within its own text."""
    keys = hashes ^ np.repeat(splitmix64_mix(np.arange(len(counts))), counts)
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    frequencies = np.empty(len(keys), np.int64)
    frequencies[order] = np.repeat(run_lengths, run_lengths)
    return frequencies


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count words covered by a word trigram that repeats in the text, compared by 64-bit hash."""
    hashes, counts = ngram_hashes(texts.words, _REPEAT_WINDOW)
    offsets = counts_to_offsets(texts.words.counts)
    repeat_starts = ranges(offsets[:-1], counts)[_count_occurrences(hashes, counts) > 1]
    covered = np.zeros(offsets[-1], bool)
    for shift in range(_REPEAT_WINDOW):
        covered[repeat_starts + shift] = True
    return group_sums(covered, offsets)


def top_word_count(texts: Texts) -> np.ndarray:
    """Count occurrences of each text's most frequent word."""
    max_frequencies = np.zeros(len(texts.values), np.int64)
    counts = texts.words.counts
    np.maximum.at(
        max_frequencies,
        counts_to_group_ids(counts),
        _count_occurrences(texts.words.hashes(), counts),
    )
    return max_frequencies


def _count_words(texts: Texts, predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    word_lists = pc.ascii_split_whitespace(texts.values)
    is_match = predicate(word_lists.flatten()).to_numpy(zero_copy_only=False)
    return group_sums(is_match, word_lists.offsets.to_numpy())


def n_shouted_words(texts: Texts) -> np.ndarray:
    """Count words whose letters are all uppercase."""
    return _count_words(texts, lambda words: pc.utf8_is_upper(words))


def n_lettered_words(texts: Texts) -> np.ndarray:
    """Count words that contain at least one Unicode letter."""
    return _count_words(texts, lambda words: pc.match_substring_regex(words, r"\pL"))


class Rule(NamedTuple):
    """A named predicate that returns a mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


MIN_WORDS = 50

RULES = (
    Rule("too_short", lambda t: t[n_words] < MIN_WORDS),
    Rule("repeated_phrases", lambda t: t[n_repeat_words] > 0.5 * t[n_words]),
    Rule("repeated_lines", lambda t: t[n_dup_lines] > 0.3 * t[n_lines]),
    Rule("one_word_dominates", lambda t: t[top_word_count] > 0.3 * t[n_words]),
    Rule("short_words", lambda t: t[word_chars] < 3 * t[n_words]),
    Rule("long_words", lambda t: t[word_chars] > 10 * t[n_words]),
    Rule("symbols", lambda t: t[n_symbols] > 0.1 * t[n_words]),
    Rule("few_letters", lambda t: t[n_lettered_words] < 0.8 * t[n_words]),
    Rule("shouting", lambda t: t[n_shouted_words] > 0.5 * t[n_words]),
    Rule("bullet_lines", lambda t: t.count_lines(r"^\s*[-*•]\s") > 0.9 * t[n_lines]),
    Rule("teaser_lines", lambda t: t.count_lines(r"(\.\.\.|…)\s*$") > 0.3 * t[n_lines]),
)


class Profile(NamedTuple):
    """Rule statistics from a sample: CPU ``seconds`` per rule, ``rejected[case, rule]`` for each
    observed combination of rule outcomes, and the number of ``texts`` per combination.
    """

    seconds: np.ndarray
    rejected: np.ndarray
    texts: np.ndarray

    def best_order(self) -> list[int]:
        """Order rules greedily by rejections per second among texts that pass the earlier rules."""
        passing_counts = self.texts
        remaining_rules = list(range(len(self.seconds)))
        order = []
        while remaining_rules:
            rejections_per_second = (
                passing_counts @ self.rejected / np.maximum(self.seconds, 1e-9)
            )
            order.append(
                max(
                    remaining_rules,
                    key=lambda i: (rejections_per_second[i], -self.seconds[i]),
                )
            )
            remaining_rules.remove(order[-1])
            passing_counts = passing_counts * ~self.rejected[:, order[-1]]
        return order


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure], sample_size: int
) -> Profile:
    """Profile each rule on about ``sample_size`` texts. Timings exclude measures in ``report``."""
    sample = select_id_and_text(docs).sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    profiled = sample.mapInArrow(
        partial(_try_rules, rules, report),
        "rejected array<boolean>, seconds array<double>",
    )
    seconds = array(*(F.sum(profiled.seconds[i]) for i in range(len(rules))))
    outcome_stats = profiled.groupBy("rejected").agg(
        seconds.alias("seconds"), count("*").alias("texts")
    )
    rows = outcome_stats.collect()
    return Profile(
        np.array([row.seconds for row in rows]).reshape(-1, len(rules)).sum(axis=0),
        np.array([row.rejected for row in rows], bool).reshape(-1, len(rules)),
        np.array([row.texts for row in rows]),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 5_000,
) -> DataFrame:
    """Return ``doc_id``, the measures in ``report``, ``kept`` and ``rejected_by`` for each row.

    ``rejected_by`` is the first rule that rejected the text. If several rules would reject it, the
    value depends on profiled timings and may vary between runs; nothing else depends on the sample.

    A null text is treated as empty: its measures are 0 and it is rejected as too short. Each row is
    evaluated independently, even if its id is null or duplicated. Empty input produces an empty
    result.
    """
    order = profile_rules(docs, rules, report, sample_size).best_order()
    columns = ["doc_id", *(measure.__name__ for measure in report)]
    evaluated = select_id_and_text(docs).mapInArrow(
        partial(_run_cascade, [rules[i] for i in order], report),
        "".join(f"{name} long, " for name in columns) + "rejected_by string",
    )
    return evaluated.select(
        *columns, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def _try_rules(
    rules: Sequence[Rule], report: Sequence[Measure], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        texts = Texts(batch["text"])
        report_cache = {measure: texts[measure] for measure in report}
        rejection_masks, seconds = [], []
        for rule in rules:
            start_time = time.process_time()
            rejection_masks.append(
                rule.rejects(Texts(batch["text"], dict(report_cache)))
            )
            seconds.append((time.process_time() - start_time) / len(batch))
        yield pa.record_batch(
            {
                "rejected": np.transpose(rejection_masks).tolist(),
                "seconds": [seconds] * len(batch),
            }
        )


def _run_cascade(
    rules: Sequence[Rule], report: Sequence[Measure], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        texts, passing_indices = Texts(batch["text"]), np.arange(len(batch))
        report_columns = {measure.__name__: texts[measure] for measure in report}
        rejected_by = np.full(len(batch), None)
        for rule in rules:
            if len(passing_indices) and (rejected := rule.rejects(texts)).any():
                rejected_by[passing_indices[rejected]] = rule.name
                texts, passing_indices = (
                    texts.only(~rejected),
                    passing_indices[~rejected],
                )
        reasons = pa.array(rejected_by, pa.string())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **report_columns, "rejected_by": reasons}
        )
