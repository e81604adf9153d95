"""Detect credentials in text using regex patterns and entropy thresholds.

All checks are per-row column expressions, so a scan needs no shuffle and no Python UDFs.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    flatten,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slotbook.llm.columns import (
    extract_spans,
    select_id_and_text,
    let,
    null_to_empty,
    running_sums,
    prefix_scan,
)


class SecretPattern(NamedTuple):
    """A regex for a known secret format. ``group`` must match ``min_length`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Flags runs of ``alphabet`` in which any ``window`` has at least ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# About 99% of random window-length strings reach the threshold for their class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.7),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9
    ),
)

# High-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words, identifiers and paths
    r"^[^A-Za-z]*$",  # numbers and dates
    r"^(?!.*(?:[0-9][A-Za-z]|[A-Za-z][0-9]))",  # words and numbers joined by separators
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|12345678",  # documentation placeholders
)


class SecretScanner(NamedTuple):
    """Secret detection rules. The allow-list applies to entropy findings, not pattern matches."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column | str) -> Column:
        """Return the findings as an array of ``kind``, ``start`` and ``end`` structs.

        Offsets are zero-based code points with exclusive ends. Findings are sorted by start, then
        by rule order. Findings of the same kind never overlap.
        """
        text = null_to_empty(text)
        spans_by_kind = [_find_pattern_spans(text, rule) for rule in self.shapes]
        spans_by_kind += [
            _find_high_entropy_spans(text, rule, self.allow_list)
            for rule in self.classes
        ]
        kinds = lit([rule.kind for rule in (*self.shapes, *self.classes)])

        def add_kind_index(spans: Column, kind_idx: Column) -> Column:
            return transform(
                spans,
                lambda s: _named_struct(start=s["start"], kind=kind_idx, end=s["end"]),
            )

        sorted_spans = sort_array(
            flatten(transform(array(*spans_by_kind), add_kind_index))
        )
        return transform(
            sorted_spans,
            lambda s: _named_struct(
                kind=kinds[s["kind"]], start=s["start"], end=s["end"]
            ),
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``SecretScanner.spans``) for every row.

    Null or empty text has no spans. Null and duplicate ids pass through, and empty input yields
    empty output.
    """
    return select_id_and_text(docs).select(
        "doc_id", scanner.spans("text").alias("spans")
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping or adjacent findings.

    Null text, text without findings and all other columns are unchanged.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        ends = array_prepend(prefix_scan(spans["end"], greatest), 0)
        starts = array_append(spans["start"], length(text))
        gaps = F.filter(
            zip_with(
                ends, starts, lambda end, start: _named_struct(start=end, end=start)
            ),
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        return array_join(extract_spans(split(text, ""), gaps), marker)

    redacted = let(
        scanner.spans(text),
        lambda s: when(size(s) > 0, redact_spans(s)).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over the candidate's windows.

    For character counts c and window size w, the entropy is log2(w) - sum(c log2 c) / w. Sliding
    the window changes two counts, so each step only updates two terms of the sum.
    """

    def xlogx(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        increase = xlogx(counts[entering] + 1) - xlogx(counts[entering])
        decrease = xlogx(counts[leaving]) - xlogx(counts[leaving] - 1)
        total = state["mass"] + increase - decrease
        next_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        min_total = when(leaving == 0, total).otherwise(least(total, state["least"]))
        next_state = _named_struct(counts=next_counts, mass=total, least=min_total)
        return when(entering == leaving, state).otherwise(next_state)

    def build_steps(codes: Column) -> Column:
        padded = concat(array_repeat(lit(0), char_class.window), codes)
        leaving = F.slice(padded, 1, size(codes))
        return zip_with(
            codes, leaving, lambda new, old: _named_struct(entering=new, leaving=old)
        )

    # The initial window is filled with code 0, which represents padding.
    codes = transform(
        split(candidate, ""), lambda c: position(c, lit(char_class.alphabet))
    )
    initial_counts = array_prepend(
        array_repeat(lit(0), len(char_class.alphabet)), char_class.window
    )
    max_total = xlogx(lit(char_class.window))
    initial_state = _named_struct(
        counts=initial_counts, mass=max_total, least=max_total
    )
    return (
        max_total
        - aggregate(let(codes, build_steps), initial_state, slide_window)["least"]
    ) / char_class.window


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, rule.pattern, rule.group)) >= rule.min_length
        )

    return _find_match_spans(text, rule.pattern, meets_min_length)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_likely_secret(candidate: Column) -> Column:
        is_allowed = candidate.rlike(
            "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
        )
        return ~is_allowed & (
            peak_entropy(candidate, char_class) >= char_class.min_bits
        )

    escaped_alphabet = "".join(
        char if char.isalnum() else f"\\{char}" for char in char_class.alphabet
    )
    return _find_match_spans(
        text, f"[{escaped_alphabet}]{{{char_class.window},}}", is_likely_secret
    )


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches that satisfy ``predicate``.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        return zip_with(
            matches,
            ends,
            lambda match, end: when(
                predicate(match), _named_struct(start=end - length(match), end=end)
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    spans = let(
        matches, lambda arr: when(size(arr) > 0, to_spans(arr)).otherwise(array())
    )
    return F.filter(spans, lambda span: span.isNotNull())
