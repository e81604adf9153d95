"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

from slotbook.llm.columns import WORD
from slotbook.llm.license_templates import LICENSE_NAMES

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def expected_removals(rows, window_size):
    docs = [
        (math.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for sort_key, _, text in sorted(docs, key=lambda row: row[0]):
        for offset in range(len(text) - window_size + 1):
            first_seen.setdefault(text[offset : offset + window_size], sort_key)
    expected = Counter()
    for sort_key, doc_id, text in docs:
        mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if first_seen[text[offset : offset + window_size]] < sort_key:
                mask[offset : offset + window_size] = b"\x01" * window_size
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(text)), mask.__getitem__)
            if is_dup
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        expected[
            doc_id,
            len(text),
            spans,
            bytes(b for b, is_dup in zip(text, mask) if not is_dup),
        ] += 1
    return expected


def classes(rows):
    shingles = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        )
    degrees, clusters = Counter(), [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees.update([a, b])
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    ids = [{rows[i][0] for i in members} - {None} for members in clusters]
    return [
        (r[0], min(ids[i], default=None), degrees[i], len(clusters[i]))
        for i, r in enumerate(rows)
    ]


def compute_quality_metrics(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def find_secret_patterns(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) > 23
    ]
    return tuple(
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(spans)
    )


def tokenize_license(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_license_names(text):
    tokens = tokenize_license(text)
    phrases = [(name.label, tokenize_license(name.text)) for name in LICENSE_NAMES]
    matches = [
        (i, label)
        for i in range(len(tokens))
        for label, p in phrases
        if tokens[i : i + len(p)] == p
    ]
    return len(tokens), tuple(matches)
