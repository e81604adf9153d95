import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotbook.llm.repeats import remove_repeats
from slotbook.llm.suffix_array import lcp_array, suffix_array
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

RUNS = st.lists(
    st.tuples(st.sampled_from(b"\x00ab\xff"), st.integers(1, 14)), max_size=40
)


@settings(max_examples=300)
@given(RUNS, st.integers(1, 3), st.sampled_from([1, 8, 13, 50]))
def test_suffix_array_is_sorted_and_lcp_matches_brute_force(runs, copies, depth):
    text = b"".join(bytes([byte]) * count for byte, count in runs) * copies
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\x00") for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, depth).tolist() == expected_lcp


def collect_removals(spark, rows, *args):
    result = remove_repeats(documents(spark, rows), *args).collect()
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )


@pytest.mark.parametrize("size, block_bytes", [(50, 2**22), (50, 9000), (11, 30_000)])
def test_removals_match_brute_force(spark, size, block_bytes):
    base = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    texts = [
        base,
        base,
        replace_random_words(base, 1, 9),
        replace_random_words(base, 2, 40),
        long_text,
        long_text[70_001:140_000],
    ]
    texts += [
        base[:49],
        base[:50],
        base[100:151],
        base[200:225],
        base[225:250],
        generate_text(3, 40) * 3,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 5000,
        "ab" * 900,
        "ba" * 30,
        "é" * 40,
        "xé" + "é" * 25,
    ]
    texts += [
        f"{generate_text(i, 20)} {base[i : i + 45 + i % 30]} {generate_text(-i, 9)}"
        for i in range(10, 90)
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base),
        (500, EDGE_CASE_ROWS[5][1]),
    ]
    assert collect_removals(spark, rows, size, block_bytes) == plain.expected_removals(
        rows, size
    )


def test_common_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(1, 30)
    rows = [
        (i, f"{generate_text(i, 3, 12)} {passage} {generate_text(-i, 3, 12)}")
        for i in range(2500)
    ]
    assert collect_removals(spark, rows, 50, 40_000) == plain.expected_removals(
        rows, 50
    )


def test_long_periodic_duplicates_do_not_overload_a_shard(spark):
    text = "a" * 3_000_000 + "ever again " * 300_000
    rows = [(doc_id, text) for doc_id in range(3)]
    result = remove_repeats(documents(spark, rows)).selectExpr(
        "size(removed)", "length(kept)"
    )
    assert sorted(result.collect()) == [(0, len(text)), (1, 0), (1, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    assert collect_removals(spark, rows) == plain.expected_removals(rows, 50)
