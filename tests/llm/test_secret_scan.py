"""All credentials in this file are fake test data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, inline

from slotbook.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretScanner,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_scalable_plan, row_multiset, executed_plan, make_df

RANDOM_KEY = "q7Zr2LxV9mKc4TbW8nYd1HsF6gJp"


def test_pattern_detection_matches_brute_force(spark):
    parts = ["Token", "api_key", "ſecret", "=", ": ", '"']
    parts += ["AKIA", "B7" * 4, "0af" * 4, "😀", " ", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    texts += ["token=token: abcdefg", f"é {'ab12' * 6} " * 3000]
    texts += [generate_text(1, 50_000) + " passwd=hunter22"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = find_secrets(documents(spark, rows), SecretScanner(classes=())).collect()
    expected = Counter(
        (doc_id, plain.find_secret_patterns(text or "")) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in result)
        == expected
    )


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_sliding_window_entropy_matches_brute_force(spark, chars):
    def compute_peak_entropy(text):
        windows = (
            text[i : i + chars.window] for i in range(len(text) - chars.window + 1)
        )
        distributions = (
            [n / chars.window for n in Counter(window).values()] for window in windows
        )
        return max(-sum(p * math.log2(p) for p in probs) for probs in distributions)

    rng = random.Random(1)
    texts = [
        "".join(rng.choices(chars.alphabet[-n:], k=chars.window + n - 1))
        for n in range(1, 60)
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    result = dict(df.select("text", peak_entropy(col("text"), chars)).collect())
    assert result == pytest.approx(
        {text: compute_peak_entropy(text) for text in texts}, abs=1e-9
    )


def test_detects_high_entropy_keys_unless_allowlisted(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBeanWithJmx",
        "3f2b8c1e-9a4d-47e6-b05c-d81f6a2e7c93",
        "news/2024/why-a-quick-brown-fox-jumps",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "x1" * 40,
    ]
    rows = list(
        enumerate(
            [f"é {RANDOM_KEY}.", "z" * 500 + RANDOM_KEY + "z" * 500, *non_secrets]
        )
    )
    result = find_secrets(documents(spark, rows)).select("doc_id", inline("spans"))
    assert row_multiset(result) == row_multiset(
        [(0, "entropy_base64", 2, 30), (1, "entropy_base64", 0, 1028)]
    )
    without_allow_list = find_secrets(
        documents(spark, rows), SecretScanner(allow_list=())
    )
    assert without_allow_list.where("size(spans) > 0").count() > 4


def test_redaction_merges_overlapping_spans(spark):
    cases = {
        f"😀 token={'0a1b2c' * 5} and {RANDOM_KEY} end": "😀 [SECRET] and [SECRET] end",
        "AKIA" + "Q7" * 8: "[SECRET]",
        f"secret={'a' * 24}.x.{'b' * 24}.tail!": "[SECRET]!",
    }
    redacted = redact_secrets(documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]))
    assert row_multiset(redacted) == row_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    )


def test_scan_uses_no_python_udf_or_shuffle(spark):
    result = find_secrets(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert_scalable_plan(result)
    assert "Exchange" not in executed_plan(result)
    assert find_secrets(documents(spark, [])).isEmpty()
