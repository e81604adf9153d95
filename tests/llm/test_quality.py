import numpy as np

from slotbook.llm import quality
from slotbook.llm.quality import Profile, Rule, evaluate_quality
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset

QUALITY_METRICS = (
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)

LINES = [generate_text(seed, 12) for seed in range(10)]
WORDS = generate_text(99, 100).split()

# Each text is deliberately constructed to fail the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": generate_text(1, 30) + " " + generate_text(1, 30),
    "repeated_lines": "\nread more\n".join(LINES),
    "one_word_dominates": " cheap ".join(WORDS),
    "short_words": " ".join(word[:2] for word in WORDS),
    "long_words": " ".join(word * 4 for word in WORDS),
    "symbols": "## ".join(WORDS),
    "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "bullet_lines": "".join(f"- {line}\n" for line in LINES),
    "teaser_lines": "…\n".join(LINES),
}


def test_metrics_match_brute_force(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b",
        "a b",
        "x\n \n \nx\r\nx\n",
        generate_text(1, 300_000, 90),
    ]
    texts += [generate_text(seed, seed, 3) for seed in range(30)] + [
        "a\x00 b c a b c a\x00\x00 b c"
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = evaluate_quality(documents(spark, rows), report=QUALITY_METRICS).drop(
        "kept", "rejected_by"
    )
    assert row_multiset(result_df) == row_multiset(
        (doc_id, *plain.compute_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_rules_reject_violations_and_keep_clean_text(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in quality.RULES]
    rows = list(
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), None, "\n".join(LINES), generate_text(1, 50)]
        )
    )
    results = evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.rejected_by for row in results] == [
        *LOW_QUALITY_TEXTS,
        "too_short",
        None,
        None,
    ]
    assert [row.kept for row in results] == [False] * (len(LOW_QUALITY_TEXTS) + 1) + [
        True,
        True,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rejected = np.array([[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 0, 0]], bool)
    profile = Profile(
        np.array([2.0, 1.0, 50.0, 1.0]), rejected, np.array([40, 50, 5, 5])
    )
    assert profile.best_order() == [1, 3, 2, 0]


def test_cheap_rule_short_circuits_expensive_rule(spark):
    def expensive_check(texts):
        sum(range(2_000_000))
        return texts[quality.n_words] < 20

    rules = [
        Rule("costly", expensive_check),
        Rule("cheap", lambda texts: texts[quality.n_words] < 10),
    ]
    result_df = evaluate_quality(
        documents(spark, [(n, generate_text(n, n)) for n in range(30)]), rules
    )
    assert row_multiset(result_df.select("rejected_by")) == {
        ("cheap",): 10,
        ("costly",): 10,
        (None,): 10,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), report=QUALITY_METRICS).isEmpty()
