import random
from collections import Counter

from pyspark.sql.functions import inline

from slotbook.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from slotbook.llm.licenses import find_licenses
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_scalable_plan, row_multiset


def test_detected_license_names_match_brute_force(spark):
    fragments = [
        "GNU General",
        "Public_License",
        "license",
        "CC",
        "by",
        "MIT",
        "mİt",
        "apache",
        "é",
    ]
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", "-", ".\n", ""])
            for _ in range(60)
        )
        for _ in range(150)
    ]
    texts += ["cc by " * 2000, "cc", generate_text(1, 100_000) + " MIT License"]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "cc by"),
        (0, "mit license"),
        (0, "mit license"),
    ]
    result_df = find_licenses(documents(spark, rows), LICENSE_NAMES)
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches),
        )
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, *plain.find_license_names(text)) for doc_id, text in rows
    )
    assert_scalable_plan(result_df)


def test_edited_notice_matches_once_and_fragment_does_not_match(spark):
    notice = plain.tokenize_license(
        next(template.text for template in LICENSE_NOTICES if template.label == "mit")
    )
    # Deliberately alter the notice to exercise fuzzy matching.
    with_insertions = [
        *notice[:6],
        "ok",
        *notice[6:12],
        "so",
        *notice[12:18],
        "a",
        *notice[18:],
    ]
    variants = [
        notice,
        with_insertions,
        notice[:9] + notice[10:],
        notice[:12],
        notice[::-1],
    ]
    rows = [
        (i, f"{generate_text(i, 10)} {' '.join(tokens)} {generate_text(-i, 40)}")
        for i, tokens in enumerate(variants)
    ]
    matches_df = find_licenses(documents(spark, rows)).select(
        "doc_id", inline("matches")
    )
    result_df = matches_df.selectExpr(
        "doc_id", "label", "start", "end", "similarity = 1"
    )
    assert row_multiset(result_df) == row_multiset(
        (i, "mit", 10, 10 + len(variants[i]), i == 0) for i in range(3)
    )


def test_every_template_matches_its_own_text(spark):
    templates = LICENSE_NAMES + LICENSE_NOTICES
    rows = [
        (template_id, template.text) for template_id, template in enumerate(templates)
    ]
    matches_df = find_licenses(documents(spark, rows)).select(
        "doc_id", inline("matches")
    )
    assert matches_df.where("doc_id = template AND similarity = 1").count() == len(
        templates
    )


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
