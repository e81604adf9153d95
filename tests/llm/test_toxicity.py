import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from slotbook.llm import toxicity
from slotbook.llm.block_max import BlockMaxIndex, SparseRows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import row_multiset, make_df

# Made-up words that stand in for real insults.
INSULTS = ["blorg", "zibbet", "quux", "wumpf", "glupz"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    return generate_text(doc_id, 80) + "".join(
        f" «{insult.title()}»!" for insult in insults
    )


ROWS = [
    *((i, make_document_text(i)) for i in range(400)),
    *EDGE_CASE_ROWS,
    (7000, generate_text(0, 50_000) + " blorg"),
]
TOXIC_DOC_IDS = {*range(0, 400, 5), 7000}


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i in TOXIC_DOC_IDS)) for i in range(250)]
    labels += [(0, 1), (300, None), (None, 1), (9001, 0)]
    return toxicity.fit(
        documents(spark, ROWS), make_df(spark, LABELS_SCHEMA, labels), k=5
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.08) / 8
    index = BlockMaxIndex(
        SparseRows(len(dense), *np.nonzero(dense), dense[dense > 0]), 40
    )
    for query in dense[:60]:
        products = dense @ query
        top_k = [
            row for row in np.argsort(-products, kind="stable")[:k] if products[row] > 0
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert rows.tolist() == top_k and scores.tolist() == products[top_k].tolist()


def test_scores_unlabelled_and_edge_case_texts_correctly(spark, model):
    scored = toxicity.score_toxicity(documents(spark, ROWS), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in scored:
        assert (
            0.9 < row.score <= 1
            if row.doc_id in TOXIC_DOC_IDS
            else 0 <= row.score < 0.1
        )


def test_evidence_lists_nearest_examples_by_tf_idf_cosine_similarity(spark, model):
    counts = {
        i: Counter(re.findall("|".join(INSULTS), (text or "").lower()))
        for i, text in ROWS
    }
    doc_freqs = Counter(term for terms in counts.values() for term in terms)

    def compute_tf_idf(doc_id):
        idf = {
            term: 1 + math.log((1 + len(ROWS)) / (1 + n))
            for term, n in doc_freqs.items()
        }
        tf = counts[doc_id]
        weights = np.array([tf[t] and (1 + math.log(tf[t])) * idf[t] for t in INSULTS])
        return weights / np.linalg.norm(weights)

    (row,) = toxicity.score_toxicity(documents(spark, [ROWS[395]]), model).collect()
    cosines = {i: compute_tf_idf(i) @ compute_tf_idf(395) for i in range(0, 250, 5)}
    similarities = [example.similarity for example in row.evidence]
    assert similarities == pytest.approx(sorted(cosines.values(), reverse=True)[:5])
    assert similarities == pytest.approx(
        [cosines[example.doc_id] for example in row.evidence]
    )


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    filtered = toxicity.drop_toxic(documents(spark, ROWS), model)
    assert row_multiset(filtered) == row_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in ROWS if row[0] not in TOXIC_DOC_IDS
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    rows = [
        *ROWS[:250],
        *(
            (1000 + 5 * i, replace_random_words(make_document_text(5), i, 1))
            for i in range(100)
        ),
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i, _ in rows])
    fitted = toxicity.fit(documents(spark, rows), labels, max_examples=300)
    assert len(fitted.example_ids) <= 300 and len(fitted.vocabulary) < 2 * len(INSULTS)


@pytest.mark.parametrize(
    "rows, labels", [([], []), (EDGE_CASE_ROWS, [(9004, 0), (9002, 0)])]
)
def test_model_fitted_without_toxic_examples_flags_nothing(spark, rows, labels):
    docs = documents(spark, rows)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score <= 0.5 for row in scored.collect()] == [True] * len(rows)
