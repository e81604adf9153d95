import pytest

from slotbook.llm.jaccard import (
    Banding,
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import row_multiset


def corpus():
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    words = generate_text(3, 400).split()
    texts = [
        base_text,
        base_text,
        base_text.upper(),
        long_text,
        replace_random_words(long_text, 1, 200),
    ]
    texts += [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(70)]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [" ".join(words[-n:]) for n in (24, 20, 19)]
    texts += [generate_text(seed, 60) for seed in range(10, 40)]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
        (0, "another text under a used id"),
    ]


def test_banding_uses_fewest_bands_that_meet_target_recall():
    banding = choose_banding(0.8, 0.9999)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    assert banding.recall(0.2) < 0.01
    assert choose_banding(0.5, 0.9999).rows < banding.rows
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.9999, max_hashes=8)


@pytest.mark.parametrize("tile_nodes", [1024, 16])
def test_degrees_and_clusters_match_brute_force(spark, tile_nodes):
    result_df = jaccard_join(documents(spark, corpus()), tile_nodes=tile_nodes)
    assert row_multiset(result_df) == row_multiset(plain.classes(corpus()))


def test_deduplication_keeps_lowest_id_per_cluster_with_all_columns(spark):
    rows = corpus()
    deduped_df = drop_near_duplicates(documents(spark, rows))
    expected = {
        row
        for row, (doc_id, min_id, *_) in zip(rows, plain.classes(rows))
        if doc_id == min_id
    }
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert row_multiset(deduped_df) == row_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
