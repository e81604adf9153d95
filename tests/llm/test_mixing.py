import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from slotbook.llm.columns import WORD
from slotbook.llm.mixing import permute_index, plan_mix, repeating_weights
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_scalable_plan, row_multiset, make_df

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 12 + ["Zed", "é", "mid", "mid", None]
ROWS = [
    *(
        (i, generate_text(i, 1 + i % 37).replace("t ", "t\n"), SOURCES[i % 17])
        for i in range(700)
    ),
    (800, generate_text(1, 6000), "mid"),
    (801, " ", "blank"),
    *((*row, "Odd") for row in EDGE_CASE_ROWS),
]
BLOCK, SHARD = 16, 50


def words(text):
    return re.findall(WORD, text or "")


def expected_targets():
    sizes = Counter()
    for _, text, source in set(ROWS):
        sizes[source] += len(words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: (5, 2, 1)[rank % 3] for rank, name in enumerate(source_names)
    }, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [name for name in weights if scale * weights[name] > 3 * sizes[name]]
        if not over_cap:
            return sizes, capped | {
                name: scale * weight for name, weight in weights.items()
            }
        capped |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def build_mix_plan(docs_df):
    return plan_mix(
        docs_df, repeating_weights(5, 2, 1), block_words=BLOCK, shard_blocks=SHARD
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS, SCHEMA))


def test_permute_index_is_bijective_and_key_dependent(spark):
    sizes_df = make_df(spark, "n long", [(1,), (2,), (7,), (1000,)])
    indexes_df = sizes_df.selectExpr("n", "explode(sequence(0, n - 1)) AS i")
    permuted_columns = (
        permute_index(indexes_df.i, indexes_df.n, lit(key)) for key in (1, 2)
    )
    rows = indexes_df.select("n", "i", *permuted_columns).collect()
    assert {(n, a) for n, _, a, _ in rows} == {(n, i) for n, i, _, _ in rows}
    assert sum(a in (i, b) for _, i, a, b in rows) < 20


def test_each_source_is_sampled_to_its_capped_target(mix):
    sizes, expected = expected_targets()
    usage_df, sampled_counts = mix.usage(), Counter()
    rows = usage_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in set(ROWS))
    for row in rows:
        epochs = row.target / max(row.source_size, 1)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(expected, abs=0.5)
    assert_scalable_plan(usage_df)


def test_shards_contain_contiguous_blocks_from_multiple_sources(mix):
    blocks = defaultdict(list)
    for piece in mix.pieces.join(
        mix.documents.select("key", "source"), "key"
    ).collect():
        blocks[piece.shard, piece.slot, piece.source] += range(
            piece.at, piece.at + piece.n_words
        )
    assert sorted(shard * SHARD + slot for shard, slot, _ in blocks) == list(
        range(len(blocks))
    )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert (
        max(
            Counter(
                key[2] for key, offsets in blocks.items() if len(offsets) != BLOCK
            ).values()
        )
        <= 3
    )
    assert len({source for shard, _, source in blocks if shard == 0}) > 2


def test_plan_is_independent_of_input_order_and_partitioning(spark, mix):
    reordered_mix = build_mix_plan(
        make_df(spark, SCHEMA, reversed(ROWS)).repartition(5)
    )
    assert row_multiset(reordered_mix.pieces) == row_multiset(mix.pieces)


def test_mixed_corpus_contains_sampled_words(spark, mix):
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    sampled = defaultdict(list)
    for p in mix.pieces.orderBy("first_word").collect():
        sampled[p.key.doc_id, p.epoch] += words(texts[p.key.doc_id])[p.first_word :][
            : p.n_words
        ]
    mixed_rows = mix.apply(documents(spark, ROWS, SCHEMA)).collect()
    expected = Counter(
        (doc_id, *doc_words) for (doc_id, _), doc_words in sampled.items()
    )
    assert Counter((row.doc_id, *words(row.text)) for row in mixed_rows) == expected
    for row in mixed_rows:
        assert list(row[3:]) == CONFLICTING_COLUMNS
        assert row.text == texts[row.doc_id] or len(words(row.text)) < len(
            words(texts[row.doc_id])
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_has_zero_usage(spark, rows):
    usage_df = build_mix_plan(documents(spark, rows, SCHEMA)).usage()
    assert row_multiset(usage_df) == row_multiset((1, 0, 0, 0.0, 0, None) for _ in rows)
