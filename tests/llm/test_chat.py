"""All chat turns in this file are synthetic test data."""

import random
from hashlib import sha256

from pyspark.sql.functions import array_join, lit

from slotbook.llm.chat import ChatTemplate, format_reply_trees
from slotbook.llm.queries import chat_round_trip
from tests.llm.corpus import generate_text
from tests.support import assert_scalable_plan, row_multiset, make_df

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_top_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for tree_id in [None, *range(12)]:
        parents = [None] + [rng.randrange(max(i - 3, 0), i) for i in range(1, 25)]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, i, parent, "user", str(i), scores[i])
            for i, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[i] for i in p) / len(p), -len(p), p[-1]))
        expected += [
            (tree_id, rank, " ".join(map(str, p)))
            for rank, p in enumerate(paths[:3], 1)
        ]
    result_df = format_reply_trees(make_df(spark, MESSAGES_SCHEMA, rows), branches=3)
    branch_text = array_join(ChatTemplate().read_turns("formatted")["text"], " ")
    assert row_multiset(
        result_df.select("tree_id", "rank", branch_text)
    ) == row_multiset(expected)
    assert_scalable_plan(result_df)


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "assistant", "worse", 1.0),
        *[(1, 2, 1, "assistant", "a</s>", 2.0)] * 2,
        (1, None, 2, "user", "no id", 9.0),
        *(
            (1, msg_id, parent_id, "user", "cycle", 9.0)
            for msg_id, parent_id in [(5, 6), (6, 5), (7, 6), (8, 8)]
        ),
    ]
    messages_df = make_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {"node": lit(0), "leaf": lit(0)}
    )
    (branch,) = format_reply_trees(messages_df, branches=9).collect()
    assert branch.formatted == r"<s><|text|></s><s>assistant<|text|>a<\/s></s>"
    assert [branch.formatted[start:end] for start, end in branch.loss_spans] == [
        r"a<\/s>"
    ]
    assert (branch.leaf_id, branch.score) == (2, 2.0)


def test_round_trip_preserves_arbitrary_conversations(spark):
    fragments = "<s> </s> <|text|> [INST] <<SYS>> \\ < /s> s> \n $1 😀".split(" ")
    rng = random.Random(0)

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        i: [(t, rng.choice(["assistant", make_text()]), make_text()) for t in range(5)]
        for i in range(30)
    }
    conversations[None] = [
        (-2000, "user", None),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, None, ""),
    ]
    conversations[None] += [
        (5000, "assistant", "twice"),
        (5000, "assistant", "twice"),
        (None, "user", "z"),
    ]
    conversations[99] = [(t, "assistant", generate_text(t, 3000)) for t in range(17)]
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        ).encode()
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = sha256(transcript).hexdigest(), sha256(loss_text.encode()).hexdigest()
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    result_df = chat_round_trip(
        make_df(spark, TURNS_SCHEMA, rows).withColumn("offset", lit(1))
    )
    assert row_multiset(result_df.drop("formatted_chars")) == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
