from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotbook.llm.packing import TOKEN_DTYPE, pack_by_powers_of_two, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

ROWS = [
    *((i, generate_text(i, 7 * i)) for i in range(40)),
    (50, generate_text(50, 30_000)),
    (51, "It's  ΟΔΟΣ é ́x <|endoftext|>a 'll\x1c\x85b c 12,5!!   "),
    (52, "x" * 5000),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_splits_documents_into_power_of_two_chunks(spark, name, by_word):
    path = tokenizer_file(name)
    chunks = pack_by_powers_of_two(
        documents(spark, ROWS), path, 1, 256, 512, by_word
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(256, 2 ** ((len(token_ids) - start).bit_length() - 1))
            token_bytes = np.array(
                token_ids[start : start + length], TOKEN_DTYPE
            ).tobytes()
            expected[doc_id, start, length, len(token_ids), token_bytes] += 1
            start += length
    assert Counter((*chunk[:4], bytes(chunk.tokens)) for chunk in chunks) == expected

    buckets = defaultdict(list)
    for chunk in chunks:
        buckets[chunk.length].append(chunk.bucket_index)
        assert chunk.batch == chunk.bucket_index * chunk.length // 512
    assert all(
        sorted(indexes) == list(range(len(indexes))) for indexes in buckets.values()
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    path = tokenizer_file("word_bpe_49k.json")
    assert pack_by_powers_of_two(documents(spark, []), path, 1).isEmpty()
    with pytest.raises(ValueError):
        pack_by_powers_of_two(documents(spark, []), path, 1, max_length=1000)
