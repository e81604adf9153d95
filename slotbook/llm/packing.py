"""Packing by power-of-two decomposition, after Pouransari et al., "Dataset Decomposition" (2024).

Each document is split according to the binary representation of its token count. Every chunk is
a separate sequence, so there is no padding and no sequence crosses a document boundary. Sequences
are bucketed by length, and a training batch has the same token count whichever bucket it uses.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, spark_partition_id
from tokenizers import Tokenizer

from slotbook.llm.arrays import to_binary_array, counts_to_offsets, counts_to_group_ids
from slotbook.llm.columns import select_id_and_text, with_cumulative_offset
from slotbook.llm.texts import raw_bytes, text_batches
from slotbook.operators.joins import broadcast_if_small
from slotbook.scratch import materialize

TOKEN_DTYPE = np.dtype("<u4")

_SEQUENCE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, tokens binary, rank long"
)
_BATCH_BYTES = 2**22
_WORD_CACHE_SIZE = 2**20
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_by_powers_of_two(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into sequences of power-of-two lengths.

    Returns one row per sequence with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``tokens`` (little-endian 32-bit ids), a unique ``sequence_id``,
    ``bucket_index`` (consecutive index within its length bucket, in input order) and ``batch``
    (which splits the bucket into batches of ``batch_tokens`` tokens). Within a document, longer
    sequences come first. Only counts per partition and length are shuffled, never the tokens.

    Set ``word_by_word`` if the tokenizer drops whitespace and encodes each word independently.
    The ids are the same, but each distinct word is encoded once, which is several times faster.
    The tokenizer file only needs to be readable on the driver.

    A null or empty text produces the single token ``end_id``. Each row is a separate document,
    even if its id is null or duplicated. Empty input produces an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    # Python workers reuse broadcast values across tasks, so the word cache persists too.
    encoder = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), {} if word_by_word else None)
    )
    split_docs = select_id_and_text(docs).mapInArrow(
        partial(_split_into_sequences, encoder, end_id, max_length), _SEQUENCE_SCHEMA
    )
    sequences = materialize(
        split_docs.withColumn("part", spark_partition_id()), "pieces", "zstd"
    )

    counts = sequences.groupBy("length", "part").count()
    bucket_offsets = with_cumulative_offset(
        counts, "length", expr("part DIV 4096"), ["part"], col("count")
    )
    bucket_offsets = materialize(bucket_offsets.drop("count"), "bucket-offsets")
    bucket_index = col("offset") + col("rank")
    return sequences.join(
        broadcast_if_small(bucket_offsets), ["length", "part"]
    ).select(
        *("doc_id", "start", "length", "doc_tokens", "tokens"),
        (bucket_index * max_length.bit_length() + bit_count(col("length") - 1)).alias(
            "sequence_id"
        ),
        bucket_index.alias("bucket_index"),
        expr(f"(offset + rank) * length DIV {batch_tokens}").alias("batch"),
    )


def _split_into_sequences(
    encoder: Broadcast, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sequences, each with its ``rank`` among those of the same length."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    next_rank = np.zeros(len(bucket_lengths), np.int64)
    for batch in text_batches(batches, _BATCH_BYTES):
        token_ids, offsets = _encode(*encoder.value, batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        bucket_counts = doc_lengths[:, None] // bucket_lengths
        bucket_counts[:, 1:] %= 2
        doc_indices, bucket_ids = np.divmod(
            counts_to_group_ids(bucket_counts.ravel()), len(bucket_lengths)
        )
        lengths = bucket_lengths[bucket_ids]
        ranks = np.empty_like(bucket_ids)
        for bucket_id, count in enumerate(bucket_counts.sum(axis=0)):
            ranks[bucket_ids == bucket_id] = next_rank[bucket_id] + np.arange(count)
            next_rank[bucket_id] += count
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": counts_to_offsets(lengths)[:-1]
                - counts_to_offsets(doc_lengths)[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "tokens": to_binary_array(token_ids, lengths * TOKEN_DTYPE.itemsize),
                "rank": ranks,
            }
        )


def _encode(
    tokenizer: Tokenizer, word_cache: dict[str, bytes] | None, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    if word_cache is None:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        token_ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(token_ids), counts_to_offsets(
            [len(ids) for ids in token_ids]
        )
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    encoded = _encode_words(
        tokenizer, word_cache, words.dictionary.to_numpy(False).tolist()
    )
    data, offsets = raw_bytes(pa.array(encoded, pa.large_binary()).take(words.indices))
    return (
        data.view(TOKEN_DTYPE),
        offsets[word_lists.offsets.to_numpy()] // TOKEN_DTYPE.itemsize,
    )


def _encode_words(
    tokenizer: Tokenizer, word_cache: dict[str, bytes], words: list[str]
) -> list[bytes]:
    encoded = list(map(word_cache.get, words))
    cache_misses = [i for i, token_bytes in enumerate(encoded) if token_bytes is None]
    for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
        batch_indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
        batch_words = [words[i] for i in batch_indices]
        encoding = tokenizer.encode(
            batch_words, is_pretokenized=True, add_special_tokens=False
        )
        token_bytes = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(batch_words) + 1))
            * TOKEN_DTYPE.itemsize
        )
        for i, word, start, end in zip(
            batch_indices, batch_words, byte_offsets.tolist(), byte_offsets[1:].tolist()
        ):
            encoded[i] = token_bytes[start:end]
            if (
                len(word_cache) < _WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                word_cache[word] = encoded[i]
    return encoded
