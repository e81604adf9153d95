"""Toxicity scoring with a k-nearest-neighbours (k-NN) classifier on exact TF-IDF cosine similarity.

Abusive language is often just a few words in a long text, so neighbours over the full vocabulary
would be matched by topic. The vectors are therefore restricted to terms associated with the toxic
label, as in Yang and Pedersen, "A Comparative Study on Feature Selection" (ICML 1997).
These vectors cannot distinguish an isolated toxic word from sustained abuse, so calibration uses
both the neighbour votes and the coverage: the fraction of the text's tokens in the vocabulary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from slotbook.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    counts_to_group_ids,
    find_runs,
    splitmix64_mix,
)
from slotbook.llm.block_max import BlockMaxIndex, SparseRows
from slotbook.llm.columns import select_id_and_text, with_group_totals
from slotbook.llm.texts import (
    Tokens,
    byte_lookup_table,
    ngram_hashes,
    slices_by_size,
    split_tokens,
    text_batches,
)
from slotbook.scratch import materialize

TOXICITY_THRESHOLD = 0.7

_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
)
_TERM_BYTES = byte_lookup_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_NUM_MINHASHES = 4
_MIN_G_STATISTIC = 12.0  # about 1 in 2,000 terms reaches this by chance
_MIN_LIFT = 8.0
_MIN_DISTANCE = 0.1
_SHORT_TEXT_TERMS = 20
_PENALTIES = np.diag(
    [1e-6, 1e-6, 0.1]
)  # L2: coverage only gets weight if the data supports it


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of training examples with calibration weights. ``fit`` bounds its size."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    k: int
    calibration: np.ndarray

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability that the text is toxic) and ``evidence``.

        The evidence lists the neighbours that voted, nearest first. A text that shares no term
        with any example, such as a null or empty one, has no evidence and gets the baseline score
        for examples without neighbours.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            slices = [texts.slice(*bounds) for bounds in slices_by_size(texts)] or [
                texts
            ]
            return pa.concat_arrays([self._judge(chunk) for chunk in slices])

        return arrow_udf(score_batch, _SCORE_SCHEMA)(text)

    def _judge(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        term_counts = _term_counts(tokens, self.vocabulary)
        neighbours = self.neighbours(_normalized_tfidf(term_counts, self.idf))
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[neighbours.terms],
                neighbours.weights,
                self.example_labels[neighbours.terms],
            ],
            ["doc_id", "similarity", "toxic"],
        )
        scores = _sigmoid(
            _calibration_features(self.votes(neighbours), term_counts, tokens.counts)
            @ self.calibration
        )
        counts = np.bincount(neighbours.rows, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [scores, to_list_array(evidence, counts)], ["score", "evidence"]
        )

    def neighbours(
        self, vectors: SparseRows, leave_own_out: bool = False
    ) -> SparseRows:
        """Return each vector's nearest examples (``terms``) and cosine similarities (``weights``)."""
        counts = np.zeros(vectors.n_rows, np.int64)
        example_indices = [np.zeros(0, np.int64)]
        similarities = [np.zeros(0)]
        for start, size in zip(*find_runs(vectors.rows)):
            row = vectors.rows[start]
            row_slice = slice(start, start + size)
            candidates, dot_products = self.index.nearest(
                vectors.terms[row_slice],
                vectors.weights[row_slice],
                self.k + leave_own_out,
            )
            top_k = np.flatnonzero((candidates != row) | (not leave_own_out))[: self.k]
            counts[row] = len(top_k)
            example_indices.append(candidates[top_k])
            similarities.append(dot_products[top_k])
        return SparseRows(
            vectors.n_rows,
            counts_to_group_ids(counts),
            np.concatenate(example_indices),
            np.concatenate(similarities),
        )

    def votes(self, neighbours: SparseRows) -> np.ndarray:
        """Return the fraction of toxic neighbour votes, weighted by inverse cosine distance.

        One clean vote at the maximum distance is added as smoothing, which lowers the result when
        there are few neighbours.
        """
        weights = 1 / (1 - neighbours.weights + _MIN_DISTANCE)
        toxic_weight = np.bincount(
            neighbours.rows,
            weights * self.example_labels[neighbours.terms],
            neighbours.n_rows,
        )
        total_weight = np.bincount(neighbours.rows, weights, neighbours.n_rows)
        return toxic_weight / (total_weight + 1 / (1 + _MIN_DISTANCE))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit a model on labelled documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` documents are sampled by text hash, and the vocabulary is limited to
    ``max_terms`` terms. Document frequencies are computed over all of ``docs``. Scores are
    calibrated with Platt scaling on leave-one-out votes.

    Rows with a null id or label are ignored. Exact and near duplicates are reduced to one example,
    and an id or text with conflicting labels is treated as toxic. Without any toxic training
    examples, no score exceeds 0.5.
    """
    docs = select_id_and_text(docs)
    examples = _select_training_examples(docs, labels, max_examples)
    vocabulary = _select_toxic_terms(examples, max_terms)
    idf = _inverse_document_frequencies(docs, vocabulary)

    vectorized = examples.mapInArrow(
        partial(_vectorize_examples, vocabulary),
        "doc_id long, toxic int, content long, n_terms long, terms array<int>, counts array<int>",
    )
    table = vectorized.toArrow().sort_by("content")
    rows = counts_to_group_ids(pc.list_value_length(table["terms"]).to_numpy())
    counts = SparseRows(
        len(table), rows, flatten_lists(table["terms"]), flatten_lists(table["counts"])
    )
    vectors = _normalized_tfidf(counts, idf)
    example_labels = table["toxic"].to_numpy()
    index = BlockMaxIndex(vectors, len(vocabulary))
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        table["doc_id"].to_numpy(),
        example_labels,
        k,
        np.zeros(3),
    )
    votes = model.votes(model.neighbours(vectors, leave_own_out=True))
    features = _calibration_features(votes, counts, table["n_terms"].to_numpy())
    return replace(model, calibration=_fit_platt_scaling(features, example_labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence`` for every row, based only on its full text.

    Rows are scored independently without a shuffle, so null and duplicate ids pass through.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.verdict("text").alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.verdict("text")["score"] < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts and drop likely near duplicates."""
    valid_labels = labels.where("toxic IS NOT NULL").selectExpr(
        "doc_id", "int(toxic <> 0) AS toxic"
    )
    hashed = docs.withColumn("content", xxhash64("text"))
    sampled_labels = (
        hashed.drop("text")
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("content")
        .limit(max_examples)
    )
    sample = hashed.join(
        broadcast(materialize(sampled_labels, "chosen")), ["doc_id", "content"]
    )
    sketch = arrow_udf(_minhash_sketches, "array<long>")("text")
    sample = sample.withColumns(
        {"sketches": sketch, "row": monotonically_increasing_id()}
    )
    sample = materialize(sample, "examples")
    sketches = sample.selectExpr(
        "(content, row) AS place", "explode(sketches) AS sketch"
    )
    with_canonical = with_group_totals(
        sketches, "sketch", F.min("place").alias("first")
    )
    duplicates = with_canonical.where("place <> first").select("place.row")
    return sample.drop("sketches").join(
        broadcast(materialize(duplicates, "copies")), "row", "anti"
    )


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return a MinHash signature per text. Near duplicates almost always share one of its hashes."""
    sketches = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
    for offset, length in slices_by_size(texts):
        shingles, counts = ngram_hashes(split_tokens(texts.slice(offset, length)), 5)
        for column in sketches[offset : offset + length].T:
            shingles = splitmix64_mix(shingles + np.uint64(1))
            column[:] = np.minimum.reduceat(shingles, counts_to_offsets(counts)[:-1])
    return to_list_array(
        sketches.view(np.int64).ravel(), np.full(len(texts), _NUM_MINHASHES)
    )


def _tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return split_tokens(normalized, _TERM_BYTES)


def _build_count_matrix(rows: np.ndarray, terms: np.ndarray, n_rows: int) -> SparseRows:
    entries, counts = np.unique(rows << 32 | terms, return_counts=True)
    return SparseRows(n_rows, entries >> 32, entries & 0xFFFFFFFF, counts)


def _term_counts(tokens: Tokens, vocabulary: np.ndarray) -> SparseRows:
    """Count the occurrences of each term per text. ``vocabulary`` contains term hashes."""
    term_ids = pc.index_in(
        tokens.hashes().view(np.int64), pa.array(vocabulary, pa.int64())
    )
    in_vocabulary = term_ids.is_valid().to_numpy(zero_copy_only=False)
    rows = counts_to_group_ids(tokens.counts)[in_vocabulary]
    return _build_count_matrix(
        rows, term_ids.drop_null().to_numpy(), len(tokens.counts)
    )


def _normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(np.bincount(counts.rows, weights**2, counts.n_rows))
    return counts._replace(weights=weights / norms[counts.rows])


def _document_frequencies_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, 2**22):
        tokens = _tokenize(batch["text"])
        hashes, terms = np.unique(tokens.hashes().view(np.int64), return_inverse=True)
        counts = _build_count_matrix(
            counts_to_group_ids(tokens.counts), terms, len(batch)
        )
        is_toxic = batch["toxic"].to_numpy()[counts.rows] == 1
        doc_freqs = (
            np.bincount(counts.terms[mask], minlength=len(hashes))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([hashes, *doc_freqs], ["term", "toxic", "clean"])


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms that are much more common in toxic examples than clean ones, using a G-test."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    doc_freqs = (
        examples.select("text", "toxic")
        .mapInArrow(_document_frequencies_by_label, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(when(n > 0, n * log(n / (a + b))).otherwise(0) for n in (a, b))

    toxic, clean = col("toxic"), col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_stat = 2 * (split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)))
    has_high_lift = toxic * n_clean > _MIN_LIFT * clean * n_toxic
    ranked_terms = doc_freqs.where(
        has_high_lift & (g_stat >= _MIN_G_STATISTIC)
    ).orderBy(g_stat.desc(), "term")
    return np.sort(
        np.array([row.term for row in ranked_terms.take(max_terms)], np.int64)
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in text_batches(batches):
            np.add.at(
                totals, _term_counts(_tokenize(batch["text"]), vocabulary).terms, 1
            )
        yield pa.record_batch({"term": np.arange(len(totals)), "holders": totals})

    partial_counts = docs.select("text").mapInArrow(
        count_docs_per_term, "term long, holders long"
    )
    doc_freqs = np.zeros(len(vocabulary))
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _vectorize_examples(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        tokens = _tokenize(batch["text"])
        counts = _term_counts(tokens, vocabulary)
        sizes = np.bincount(counts.rows, minlength=len(batch))
        yield (
            batch.select(["doc_id", "toxic", "content"])
            .append_column("n_terms", pa.array(tokens.counts))
            .append_column("terms", to_list_array(counts.terms.astype(np.int32), sizes))
            .append_column(
                "counts", to_list_array(counts.weights.astype(np.int32), sizes)
            )
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibration_features(
    votes: np.ndarray, term_counts: SparseRows, n_terms: np.ndarray
) -> np.ndarray:
    """Build the calibration features: intercept, vote, and vote times log coverage."""
    n_matched = np.bincount(
        term_counts.rows, term_counts.weights, term_counts.n_rows
    ).clip(1)
    coverage = n_matched / (n_terms + _SHORT_TEXT_TERMS)
    return np.column_stack([np.ones(len(votes)), votes, votes * np.log(coverage)])


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights to smoothed labels using damped Newton steps."""
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + _PENALTIES
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _PENALTIES @ weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights
