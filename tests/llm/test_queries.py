"""Test the queries and the pipeline on the sample tables with default settings."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slotbook.llm import queries
from slotbook.llm.columns import WORD
from slotbook.llm.packing import TOKEN_DTYPE, tokenizer_file
from slotbook.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import row_multiset


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def column(folder, table_name, key_column, value_column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "doc_id", "text")


def test_detects_held_out_toxic_documents_with_calibrated_scores(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = column(folder, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        zlib.crc32(b"%d" % neighbour.doc_id) % 3 != 1
        for row in rows
        for neighbour in row.evidence
    )
    holdout = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row, toxic in holdout if toxic]) > 0.9
    assert np.mean([row.predicted for row, toxic in holdout if not toxic]) < 0.02
    assert np.mean([(row.score - toxic) ** 2 for row, toxic in holdout]) < 0.025


def test_quality_verdicts_report_exact_metrics_and_keep_high_quality_documents(
    spark, folder, texts
):
    labels = column(folder, "labels", "doc_id", "quality")
    rows = queries.quality_verdicts(spark, folder).collect()
    assert row_multiset(row[:6] for row in rows) == row_multiset(
        (i, *plain.compute_quality_metrics(t)) for i, t in texts.items()
    )
    assert not any(row.kept and row.base_failed for row in rows)
    passed_rows = [row for row in rows if not row.base_failed]
    assert (
        np.mean([row.kept for row in passed_rows if labels.get(row.doc_id) == 1]) > 0.95
    )
    assert np.mean([row.kept for row in rows if labels.get(row.doc_id) == 0]) < 0.2


def test_repeated_passages_match_brute_force(spark, sample_folder):
    rows = column(sample_folder, "documents", "doc_id", "text").items()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in plain.expected_removals(rows, 50)
    ]
    assert row_multiset(
        queries.repeated_passages(spark, sample_folder)
    ) == row_multiset(expected)


def test_near_duplicate_clusters_match_brute_force(spark, sample_folder):
    rows = list(column(sample_folder, "documents", "doc_id", "text").items())
    assert row_multiset(
        queries.near_duplicate_classes(spark, sample_folder)
    ) == row_multiset(plain.classes(rows))


def test_secret_findings_include_known_patterns(spark, folder, texts):
    for row in queries.secret_findings(spark, folder).collect():
        matches = plain.find_secret_patterns(texts[row.doc_id])
        spans = [":".join(map(str, m)) for m in matches]
        counts = Counter(m[0] for m in matches)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )


def test_packed_pieces_cover_every_token(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    token_counts = Counter()
    token_ids = {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for i, t in texts.items()
    }
    for row in queries.packed_pieces(spark, folder).collect():
        chunk = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], TOKEN_DTYPE
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(chunk),
            len(token_ids[row.doc_id]),
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_license_findings_report_name_positions(spark, folder, texts):
    for row in queries.license_findings(spark, folder).collect():
        n_words, matches = plain.find_license_names(texts[row.doc_id])
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row.n_words, row.n_base) == (n_words, len(matches))
        assert [row.first_word, row.last_word] == (
            starts[:1] + starts[-1:] or [None, None]
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert (row.score > 0) == bool(row.labels)


def test_nearest_embeddings_meet_target_recall(spark, data_dir):
    vectors = column(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 20 == 0]
        for vec_id in [
            i for i in ids[np.argsort(-matrix @ vectors[query_id])] if i != query_id
        ][:20]
    }
    rows = queries.nearest_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert len(rows) == len(expected)
    assert np.mean([(row.query_id, row.vec_id) in expected for row in rows]) >= 0.9


def test_each_pipeline_stage_applies_its_transformation(spark, folder, texts):
    docs_df = queries.read_table(spark, folder, "documents")
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        outputs[name] = docs_df.collect()

    labels = column(folder, "labels", "doc_id", "toxic")
    retained_ids = {row.doc_id for row in outputs["toxicity"]}
    assert np.mean([i in retained_ids for i, toxic in labels.items() if toxic]) < 0.4
    assert (
        np.mean([i in retained_ids for i, toxic in labels.items() if not toxic]) > 0.98
    )
    deduped = outputs["near_duplicates"]
    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len({texts[i] for i in retained_ids})
    )
    assert any(plain.find_secret_patterns(row.text) for row in deduped)
    assert not any(plain.find_secret_patterns(row.text) for row in outputs["secrets"])
    assert all(
        row.n_chars == len(row.text) for row in outputs["secrets"] + outputs["mixing"]
    )
    word_counts = Counter(
        row.source for row in outputs["mixing"] for _ in re.finditer(WORD, row.text)
    )
    first, second, third = (word_counts[source] for source in sorted(word_counts)[:3])
    assert (first / third, second / third) == pytest.approx((5, 2), rel=0.01)
    first_chunk_counts = Counter(
        chunk.doc_id for chunk in outputs["packing"] if chunk.start == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in outputs["mixing"])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    docs_df = documents(spark, rows).selectExpr("*", "string(NULL) AS source")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = (
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").select("doc_id")
    )
    assert row_multiset(packed_df) == row_multiset(
        {(i,) for i, text in rows if re.search(WORD, text or "")}
    )
