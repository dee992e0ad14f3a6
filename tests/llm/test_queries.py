"""Tests for the predefined corpus queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from cyclespark.llm import queries, queries_sql
from cyclespark.llm.packing import TOKENIZER_FILE
from cyclespark.sources.folders import materialize
from tests.llm import test_decontamination, test_minhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)


def table(folder, name):
    return pd.read_parquet(Path(folder, f"{name}.parquet"))


def to_id_text_pairs(pdf):
    return list(zip(pdf.iloc[:, 0].tolist(), pdf["text"]))


@pytest.mark.parametrize(
    "name",
    [
        "license_scan",
        "language_model_scores",
        "benchmark_contamination",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
        )
    held_out = [
        n
        for n in table(sample_dir, "documents").doc_id
        if zlib.crc32(b"%d" % n) % 7 == 2
    ]
    connection.execute(
        f"CREATE VIEW folds AS SELECT doc_id, doc_id IN {held_out} held_out FROM documents"
    )
    cursor = connection.execute(getattr(queries_sql, name.upper()))
    columns = [column[0] for column in cursor.description]
    expected = sorted(cursor.fetchall())
    actual = sorted(getattr(queries, name)(spark, sample_dir).select(columns).collect())
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_near_duplicate_documents(spark, sample_dir):
    expected = test_minhash.brute_force_clusters(
        to_id_text_pairs(table(sample_dir, "documents")), 2
    )
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_near_duplicate_embeddings(spark, sample_dir):
    embeddings = table(sample_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = (
        queries.near_duplicate_embeddings(spark, sample_dir)
        .orderBy("vec_id")
        .toPandas()
    )
    assert (
        actual.n_links.tolist()
        == ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )


def test_packed_document_checksums_match_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in to_id_text_pairs(table(sample_dir, "documents"))
    }
    doc_lengths = Counter()
    sequence_lengths = defaultdict(int)
    for row in queries.packed_documents(spark, sample_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= doc_lengths.total() / 2048 + 2
    )


def test_toxicity_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "labels"))
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    flag_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_quality_scores_match_labels(spark, sample_dir):
    scored = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    retention_rates = scored.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_pipeline_removes_duplicates_and_benchmark_contamination(spark, sample_dir):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    rows = [
        row
        for row in to_id_text_pairs(table(sample_dir, "documents"))
        if row[0] in packed_doc_ids
    ]
    benchmark_items = to_id_text_pairs(table(sample_dir, "benchmark"))
    assert all(is_kept for *_, is_kept in test_minhash.brute_force_clusters(rows, 5))
    assert not any(
        result[2]
        for result in test_decontamination.brute_force_contamination(
            rows, benchmark_items, 10
        )
    )
    labels = table(sample_dir, "labels")
    retention_rates = (
        labels.doc_id.isin(packed_doc_ids)
        .groupby((labels.quality == 1) & (labels.toxic == 0))
        .mean()
    )
    assert retention_rates[True] > 0.8 and retention_rates[False] < 0.15


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(5_000)], ids=["empty", "odd"])
def test_every_stage_handles_edge_case_rows(spark, sample_dir, rows):
    input_df = materialize(documents(spark, rows), "given")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, input_df, sample_dir)
        assert filtered_df.columns == input_df.columns
        assert not Counter(filtered_df.collect()) - Counter(input_df.collect())
    assert pack(spark, input_df, sample_dir).where("piece = 0").count() == len(rows)


def test_rejecting_a_document_keeps_others_with_the_same_id(spark, sample_dir):
    _, benchmark_text = to_id_text_pairs(table(sample_dir, "benchmark"))[0]
    clean_rows = [
        (doc_id, generate_text(doc_id, 80)) for doc_id in (5_000, 5_000, None)
    ]
    rejected_text_by_stage = {
        corpus_pipeline.drop_low_quality: None,
        corpus_pipeline.drop_contaminated: benchmark_text,
    }
    for stage, rejected_text in rejected_text_by_stage.items():
        input_df = documents(
            spark, [*clean_rows, (5_000, rejected_text), (None, rejected_text)]
        )
        filtered_df = stage(spark, input_df.withColumn("text_hash", lit(0)), sample_dir)
        assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_failed_build_resumes_and_writes_all_tokens(
    spark, sample_dir, tmp_path, monkeypatch
):
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.where("doc_id % 2 = 0")

    def filter_short_texts(spark, docs, sf_dir):
        calls.append("short")
        should_fail = calls.count("short") == 1
        return docs.where(
            raise_error("lost").isNull() if should_fail else "length(text) < 900"
        )

    stages = [
        ("even", filter_even_ids),
        ("short", filter_short_texts),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.build_corpus_tables(spark, sample_dir, str(tmp_path))
    row_counts = corpus_pipeline.build_corpus_tables(spark, sample_dir, str(tmp_path))
    assert calls == ["even", "short", "short"]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in to_id_text_pairs(table(sample_dir, "documents"))
        if doc_id % 2 == 0 and len(text) < 900
    }
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    actual = {
        piece.doc_id: np.frombuffer(
            row.ids, "<u4", piece.length, 4 * piece.offset
        ).tolist()
        for row in sequences
        for piece in row.pieces
    }
    assert actual == expected
    assert (row_counts["short"], row_counts["sequences"]) == (
        len(expected),
        len(sequences),
    )
