"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cotaste.llm import queries, queries_sql
from cotaste.llm.__main__ import main
from cotaste.llm.secret_scan import find_secrets
from cotaste.plans.scratch import scratch_path, scratch_scope, store
from tests.llm.definitions import (
    TEXT_COUNT_COLUMNS,
    compute_capped_targets,
    count_valid_sequences,
    encode_with_reference,
    chunk_with_reference,
    find_near_duplicate_clusters,
    compute_text_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    by_id,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def held_out_labels(folder):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return {
        row["doc_id"]: row["quality"] for row in labels if is_held_out(row["doc_id"])
    }


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assert_valid_packing(packed_rows, documents):
    checksums = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["piece"]):
        checksums[row["doc_id"]].append(row["ids_crc32"])
    for doc_id, row in documents.items():
        chunks = chunk_with_reference(queries.TOKENIZER_FILE, row["text"], 4096)
        assert checksums.pop(doc_id) == list(map(zlib.crc32, chunks))
    min_sequences = math.ceil(sum(row["length"] for row in packed_rows) / 4096)
    assert (
        not checksums and count_valid_sequences(packed_rows, 4096) <= min_sequences + 1
    )


def test_url_verdicts_via_cli_match_sql(spark, folder, tmp_path):
    main(["url_verdicts", folder, str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), queries_sql.URL_VERDICTS, folder
    )


def test_exact_duplicates_match_sql(spark, folder):
    assert_matches_sql(
        queries.exact_copies(spark, folder), queries_sql.EXACT_DUPLICATES, folder
    )


def test_benchmark_contamination_matches_sql(spark, folder):
    assert_matches_sql(
        queries.benchmark_matches(spark, folder), queries_sql.BENCHMARK_MATCHES, folder
    )


def test_conversation_trie_matches_sql(spark, folder):
    assert_matches_sql(
        queries.conversation_trie(spark, folder), queries_sql.CONVERSATION_TRIE, folder
    )


def test_source_mix_approximates_targets(spark, folder, documents):
    mixed = by_id(queries.source_mix(spark, folder))
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, row in documents.items():
        assert (
            mixed[doc_id]["taken"] / 3
            <= mixed[doc_id]["size"]
            == len(row["text"].encode().split())
        )
        sizes[row["source"]] += mixed[doc_id]["size"]
        sampled_sizes[row["source"]] += mixed[doc_id]["taken"]
    targets = compute_capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    assert {row["source"]: row["source_size"] for row in mixed.values()} == sizes
    assert {row["source"]: row["target"] for row in mixed.values()} == pytest.approx(
        targets, rel=1e-12
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.004)


def test_quality_rules_match_reference_counts_and_held_out_labels(
    spark, folder, documents, held_out_labels
):
    verdicts = by_id(queries.rule_verdicts(spark, folder))
    for doc_id, row in documents.items():
        assert tuple(
            map(verdicts[doc_id].get, TEXT_COUNT_COLUMNS)
        ) == compute_text_counts(row["text"])
    eval_labels = {
        doc_id: label
        for doc_id, label in held_out_labels.items()
        if verdicts[doc_id]["n_words"] >= 50
    }
    assert (
        np.mean(
            [verdicts[doc_id]["kept"] == label for doc_id, label in eval_labels.items()]
        )
        > 0.95
    )


def test_quality_classifier_accuracy_on_held_out_labels(
    spark, folder, documents, held_out_labels
):
    scored = by_id(queries.quality_scores(spark, folder))
    assert all(
        scored[doc_id]["held_out"] == is_held_out(doc_id) for doc_id in documents
    )
    assert (
        np.mean(
            [
                scored[doc_id]["predicted"] == label
                for doc_id, label in held_out_labels.items()
            ]
        )
        > 0.95
    )


def test_language_detection_accuracy_on_held_out_documents(spark, folder, documents):
    predictions = by_id(queries.document_languages(spark, folder))
    held_out_ids = filter(is_held_out, documents)
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == documents[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )


def test_near_duplicates_match_brute_force(spark, folder, documents):
    clusters_df = queries.near_copies(spark, folder).select("doc_id", "class_id")
    assert_rows_equal(clusters_df, find_near_duplicate_clusters(documents).items())


def test_detects_all_license_lines(spark, folder, documents):
    findings = by_id(queries.license_findings(spark, folder))
    for doc_id, row in documents.items():
        lines = {
            line
            for line in row["text"].split("\n")
            if "License" in line or "rights reserved" in line
        }
        assert findings[doc_id]["n_licenses"] == len(lines)


def test_secret_counts_and_digests_match_detected_spans(spark, folder, documents):
    findings = by_id(queries.secret_findings(spark, folder))
    assert sum(row["n_assign"] for row in findings.values()) > 0
    for doc_id, row in documents.items():
        spans = ",".join(
            ":".join(map(str, span[:3])) for span in find_secrets(row["text"])
        )
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert list(findings[doc_id].values()) == [
            doc_id,
            *counts,
            sha256(spans.encode()),
            spans,
        ]


def test_token_digests_match_tiktoken(spark, folder, documents):
    texts = {doc_id: row["text"] for doc_id, row in documents.items()}
    ids = {
        doc_id: encode_with_reference(queries.RANK_FILE, text).tobytes()
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids[doc_id]) // 4,
            sha256(ids[doc_id]),
            sha256(texts[doc_id].encode()),
        )
        for doc_id in texts
    ]
    assert_rows_equal(queries.token_round_trip(spark, folder), expected)


def test_sequence_packing_is_complete_and_near_optimal(spark, folder, documents):
    assert_valid_packing(
        collect_dicts(queries.packed_sequences(spark, folder)), documents
    )


def test_each_stage_processes_full_output_of_previous_stage(
    spark, folder, documents, held_out_labels
):
    stage_dfs = [queries.read_documents(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, exact_deduped, near_deduped, redacted = map(by_id, stage_dfs[1:-1])
    assert (
        np.mean(
            [(doc_id in filtered) == label for doc_id, label in held_out_labels.items()]
        )
        > 0.95
    )
    assert set(exact_deduped) == set(
        {filtered[doc_id]["text"]: doc_id for doc_id in sorted(filtered)}.values()
    )
    assert (
        set(near_deduped)
        == set(redacted)
        == set(find_near_duplicate_clusters(exact_deduped).values())
    )
    assert len(documents) > len(filtered) > len(exact_deduped) > len(near_deduped)
    for doc_id, row in redacted.items():
        assert not find_secrets(row["text"]) and row["n_chars"] == len(row["text"])
        assert row == documents[doc_id] or find_secrets(documents[doc_id]["text"])
    assert_valid_packing(collect_dicts(stage_dfs[-1]), redacted)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["awkward", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, texts):
    nulls = pa.nulls(len(texts), pa.int64())
    null_columns = dict.fromkeys(
        ["doc_id", "lang", "source", "n_chars", *CONFLICTING_COLUMN_NAMES], nulls
    )
    pq.write_table(
        pa.table({"text": pa.array(texts, pa.string()), **null_columns}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": nulls, "quality": nulls}), tmp_path / "labels.parquet"
    )
    # The three texts with no words count as duplicates of each other.
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").count() == len(
        set(texts[2:7])
    )


def test_run_cleans_up_scratch_and_sequences_can_be_rebuilt_from_output(
    spark, data_root, tmp_path
):
    with scratch_scope(spark):
        packing_plan = collect_dicts(
            corpus_pipeline.run(spark, str(data_root / "sf0.001"), str(tmp_path))
        )
        assert not list(
            Path(urlparse(scratch_path(spark)).path).parent.rglob("*.parquet")
        )
    texts = {
        doc_id: row["text"]
        for doc_id, row in by_id(queries.read_documents(spark, str(tmp_path))).items()
    }
    expected = defaultdict(bytes)
    for row in sorted(packing_plan, key=lambda row: row["offset"]):
        chunks = chunk_with_reference(
            queries.TOKENIZER_FILE, texts[row["doc_id"]], 4096
        )
        expected[row["sequence_id"]] += chunks[row["piece"]].tobytes()
    sequences_df = corpus_pipeline.build_sequences(spark, str(tmp_path))
    assert_rows_equal(sequences_df.select("sequence_id", "ids"), expected.items())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, frame, tmp_path, name):
    # The password is a dummy value for this test.
    long_text = f"{generate_text('long', 150_000)} password=madeup1"
    short_text = generate_text("short", 200)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, f"{long_text} more"),
        (None, short_text),
        *[(6, short_text)] * 2,
    ]
    rows += [
        (doc_id, generate_text(doc_id, 200) if doc_id % 2 else "#" * doc_id)
        for doc_id in range(10, 70)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(len(text or "") > 100)}
        for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    expected = {
        "quality_classifier": [row for row in rows if len(row[1] or "") > 100],
        "exact_dedup": rows[1:5] + rows[7:],
        "ngram_jaccard_join": [rows[0], rows[3], *rows[7:]],
        "secret_scan": [
            (doc_id, text and text.replace("madeup1", "[REDACTED]"))
            for doc_id, text in rows
        ],
    }
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_clashing_columns(frame(DOCS_SCHEMA, rows))
    result_df = stage(spark, docs_df, str(tmp_path))
    if name in expected:
        assert_rows_equal(
            result_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected[name]]
        )
    else:
        chunks = [
            (doc_id, ids)
            for doc_id, text in rows
            for ids in chunk_with_reference(queries.TOKENIZER_FILE, text, 4096)
        ]
        assert_rows_equal(
            result_df.select("doc_id", "ids_crc32"),
            [(doc_id, zlib.crc32(ids)) for doc_id, ids in chunks],
        )
        assert count_valid_sequences(collect_dicts(result_df), 4096)
