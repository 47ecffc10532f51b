import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthroll.llm import queries, sql
from hearthroll.llm.arrays import CHUNK_BYTES
from hearthroll.llm.toxicity import ToxicityModel, score_toxicity
from hearthroll.scale.scratch import materialize
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    split_on_whitespace,
)
from tests.llm.test_simhash import reference_simhash_groups


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with one test case per pipeline stage and return its directory."""
    texts = [make_random_text(i, 300) for i in range(12)]
    texts[1] += " You worthless idiot! You are stupid trash."
    texts[3] = texts[2].upper().replace("É", "é").replace("SS", "ß")
    texts[5] = (
        f"{make_random_text(50, 100)}|{texts[4][:400]}|{make_random_text(51, 100)}"
    )
    texts[6] += f" {make_random_text(60, 12)}"
    texts[7] = (
        "Not licensed under the MIT license, nor under the MIT licence: CC BY-NC-SA. All rights reserved."
    )
    rows = [
        (doc_id, text, "en", ["web", None][doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": ([(0, 1, 0), (1, 1, 1)], "doc_id long, quality int, toxic int"),
        "benchmark": (
            [(10, make_random_text(60, 30)), (9, make_random_text(60, 11))],
            "item_id long, text string",
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, corpus):
    original_texts = {
        row.doc_id: row.text
        for row in queries.read_table(spark, corpus, "documents").collect()
    }
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
    rows = mixed_df.collect()
    # The per-source sampling rates are 1.66 and 1.22, so each remaining document appears once or twice.
    copy_counts = Counter(row.doc_id for row in rows)
    assert set(copy_counts) == {0, 2, 4, 5, 7, 8, 9, 10, 11} and set(
        copy_counts.values()
    ) == {1, 2}
    expected = original_texts | {
        5: f"{make_random_text(50, 100)}||{make_random_text(51, 100)}"
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(expected[row.doc_id]))
        for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", []),
        ("simhash_near_dedup", [1, 2, 8, 10, 12, 14]),
        ("suffix_array_dedup", [14]),
        ("benchmark_decontamination", []),
        ("source_mixing", []),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, stage, dropped):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs = make_documents_df(spark, make_edge_case_documents())
    result_df = materialize(run_stage(spark, docs, corpus), "kept")
    if stage == "source_mixing":
        result_df = result_df.where("copy_no = 1").drop("copy_no")
    assert result_df.dtypes == docs.dtypes
    expected = [
        row for i, row in enumerate(make_edge_case_documents()) if i not in dropped
    ]
    assert collect_multiset(result_df, "doc_id", "text") == Counter(expected)
    assert run_stage(spark, make_documents_df(spark, []), corpus).isEmpty()


def test_source_mix_approximates_targets_with_whole_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    mix = queries.source_mix(spark, data_dir).toPandas()
    assert sorted(zip(mix.doc_id, mix["size"])) == sorted(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text in texts.items()
    )
    assert (
        (mix.taken == 0) | (mix.taken == mix["size"]) | (mix.taken == 2 * mix["size"])
    ).all()
    source_groups = [group for _, group in mix.groupby("source", dropna=False)]
    assert sum(group.target.iloc[0] for group in source_groups) == pytest.approx(
        1.5 * mix["size"].sum()
    )
    for group in source_groups:
        assert (
            set(group.source_size) == {group["size"].sum()}
            and group.target.max() <= 2 * group["size"].sum() + 1e-6
        )
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 2 * np.linalg.norm(
            group["size"]
        )


def test_simhash_components_returns_16_digit_hex_and_groups_duplicates(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, fingerprint.lower().zfill(16), component_id)
        for doc_id, fingerprint, component_id, _ in reference_simhash_groups(rows, 3, 3)
    ]
    assert collect_multiset(
        queries.simhash_components(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == Counter(expected)


def test_token_counts_flags_only_texts_exceeding_context_length(spark, tmp_path):
    rows = [(1, "é " * 2048), (2, "é " * 2049), (3, None)]
    make_documents_df(spark, rows, 1).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_multiset(
        queries.token_counts(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == Counter(
        [(1, 6144, 2048, False), (2, 6147, 2049, True), (3, 0, 0, False)]
    )


def test_removed_spans_record_dedup_method(spark, corpus):
    rows_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_paragraphs(spark, corpus).collect()
    }
    methods = {
        doc_id: {span.method for span in row.removed_spans}
        for doc_id, row in rows_by_id.items()
    }
    assert methods == dict.fromkeys(range(12), set()) | {
        3: {"paragraph", "passage"},
        5: {"passage"},
    }
    assert rows_by_id[3].text == "" and [
        doc_id for doc_id in range(12) if rows_by_id[doc_id].has_duplicates
    ] == [3, 5]


def test_multi_chunk_text_is_processed_without_truncation(spark, corpus):
    long_text = make_random_text(-7, 700_000)
    rows = [
        (1, make_random_text(70, 20)),
        (2, f"{long_text} {make_random_text(70, 20)}"),
        (3, f"{long_text[::-1]} {make_random_text(60, 12)}. You idiot scum!"),
    ]
    docs = materialize(make_documents_df(spark, rows), "long")
    stages = dict(corpus_pipeline.STAGES)
    assert len(long_text) > 2 * CHUNK_BYTES
    assert collect_multiset(
        score_toxicity(docs, ToxicityModel()), "doc_id", "n_clauses"
    ) == Counter([(1, 0), (2, 0), (3, 1)])
    clean_df = materialize(
        stages["benchmark_decontamination"](spark, docs, corpus), "clean"
    )
    assert collect_multiset(
        stages["suffix_array_dedup"](spark, clean_df, corpus), "text"
    ) == Counter([(make_random_text(70, 20),), (f"{long_text} ",)])


def test_mixing_stage_overwrites_existing_copy_no(spark, corpus):
    docs = make_documents_df(
        spark, [(1, "two words", "web"), (2, "two more", "web")]
    ).selectExpr("*", "'old' AS copy_no")
    mixed_df = corpus_pipeline.mix(spark, docs, corpus)
    assert mixed_df.columns == docs.columns and {(1,)} <= set(
        collect_multiset(mixed_df, "copy_no")
    ) <= {(1,), (2,)}


def test_license_report_includes_suppressed_base_notices(spark, corpus):
    [row] = queries.license_report(spark, corpus).where("labels != ''").collect()
    assert row[:6] == (7, 18, 2, 2, 11, "cc-by-nc,mit")
    assert row.labels == "all-rights-reserved,cc-by-nc,cc-by-nc-sa,mit"


def test_overlap_digest_sorts_item_ids_as_strings(spark, corpus):
    actual = collect_multiset(
        queries.benchmark_overlap(spark, corpus),
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    )
    items_digest = hashlib.sha256(b"10,9").hexdigest()
    empty_digest = hashlib.sha256().hexdigest()
    assert actual == {(12, 2, items_digest, True): 1, (0, 0, empty_digest, False): 11}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_bytes, sql.REPEATED_BYTES_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["repeated_bytes", "benchmark_overlap"],
)
def test_query_matches_reference_sql_on_sample_documents(
    spark, data_dir, query, statement
):
    with connect(data_dir, ["documents", "benchmark"]) as connection:
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(statement).to_arrow_table().to_pylist(),
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, larger_data_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id]
    ).all()
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{larger_data_dir}/labels.parquet").to_pandas()
    )
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.9
        and held_out.toxic[held_out.predicted == 1].mean() > 0.9
    )


def test_class_model_outperforms_unigram_model_on_held_out_documents(spark, data_dir):
    scores = queries.class_model_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_nearest_neighbours_has_high_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = collect_multiset(
        queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert actual.total() == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.9 * len(ground_truth)
