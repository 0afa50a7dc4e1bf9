"""Tests for the jobs and pipeline on a folder of tables. All insults, addresses and secrets are synthetic."""

import re
from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanbook.definitions import get_definition_sql
from loanbook.llm import jobs
from loanbook.sources.files import Folder
from loanbook.sources.scratch import materialize, scratch_root
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    corpus,
    generate_text,
)
from tests.support.costs import logged_events
from tests.support.rows import collect_by_key, create_df, collect_records
from tests.support.sql import assert_same_rows

TOXIC, CLEAN = range(40), range(40, 200)
COPY, NEAR_COPY, LEAK, PRIVATE = range(200, 204)


def write_tables(
    spark, folder: Path, documents_df, labels: list[tuple], items: list[tuple]
) -> str:
    tables = {
        "documents": documents_df,
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(1)
    item = generate_text(rng, 14)
    quotation = generate_text(rng, 55)
    texts = [f"{generate_text(rng, 30)} blorg {generate_text(rng, 30)}" for _ in TOXIC]
    texts += [
        f"{generate_text(rng, 90)} {quotation * (doc_id % 3 == 0)}" for doc_id in CLEAN
    ]
    texts += [
        texts[50],
        f"{texts[51]} more",
        f"{generate_text(rng, 40)} {item}",
        "to ada@example.com with token=madeup1",
    ]
    edge_cases = [*EDGE_CASE_TEXTS, texts[52], texts[52]]
    ids = [*range(len(texts)), 300, 301, None, None, 302, 302, 52, 52]
    sources = [["a", "b", "c", None][i % 4] for i in range(len(ids))]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(200)]
    items = [
        (10, item),
        (9, item),
        (None, item[:20]),
        (8, None),
        (7, "ÇÖDÉ"),
        (6, "çödé"),
    ]
    documents_df = add_conflicting_columns(
        corpus(spark, texts + edge_cases, ids, sources)
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents_df, labels, items
    )


def test_each_stage_changes_only_expected_rows(spark, folder):
    documents_df, changed_ids = jobs.read_table(spark, folder, "documents"), {}
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, folder)
        )
        assert documents_df.dtypes == input_df.dtypes
        changed_ids[name] = sorted(
            row.doc_id
            for row in input_df.drop("n_chars")
            .exceptAll(documents_df.drop("n_chars"))
            .collect()
        )
    assert changed_ids == {
        "toxicity": list(TOXIC),
        "near_duplicates": [52, 52, COPY, NEAR_COPY, 301],
        "decontamination": [LEAK, 302],
        "personal_data": [PRIVATE],
    }
    assert documents_df.where(f"doc_id = {PRIVATE}").select(
        "text", "n_chars"
    ).first() == ("to [EMAIL] with token=madeup1", 29)

    word_counts = collect_by_key(
        mix_stage(spark, documents_df, folder).groupBy("source").sum("n_words"),
        "sum(n_words)",
    )
    total_words = sum(
        len((row["text"] or "").split()) for row in collect_records(documents_df)
    )
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert word_counts == pytest.approx(
        {source: total_words * weight / 13 for source, weight in weights.items()}, abs=1
    )


def test_pipeline_handles_empty_tables_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    scratch = Folder(spark, scratch_root(spark))
    existing_paths = set(scratch.find("loanbook-*"))
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, corpus(spark, []), [], [])
    ).isEmpty()
    assert (
        len(set(scratch.find("loanbook-*")) - existing_paths) == 1
        and (tmp_path / "documents.parquet").exists()
    )


def test_contamination_matches_sql_definition(spark, folder, sample_data):
    for data_dir in (folder, str(sample_data / "sf0.001")):
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            expected = pa.table(
                connection.sql(get_definition_sql("benchmark_contamination"))
            )
        assert any(expected["contaminated"].to_pylist())
        assert_same_rows(
            jobs.benchmark_contamination(spark, data_dir).toArrow(), expected
        )


@pytest.mark.parametrize(
    "job, counts, spans",
    [
        (jobs.secret_findings, (1, 0, 0), "assign:24:37"),
        (jobs.personal_data_findings, (1, 0, 0, 0), "email:3:18"),
    ],
)
def test_findings_include_counts_spans_and_digest(spark, folder, job, counts, spans):
    findings = {
        row.doc_id: row[1 : len(counts) + 3] for row in job(spark, folder).collect()
    }
    assert findings.pop(PRIVATE) == (*counts, sha256(spans.encode()).hexdigest(), spans)
    assert set(findings.values()) == {(*[0] * len(counts), sha256().hexdigest(), "")}


@pytest.mark.parametrize(
    "job, label, fold",
    [(jobs.toxicity_scores, "toxic", (5, 0)), (jobs.quality_scores, "quality", (3, 1))],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_data, tmp_path, job, label, fold
):
    labels = pq.read_table(sample_data / "sf0.01" / "labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row[label]
        for row in labels
        if crc32(b"%d" % row["doc_id"]) % fold[0] == fold[1]
    }
    flipped_labels = [
        row | {label: 1 - row[label]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        sample_data / "sf0.01" / "documents.parquet"
    )
    scores = collect_by_key(job(spark, str(tmp_path)), "held_out", "score", "predicted")
    assert scores == collect_by_key(
        job(spark, str(sample_data / "sf0.01")), "held_out", "score", "predicted"
    )
    assert all(
        scores[row["doc_id"]][0] == (row["doc_id"] in held_out) for row in labels
    )
    assert sum(
        scores[doc_id][2] == true_label for doc_id, true_label in held_out.items()
    ) >= 0.93 * len(held_out)


@pytest.mark.parametrize(
    "job", [jobs.secret_findings, jobs.source_mix, jobs.benchmark_contamination]
)
def test_native_job_plans_have_no_python_udfs_or_cartesian_products(spark, folder, job):
    with logged_events(spark) as events:
        job(spark, folder).collect()
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert "Join" in plans and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plans
    )
