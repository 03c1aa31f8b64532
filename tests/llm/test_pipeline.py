"""Test the corpus pipeline on injected bad records, and the jobs on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hopspan.llm import jobs
from tests.llm import support
from tests.llm.support import DOCUMENT_SCHEMA, documents

FOOTER = "this is the footer that was on all of the pages"


def test_each_stage_removes_only_its_injected_records(spark, small_tables, tmp_path):
    corpus = jobs.load_table(spark, small_tables, "documents")
    output_df = corpus_pipeline.run(spark, small_tables)
    assert output_df.columns == [*corpus.columns, "token_ids", "n_tokens", "round_trip"]
    clean_rows = [
        tuple(row)
        for row in output_df.select(corpus.columns).orderBy("doc_id").collect()
    ]
    clean_rows = [row for row in clean_rows if len(row[1].split()) > 100]
    assert len(clean_rows) > 80

    english_rows = [row for row in clean_rows if row[2] == "en"]
    benchmark_text = jobs.load_table(spark, small_tables, "benchmark").first().text
    # Synthetic cases: noise, a duplicate with different line breaks, benchmark contamination
    # and a boilerplate footer.
    injected_rows = [
        (9001, english_rows[0][1].replace(" ", "### "), "en", None, None),
        (9002, None, None, None, None),
        (
            9003,
            english_rows[1][1].replace(" ", "  ").replace("\n", " "),
            "en",
            None,
            None,
        ),
        (None, english_rows[2][1].replace(" ", "\n"), None, None, None),
        english_rows[3],
    ]
    text_overrides = {english_rows[4][0]: f"{english_rows[4][1]} {benchmark_text}"}
    text_overrides |= {
        doc_id: f"{text}\n{FOOTER}" for doc_id, text, *_ in english_rows[5:11]
    }
    rows = [
        (doc_id, text_overrides.get(doc_id, text), *rest)
        for doc_id, text, *rest in clean_rows
    ] + injected_rows
    docs = support.with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )

    columns, cumulative_dropped = docs.columns, []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        apply_stage(spark, docs, small_tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        cumulative_dropped.append(len(rows) - docs.count())
    assert cumulative_dropped == [2, 2, 5, 6, 6]

    expected = {
        doc_id: text for doc_id, text, *_ in clean_rows if doc_id != english_rows[4][0]
    }
    expected[english_rows[10][0]] += f"\n{FOOTER}"
    result = docs.collect()
    assert {row.doc_id: row.text for row in result} == expected
    assert all(row.round_trip and row.n_chars == len(row.text) for row in result)
    assert {(r.kept, r.kept_text, r.given, r["odd.name"]) for r in result} == {
        ("mine",) * 4
    }


@pytest.fixture(scope="module")
def empty_tables(spark, small_tables, tmp_path_factory):
    names = ("benchmark", "conversations")
    tables = {
        name: jobs.load_table(spark, small_tables, name).where(lit(False))
        for name in names
    }
    return support.save_tables(
        tmp_path_factory.mktemp("empty"), documents=documents(spark, []), **tables
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.license_scan,
        jobs.secret_scan,
        jobs.chat_formatting,
        jobs.token_file_export,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
