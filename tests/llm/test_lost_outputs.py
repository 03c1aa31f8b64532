"""The corpus jobs give the same rows when all executors are lost between their steps."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from hopspan.llm import jobs
from tests.llm.support import assert_same_multiset
from tests.support import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.line_dedup,
        jobs.simhash_groups,
        jobs.token_file_export,
    ],
    ids=lambda job: job.__name__,
)
def test_a_job_survives_a_loss_after_every_table_it_writes(
    spark, small_tables, monkeypatch, job
):
    expected = job(spark, small_tables).collect()
    write, losses = DataFrameWriter.parquet, []

    def write_then_lose(writer, path, **options):
        write(writer, path, **options)
        simulate_executor_loss(spark)
        losses.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose)
    result = job(spark, small_tables)
    assert expected and losses
    assert_same_multiset(result.collect(), expected)
    simulate_executor_loss(spark)
    assert_same_multiset(result.collect(), expected)
