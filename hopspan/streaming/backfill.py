"""Run a streaming job over an archived feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from hopspan.plans.staging import measure
from hopspan.streaming.base import StreamJob

DEFAULT_NUM_BATCHES = 3


def backfill(
    job: StreamJob,
    archive_df: DataFrame,
    arrival_col: Column,
    num_batches: int = DEFAULT_NUM_BATCHES,
    text_column: str | None = None,
) -> DataFrame:
    """Replay ``archive_df`` through ``job`` in ``arrival_col`` order and return the result.

    The rows are split into ``num_batches`` equal ranges of the integer ``arrival_col`` and written
    to an input folder as Parquet files, or as text files of ``text_column``. For each batch, the
    job resumes from its checkpoint, processes the available data and stops, like a scheduled run.
    """
    input_dir = f"{job.folder}/inbox"
    bounds = measure(
        archive_df,
        first=zeroifnull(F.min(arrival_col)),
        last=zeroifnull(F.max(arrival_col)),
    )
    range_size = bounds["last"] - bounds["first"] + 1
    for batch_index in range(num_batches):
        start, end = (
            bounds["first"] + range_size * i // num_batches
            for i in (batch_index, batch_index + 1)
        )
        batch_df = archive_df.where(arrival_col.between(start, end - 1))
        if text_column is None:
            batch_df.write.mode("append").parquet(input_dir)
            job.catch_up(
                job.spark.readStream.schema(archive_df.schema).parquet(input_dir)
            )
        else:
            batch_df.select(text_column).write.mode("append").text(input_dir)
            job.catch_up(job.spark.readStream.text(input_dir).toDF(text_column))
    return job.result()
