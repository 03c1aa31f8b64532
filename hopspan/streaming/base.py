"""Base class for streaming jobs: checkpoints, side outputs and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopspan.plans.staging import measure, stage, staging_scope
from hopspan.sources.stored import InclusiveRange


class StreamJob(ABC):
    """A job that applies a stream to tables under ``folder``, which also holds its checkpoints.

    A new job on the same folder resumes where the previous one stopped. Spark may then replay the
    last batch, but writes are idempotent: each table commits a batch's ``version`` only once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @property
    def set_aside_path(self) -> str:
        """The path of the Parquet side output for the rows selected by ``set_aside``."""
        return f"{self.folder}/set_aside"

    def start(
        self, stream_df: DataFrame, **trigger_options: object
    ) -> list[StreamingQuery]:
        """Start the queries on ``stream_df``, passing ``trigger_options`` to Spark's trigger."""
        main_writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writers = {"main": main_writer.foreachBatch(self._run_batch)}
        if (side_output_df := self.set_aside(stream_df)) is not None:
            side_writer = side_output_df.writeStream.format("parquet")
            writers["set_aside"] = side_writer.option("path", self.set_aside_path)
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**(trigger_options or {"processingTime": "0 seconds"}))
            .start()
            for name, writer in writers.items()
        ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def set_aside(self, stream_df: DataFrame) -> DataFrame | None:
        """Return the rows to route to the side output, or None if the job has no side output."""
        return None

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, which may use Spark's state store."""

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of prepared rows. Versions start at 1; 0 is for a snapshot."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of the last completed batch."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging evaluates the stateful plan exactly once and moves the rows to the job's own
        # session, where adaptive query execution is not disabled.
        with staging_scope(self.spark):
            staged = stage(batch_df, session=self.spark)
            if staged.rows:
                self.process(staged.frame, batch_id + 1)


def get_batch_range(batch_df: DataFrame, range_col: Column) -> InclusiveRange:
    """Return the batch's min and max of the integer ``range_col``, used to prune older batches."""
    return InclusiveRange(
        **measure(batch_df, low=F.min(range_col), high=F.max(range_col))
    )
