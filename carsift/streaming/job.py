"""Shared streaming job infrastructure: the file source, checkpointing and table replay.

Crawl rows can arrive arbitrarily late and must still be processed, so no watermark could safely
evict state. The jobs therefore keep their state in Parquet tables instead of the state store.
Table writes are idempotent per batch ID, so Spark can safely reprocess a micro-batch after a
restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carsift.schema import TABLE_SCHEMAS
from carsift.sources.folders import new_scratch_path, scratch_scope
from carsift.sources.tables import load, split_into_ranges

_ARRIVAL_ORDER = {"car_lines": "line_id", "page_fetches": "unix_micros(logged_at)"}


class StreamJob:
    """Base class for jobs that stream Parquet files from a folder using the ``source`` table's schema.

    The job's tables and checkpoint are both stored under ``location``.
    """

    source: str

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        raise NotImplementedError

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Configure the sink. By default, each micro-batch is passed to ``process``."""

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_in_scratch_scope)

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, running every ``trigger_interval`` (e.g. '1 minute') or, if unset, until caught up."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = self.writer(reader.parquet(input_dir)).option(
            "checkpointLocation", f"{self.location}/progress"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir).awaitTermination()


def replay(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay the job's input table in arrival order, restarting the job for each batch."""
    input_dir = new_scratch_path(job.spark, "inbox")
    source_df = load(job.spark, data_dir, job.source, spread=True)
    for batch_df in split_into_ranges(
        source_df, _ARRIVAL_ORDER[job.source], num_batches
    ):
        batch_df.write.parquet(input_dir, mode="append")
        job.catch_up(input_dir)
    return job.result()
