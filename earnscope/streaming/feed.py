"""The field offices' message feed and the base class for the streaming jobs that consume it.

Each message holds a complete interview record. Messages can be duplicated, out of order or
arbitrarily late. Late data must not be dropped, so none of these jobs sets a watermark.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earnscope.sources.output import Output
from earnscope.study.codebook import ANSWER_SCHEMA, KEY

FEED_SCHEMA = f"message_id bigint, {KEY} bigint, edited_at timestamp, received_at timestamp, {ANSWER_SCHEMA}"
# Precedence among messages for the same interview: latest edit, then highest message ID.
MESSAGE_ORDER = ("edited_at", "message_id")


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream messages from a directory of Parquet files or from a single file."""
    # The file source requires a directory or a glob; a glob matches both files and directories.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class FeedJob(ABC):
    """Incrementally updates a stored result, resuming from the checkpoint in ``output``."""

    def __init__(self, output: Output) -> None:
        self.output = output

    def start(self, feed_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        checkpoint_path = self.output.path("progress", type(self).__name__)
        writer = self._writer(feed_df).option("checkpointLocation", checkpoint_path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        self.start(feed_df, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    @abstractmethod
    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and sink."""
