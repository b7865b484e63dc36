"""Replay a recorded feed as a stream to backfill or test a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit, percentile_approx, unix_micros

from hazeline.scratch import create_scratch_folder
from hazeline.sources.paths import StoragePath

DEFAULT_BATCHES = 3


class FeedReplay:
    """Replays a recorded feed as a stream of roughly equal-sized batches, ordered by `arrival_column`.

    Rows with the same arrival timestamp go in the same batch. Each batch is a directory of any number of files.
    `prepare` can filter or project the rows before they are written; it must preserve the arrival column.
    """

    def __init__(
        self,
        feed: DataFrame,
        arrival_column: str,
        batches: int = DEFAULT_BATCHES,
        prepare: Callable[[DataFrame], DataFrame] = lambda feed: feed,
    ):
        spark = feed.sparkSession
        root = StoragePath(spark, create_scratch_folder(spark, "replay"))
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        arrival_micros = unix_micros(arrival_column)
        quantiles = [i / batches for i in range(1, batches + 1)]
        upper_bounds = (
            feed.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
        )
        batch_index = sum(
            ((arrival_micros > bound).cast("int") for bound in upper_bounds), lit(0)
        )
        prepared_df = prepare(feed)
        prepared_df.withColumn(
            "batch", format_string("%06d", batch_index)
        ).write.parquet(str(self._waiting), partitionBy="batch")
        self._inbox.make_folder()
        self.stream = spark.readStream.schema(prepared_df.schema).parquet(
            str(self._inbox), recursiveFileLookup=True
        )

    def deliver(self) -> bool:
        """Make the next batch visible to the stream. Return False if there was none to deliver."""
        pending_batches = self._waiting.names()
        if pending_batches:
            (self._waiting / pending_batches[0]).move_to(
                self._inbox / pending_batches[0]
            )
        return bool(pending_batches)


def replay_feeds(job: Callable[..., None], *feeds: FeedReplay) -> None:
    """Replay the feeds one batch at a time, running `job` on their streams after each delivery.

    The job stops after every batch and resumes from its checkpoint, as it does under a scheduler.
    """
    while sum(feed.deliver() for feed in feeds):
        job(*(feed.stream for feed in feeds))
