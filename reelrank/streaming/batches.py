"""Shared streaming utilities: tagged micro-batches and a deduplication log of delivered rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.scratch import scratch_scope
from reelrank.sources.table import Table
from reelrank.sources.versions import make_step_tag
from reelrank.store import Store

BatchFunction = Callable[[DataFrame, str], None]

_POLL_SECONDS = 5


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: BatchFunction,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a tag that is stable across replays.

    Tables skip writes whose tag is already committed, which makes the output exactly-once.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(store.spark):
            process_batch(batch_df, make_step_tag(name, f"{query_id[:8]}-{batch_id}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


class DeliveryLog:
    """A deduplication log of the distinct rows a stream has delivered, partitioned by day.

    When arbitrarily late rows must be accepted, no watermark can bound a state store, so the state
    is kept in a table instead. It uses no executor resources between batches, duplicates are
    reduced before the shuffle, and each batch reads only the day partitions its rows belong to.
    """

    def __init__(self, table: Table) -> None:
        self._table = table

    def add(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Deduplicate a batch against itself and the log, then append and return the new rows."""
        if not self._table.has(tag):
            new_df = batch_df.distinct()
            if self.batches():
                new_df = new_df.subtract(self.on(self.days_of(batch_df)))
            self._table.upsert(new_df, tag)
        return self._table.written_by(tag)

    def batches(self) -> int:
        """Return the number of batches added to the log."""
        return self._table.version()

    def days_of(self, df: DataFrame, shift: int = 0) -> set[int]:
        """Return the day partitions of the rows in ``df``, plus those days offset by ``shift``."""
        days = df.select(self._table.part).distinct().collect()
        return {day + offset for (day,) in days for offset in (0, shift)}

    def on(self, days: Collection[int]) -> DataFrame:
        """Read the logged rows for the given days."""
        return self._table.read_parts(days)
