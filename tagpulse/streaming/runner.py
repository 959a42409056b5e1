"""Run streaming jobs concurrently, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagpulse.sources.topic import Topic
from tagpulse.store.results import ResultStore
from tagpulse.store.table import LoadId, Transform

_POLL_SECONDS = 1
_FAST_TRIGGER_INTERVAL = "100 milliseconds"


@dataclass(frozen=True)
class TableSink:
    """A ``foreachBatch`` sink that calls ``write``, which returns False if the load was already applied."""

    write: Callable[[DataFrame, LoadId], bool]

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. With a new checkpoint, batch IDs restart at 0,
        # so the query ID keeps those batches from being mistaken for retries of the old query.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not self.write(batch_df, LoadId.of_stream(query_id, batch_id)):
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class FileSink:
    """Spark's built-in exactly-once Parquet sink, for append-only data."""

    path: str
    partition_by: tuple[str, ...] = ()

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.outputMode("append")
            .format("parquet")
            .option("path", self.path)
            .partitionBy(*self.partition_by)
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query definition: its transform, sink and trigger interval."""

    name: str
    transform: Transform
    sink: TableSink | FileSink
    cadence_seconds: int = 5

    def with_retry_drill(self, batch_number: int) -> StreamJob:
        """Return a copy whose table sink receives one batch twice, simulating a crash before the checkpoint commit."""

        def write_batch(batch_df: DataFrame, load: LoadId) -> bool:
            applied = self.sink.write(batch_df, load)
            if load.number == batch_number:
                self.sink.write(batch_df, load)
            return applied

        return replace(self, sink=TableSink(write_batch))


@contextmanager
def _managed_query(
    store: ResultStore, topic: Topic, job: StreamJob, **trigger: str | bool
) -> Iterator[StreamingQuery]:
    query = (
        job.sink.attach(job.transform(topic.stream(store.spark)).writeStream)
        .trigger(**trigger)
        .queryName(f"{job.name} in {store.path}")
        .option("checkpointLocation", f"{store.path}/checkpoints/{job.name}")
        .start()
    )
    try:
        yield query
    finally:
        query.stop()


def run_jobs(
    store: ResultStore,
    topic: Topic,
    jobs: Sequence[StreamJob],
    until_caught_up: bool = False,
) -> None:
    """Run jobs at their trigger intervals, or process only the available messages if ``until_caught_up`` is set.

    Checkpoints are stored with the results, so a later run on the same store resumes from them. If any
    job fails, the others are stopped and its error is raised.
    """
    with ExitStack() as stack:
        active_queries = []
        for job in jobs:
            trigger_interval = f"{job.cadence_seconds} seconds"
            trigger = (
                {"availableNow": True}
                if until_caught_up
                else {"processingTime": trigger_interval}
            )
            active_queries.append(
                stack.enter_context(_managed_query(store, topic, job, **trigger))
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


def run_jobs_over_deliveries(
    store: ResultStore, deliveries: Iterator[Topic], jobs: Sequence[StreamJob]
) -> None:
    """Run jobs across all ``deliveries`` to one topic, waiting for every job to catch up before the next delivery."""
    with ExitStack() as stack:
        active_queries: list[StreamingQuery] = []
        for topic in deliveries:
            if not active_queries:
                active_queries = [
                    stack.enter_context(
                        _managed_query(
                            store, topic, job, processingTime=_FAST_TRIGGER_INTERVAL
                        )
                    )
                    for job in jobs
                ]
            for query in active_queries:
                query.processAllAvailable()
