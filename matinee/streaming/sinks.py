"""Write a stream to a versioned table with exactly-once semantics.

The micro-batch ID is used as the table version, which makes writes idempotent. On restart, Spark replays the
unfinished batch from its checkpoint, and that version is overwritten rather than duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matinee import filesystem
from matinee.sources.published import ChangeTable, MergeFunction, make_upsert_merge

BATCH_INTERVAL = "1 second"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSink:
    """A streaming sink that writes to ``<folder>/table`` and checkpoints to ``<folder>/checkpoint``.

    The query runs until all available input is processed or, with ``follow``, until it is stopped. Rerunning with
    the same ``folder`` resumes from the checkpoint. Each public method returns the table as of query termination.
    """

    folder: str
    follow: bool = False

    def upsert(self, aggregated_df: DataFrame, key: str) -> DataFrame:
        """Upsert the updated rows of a stateful stream whose aggregates are kept in Spark's state store."""
        table = self._table(aggregated_df, make_upsert_merge(key))
        self._run(aggregated_df, "update", table.apply)
        return table.read()

    def accumulate(
        self,
        stream_df: DataFrame,
        aggregate: Transform,
        merge: Transform,
        on_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Write each micro-batch's partial aggregates and pass them to ``on_batch``. Readers ``merge`` the results.

        This suits keys that rarely recur, such as one-second windows: there is no streaming state to grow, and
        late-arriving rows are always counted.
        """
        table = self._table(aggregate(_create_empty_batch(stream_df)), merge)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            aggregated_df = aggregate(batch_df).persist()
            try:
                table.apply(aggregated_df, batch_id)
                on_batch(aggregated_df, batch_id)
            finally:
                aggregated_df.unpersist()

        self._run(stream_df, "append", write_batch)
        return table.read()

    def _table(self, template_df: DataFrame, merge: MergeFunction) -> ChangeTable:
        return ChangeTable(
            template_df.sparkSession,
            filesystem.join_path(self.folder, "table"),
            template_df.schema,
            merge,
        )

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        writer.option(
            "checkpointLocation", filesystem.join_path(self.folder, "checkpoint")
        )
        trigger = (
            {"processingTime": BATCH_INTERVAL}
            if self.follow
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _create_empty_batch(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet()
