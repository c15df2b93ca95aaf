"""Run streaming queries from a landing directory into store tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalmill.sources.location import Location
from signalmill.sources.store import Store
from signalmill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 30


@dataclass(frozen=True)
class Inbox:
    """A landing directory of Parquet files, used as a streaming source.

    With a trigger ``interval`` such as '1 minute', a query keeps polling for files; without one, it processes
    the available files and stops. In both cases it resumes from a checkpoint in the target table's directory.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a stream, using the declared schema of the given raw table."""
        Location(spark, self.folder).require("Inbox")
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def append_to(
        self,
        store: Store,
        table_name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Transform each micro-batch and append it to a table exactly once. ``transform`` may use any batch operator."""

        def write_batch(batch_store: Store, batch_df: DataFrame, batch_id: int) -> None:
            batch_store.append_batch(table_name, transform(batch_df), batch_id)

        self._run(store, table_name, stream, "append", write_batch)

    def merge_into(
        self,
        store: Store,
        table_name: str,
        stream: DataFrame,
        merge: Callable[[Store, DataFrame], None],
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``merge``, which must be idempotent."""
        self._run(
            store,
            table_name,
            stream,
            "update",
            lambda batch_store, batch_df, _: merge(batch_store, batch_df),
        )

    def upsert_into(
        self,
        store: Store,
        table_name: str,
        stream: DataFrame,
        key_columns: Sequence[str],
    ) -> None:
        """Upsert the results of a streaming aggregation into a table, matching on ``key_columns``."""
        self.merge_into(
            store,
            table_name,
            stream,
            lambda batch_store, batch_df: batch_store.upsert(
                table_name, batch_df, key_columns
            ),
        )

    def _run(
        self,
        store: Store,
        table_name: str,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[Store, DataFrame, int], None],
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", (store.root / table_name / "_checkpoint").path
            )
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    store.in_session(batch_df.sparkSession), batch_df, batch_id
                )
            )
            .trigger(**trigger)
            .start()
        )
        try:
            last_batch_id, terminated = -1, False
            while not terminated:
                terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
                last_batch_id = _report_late_rows(table_name, query, last_batch_id)
        finally:
            query.stop()


def _report_late_rows(
    table_name: str, query: StreamingQuery, last_batch_id: int
) -> int:
    """Warn about rows dropped by the watermark after ``last_batch_id``; return the latest non-empty batch ID."""
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count and progress.batchId > last_batch_id:
            log.warning(
                "Batch %d of '%s' ignored %d rows that came too late",
                progress.batchId,
                table_name,
                dropped_count,
            )
        last_batch_id = (
            max(last_batch_id, progress.batchId)
            if progress.numInputRows
            else last_batch_id
        )
    return last_batch_id
