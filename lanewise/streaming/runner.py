"""Read the event log as a stream and run a job on its micro-batches."""

import logging
import posixpath
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import OutputError
from lanewise.schema import REQUIRED_COLUMNS
from lanewise.sources.files import Location
from lanewise.sources.inputs import read_parquet
from lanewise.sources.outputs import require_no_path_overlap, write_parquet
from lanewise.sources.tables import EVENTS, table_schema
from lanewise.sources.versioned import VersionedTable
from lanewise.sources.workspace import create_small_dataframe

logger = logging.getLogger(__name__)

STATE_STORE_CONF = {
    # Store state on executor disks and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Spark rejects chained aggregations in update mode because updates are treated as new rows; we rely on that.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available data in size-limited batches and stops."""

    every_seconds: int | None = None
    batch_bytes: int = 64 * 2**30


CATCH_UP_TRIGGER = TriggerConfig()


class LogStream:
    """A job's stream over a Parquet event log, with progress stored in ``checkpoint`` under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        output: str,
        pace: TriggerConfig = CATCH_UP_TRIGGER,
    ) -> None:
        require_no_path_overlap(spark, output, log_path)
        self.rows = _read_stream(spark, log_path, pace.batch_bytes)
        self._spark = spark
        self._output = Location(spark, output)
        self._pace = pace
        self._checkpoint = _resolve_checkpoint(self._output)

    def table(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        """Return the versioned table ``name`` in this job's output directory."""
        return VersionedTable(self._spark, (self._output / name).path, key)

    def starting_rows(self, load_initial_rows: Callable[[], DataFrame]) -> DataFrame:
        """Return a stream that emits the initial rows predating the log once; the first run snapshots them."""
        snapshot_dir = self._output / "start"
        if not snapshot_dir.is_complete():
            write_parquet(load_initial_rows(), snapshot_dir.path)
        return self._spark.readStream.schema(
            read_parquet(self._spark, snapshot_dir.path).schema
        ).parquet(snapshot_dir.path)

    def run(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch(batch_df, version)`` with the new or updated rows of ``df`` in each micro-batch.

        Versions start at 1. If no data has ever arrived, an empty batch is processed as version 0.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id + 1)
            logger.info("Wrote version %d", batch_id + 1)

        interval_seconds = self._pace.every_seconds
        trigger = (
            {"processingTime": f"{interval_seconds} seconds"}
            if interval_seconds
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        with _use_state_store_conf(self._spark):
            query = writer.start(checkpointLocation=self._checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not (self._checkpoint / "offsets").names():
            process_batch(
                create_small_dataframe(self._spark, [], df.schema.toNullable().toDDL()),
                0,
            )


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_STORE_CONF`` while a query starts and copies the session configuration."""
    with _QUERY_START_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in STATE_STORE_CONF}
        try:
            for name, value in STATE_STORE_CONF.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _resolve_checkpoint(output: Location) -> Location:
    """Get or create the checkpoint directory. It determines versions, so existing tables cannot resume without it."""
    checkpoint = output / "checkpoint"
    if output.names() and not checkpoint.exists():
        raise OutputError(
            f"'{output.path}' is not empty but has no checkpoint; choose another path"
        )
    checkpoint.make_folder()
    return checkpoint


def _read_stream(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """Read the log as a stream using the schema of its files, or the declared schema if there are no files yet."""
    log_location = Location(spark, path)
    schema = table_schema(EVENTS)
    if next(log_location.data_files(), None):
        schema = read_parquet(
            spark, path, required=("event_seq", "received_at", *REQUIRED_COLUMNS)
        ).schema
    if log_location.is_file():
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    # With the default maxFileAge, the source skips new files that are over a week older than the newest one.
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .parquet(path)
    )
