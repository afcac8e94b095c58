"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crashlens.runtime import is_local_mode
from crashlens.sources.paths import escape_glob
from crashlens.sources.tables import SCHEMAS, table_path

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Prevents queries started from different threads from resetting each other's session config.
_STREAM_START_LOCK = threading.Lock()


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``collision_feed`` table as a file stream."""
    # File streams accept only folders and globs, so use a glob to also support a single file.
    pattern = f"{escape_glob(table_path(data_dir, 'collision_feed'))[:-1]}[t]"
    reader = spark.readStream.schema(SCHEMAS["collision_feed"])
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(pattern)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> None:
    """Run a streaming query, resuming from its checkpoint in ``folder``.

    By default, the query terminates after processing all input available at startup. If ``every``
    is set, e.g. to '1 minute', it triggers at that interval until stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with _STREAM_START_LOCK, _state_store_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def list_batch_files(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Return the ``path`` (a URI) of every file in one micro-batch of a stateless file stream.

    Empty files contribute no rows to the batch, so the list comes from the checkpoint's source log.
    """
    log_pattern = f"{escape_glob(str(folder))}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = spark.read.schema("path string, batchId bigint").json(log_pattern)
    return entries_df.filter(F.col("batchId") == batch_id).select("path")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup.

    Messages may arrive arbitrarily late, so state is never evicted and is kept on disk in RocksDB.
    Spark cannot coalesce small state partitions, so local mode uses one per core instead of 200.
    """
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
