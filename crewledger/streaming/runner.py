"""Run streaming queries against a warehouse.

Spark replays interrupted micro-batches, so every batch handler must be idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.sources.drop_folder import Entry, as_deliveries, list_files
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.tables import stream_table
from crewledger.sources.warehouse import Warehouse

POLL_INTERVAL = "30 seconds"

# State grows with the data, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    watch: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Pass each micro-batch to ``handler``. Stop after the available data or, with ``watch``, run until stopped.

    The checkpoint is stored in the warehouse under ``name``, so the next call resumes from it. If no data has
    ever arrived, ``handler`` receives one empty batch with ID -1 so that the output tables are created.

    ``state_partitions`` cannot be changed after the first run, so size it for the expected state. It defaults to
    the session's shuffle partitions if explicitly set, otherwise to one per core.
    """
    _run(
        stream, warehouse.folder("checkpoints", name), handler, watch, state_partitions
    )
    if not warehouse.has_files("checkpoints", name, "offsets"):
        handler(empty_like(stream), -1)


def watch_folder(
    warehouse: Warehouse,
    data_dir: str,
    folder: str,
    handler: Callable[[DataFrame], None],
    drop_dir: str | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Pass a folder's deliveries to ``handler`` in batches, from the ``inbox_files`` table or from ``drop_dir``.

    Spark's file source reads each path only once and would miss corrected files, so a drop folder is listed on every
    trigger instead. The first listing is passed in full, since the warehouse tracks which files it has processed.
    """
    spark = warehouse.spark
    if drop_dir is None:
        deliveries = stream_table(
            spark, data_dir, "inbox_files", files_per_batch
        ).filter(F.col("folder") == folder)
        run_stream(
            deliveries, warehouse, folder, lambda batch_df, _: handler(batch_df), watch
        )
        return

    seen_files: set[Entry] | None = None

    def poll_folder(*_args) -> None:
        nonlocal seen_files
        current_files = set(list_files(spark, f"{drop_dir}/{folder}"))
        new_files = sorted(current_files - (seen_files or set()))
        batch_size = files_per_batch or max(len(new_files), 1)
        for start in range(0, len(new_files) or int(seen_files is None), batch_size):
            handler(as_deliveries(spark, folder, new_files[start : start + batch_size]))
        seen_files = current_files

    if watch:
        trigger_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        _run(trigger_stream, new_scratch_path(spark, "ticks"), poll_folder, watch)
    else:
        poll_folder()


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    columns = (f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in stream.dtypes)
    return stream.sparkSession.range(0).selectExpr(*columns)


def _run(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    watch: bool,
    partitions: int | None = None,
) -> None:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": POLL_INTERVAL} if watch else {"availableNow": True})
        )
        .foreachBatch(handler)
    )
    with _stream_settings(stream.sparkSession, partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Default any unset state store and partition settings while a query starts. ``partitions`` takes precedence."""
    defaults = {
        **_STATE_SETTINGS,
        _SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    overrides = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    }
    overrides |= {_SHUFFLE_PARTITIONS_SETTING: str(partitions)} if partitions else {}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
