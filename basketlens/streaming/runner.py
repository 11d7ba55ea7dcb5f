"""Helpers for reading tables as streams and writing streaming queries to tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from basketlens.schemas import SCHEMAS
from basketlens.sources.keyed_table import KeyedTable
from basketlens.sources.storage import is_file
from basketlens.sources.tables import Source

# Cap the micro-batch size to limit reprocessing if a query fails while catching up on a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

# State never expires, so keep it on disk with RocksDB. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table as a Parquet file stream, or look up its stream if ``source`` is a mapping."""
    if isinstance(source, Mapping):
        if not source[name].isStreaming:
            raise ValueError(f"{name} must be a streaming DataFrame")
        return source[name]
    path = f"{source}/{name}.parquet"
    if is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        path = f"{source}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(path)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run(
    spark: SparkSession, writer: DataStreamWriter, root: str, every: str | None
) -> None:
    """Run a query checkpointed under ``root`` until it catches up, or indefinitely if ``every`` is set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_default_settings(spark, STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def keep_current(
    aggregates: DataFrame,
    keys: Sequence[str],
    root: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "update",
) -> DataFrame:
    """Upsert a streaming aggregation into ``table`` under ``root``, and return that table.

    ``transform`` converts each micro-batch's aggregates to output rows. In complete mode it receives
    all aggregates on every trigger, and only new or changed rows are written.
    """
    spark = aggregates.sparkSession
    table = KeyedTable(spark, f"{root}/table", transform(aggregates).schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = transform(batch_df)
        table.upsert(
            updates.exceptAll(table.read()) if output_mode == "complete" else updates,
            batch_id,
        )

    run(
        spark,
        aggregates.writeStream.outputMode(output_mode).foreachBatch(upsert_batch),
        root,
        every,
    )
    return table.read()
