"""Write a stream to output tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID, and tables skip batches they have
already committed. This makes it safe to write to multiple tables from a single micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stratafit.session import apply_default_settings, create_local_dataframe
from stratafit.storage.files import child
from stratafit.storage.scratch import cached
from stratafit.storage.tables import OutputFolder

# Deduplication state outgrows the heap, so use the RocksDB state store unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream: DataFrame,
    output: OutputFolder,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    dedup_key: str | None = None,
) -> None:
    """Pass all data added since the last run to `batch_handler`, in micro-batches numbered from 1.

    If `dedup_key` is given, rows are deduplicated on that column. Duplicates can arrive arbitrarily
    late, so there is no watermark and state is never evicted. If there is no new data,
    `batch_handler` receives an empty batch 0 so that its output tables are still created.
    """
    processed_batch_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_batch_ids.append(batch_id)
        if dedup_key is None:
            batch_handler(batch_df, batch_id + 1)
            return
        with cached(batch_df):
            # Force evaluation to update the deduplication state even if a replayed batch skips every write.
            batch_df.count()
            batch_handler(batch_df, batch_id + 1)

    input_df = stream if dedup_key is None else stream.dropDuplicates([dedup_key])
    writer = input_df.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    with _temporary_defaults(output.spark, STATE_SETTINGS):
        query = writer.start(
            checkpointLocation=child(output.path, f"_checkpoints/{checkpoint_name}")
        )
    query.awaitTermination()
    if not processed_batch_ids:
        batch_handler(create_local_dataframe(output.spark, [], stream.schema), 0)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query started in the block keeps its own copy."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
