"""Run bounded streaming queries and resume them from checkpoints."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillflow.filesystem import exists
from tillflow.session import run_concurrently, using
from tillflow.sinks.tables import Sink

log = logging.getLogger(__name__)

POLL_INTERVAL = "1 second"
# Use the RocksDB state store with changelog checkpointing unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_SETTING = "spark.sql.adaptive.enabled"


def _write_batch_to_sinks(
    batch: DataFrame, sinks: Sequence[Sink], load_id: str
) -> None:
    """Cache a micro-batch and write it to all sinks concurrently.

    The batch is fully materialized even if every sink has already written it, because that is what
    commits its state store updates.
    """
    start_time = time.monotonic()
    # Compressing the short-lived cache would cost more than decoding the batch.
    with using(
        batch.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        batch.persist()
        try:
            row_count = batch.count()
            run_concurrently(
                batch.sparkSession, [partial(sink, batch, load_id) for sink in sinks]
            )
        finally:
            batch.unpersist()
    log.info(
        "delivered %d rows as load %s in %.1f s",
        row_count,
        load_id,
        time.monotonic() - start_time,
    )


def run_stream(
    stream: DataFrame,
    sinks: Sequence[Sink],
    root: str,
    *,
    output_mode: str = "append",
    run_seconds: float | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Write a stream to the sinks, applying ``prepare`` once to each micro-batch.

    The query stops once all available input is processed or, if ``run_seconds`` is set, once the
    batch in progress at the timeout is committed. The next run resumes from the checkpoint in
    ``<root>/progress``. An interrupted batch is replayed with the same load id.
    """
    spark, checkpoint_dir = stream.sparkSession, f"{root}/progress"
    current_batch_id = None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal current_batch_id
        current_batch_id = batch_id
        # Batch ids restart with a new checkpoint directory, so the query id keeps load ids unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Streaming disables adaptive query execution, but the sinks need it for skewed joins.
        with using(batch.sparkSession, {_AQE_SETTING: spark.conf.get(_AQE_SETTING)}):
            _write_batch_to_sinks(prepare(batch), sinks, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.queryName(root)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    if run_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=POLL_INTERVAL)
    with using(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()},
    ):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination(run_seconds)
        if current_batch_id is not None:
            commit_path, terminated = (
                f"{checkpoint_dir}/commits/{current_batch_id}",
                False,
            )
            while not terminated and not exists(spark, commit_path):
                terminated = query.awaitTermination(0.05)
    finally:
        query.stop()
