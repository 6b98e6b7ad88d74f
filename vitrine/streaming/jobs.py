"""Landing and upsert streams. Both resume from checkpoints when restarted with the same arguments.

Neither uses a watermark. A correction may arrive at any time and must replace its earlier version,
so the stored tables serve as the state, and late data is never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitrine.incremental.store import Store
from vitrine.operators.frames import union_all
from vitrine.sources.files import get_source_path
from vitrine.streaming.inbox import Inbox

# Spark's readers skip folders that start with an underscore.
_CHECKPOINT_DIR = "_progress"


def land(
    spark: SparkSession, inbox: Inbox, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append every incoming row, unchanged and exactly once, to ``<folder>/<source>.parquet``.

    Batch jobs can read from ``folder`` at any time and see only committed micro-batches.

    Args:
        trigger_interval: How often to poll for files, such as ``1 minute``. If unset, the job stops
            after processing all available files.
    """
    table_path = get_source_path(folder, inbox.source)
    writer = (
        inbox.stream(spark).writeStream.format("parquet").option("path", table_path)
    )
    return _start_query(writer, f"{table_path}/{_CHECKPOINT_DIR}", trigger_interval)


def start_upsert_stream(
    inboxes: Sequence[Inbox], store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the store as a delivery.

    The inboxes, one per source, run as one query, so the store has a single writer. Replaying a
    micro-batch after a restart has no effect, because applying a delivery is idempotent.

    Args:
        trigger_interval: See ``land``.
    """
    inboxes = sorted(inboxes, key=lambda inbox: inbox.source)
    sources = [inbox.source for inbox in inboxes]
    stream_df = union_all(
        inbox.stream(store.spark).select(F.struct("*").alias(inbox.source))
        for inbox in inboxes
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.apply(
            {name: batch_df.dropna(subset=name).select(f"{name}.*") for name in sources}
        )

    checkpoint_path = f"{store.location}/{_CHECKPOINT_DIR}/{'-'.join(sources)}"
    return _start_query(
        stream_df.writeStream.foreachBatch(upsert_batch),
        checkpoint_path,
        trigger_interval,
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
