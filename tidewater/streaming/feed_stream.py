"""The daily feed as a file stream upserted into the works table.

Each landed fetch date is a new folder of JSON lines.  A file stream reads
them in arrival order, one file per micro-batch, and ``foreachBatch`` merges
each batch into works with the same newer-wins merge as the batch load.
The table is the only state: no event-time watermark or window is used,
because a late version must lose on ``updated_date``, not on arrival.
The stream's checkpoint keeps its progress, and each batch's works state is
written under its batch id, so a restarted stream neither repeats nor skips
a fetch date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.plans.research import type_feed
from tidewater.operators.dedup import work_tiebreak
from tidewater.operators.merge import merge_newer_wins_in_order
from tidewater.plans.works_loads import WORKS, land_feed, write_changes
from tidewater.sources.store import TableStore, now_stamp, stamp_literal

LANDING_SCHEMA = schemas.struct(*schemas.LANDING_FIELDS, ("fetch_date", schemas.S))


def land_days_in_order(spark: SparkSession, api_records: DataFrame, landing_root: str,
                       days: list[str]) -> None:
    """Land each fetch date as its own folder, oldest first, as the daily job does."""
    for day in days:
        land_feed(spark, api_records, landing_root, fetch_date=day)


def merge_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch into works, its fetch dates applied in ascending order.

    The batch is one plan and one write of the parts that it touches.  A batch id that is already logged
    was committed before a restart and is skipped, which makes the sink
    idempotent.
    """
    step = f"batch-{batch_id}"
    if any(e.step == step for e in store.entries(WORKS)):
        return
    loaded_at = now_stamp()
    changes = type_feed(batch)
    write_changes(store, changes, lambda stored: merge_newer_wins_in_order(
        stored, changes, "fetch_date", stamp_literal(loaded_at), work_tiebreak()), step, None, loaded_at)


def stream_feed(spark: SparkSession, store: TableStore, landing_root: str,
                checkpoint: str) -> None:
    """Consume every landed fetch date now available, one per micro-batch, then stop."""
    stream = (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", 1)
              .json(landing_root))
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: merge_batch(store, batch, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
