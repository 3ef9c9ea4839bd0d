"""Exactly-once micro-batch merges into stored tables.

A stream's stateful part (deduplication across batches) runs in Spark's
checkpointed state store; ``foreachBatch`` then merges each micro-batch into a
versioned table of a :class:`~ladle.sources.store.TableStore`, recording the
batch id in the commit. After a stop, the query restarts from its checkpoint;
a batch whose id is already committed is skipped, so no batch is applied twice
and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladle.sources.raw import RAW_SCHEMAS, table_path
from ladle.sources.store import TableStore

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def read_stream(spark: SparkSession, landing_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream with its declared schema.

    The table may be one file or a folder that new files land in; the glob
    matches either, and files added later are picked up by later batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(landing_dir, name) + "*")


def committed_batch(store: TableStore, target: str) -> int:
    mark = store.mark(target)
    return int(mark) if mark else -1


def merge_into(store: TableStore, target: str, merge: Merge, partitions: int | None = None):
    """A ``foreachBatch`` function applying ``merge(stored, batch)`` once per batch id."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, target):
            return
        new = merge(store.read(target), batch)
        if partitions:
            new = new.coalesce(partitions)
        store.write(target, new, mark=str(batch_id))
    return apply


def run_available(stream: DataFrame, store: TableStore, target: str, merge: Merge,
                  checkpoint: str, partitions: int | None = None) -> DataFrame:
    """Process everything available now, then return the stored target."""
    q = (stream.writeStream.foreachBatch(merge_into(store, target, merge, partitions))
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True)
               .start())
    q.awaitTermination()
    return store.read(target)
