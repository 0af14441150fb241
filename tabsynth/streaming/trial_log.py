"""Read the tuning trial log as a stream and keep one current record per trial.

Each micro-batch reduces its records to one per ``trial_id`` and upserts
them into the current trial table: the table's previous version and the
batch are merged by ``trial_id``, the later record winning, and written as a
new version folder named after the batch id.  A version is written once:
after a restart, Spark replays an uncommitted batch with the same id, and a
version that already exists is kept, so no output is repeated.  Late records
are never dropped (there is no watermark): a record logged days late still
wins if its ``logged_at`` is the latest.

The trial table holds one row per trial, so rewriting it per batch is
cheap; a table format with MERGE would replace the version folders on a
shared catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabsynth.operators.trials import current_records, merge_current
from tabsynth.sources.files import listing
from tabsynth.sources.tables import TUNING_TRIALS_SCHEMA

#: Spark leaves this file in a folder once all its rows are written.
DONE = "_SUCCESS"


def _complete(spark: SparkSession, folder: str) -> bool:
    return any(name == DONE for name, _, _ in listing(spark, folder))


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [name for name, _, _ in listing(spark, table_dir) if name.startswith("v") and _complete(spark, os.path.join(table_dir, name))]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version of the trial table, or None before the first batch."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, versions[-1]))


def _upsert(table_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = os.path.join(table_dir, f"v{batch_id:010d}")
        if _complete(spark, target):
            return
        fresh = current_records(batch)
        previous = read_current(spark, table_dir)
        merged = fresh if previous is None else merge_current(previous, fresh)
        merged.write.mode("overwrite").parquet(target)

    return run


def ingest_trial_log(spark: SparkSession, root: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Run the stream over everything available now and return the current trial table.

    The log is every file or folder ``tuning_trials*.parquet`` in ``root``.  A batch takes many
    files, since each one rewrites the table.
    """
    stream = (
        spark.readStream.schema(TUNING_TRIALS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(os.path.join(root, "tuning_trials*.parquet"))
    )
    query = (
        stream.writeStream.foreachBatch(_upsert(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, table_dir)
