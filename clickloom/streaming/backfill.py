"""Backfill a streaming job from historical data in any storage layout.

The columns the job uses are staged once. Data already stored as many Parquet files needs no
staging: pass ``read_feed(spark, folder, table, maxFilesPerTrigger=...)`` to ``job.catch_up``.
"""

import math
import uuid

from pyspark.sql import DataFrame

from clickloom.sources.folders import Folder
from clickloom.sources.warehouse import Warehouse
from clickloom.streaming.job import StreamingJob, read_feed

BATCH_BYTES = 2**35
# Minimum rows per file when splitting an instalment across cores, to avoid small files.
_SMALL_FILE_ROWS = 20_000


def get_feed_dir(job: StreamingJob, table: str) -> str:
    """Return an input table's feed directory, used for backfill files and then for live files."""
    return f"{job.output_dir}/feeds/{table}"


def read_input_streams(
    job: StreamingJob, batch_bytes: int = BATCH_BYTES
) -> list[DataFrame]:
    """Stream the job's inputs from its feed directories, each limited to ``batch_bytes`` a batch."""
    options = {"maxBytesPerTrigger": str(batch_bytes)}
    return [
        read_feed(job.spark, get_feed_dir(job, name), name, **options).select(*columns)
        for name, columns in job.inputs.items()
    ]


def backfill(
    job: StreamingJob,
    warehouse: Warehouse,
    instalments: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay the job's input tables through its feeds in storage order and return its result.

    The data is split into ``instalments``, each processed in batches of at most ``batch_bytes``.
    The job stops after each instalment and resumes from its checkpoint. An interrupted backfill is
    safe to rerun.
    """
    history = {
        name: warehouse.table(name).select(*columns)
        for name, columns in job.inputs.items()
    }
    backlogs = {
        name: _stage_backlog(
            df, Folder(job.spark, f"{job.output_dir}/backlog/{name}"), instalments
        )
        for name, df in history.items()
    }
    for remaining in range(instalments, 0, -1):
        for name, backlog in backlogs.items():
            files = backlog.names("part-*")
            feed_dir = Folder(job.spark, get_feed_dir(job, name))
            for file in files[: math.ceil(len(files) / remaining)]:
                backlog.move(file, feed_dir)
        job.catch_up(*read_input_streams(job, batch_bytes))
    return job.result()


def _stage_backlog(df: DataFrame, parent: Folder, instalments: int) -> Folder:
    """Stage ``df`` unless it is already staged, and return the directory of pending files."""
    if not parent.has("complete"):
        staging_id = uuid.uuid4().hex
        rows_per_instalment = math.ceil(df.count() / instalments)
        rows_per_core = (
            rows_per_instalment // df.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_file = min(rows_per_instalment, max(rows_per_core, _SMALL_FILE_ROWS))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{parent.path}/{staging_id}"
        )
        parent.create_text("complete", staging_id)
    return Folder(df.sparkSession, f"{parent.path}/{parent.read_text('complete')}")
