"""A table of streamed visits whose many small files are merged while it is read and written.

The store is a folder of runs.  A run holds the rows of consecutive batches in a folder of its own,
``<first batch>-<last batch>-<id>``, and counts from the moment Spark's ``_SUCCESS`` file stands in it.
The stream adds runs of one batch; a merge adds a run that covers several others.  Readers start at
the first batch and always take the finished run that reaches furthest, so a merge takes effect in
one step, and one that broke off is never seen.

Nothing is changed or removed: readers that started before a merge finish on the runs they chose.
:func:`covered_runs` names the runs that new readers no longer open, for whoever cleans the storage.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickcredit.sources.schemas import SESSIONS
from clickcredit.streaming.io import fs_path, new_run_folder, read_stream, run_to_end

#: A merge writes one file for about so many bytes.
FILE_BYTES = 256 * 1024 * 1024
#: The stream merges after so many batches, each of at most so many input files.
MERGE_EVERY, FILES_PER_BATCH = 16, 256


class Run(NamedTuple):
    first: int
    last: int
    path: str


def finished_runs(spark: SparkSession, store: str) -> list[Run]:
    """All finished runs, merged ones and those they cover."""
    pattern, fs = fs_path(spark, f"{store}/*/_SUCCESS")
    found = (done.getPath().getParent() for done in fs.globStatus(pattern) or [])
    return [Run(*map(int, folder.getName().split("-")[:2]), folder.toString()) for folder in found]


def current_runs(spark: SparkSession, store: str) -> list[Run]:
    """The runs that together hold every finished batch once, in the order of their batches."""
    chosen: list[Run] = []
    for run in sorted(finished_runs(spark, store), key=lambda r: (r.first, -r.last, r.path)):
        if not chosen or run.first > chosen[-1].last:
            chosen.append(run)
    return chosen


def covered_runs(spark: SparkSession, store: str) -> list[str]:
    """Folders of finished runs whose rows are read from a merged run now."""
    return sorted({r.path for r in finished_runs(spark, store)} - {r.path for r in current_runs(spark, store)})


def read_visits(spark: SparkSession, store: str) -> DataFrame:
    """Every row of every finished batch, exactly once."""
    paths = [run.path for run in current_runs(spark, store)]
    return spark.read.schema(SESSIONS).parquet(*paths) if paths else spark.createDataFrame([], SESSIONS)


def add_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Add a batch, unless it was finished before the stream stopped and is only replayed."""
    if not any(run.first <= batch_id <= run.last for run in finished_runs(batch.sparkSession, store)):
        batch.write.parquet(f"{store}/{batch_id}-{batch_id}-{uuid.uuid4().hex}")


def _bytes(spark: SparkSession, run: Run) -> int:
    path, fs = fs_path(spark, run.path)
    return fs.getContentSummary(path).getLength()


def merge_runs(spark: SparkSession, store: str, file_bytes: int = FILE_BYTES) -> bool:
    """Merge the newest runs into one; False if there is nothing worth merging.

    All batches since the last merge join in, and older runs while each isn't over twice as large as
    all newer ones together.  What a merged row is rewritten into thus grows by half at least each
    time, so it is rewritten a few times in all, not by every merge.  The stream and readers may
    work on the store meanwhile.
    """
    merged: list[Run] = []
    size = 0
    for run in reversed(current_runs(spark, store)):
        more = _bytes(spark, run)
        if run.first < run.last and more > 2 * size:
            break
        merged, size = [run, *merged], size + more
    if len(merged) < 2:
        return False
    rows = spark.read.schema(SESSIONS).parquet(*(run.path for run in merged))
    rows.coalesce(size // file_bytes + 1).write.parquet(f"{store}/{merged[0].first}-{merged[-1].last}-{uuid.uuid4().hex}")
    return True


def start_visit_store(spark: SparkSession, folder: str, run: str, merge_every: int = MERGE_EVERY, files_per_batch: int = FILES_PER_BATCH, trigger=None) -> StreamingQuery:
    """Store visits as they arrive in ``<run>/store``, merging after every ``merge_every`` batches."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, f"{run}/store", batch_id)
        if (batch_id + 1) % merge_every == 0:
            merge_runs(batch.sparkSession, f"{run}/store")

    visits = read_stream(spark, folder, "sessions", files_per_batch)
    return visits.writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(on_batch).trigger(**(trigger or {"availableNow": True})).start()


def compact_visit_store(spark: SparkSession, folder: str) -> DataFrame:
    """All visits, stored from a stream and merged from many small files into few large ones."""
    run = new_run_folder(spark, "visit_store")
    run_to_end(start_visit_store(spark, folder, run))
    merge_runs(spark, f"{run}/store")
    return read_visits(spark, f"{run}/store")
