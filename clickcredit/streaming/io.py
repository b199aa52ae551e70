"""Stream sources and exactly-once sinks for the streaming jobs.

Sources are Parquet file streams with the declared schemas.  A table stored
as a folder of part files is streamed directly; a table stored as one file is
streamed from its folder through a file-name filter.

Sinks run inside ``foreachBatch``.  :func:`write_batch_partition` writes a
batch's rows to a folder of its own, ``batch=<id>``, and never touches those of
other batches: a run stopped in the middle of a write replays the batch and
writes the same folder again.  A job that keeps current values writes the full
new rows of each key that changed, and :func:`newest_rows` reads, for each key,
the rows of the last batch that wrote it.

Every stream keeps its checkpoint and tables under one run folder inside the
shared checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.session import checkpoint_dir
from clickcredit.sources.schemas import TABLE_SCHEMAS
from clickcredit.sources.tables import check_schema, table_path


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = fs_path(spark, path)
    return bool(fs.exists(hpath))


def _is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one raw table with its declared schema (checked against the stored one)."""
    check_schema(spark, folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}/{uuid.uuid4().hex}"


def null_safe_semi(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``left`` whose keys occur in ``right`` (or do not, for ``left_anti``); NULL equals NULL."""
    found = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys])
    return left.join(found, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys)), how)


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to ``batch=<id>`` under ``path``, replacing them on replay.

    An empty batch leaves a file without rows, so the table can always be read.
    """
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def newest_rows(spark: SparkSession, path: str, keys: list[str], before: int | None = None,
                large_groups: bool = False) -> DataFrame:
    """For each key (NULL-safe) the rows written by the last batch that holds it.

    ``before`` leaves out that batch and later ones, as a replayed batch must.
    The table is read once and all rows of a key meet in one task.  Where a batch
    may write very many rows of one key, ``large_groups`` reads the table twice
    instead, in a join that adaptive skew handling can split.
    """
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    if large_groups:
        last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
        return null_safe_semi(rows, last, [*keys, "batch"]).drop("batch")
    last = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col("batch") == F.col("_last")).drop("batch", "_last")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
