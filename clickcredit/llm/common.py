"""What the text operators share: reading a corpus table and keeping an intermediate result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.session import checkpoint_dir, stored as stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and held in the shared checkpoint folder.

    A reliable checkpoint survives the loss of any executor.
    """
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, split at ASCII white space only."""
    return text.encode("utf-8").split() if text else []


def broadcast_if_small(stored: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``stored`` marked for broadcast if it has at most ``max_rows`` rows; else as it is, for a shuffled join.

    Meant for a few numbers a row, read from a table or from :func:`kept`, so that counting is cheap.
    """
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def stored_by(frame: DataFrame, key: str) -> DataFrame:
    """Like :func:`stored`, bucketed by ``key``: grouping or joining by it needs no shuffle of these rows.

    The table's catalog entry goes at once; its files stay in the shared checkpoint folder.
    """
    spark = frame.sparkSession
    name = f"stored_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.write.format("parquet").option("path", f"{checkpoint_dir(spark).rstrip('/')}/{name}")
    writer.bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolves the files before the entry goes
    spark.sql(f"DROP TABLE {name}")
    return table
