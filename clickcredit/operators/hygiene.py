"""Input hygiene: exact repeats, raw UTM variants and per-row checks.

Repeated rows are found by grouping on every column.  Whole rows are bulky, so
they are dealt to as many tasks as the table needs and grouped there.  Rows
with very many copies are grouped before they are dealt, so that even one row
copied a billion times reaches the last task as a few partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.rules import normalized_text

#: Whole rows that one task groups at a time.
TASK_ROWS = 500_000
#: Rows are counted by so many hash values to find those with very many copies.
HASH_BUCKETS = 10_000


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` (NULL equal to NULL) with how often each occurs."""
    load = F.pmod(F.xxhash64(*df.columns), F.lit(HASH_BUCKETS))
    loads = dict(df.groupBy(load).count().collect())
    total, count = sum(loads.values()), F.count(F.lit(1)).alias(name)
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_ROWS + 1)
    copied = [bucket for bucket, rows in loads.items() if rows > max(TASK_ROWS / 2, 4 * total / HASH_BUCKETS)]
    dealt = df.where(~load.isin(copied)).repartition(tasks, *df.columns).groupBy(*df.columns).agg(count)
    return dealt.unionByName(df.where(load.isin(copied)).groupBy(*df.columns).agg(count)) if copied else dealt


def repeated_row_count(df: DataFrame) -> Column:
    """Aggregate over :func:`count_copies` output: rows beyond each first copy."""
    return F.sum(F.col("copies") - 1)


def replicate(df: DataFrame, times: str, chunk: int = 100_000) -> DataFrame:
    """Each row repeated as often as its column ``times`` says, without that column; generated in chunks across tasks.

    A row with a huge count is first split into chunk markers that are spread
    over partitions, so no single task emits all the copies.
    """
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / chunk)))
    ).where(F.col(times) > 0)
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != times])
    size = F.least(F.lit(chunk), F.col(times) - F.col("_chunk") * chunk)
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop("_chunk", "_copy", times)


def differs_from_normalized(c: str) -> Column:
    """True when a non-NULL value changes under trimming and lower-casing."""
    return F.coalesce(F.col(c) != normalized_text(c), F.lit(False))
