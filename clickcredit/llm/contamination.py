"""Benchmark passages inside training documents.

Benchmark texts are cut into windows of ten words.  Any occurrence of a window covers a
run of ``seed`` words that starts at a multiple of ``seed`` in the document, so only those
runs are looked up in a broadcast hash set of benchmark runs.  Around each hit, whole
windows are compared with the benchmark's, word by word.  Everything is built-in
expressions; a benchmark with more runs than one set may hold is taken in parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import broadcast_if_small, kept, read_table

WINDOW_WORDS = 10
#: Most hashes that one broadcast set holds (about 5 MB).
SET_LIMIT = 100_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for NULL."""
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.coalesce(F.array_remove(F.split(lowered, _SEPARATORS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window (window, n_words) with the ``items`` (array of item ids) it stands in.

    An item of fewer than ten words is one window; one without words has none.
    """
    item = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return (
        item.select("item_id", "words", length.alias("n_words"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
        .groupBy(F.slice("words", F.col("at"), F.col("n_words")).alias("window"), "n_words")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _around_hits(n: int, seed: int) -> Column:
    """The windows of n words of a document that cover one of its ``hits``."""
    starts = F.flatten(F.transform("hits", lambda at: F.filter(
        F.sequence(at - (n - seed), at), lambda start: (start > 0) & (start <= F.size("words") - n + 1)
    )))
    return F.transform(F.array_distinct(starts), lambda start: F.struct(start.alias("at"), F.slice("words", start, n).alias("window")))


def _candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Documents (id, text_hash, n_words) with those of their windows that may be in the benchmark.

    The rows with ``first`` are the documents, each once.  The others add what further
    parts of the benchmark's runs have found.
    """
    lengths = sorted(row[0] for row in windows.select("n_words").distinct().collect())
    seed = (min(lengths, default=1) + 1) // 2
    runs = kept(
        windows.select("window", F.explode(F.sequence(F.lit(1), F.col("n_words") - seed + 1)).alias("at"))
        .select(F.xxhash64(F.slice("window", F.col("at"), seed)).alias("run")).distinct()
    )
    parts = -(-runs.count() // SET_LIMIT) or 1
    texts = documents.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("words")
    )
    starts = F.when(F.size("words") >= seed, F.sequence(F.lit(1), F.size("words") - seed + 1, F.lit(seed)))
    found = []
    for part in range(parts):
        hashes = [str(row[0]) for row in runs.where(F.pmod("run", F.lit(parts)) == part).collect()]
        member = f"filter(starts, at -> xxhash64(slice(words, at, {seed})) in ({', '.join(hashes) or 'NULL'}))"
        hit = texts.withColumn("starts", starts).withColumn("hits", F.expr(member))
        near = F.when(F.size("hits") > 0, F.concat(*(_around_hits(n, seed) for n in lengths))) if lengths else F.lit(None).cast("array<struct<at:int,window:array<string>>>")
        rows = hit if part == 0 else hit.where(F.size("hits") > 0)
        found.append(rows.select("id", "text_hash", F.size("words").cast("long").alias("n_words"), near.alias("near"), F.lit(part == 0).alias("first")))
    return kept(reduce(DataFrame.unionAll, found))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark, one row for each input row.

    Columns: id, text_hash, n_words, n_hit (words inside any occurrence of a benchmark
    window), spans (array of start word, counted from 1, and number of words) and items
    (ids of the benchmark items concerned, as sorted strings).  Clean documents have
    n_hit zero and empty arrays.  NULL texts have no words.
    """
    windows = kept(benchmark_windows(benchmark))
    candidates = _candidates(documents, windows)
    hits = (
        candidates.where("near is not null")
        .select("id", "text_hash", F.explode("near").alias("near"))
        .select("id", "text_hash", "near.at", "near.window")
        .join(windows, "window")
    )
    span = F.struct(F.col("at"), F.col("n_words").alias("length"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    shared = hits.groupBy("id", "text_hash").agg(F.collect_set(span).alias("spans"), F.collect_set("items").alias("items"))
    shared = kept(shared.select(
        F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.size(covered).cast("long").alias("n_hit"), "spans",
        F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items"),
    ))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & F.col("text_hash").eqNullSafe(F.col("hit_hash"))
    return candidates.where("first").join(shared, same, "left").select(
        "id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<at:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no benchmark window, columns unchanged."""
    dirty = kept(contamination(documents, benchmark).where("n_hit > 0").select("id", "text_hash").distinct())
    same = F.expr("contaminated.id <=> given.doc_id and contaminated.text_hash = xxhash64(given.text)")
    return documents.alias("given").join(broadcast_if_small(dirty).alias("contaminated"), same, "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
