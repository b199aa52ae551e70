"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Only distinct fingerprints are compared, so any number of exact copies costs one
entry.  Fingerprints within ``max_distance`` bits agree fully on at least one of
``max_distance + 1`` blocks of bits, and, among the bits outside that block, on at
least one of as many sub-blocks.  Each such pair of block and sub-block deals the
fingerprints into small shards; a BK-tree per shard (children keyed by their bit
distance to the parent) finds the pairs within the radius.  A shard beyond
``SHARD_LIMIT`` fingerprints is dealt as overlapping pieces, so that every pair still
meets in some tree and no task holds an unbounded shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import broadcast_if_small, kept, read_table, words
from clickcredit.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_LIMIT = 8192
_SEED = 42
_BITS = 64
_CHUNK = 1 << 16
#: For each value of a byte, its eight bits.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _fingerprint(text: str | None, shingle: int) -> int:
    tokens = [w.lower() for w in words(text)]
    if not tokens:
        return 0
    width = min(shingle, len(tokens))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=_SEED), map(b" ".join, zip(*(tokens[i:] for i in range(width)))))
    ones, total = np.zeros((8, 8), np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _CHUNK), np.uint64)):
        lanes = chunk.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
        total += len(chunk)
    return int.from_bytes(np.packbits(2 * ones.ravel() > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer.

    Words are split at ASCII white space, with A-Z lower-cased; a bit is set if it is
    set in over half the XXH64 hashes of the word shingles, repeats included.  A text of
    fewer words is one shingle; a NULL or wordless text has fingerprint zero.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _shard_masks(max_distance: int) -> list[int]:
    """Bit masks of which two fingerprints within the distance agree on at least one."""
    parts = max_distance + 1

    def split(bits: list[int]) -> list[list[int]]:
        return [bits[len(bits) * i // parts : len(bits) * (i + 1) // parts] for i in range(parts)]

    masks = []
    for block in split(list(range(_BITS))):
        rest = [bit for bit in range(_BITS) if bit not in block]
        masks += [sum(1 << bit for bit in block + sub) for sub in split(rest)]
    return [mask - (1 << _BITS) if mask >> (_BITS - 1) else mask for mask in masks]


def _grow(shards: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree per shard, grown level by level: each entry's root, parent and distance to it."""
    _, first, shard = np.unique(shards, return_index=True, return_inverse=True)
    roots = first[shard]
    parent, edge, at = np.full(len(prints), -1), np.zeros(len(prints), np.int64), roots.copy()
    rest = np.flatnonzero(at != np.arange(len(prints)))
    while len(rest):
        distance = np.bitwise_count(prints[rest] ^ prints[at[rest]]).astype(np.int64)
        slots, first, slot = np.unique(at[rest] * (_BITS + 1) + distance, return_index=True, return_inverse=True)
        child = rest[first]
        parent[child], edge[child] = np.divmod(slots, _BITS + 1)
        at[rest] = child[slot]
        rest = rest[at[rest] != rest]
    return roots, parent, edge


def _search(prints: np.ndarray, roots: np.ndarray, parent: np.ndarray, edge: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of entries of one tree within the radius, following only edges that can lead to one."""
    slots = np.where(parent < 0, -1, parent * (_BITS + 1) + edge)
    order = np.argsort(slots, kind="stable")
    slots = slots[order]
    largest = np.bincount(roots).max(initial=1)
    step = max(1, (1 << 21) // int(largest))
    for start in range(0, len(prints), step):
        query = np.arange(start, min(start + step, len(prints)))
        node = roots[query]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            yield query[near], node[near]
            low = np.searchsorted(slots, node * (_BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(slots, node * (_BITS + 1) + np.minimum(distance + radius, _BITS), side="right")
            count = high - low
            query = np.repeat(query, count)
            offset = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            node = order[np.repeat(low, count) + offset]


def _merge(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give both ends of every pair, and all they were merged with, one label."""
    while len(one):
        a, b = label[one], label[other]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]
        open_ = label[one] != label[other]
        one, other = one[open_], other[open_]


def _shard_links(parts: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    frames = list(parts)
    if not frames:
        return
    shards = np.concatenate([f["shard"].to_numpy() for f in frames])
    prints = np.concatenate([f["fingerprint"].to_numpy() for f in frames])
    _, shard, size = np.unique(shards, return_inverse=True, return_counts=True)
    shared = size[shard] > 1
    shards, prints = shards[shared], prints[shared]
    if not len(prints):
        return
    label = np.arange(len(prints))
    bits = prints.view(np.uint64)
    for one, other in _search(bits, *_grow(shards, bits), radius):
        _merge(label, one, other)
    linked = label != np.arange(len(prints))
    yield pd.DataFrame({"one": prints[linked], "other": prints[label[linked]]}).drop_duplicates()


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (one, other) joining all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``fingerprint``, each value once.  The links connect the
    same fingerprints as all pairs within the distance would, but a group of near copies
    adds about one link per member and shard, not one per pair.
    """
    dealt = prints.select(
        "fingerprint",
        F.explode(F.array(*[
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for i, mask in enumerate(_shard_masks(max_distance))
        ])).alias("shard"),
    )
    large = dealt.groupBy("shard").count().where(F.col("count") > SHARD_LIMIT)
    pieces = F.ceil(2 * F.col("count") / SHARD_LIMIT).cast("int")
    piece = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("pieces")).cast("int")
    dealt = (
        dealt.join(large.select("shard", pieces.alias("pieces")), "shard", "left")
        .withColumn("piece", piece)
        .select("fingerprint", F.explode(
            F.when(F.col("pieces").isNull(), F.array("shard")).otherwise(F.transform(
                F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda p: p != F.col("piece")),
                lambda p: F.xxhash64("shard", F.least(p, "piece"), F.greatest(p, "piece")),
            ))
        ).alias("shard"))
    )
    return dealt.repartition("shard").mapInPandas(partial(_shard_links, radius=max_distance), "one long, other long")


def _grouped(documents: DataFrame, id_column: str, text_column: str, shingle: int, max_distance: int) -> DataFrame:
    """Every document as (id, text_hash, fingerprint) with the ``first`` (id, text_hash) of its group; NULL if no row has an id."""
    text = F.col(f"`{text_column}`")
    prints = kept(documents.select(
        F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle).alias("fingerprint")
    ))
    named = F.when(F.col("id").isNotNull(), F.struct("id", "text_hash"))
    distinct = kept(prints.groupBy("fingerprint").agg(F.min(named).alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = kept(rooted.groupBy("root").agg(F.min("first").alias("first")))
    groups = kept(rooted.drop("first").join(smallest, "root").select("fingerprint", "first"))
    return prints.join(groups, "fingerprint")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The near-duplicate group of every document: (id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in ``max_distance`` bits or fewer;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    One row returns for each input row.  Wordless texts share fingerprint zero and are
    linked like any others.  Rows without an id get the group's smallest id, or NULL if
    nobody in it has one.
    """
    groups = _grouped(documents, id_column, text_column, shingle, max_distance)
    return groups.select(F.col("id").alias(id_column), "fingerprint", F.col("first.id").alias("component_id"))


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near copies: the one with the smallest id of each group stays.

    Different texts may share an id: each is judged by its own group, and one row of every
    group stays.  Rows without an id cannot be named as copies of each other and all stay.
    Columns are unchanged.
    """
    groups = _grouped(documents, id_column, text_column, SHINGLE_WORDS, MAX_DISTANCE)
    copies = kept(groups.where(F.struct("id", "text_hash") != F.col("first")).where("id is not null").select(
        F.col("id").alias("_copy_id"), F.col("text_hash").alias("_copy_hash")
    ).distinct())
    own_id = F.col(f"`{id_column}`")
    named = documents.where(own_id.isNotNull()).withColumn("_text_hash", F.xxhash64(F.col(f"`{text_column}`")))
    repeated = kept(groups.where("id is not null").groupBy(F.col("id").alias("_copy_id"), F.col("text_hash").alias("_copy_hash")).count().where("count > 1").drop("count"))
    same = (own_id == F.col("_copy_id")) & (F.col("_text_hash") == F.col("_copy_hash"))
    single = named.join(broadcast_if_small(copies), same, "left_anti")
    if not repeated.isEmpty():
        again = broadcast_if_small(repeated)
        first = single.join(again, same, "left_semi").dropDuplicates([id_column, "_text_hash"])
        single = single.join(again, same, "left_anti").union(first)
    return single.drop("_text_hash").union(documents.where(own_id.isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
