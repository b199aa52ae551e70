"""Documents linked by the overlap of their word shingles, without losing a link.

Two sets can reach the wanted similarity only if that share of each one's shingles occurs in other
documents too.  So the first step finds the shingles that occur more than once: shingles are dealt
by hash to places that count them, and the repeated ones return to their documents.  Most documents
have too few of them and are done.

The others are searched by groups.  Similar documents are partitioned into groups: each is compared
with a few hubs, documents that share most of its rarest shingles, and linked ones form a group.  A
matrix of shingles and groups holds the union of each group's rarest shingles.  Where a document meets
another group's union, the shingles that are left from there on bound what it can share with any
member, and only groups that reach the bound are opened.  There a document is compared with the group's
center, and with other members only where the shingles that both have apart from the center can make up
for it.  A large group of near copies is one group, so its members are neither compared pair by pair nor
held in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table, stored
from clickcredit.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Shingles of so many documents are sorted and dealt at once, or those of one longer text.
BLOCK_SHINGLES = 2_000_000
#: Repeated shingles are sought in buckets: one for about so many characters, and one to eight a shuffle partition.
BUCKET_CHARS = 12_000_000
#: How often documents meet new hubs before groups are opened, and how many hubs each time.
HUB_TURNS, HUBS = 2, 8
#: Sets with so many repeated shingles in all (8 bytes each) are sent to every executor to be compared; more are shuffled.
BROADCAST_SHINGLES = 4_000_000
#: Distinct words whose hashes a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
_WEIGHTS = np.random.default_rng(13).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _shingles(text: str | None, width: int, hashes: _WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = (text or "").encode("utf-8").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    sums = sum((values[i : len(values) - width + 1 + i] * _WEIGHTS[i] for i in range(width)), np.zeros(0 if not width else len(values) - width + 1, np.uint64))
    sums ^= sums >> np.uint64(32)
    return np.unique(sums * _WEIGHTS[-1])


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, like places together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


_DEALT = "bucket int, block long, doc_id {}, place long, n long, shingles binary, owners binary, counts binary"


def _deal(batches: Iterator[pa.RecordBatch], schema: pa.Schema, width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """For each block of documents a row a document, and a row with the shingles of each bucket and their owners."""
    hashes, place = _WordHashes(), TaskContext.get().partitionId() << 40
    documents, sets, seen, total = [], [], {}, 0

    def finished() -> pa.RecordBatch:
        block = place - len(sets)
        rows = [(block % buckets, block, doc_id, block + at, len(sets[at]), None, None, None) for doc_id, at in documents]
        values = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets), dtype=np.uint32), list(map(len, sets)))
        order = np.argsort(values)
        values, owners = values[order], owners[order]
        edges = np.searchsorted(values, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
        for bucket, (mine, theirs) in enumerate(zip(np.split(values, edges), np.split(owners, edges))):
            if len(mine):
                rows.append((bucket, block, None, None, len(mine), _pack(np.diff(mine, prepend=np.uint64(0))), _pack(theirs), None))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = _shingles(text.as_py(), width, hashes)
            key = found.tobytes() if len(found) < 100 else xxhash.xxh3_128_digest(found)
            at = seen.get(key) if len(found) else None
            if at is None:
                at = seen[key] = len(sets)
                sets.append(found)
                place, total = place + 1, total + len(found)
            documents.append((doc_id, at))
            if total >= BLOCK_SHINGLES or len(documents) >= BLOCK_SHINGLES // 10:
                yield finished()
                documents, sets, seen, total = [], [], {}, 0
    if documents:
        yield finished()


def _repeated(rows: pa.Table) -> pa.Table:
    """The rows of one bucket with only the shingles that occur in more than one set, and how often they do."""
    dealt = rows.filter(pc.is_valid(rows["shingles"]))
    if not len(dealt):
        return rows
    parts = [np.cumsum(_unpack(s, n, np.uint64), dtype=np.uint64) for s, n in zip(dealt["shingles"].to_pylist(), dealt["n"].to_pylist())]
    _, which, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    counts = np.split(count[which].astype(np.uint32), np.cumsum(list(map(len, parts)))[:-1])
    found = []
    for row, values, count in zip(dealt.to_pylist(), parts, counts):
        again = count > 1
        owners = _unpack(row["owners"], row["n"], np.uint32)[again]
        found.append(row | {"n": len(owners), "shingles": _pack(values[again]), "owners": _pack(owners), "counts": _pack(count[again])})
    return pa.concat_tables([rows.filter(pc.is_null(rows["shingles"])), pa.Table.from_pylist(found, rows.schema)])


_SETS = "doc_id {}, place long, n_shingles long, shingles array<long>"


def _with_repeated(rows: pa.Table, schema: pa.Schema, percent: int) -> pa.Table:
    """The documents of one block; the first of each set that can have partners holds its repeated shingles, rarest first."""
    dealt, documents = rows.filter(pc.is_valid(rows["shingles"])), rows.filter(pc.is_null(rows["shingles"])).sort_by("place")
    packed = {name: dealt[name].to_pylist() for name in ("n", "shingles", "owners", "counts")}
    owners, values, counts = (
        np.concatenate([np.zeros(0, kind), *(_unpack(p, n, kind) for p, n in zip(packed[name], packed["n"]))])
        for name, kind in (("owners", np.uint32), ("shingles", np.uint64), ("counts", np.uint32))
    )
    order = np.lexsort((values, counts, owners))
    owners, values = owners[order], values[order].view(np.int64)
    places, sizes = documents["place"].to_numpy(), documents["n"].to_numpy()
    at = places - documents["block"].to_numpy()
    low, high = np.searchsorted(owners, at), np.searchsorted(owners, at, side="right")
    able = (sizes > 0) & (100 * (high - low) >= percent * sizes) & (np.diff(places, prepend=-1) != 0)
    shingles = pa.array([values[i:j] if ok else None for i, j, ok in zip(low, high, able)], schema.field("shingles").type)
    return pa.Table.from_arrays([documents["doc_id"], documents["place"], documents["n"], shingles], schema=schema)


def repeated_shingles(documents: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every document's set of shingles: (doc_id, place, n_shingles, shingles).

    ``place`` names the set; equal sets of one block of documents share it, wordless texts never.
    ``shingles`` lists those that occur in other sets too, rarest first.  It is NULL where they are
    less than ``min_percent`` percent of the set, and for all but one of the rows of a place.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    dealt, sets = _DEALT.format(kind), _SETS.format(kind)
    dealt_schema, sets_schema = (spark.createDataFrame([], s).toArrow().schema for s in (dealt, sets))
    chars, partitions = documents.agg(F.sum(F.length("text"))).first()[0] or 0, int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, min(chars // BUCKET_CHARS, 8 * partitions))
    rows = documents.select("doc_id", "text").mapInArrow(partial(_deal, schema=dealt_schema, width=width, buckets=buckets), dealt)

    def returned(rows: pa.Table) -> pa.Table:
        return _with_repeated(rows, sets_schema, min_percent)

    return rows.groupBy("bucket").applyInArrow(_repeated, dealt).groupBy("block").applyInArrow(returned, sets)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (one, other) whose similarity is high enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("place").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shingles").alias(f"of_{name}"))

    both = pairs.join(side("one"), "one").join(side("other"), "other")
    common = F.size(F.array_intersect("of_one", "of_other"))
    return both.where(100 * common >= percent * (F.col("n_one") + F.col("n_other") - common)).select("one", "other")


def _grouped(rows: DataFrame, links: list[DataFrame]) -> DataFrame:
    """The rows with the ``group`` of their place: the smallest place reachable over the links."""
    if not links:
        return rows.withColumn("group", F.col("place"))
    roots = connected_components(reduce(DataFrame.union, links)).select(F.col("node").alias("place"), "root")
    return rows.join(roots, "place", "left").withColumn("group", F.coalesce("root", "place")).drop("root")


def _hub_links(rarest: DataFrame, sets: DataFrame, percent: int, turn: int) -> DataFrame:
    """Links to hubs of other groups: each shingle's hubs are the places of smallest hash, by several hashes, among those that have it."""
    first = (F.min_by(F.struct("place", "group"), F.xxhash64("place", F.lit(turn * HUBS + i))) for i in range(HUBS))
    hubs = rarest.groupBy("shingle").agg(F.array_distinct(F.array(*first)).alias("hubs")).select("shingle", F.explode("hubs").alias("hub"))
    met = rarest.join(hubs, "shingle").where(F.col("group") != F.col("hub.group"))
    shared = met.groupBy(F.col("place").alias("one"), F.col("hub.place").alias("other")).agg(F.count("*").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("shared"), "other"))
    return stored(_similar(shared.withColumn("rank", rank).where(F.col("rank") <= HUBS).select("one", "other"), sets, percent))


def _links_between_groups(rarest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents to members of larger groups, of which only those that can hold a partner are opened.

    From their first common shingle on, two sets can share no more than either has ``left``; a group
    is given the most that any member has left there, and its smallest set.
    """
    sizes = rarest.groupBy("group").agg(F.count_distinct("place").alias("members"))
    rows = stored(rarest.join(sizes, "group").withColumn("rank", F.struct("members", "group")))
    unions = rows.groupBy("shingle", F.col("rank").alias("opened")).agg(F.max("left").alias("most_left"), F.min("n").alias("least_n"))

    def enough(left: str, n: str) -> Column:
        return (100 + percent) * F.least("left", left) >= percent * (F.col("n") + F.col(n))

    opened = stored(
        rows.join(unions, "shingle").where((F.col("rank") < F.col("opened")) & enough("most_left", "least_n")).select("place", "opened").distinct()
    )
    if opened.isEmpty():
        return opened.select(F.col("place").alias("one"), F.col("place").alias("other"))
    members = stored(rows.select("place", F.col("rank").alias("opened")).distinct().join(opened.select("opened").distinct(), "opened").join(sets, "place"))
    return _links_to_members(opened, members, sets, percent)


def _links_to_members(opened: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect each document with the groups ``opened`` for it, if any member is similar enough.

    It is first compared with the group's center, the member whose shingles are the most common there.  If
    they aren't similar, it can share with a member no more of the center's shingles than either has, and
    beyond these only what both have apart from the center, which is little and counted exactly.  A group
    of one document is its center, so there the first comparison settles it.
    """
    each = members.select("opened", "place", "n_shingles", F.explode("shingles").alias("shingle"))
    common = each.join(each.groupBy("opened", "shingle").agg(F.count("*").alias("times")), ["opened", "shingle"])
    fit = common.groupBy("opened", "place").agg((F.sum("times") / F.max("n_shingles")).alias("fit"))
    centers = fit.groupBy("opened").agg(F.max_by("place", F.struct("fit", "place")).alias("center"))
    cores = stored(centers.join(members.select(F.col("place").alias("center"), F.col("shingles").alias("core")), "center"))
    tried = stored(opened.join(cores.select("opened", "center"), "opened").select(F.col("place").alias("one"), F.col("center").alias("other"), "opened"))
    near = stored(_similar(tried.select("one", "other"), sets, percent))
    left = stored(tried.where("opened.members > 1").join(near, ["one", "other"], "left_anti").select(F.col("one").alias("place"), "opened"))

    def apart(rows: DataFrame, name: str) -> DataFrame:
        inside, beyond = F.size(F.array_intersect("shingles", "core")), F.array_except("shingles", "core")
        return stored(rows.join(cores, "opened").where("place != center").select(
            "opened", F.col("place").alias(name), F.col("n_shingles").alias(f"n_{name}"), inside.alias(f"in_{name}"), beyond.alias(f"beyond_{name}")
        ))

    def enough(beyond: Column) -> Column:
        return (100 + percent) * (F.least("in_one", "in_other") + beyond) >= percent * (F.col("n_one") + F.col("n_other"))

    one, other = apart(left.join(sets, "place"), "one"), apart(members.join(left.select("opened").distinct(), "opened"), "other")
    both = one.withColumn("shingle", F.explode("beyond_one")).join(other.withColumn("shingle", F.explode("beyond_other")), ["opened", "shingle"])
    beyond = both.groupBy("one", "other", "n_one", "n_other", "in_one", "in_other").agg(F.count("*").alias("beyond")).where(enough(F.col("beyond")))
    sizes = ["opened", "n_other", "in_other"]
    inside = one.join(other.select(*sizes).distinct(), "opened").where(enough(F.lit(0))).join(other, sizes)
    pairs = beyond.select("one", "other").union(inside.select("one", "other")).distinct()
    return near.union(stored(_similar(pairs, sets, percent)))


def set_links(sets: DataFrame, min_percent: int = MIN_PERCENT) -> list[DataFrame]:
    """Tables of links (one, other) between places that together connect the same ones as all pairs of similar sets would.

    ``sets`` is a stored result of :func:`repeated_shingles`.  Two sets that are similar enough share one of
    their rarest shingles: all but so many of the most frequent ones as the similarity leaves room for.
    """
    sets = sets.where("shingles is not null").select("place", "n_shingles", "shingles")
    needed = F.ceil(F.col("n_shingles") * min_percent / 100).cast("int")
    first = F.posexplode(F.slice("shingles", F.lit(1), F.size("shingles") - needed + 1)).alias("at", "shingle")
    rarest = stored(
        sets.select("place", F.col("n_shingles").alias("n"), F.size("shingles").alias("size"), first)
        .select("place", "n", "shingle", (F.col("size") - F.col("at")).alias("left"))
    )
    if (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        sets = F.broadcast(sets)
    found: list[DataFrame] = []
    for turn in range(HUB_TURNS):
        groups = stored(_grouped(rarest, found))
        found.append(_hub_links(groups, sets, min_percent, turn))
    return [*found, _links_between_groups(stored(_grouped(rarest, found)), sets, min_percent)]


def similar_documents(documents: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of every document by Jaccard similarity: (doc_id, n_shingles, component_id).

    Words are split at ASCII white space, with A-Z lower-cased.  A text's set holds its distinct
    shingles of ``width`` words; a text with fewer words is one shingle.  Documents are linked if the
    shingles in both are at least ``min_percent`` percent of those in either; ``component_id`` is the smallest id
    reachable over links, the document's own included.  One row returns for each input row.  NULL
    and wordless texts have no shingles and keep their own id, as does a row without an id whose
    group has none.  Shingles are compared as 64-bit hashes.
    """
    sets = stored(repeated_shingles(documents, width, min_percent))
    groups = stored(_grouped(sets.select("doc_id", "n_shingles", "place"), set_links(sets, min_percent)))
    smallest = stored(groups.groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return groups.join(smallest, "group").select("doc_id", "n_shingles", "component_id")


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the group of documents it overlaps with."""
    return similar_documents(read_table(spark, folder, "documents"))
