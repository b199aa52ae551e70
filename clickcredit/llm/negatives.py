"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every anchor is scored against every row by exact integer inner products.  Rows are dealt into
blocks and anchors into others; a task multiplies one block of anchors by one block of rows, tile
by tile, with Strassen's recursion.  From each tile only the best few of every anchor, or of each
of its windows, go on, and Spark merges those of all blocks by rank.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.common import kept

POSITIVES, NEGATIVES = 5, 5
#: A negative scores from so many percent of the positive's score up to all of it.
MIN_PERCENT = 80
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows and anchors that one task multiplies, and those of a tile.
BLOCK_ROWS = BLOCK_ANCHORS = 4096
_TILE_ROWS, _TILE_ANCHORS = 1024, 256
#: Matrices with a side up to this are multiplied directly.
_DIRECT = 32
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices from seven half-sized products, odd sides padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= _DIRECT:
        return a @ b
    a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    whole = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return whole[:rows, :columns]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, short ones padded with zeros."""
    found = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(found, vectors):
        row[: len(vector)] = vector
    return found


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the n highest scores of each row, ties by column; ``_NONE`` never counts."""
    if scores.shape[1] > n:
        least = np.partition(scores, -n, axis=1)[:, -n, None]
        row, column = np.nonzero((scores >= least) & (scores > _NONE))
    else:
        row, column = np.nonzero(scores > _NONE)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[first], column[first]


def _tiles(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Tiles (anchors, rows, scores) of one block, rows in order of their ids."""
    rows = rows.sort_values("id")
    width = max((len(v) for side in (anchors, rows) for v in side["vector"]), default=0)
    parts = [rows[i : i + _TILE_ROWS] for i in range(0, len(rows), _TILE_ROWS)]
    parts = [(part, _matrix(part["vector"], width).T) for part in parts]
    for i in range(0, len(anchors), _TILE_ANCHORS):
        mine = anchors[i : i + _TILE_ANCHORS]
        matrix = _matrix(mine["vector"], width)
        for part, columns in parts:
            yield mine, part, strassen(matrix, columns)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, n: int) -> pd.DataFrame:
    found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
    for label, mine in anchors.groupby("label"):
        for tile, part, scores in _tiles(mine, rows[rows["label"] == label]):
            scores[tile["id"].to_numpy()[:, None] == part["id"].to_numpy()] = _NONE
            row, column = _best(scores, n)
            found.append(pd.DataFrame({
                "anchor_id": tile["id"].to_numpy()[row], "positive_id": part["id"].to_numpy()[column], "positive_score": scores[row, column],
            }))
    return pd.concat(found)


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, n: int, percent: int) -> pd.DataFrame:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = [pd.DataFrame({name: [] for name in names}, dtype="int64")]
    for tile, part, scores in _tiles(anchors, rows):
        other = tile["label"].to_numpy()[:, None] != part["label"].to_numpy()
        for place in range(tile["positives"].map(len).max()):
            has = np.flatnonzero(tile["positives"].map(len) > place)
            positive = [tile["positives"].iloc[i][place] for i in has]
            score = np.array([p["positive_score"] for p in positive], np.int64)
            window = other[has] & (percent * score[:, None] <= 100 * scores[has]) & (scores[has] <= score[:, None])
            row, column = _best(np.where(window, scores[has], _NONE), n)
            found.append(pd.DataFrame(dict(zip(names, (
                tile["id"].to_numpy()[has[row]], np.array([p["positive_id"] for p in positive], np.int64)[row], score[row],
                part["id"].to_numpy()[column], scores[has[row], column],
            )))))
    return pd.concat(found)


def _ranked(frame: DataFrame, by: list[str], score: str, other: str, n: int) -> DataFrame:
    """The first n of each group by falling score, ties by id, with their ``rank``; each task passes on n at most."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    min_percent: int = MIN_PERCENT, scale: int = SCALE,
) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels within the window below the positive.

    ``vectors`` has columns id (long), label and vector (array of numbers); ``is_anchor`` is a
    condition on them.  Scores are inner products of the components multiplied by ``scale`` and
    rounded down, exact while they fit 57 bits; a shorter vector counts as padded with zeros.
    Higher scores come first, ties by smaller id.  Positives are other rows of the anchor's label.
    A negative scores at least ``min_percent`` percent of the positive, and no more than it.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part.
    Rows that share an id count once, with the smallest label and vector.  An anchor without
    positives, or a positive without negatives, has no row.  Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.select("id", "label", "vector", is_anchor.alias("anchor")).where("id is not null and label is not null and vector is not null").where(finite)
    rows = kept(usable.groupBy("id").agg(F.min(F.struct("label", scaled.alias("vector"), "anchor")).alias("row")).select("id", "row.*"))
    anchors = rows.where("anchor").drop("anchor")
    n_rows, n_anchors = rows.count(), anchors.count()
    parallel = max(rows.sparkSession.sparkContext.defaultParallelism, 1)
    across = max(-(-n_rows // BLOCK_ROWS), min(parallel, -(-n_rows // _TILE_ROWS)), 1)
    down = max(-(-n_anchors // BLOCK_ANCHORS), 1)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Columns of their own: Spark drops those that both sides of a cogroup share if only some results are used.
    own = [F.col(name).alias(name) for name in ("id", "label", "vector")]
    dealt = rows.select(*own, block(across).alias("across"), every(down).alias("down")).groupBy("across", "down")

    def multiplied(anchors: DataFrame, work, schema: str) -> DataFrame:
        mine = anchors.select("*", block(down).alias("down"), every(across).alias("across")).groupBy("across", "down")
        return mine.cogroup(dealt).applyInPandas(work, schema)

    found = multiplied(anchors, partial(_positives, n=positives), "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    with_positives = kept(anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id"))
    pair = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = multiplied(with_positives, partial(_negatives, n=negatives, percent=min_percent), pair)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
