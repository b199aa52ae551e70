"""Document quality: fixed rules, then an isolation forest over the rules' statistics.

The forest splits the space of statistics at random around labelled good documents;
a document that few splits suffice to set apart from them is anomalous.  From which score on a
document is rejected is calibrated on other labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: At most so many labelled documents fit the forest and its threshold.
MAX_LABELLED = 8192
#: Share of the labelled good documents that the forest may reject at most.
MAX_GOOD_LOSS = 0.005
TREES, TREE_ROWS = 128, 512

_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOL_BYTES = list(SYMBOLS.encode())
_WEIGHTS = np.random.default_rng(8).integers(1, 1 << 62, WINDOW_WORDS, dtype=np.int64) * 2 + 1


def _repeated_words(tokens: list[bytes]) -> int:
    """Words inside windows that occur at least twice in the text."""
    n = len(tokens) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, tokens), np.int64, len(tokens))
    windows = sum(hashes[i : i + n] * weight for i, weight in enumerate(_WEIGHTS))
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(count[which] > 1)
    if not len(candidates):
        return 0
    texts = [b" ".join(tokens[i : i + WINDOW_WORDS]) for i in candidates]
    found = Counter(texts)
    starts = candidates[[found[t] > 1 for t in texts]]
    return int(np.minimum(np.diff(starts, append=len(tokens)), WINDOW_WORDS).sum())


def _statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    if not tokens:
        return (0,) * 7
    count = np.bincount(np.frombuffer(text.encode("utf-8"), np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (
        len(tokens), len(text) - int(count[_SPACES].sum()), int(count[_SYMBOL_BYTES].sum()),
        len(lines) - len(set(lines)), _repeated_words(tokens), len(lines), int(count[65:91].sum()),
    )


def _all_statistics(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in _STATISTICS.split(", ")]
    return pd.DataFrame([_statistics(t) for t in texts], columns=names, dtype="int64")


def text_statistics(text: Column | str) -> Column:
    """Rule statistics of each text; all zero for a NULL or wordless one.

    Words are split at ASCII white space; ``word_chars`` and ``n_symbols`` count
    characters, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words`` words in
    eight-word windows that occur twice or more, ``n_capitals`` the letters A-Z.
    """
    return F.pandas_udf(_all_statistics, _STATISTICS)(text)


def _features(statistics: pd.DataFrame) -> np.ndarray:
    """Ratios, so that length alone never makes a document anomalous; roots spread the small ones."""
    s = {name: statistics[name].to_numpy(float) for name in statistics}
    n, chars, lines = (np.maximum(s[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        s["word_chars"] / n,
        np.sqrt(s["n_symbols"] / n), np.sqrt(s["n_capitals"] / chars),
        np.sqrt(s["n_repeat_words"] / n), np.sqrt(s["n_dup_lines"] / lines),
    ])


def _mean_path(n: float) -> float:
    """Mean depth at which a random tree over n rows sets one apart."""
    return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays of nodes: feature and cut, the two children, and the depth at a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    usual: float
    trees: int
    threshold: float = math.inf

    @staticmethod
    def fit(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, size: int = TREE_ROWS, seed: int = 1) -> IsolationForest:
        """Grow trees over normal ``rows`` inside the box from ``low`` to ``high``.

        Cuts are drawn from the whole of a node's box, not only from where its rows lie, so
        regions without any normal row are cut off early.
        """
        random = np.random.default_rng(seed)
        size = min(size, len(rows))
        deepest = math.ceil(math.log2(max(size, 2)))
        nodes: list[tuple] = [()] * trees
        todo = [(t, rows[random.choice(len(rows), size, replace=False)], low, high, 0) for t in range(trees)]
        while todo:
            at, part, low, high, level = todo.pop()
            if len(part) <= 1 or level >= deepest or not (high > low).any():
                nodes[at] = (0, math.inf, at, at, level + _mean_path(len(part)))
                continue
            feature = random.choice(np.flatnonzero(high > low))
            cut = random.uniform(low[feature], high[feature])
            below, edge = part[:, feature] <= cut, np.arange(len(low)) == feature
            nodes[at] = (feature, cut, len(nodes), len(nodes) + 1, 0.0)
            todo.append((len(nodes), part[below], low, np.where(edge, cut, high), level + 1))
            todo.append((len(nodes) + 1, part[~below], np.where(edge, cut, low), high, level + 1))
            nodes += [(), ()]
        feature, cut, left, right, depth = map(np.array, zip(*nodes))
        return IsolationForest(feature, cut, np.column_stack([left, right]), depth, _mean_path(size) or 1.0, trees)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: the higher, the fewer splits set the row apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for tree in range(self.trees):
            node = np.full(len(rows), tree)
            while True:
                below = self.child[node, (rows[every, self.feature[node]] > self.cut[node]).astype(int)]
                if (below == node).all():
                    break
                node = below
            total += self.depth[node]
        return 2 ** (-total / self.trees / self.usual)


def fit_forest(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> IsolationForest | None:
    """Fit on half of the good documents in a bounded labelled sample and calibrate on the others.

    ``labels`` has columns doc_id and quality (1 good, 0 bad).  The sample is the
    ``max_labelled`` ids of smallest hash, so it is the same in every run.  The threshold
    lets at most ``MAX_GOOD_LOSS`` of the good documents go.  Without labelled
    documents there is no forest, and only the fixed rules reject.
    """
    order = F.xxhash64("doc_id")
    sample = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(order, "doc_id").limit(max_labelled)
    )
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("quality", (order % 2 == 0).alias("fits"), text_statistics("text").alias("s"))
        .select("quality", "fits", "s.*").toPandas()
    )
    # Filtered here: Spark would push a condition on the statistics below the join and compute them for every document.
    rows = rows[rows["n_words"] >= MIN_WORDS].sort_values(list(rows.columns))
    fits, good = rows["fits"].to_numpy(bool), rows["quality"].to_numpy() == 1
    if not (fits & good).any() or not (~fits & good).any():
        return None
    features = _features(rows)
    forest = IsolationForest.fit(features[fits & good], features[fits].min(0), features[fits].max(0))
    threshold = np.quantile(forest.score(features[~fits & good]), 1 - MAX_GOOD_LOSS, method="higher")
    return replace(forest, threshold=float(threshold))


def quality_verdict(text: Column | str, forest: IsolationForest | None) -> Column:
    """A struct of a text's rule statistics and verdict.

    Beside the statistics it holds ``base_failed`` (under 20 words, or over 30 percent of
    them in repeated windows), ``anomaly_score`` (0 to 1; 0 without a forest) and ``kept``:
    false if a fixed rule fails or the score exceeds the calibrated threshold.  NULL and
    wordless texts fail.
    """

    @F.pandas_udf(_STATISTICS + ", base_failed boolean, anomaly_score double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = _all_statistics(texts)
        n = rows["n_words"]
        failed = (n < MIN_WORDS) | (100 * rows["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
        score = forest.score(_features(rows)) if forest else np.zeros(len(rows))
        kept = ~failed & (score <= (forest.threshold if forest else math.inf))
        return rows.assign(base_failed=failed, anomaly_score=score, kept=kept)

    return verdict(text)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose :func:`quality_verdict` is ``kept``, columns unchanged."""
    return documents.where(quality_verdict("text", fit_forest(documents, labels))["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    documents = read_table(spark, folder, "documents")
    forest = fit_forest(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", quality_verdict("text", forest).alias("v")).select(
        "doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines", "v.n_repeat_words",
        "v.base_failed", "v.kept", "v.anomaly_score",
    )
