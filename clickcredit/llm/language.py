"""Language of texts, word by word, so that mixed texts fall into spans.

Each word is scored by the letter triples of the languages whose scripts it may be in.
The best path through the word scores, with a penalty for each change of language, labels
the spans; the language with the most letters is the text's.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table, words

#: The model learns from at most so many labelled texts, those of smallest id hash.
TRAINING_TEXTS = 4096
#: What a change of language costs, in natural-log units of word score.
SWITCH_PENALTY = 12.0
#: No single word speaks stronger against a language than this.
MAX_WORD_SCORE = 10.0
#: A script belongs to a language that begins at least this share of its words in it.
MIN_SCRIPT_SHARE = 0.01
_CHUNK_CHARS = 8_000_000
#: First code point of each stretch of letters, in order; other characters count with the stretch before.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"),
)
_STARTS = [start for start, _ in SCRIPTS]


def _script(letter: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def _letters(word: bytes) -> str:
    text = word.decode("utf-8").lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


def _triples(letters: str) -> list[str]:
    padded = f" {letters} "
    return [padded[i : i + 3] for i in range(len(letters))]


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of letter triples (a row each, the last for unseen ones), and the languages of each script."""

    languages: tuple[str, ...]
    triples: dict[str, int]
    chances: np.ndarray
    scripts: dict[str, np.ndarray]

    def word_scores(self, spelled: list[str]) -> np.ndarray:
        """A row per word: zero for the likeliest language, below for the others; all zero without letters."""
        scores = np.zeros((len(spelled), max(len(self.languages), 1)), np.float32)
        lettered = [i for i, letters in enumerate(spelled) if letters]
        if not lettered or not self.languages:
            return scores
        size = np.array([len(spelled[i]) for i in lettered])
        unseen = len(self.triples)
        found = np.fromiter((self.triples.get(t, unseen) for i in lettered for t in _triples(spelled[i])), np.int64)
        sums = np.add.reduceat(self.chances[found], np.cumsum(size) - size)
        every = np.ones(len(self.languages), bool)
        candidates = np.array([self.scripts.get(_script(spelled[i][0]), every) for i in lettered])
        sums = np.where(candidates, sums, -math.inf)
        scores[lettered] = np.maximum(sums - sums.max(1, keepdims=True), -MAX_WORD_SCORE)
        return scores


def _count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter[tuple[str, str, str]] = Counter()
        for text, lang in zip(batch["text"], batch["lang"]):
            for word, n in Counter(words(text)).items():
                letters = _letters(word)
                for triple in _triples(letters):
                    found[lang, "triple", triple] += n
                if letters:
                    found[lang, "script", _script(letters[0])] += n
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "kind", "value", "n"])


def train(documents: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from a bounded sample of ``documents`` (doc_id, text, lang); rows without lang are left out."""
    order = F.xxhash64("doc_id")
    chosen = documents.where("lang is not null").select("doc_id", "lang").orderBy(order, "doc_id").limit(max_texts)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").select("lang", "text")
    counted = sample.mapInPandas(_count_triples, "lang string, kind string, value string, n long").groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toPandas()
    table = counted[counted["kind"] == "triple"].pivot(index="value", columns="lang", values="n").fillna(0.0).sort_index(axis=1)
    languages = tuple(table.columns)
    total = table.sum().to_numpy() + 0.5 * (len(table) + 1)
    chances = np.log((table.to_numpy(float) + 0.5) / total) if languages else np.zeros((0, 0))
    scripts = counted[counted["kind"] == "script"].pivot(index="value", columns="lang", values="n").reindex(columns=list(languages)).fillna(0.0)
    shares = scripts / scripts.sum()
    return LanguageModel(
        languages, {triple: i for i, triple in enumerate(table.index)}, np.vstack([chances, np.log(0.5 / total)]),
        {name: row.to_numpy() >= MIN_SCRIPT_SHARE for name, row in shares.iterrows() if (row >= MIN_SCRIPT_SHARE).any()},
    )


def best_paths(scores: np.ndarray, length: np.ndarray, penalty: float) -> np.ndarray:
    """The Viterbi label of every word of many texts at once.

    ``scores`` has a row per word, texts one after the other, and a column per label.  All texts
    advance together, a word at a time, the longest first in line.
    """
    order = np.argsort(-length, kind="stable")
    start = (np.cumsum(length) - length)[order]
    steps = int(length.max(initial=0))
    active = np.searchsorted(-length[order], -np.arange(steps), side="left")
    value = np.zeros((len(length), scores.shape[1]), scores.dtype)
    stays, source = np.ones(scores.shape, bool), np.zeros(len(scores), np.int32)
    for t in range(steps):
        n = active[t]
        row, now = start[:n] + t, value[:n]
        if t:
            best = now.argmax(1)
            changed = now[np.arange(n), best][:, None] - penalty
            stays[row], source[row] = now >= changed, best
            now = np.maximum(now, changed)
        value[:n] = now + scores[row]
    label, state = np.zeros(len(scores), np.int32), value.argmax(1)
    for t in reversed(range(steps)):
        n = active[t]
        row, now = start[:n] + t, state[:n]
        label[row] = now
        state[:n] = np.where(stays[row, now], now, source[row])
    return label


def _label_texts(texts: list[str | None], model: LanguageModel) -> Iterator[tuple[str, float, list[dict]]]:
    number: dict[bytes, int] = defaultdict(count().__next__)
    which = [np.fromiter(map(number.__getitem__, words(t)), np.int64) for t in texts]
    spelled = [_letters(word) for word in number]
    table = model.word_scores(spelled)
    size = np.array([len(letters) for letters in spelled], np.int64)
    every = np.concatenate([*which, np.zeros(0, np.int64)])
    label = best_paths(table[every], np.array([len(w) for w in which], np.int64), SWITCH_PENALTY)
    at = 0
    for own in which:
        labels, letters = label[at : at + len(own)], size[own]
        at += len(own)
        if not letters.sum() or not model.languages:
            yield "und", 0.0, []
            continue
        share = np.bincount(labels, letters, len(model.languages)) / letters.sum()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(own)]]).tolist()
        spans = [{"start": a, "stop": b, "lang": model.languages[labels[a]]} for a, b in zip(edges, edges[1:])]
        yield model.languages[int(share.argmax())], float(share.max()), spans


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of a text's ``lang``, its share of the letters (``score``) and ``spans``.

    Spans (start, stop, lang) count words from zero, split at ASCII white space.  A NULL text,
    or one without letters, is ``und`` with score zero and no spans; so is any text if the
    model has learned no language.
    """

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,stop:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        found, part, chars = [], [], 0
        for text in texts:
            part.append(text)
            chars += len(text or "")
            if chars >= _CHUNK_CHARS:
                found += _label_texts(part, model)
                part, chars = [], 0
        found += _label_texts(part, model)
        return pd.DataFrame(found, columns=["lang", "score", "spans"])

    return label(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter, chosen by id, is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
