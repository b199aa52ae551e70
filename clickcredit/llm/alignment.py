"""How the tokens of two tokenizers line up over the same text.

Both tokenizers cut a text into runs of bytes.  Wherever a token of each ends at the same byte, a
group closes: usually one token against one.  The arrays of token ends are compared at the current
shift of their indices; the stretch compared doubles while they agree, so long one-to-one stretches
cost few steps.  Where they part, the group is closed token by token and the shift changes.
Both tokenizers cut between words, so each distinct word is lined up once and a text strings its
words' groups together.

Token ids at group ends are linked.  How often the corpus links two ids tells which token of one
vocabulary stands for which of the other, as needed to carry embeddings or teacher scores across.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickcredit.llm.common import broadcast_if_small, read_table, stored

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose tokens a Python worker remembers.
REMEMBERED_WORDS = 600_000
#: Characters of the texts that are lined up at once, or those of one longer text.
_BATCH_CHARS = 1_000_000
_SPACE = "▁"
#: A space after other text starts a word: there both tokenizers always cut, so words are encoded one by one.
_cut = re.compile(r" (?<=\S )").split
#: How byte-level tokenizers split a word before they merge bytes, if all its characters beyond ASCII are letters.
_SPLIT = r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z\x{80}-\x{10FFFF}]+| ?[0-9]+| ?[^\sA-Za-z0-9\x{80}-\x{10FFFF}]+|\s+(?!\S)|\s+"
_without_ascii = partial(re.compile(r"[\x00-\x7F]+").sub, "")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_SPACE, " ").encode("utf-8")


def aligned_runs(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[bool, int, int, int, int]]:
    """Cut two rising arrays with the same last value into runs (single, a_from, a_to, b_from, b_to).

    A run marked ``single`` holds as many groups as tokens, each of one token against one; any
    other run is one group.
    """
    i = j = 0
    while i < len(a_ends):
        start, width = i, 1
        while a_ends[i : i + width] == b_ends[j : j + width]:
            i, j, width = i + width, j + width, 2 * width
            if i >= len(a_ends):
                yield True, start, len(a_ends), len(b_ends) - len(a_ends) + start, len(b_ends)
                return
        while width > 1:
            width //= 2
            if a_ends[i : i + width] == b_ends[j : j + width]:
                i, j = i + width, j + width
        if i > start:
            yield True, start, i, j - i + start, j
        a, b = i, j
        while a_ends[a] != b_ends[b]:
            if a_ends[a] < b_ends[b]:
                a += 1
            else:
                b += 1
        yield False, i, a + 1, j, b + 1
        i, j = a + 1, b + 1


class _Words(dict):
    """The place of every word met so far, without the space before it; lists and arrays hold, by place, how its tokens line up."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.bytewise = Tokenizer.from_str(byte_vocabulary)
        self.bytewise.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        letters, pieces = _byte_letters(), [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the piece model has pieces with a space after other text, so words cannot be encoded one by one")
        vocabulary = self.bytewise.get_vocab(with_added_tokens=False)
        n = max(self.bytewise.get_vocab_size(), len(pieces))
        self.a_bytes, self.b_bytes = [b""] * n, [*map(_piece_bytes, pieces)]
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(c, 0) for c in token)
        self.a_sizes, self.b_sizes = (np.array([*map(len, side)], np.int64) for side in (self.a_bytes, self.b_bytes))
        self.ranked = self._ranked(json.loads(byte_vocabulary), vocabulary, letters)
        #: Every id as it is written before another of its side, at the end of A's side and at the end of a group.
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(n)]
        self.name_sizes = np.array([*map(len, self.names)], np.int64)
        self.forget()

    def _ranked(self, file: dict, vocabulary: dict[str, int], letters: dict[str, int]) -> tiktoken.Encoding | None:
        """A faster encoder that merges by rank alone, if that gives the same ids: merges in order of ids, each token made by them."""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in file["model"]["merges"]]
        ids = [vocabulary["".join(pair)] for pair in pairs]
        plain = file["normalizer"] is None and file["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        ranks = {self.a_bytes[i]: i for i in [*map(vocabulary.get, letters), *ids]}
        if not plain or None in ranks.values() or any(i >= j for i, j in pairwise(ids)) or any(len(self.bytewise.model.tokenize("".join(pair))) > 1 for pair in pairs):
            return None
        return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        #: Four numbers a word: tokens of A and of B, groups, and where its links start; no groups if a side is not faithful.
        self.counts, self.links = array("q"), array("q")

    def places(self, words: Iterable[str]) -> list[int]:
        """Where to find each word; new ones are encoded and lined up."""
        if len(self) > REMEMBERED_WORDS:
            self.forget()
        found = list(map(self.__getitem__, words))
        if self.new:
            new, self.new = self.new, []
            b_ids = [ids or [self.pieces.piece_to_id(_SPACE)] for ids in self.pieces.encode(new, num_threads=1)]
            new = [" " + word for word in new]
            self.add(new, self.bytewise_ids(new), b_ids)
        return found

    def bytewise_ids(self, words: list[str]) -> list[list[int]]:
        ranked = self.ranked and self.ranked.encode_ordinary
        ids = [ranked(word) if ranked and (word.isascii() or _without_ascii(word).isalpha()) else None for word in words]
        others = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(others, self.bytewise.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            ids[i] = found.ids
        return ids

    def faithful(self, words: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> np.ndarray:
        """Which words both sides render byte by byte; mostly all, which one comparison of their joined text shows."""
        encoded = [word.encode("utf-8") for word in words]
        text, ends = b"".join(encoded), np.cumsum([*map(len, encoded)])

        def whole(ids: list[list[int]], rendered: list[bytes]) -> bool:
            parts = [*map(rendered.__getitem__, chain.from_iterable(ids))]
            return b"".join(parts) == text and np.array_equal(np.cumsum([*map(len, parts)])[np.cumsum([*map(len, ids)]) - 1], ends)

        if whole(a_ids, self.a_bytes) and whole(b_ids, self.b_bytes):
            return np.ones(len(words), bool)
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        return np.array([b"".join(map(a_bytes, a)) == word == b"".join(map(b_bytes, b)) for word, a, b in zip(encoded, a_ids, b_ids)])

    def add(self, words: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> None:
        """Line up the tokens of new words, all in a row as if they were one text."""
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (a_ids, b_ids))
        faithful = self.faithful(words, a_ids, b_ids)
        n_a, n_b = n_a * faithful, n_b * faithful
        a, b = (np.fromiter(chain.from_iterable(compress(ids, faithful)), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
        a_last, b_last = [], []
        for single, i, k, j, m in aligned_runs(np.cumsum(self.a_sizes[a]).tolist(), np.cumsum(self.b_sizes[b]).tolist()):
            if single:
                a_last.extend(range(i, k))
                b_last.extend(range(j, m))
            else:
                a_last.append(k - 1)
                b_last.append(m - 1)
        a_last, b_last = np.array(a_last, np.int64), np.array(b_last, np.int64)
        ends = np.searchsorted(a_last, np.cumsum(n_a))
        starts = np.concatenate([[0], ends[:-1]])
        self.counts.frombytes(np.column_stack([n_a, n_b, ends - starts, len(self.links) + starts]).tobytes())
        self.links.frombytes((a[a_last] << 32 | b[b_last]).tobytes())
        # In a group's text A's tokens come first: each token moves on by those of the other side before it.
        written, n = np.zeros(len(a) + len(b), np.int64), len(self.names) // 3
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        written[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a
        written[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = b
        written[a_last + b_last + 1 - b_sizes] += n
        written[a_last + b_last + 1] += 2 * n
        text = "".join(map(self.names.__getitem__, written.tolist()))
        ends = np.concatenate([[0], np.cumsum(self.name_sizes[written])])[np.cumsum(n_a + n_b)].tolist()
        self.groups.extend([text[i:j] for i, j in zip([0, *ends], ends)])


@lru_cache(maxsize=1)
def _words(byte_vocabulary: str, piece_model: bytes) -> _Words:
    """Shared by the tasks that run in one Python worker, which has one core to use."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Words(byte_vocabulary, piece_model)


def _align(texts: list[str | None], known: _Words) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
    """For each text the tokens of each side and the number of groups, the groups as text, and the linked ids packed into one number each."""
    parts = [_cut(text) if text else [] for text in texts]
    ends = np.cumsum([0, *map(len, parts)])
    places = known.places(chain.from_iterable(parts))
    counts = np.asarray(known.counts, np.int64).reshape(-1, 4)[np.array(places, np.int64)]
    n_groups, starts = counts[:, 2], counts[:, 3]
    before = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.column_stack([counts[:, :3], n_groups == 0]), axis=0)])
    totals = np.diff(before[ends], axis=0)
    faithful = totals[:, 3] == 0
    links = np.asarray(known.links, np.int64)[np.repeat(starts - before[:-1, 2], n_groups) + np.arange(before[-1, 2])]
    links = np.split(links, before[ends[1:-1], 2])
    written = list(map(known.groups.__getitem__, places))
    groups = ["".join(written[i:j])[:-1] if whole else "" for i, j, whole in zip(ends.tolist(), ends[1:].tolist(), faithful)]
    return totals[:, :3] * faithful[:, None], groups, [found if whole else found[:0] for found, whole in zip(links, faithful)]


_LINKS = "array<struct<a_id:int,b_id:int,times:int>>"


def _aligned(batches: Iterator[pa.RecordBatch], vocabularies: Broadcast, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    known = _words(*vocabularies.value)
    row, ids, texts, chars = TaskContext.get().partitionId() << 33, [], [], 0

    def finished() -> pa.RecordBatch:
        counts, groups, links = _align(texts, known)
        pairs, times = zip(*(np.unique(found, return_counts=True) for found in links))
        offsets, pairs = np.cumsum([0, *map(len, pairs)], dtype=np.int32), np.concatenate(pairs)
        struct = [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), np.concatenate(times).astype(np.int32)]
        fields = list(schema.field("links").type.value_type)
        links = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(map(pa.array, struct)), fields=fields), type=schema.field("links").type)
        columns = [range(row - len(ids), row), ids, *counts.T, groups]
        return pa.RecordBatch.from_arrays([*(pa.array(c, f.type) for c, f in zip(columns, schema)), links], schema=schema)

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            texts.append(text.as_py())
            ids.append(doc_id.as_py())
            row, chars = row + 1, chars + len(texts[-1] or "")
            if chars > _BATCH_CHARS or len(ids) == 10_000:
                yield finished()
                ids, texts, chars = [], [], 0
    if ids:
        yield finished()


def aligned_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Every text cut into groups of tokens of a byte-level vocabulary (A) and a piece model (B) that end together.

    Takes ``doc_id`` and ``text``; other columns are left out.  One row returns for each input row:
    ``row`` numbers it, ``n_a``, ``n_b`` and ``n_groups`` count, ``groups`` lists ids as
    ``a1,a2|b1;a3|b2,b3``, and ``links`` holds each pair of ids that ends groups and how many.  A
    is given the text after one space, which B adds itself.  A NULL or empty text, and one that
    either side doesn't render byte by byte, has no tokens: zeros and an empty list.
    Strings of special tokens inside a text are ordinary text.
    """
    spark = documents.sparkSession
    with open(byte_vocabulary, encoding="utf-8") as vocabulary, open(piece_model, "rb") as model:
        shared = spark.sparkContext.broadcast((vocabulary.read(), model.read()))
    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links {_LINKS}"
    schema = spark.createDataFrame([], result).toArrow().schema
    return documents.select("doc_id", "text").mapInArrow(partial(_aligned, vocabularies=shared, schema=schema), result)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many groups of all texts each pair of ids ends, and whether no A id is linked to the B id more often.

    Returns (a_id, b_id, total, best).  A B id has at most as many rows as A has tokens.
    """
    totals = aligned.select(F.inline("links")).groupBy("a_id", "b_id").agg(F.sum("times").alias("total"))
    return totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b_id")))


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row`` with links: ``n_best``, its links that are best for their B id, and ``count_sum``, all links' totals added up."""
    links = aligned.select("row", F.inline("links")).join(counts, ["a_id", "b_id"])
    return links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum")
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups of every document, digested, and how well the corpus supports its links."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(
        read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_VOCABULARY_FILE), os.path.join(tokenizers, PIECE_MODEL_FILE)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    support = link_support(aligned, broadcast_if_small(stored(link_counts(aligned)), max_rows=2_000_000))
    return aligned.join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
