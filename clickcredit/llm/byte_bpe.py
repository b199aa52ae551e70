"""Byte-level BPE over a corpus: each distinct word of the whole corpus is encoded once.

Texts are cut into pre-tokens, numbered per block of documents.  The blocks' distinct
words meet in one shuffle, compressed and dealt into buckets by word, where each word gets
its token ids; the ids go back to their blocks and every text is reassembled by position.
A very common word therefore crosses the network once a block, not once an occurrence.  Decoding looks tokens up in the
vocabulary's byte table.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table, stored_by

#: How texts are cut before encoding; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Texts are numbered in blocks of about so many characters, or of one longer text.
BLOCK_CHARS = 8_000_000
#: So many encoded words a task remembers; past that it starts anew, and a word seen again is encoded again.
KNOWN_WORDS = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(codes: np.ndarray) -> bytes:
    """Numbers as compressed bytes, like places together."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


_CUT = "block long, doc_id {}, n_words long, codes binary, bucket int, lengths binary, words binary"


def _cut_texts(batches: Iterator[pa.RecordBatch], schema: pa.Schema, buckets: int) -> Iterator[pa.RecordBatch]:
    """For each block, rows with the texts as numbers of words, and a row with the words of each bucket."""
    pieces = regex.compile(SPLIT_PATTERN).findall
    first = TaskContext.get().partitionId() << 32
    ids, codes, chars, block = [], [], 0, first
    number: dict[str, int] = defaultdict(count().__next__)

    def finished() -> pa.RecordBatch:
        rows = [(block, doc_id, len(c), _pack(c), None, None, None) for doc_id, c in zip(ids, codes)]
        distinct = np.array([*number, None], object)[:-1]
        bucket = (pd.util.hash_array(distinct, categorize=False) % buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
            words = distinct[at].tolist()
            lengths = np.fromiter(map(len, words), np.uint32)
            text = "".join(words).encode()
            text = len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)
            rows.append((block, None, len(at), _pack(np.diff(at, prepend=0)), bucket[at[0]], _pack(lengths), text))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            ids.append(doc_id)
            codes.append(np.fromiter(map(number.__getitem__, pieces(text)), np.uint32))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield finished()
                ids, codes, chars, block = [], [], 0, block + 1
                number = defaultdict(count().__next__)
    if ids:
        yield finished()


_WORD_TOKENS = "home long, n_words long, numbers binary, n_tokens binary, tokens binary"


def _encode_words(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Encode the words of whole buckets, each distinct one once; a row per block and bucket holds their tokens."""
    coder = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks.value, special_tokens={})
    known: dict[str, list[int]] = {}
    for batch in batches:
        rows = []
        for block, n, numbers, lengths, packed in zip(*(column.to_pylist() for column in batch.columns)):
            end = np.cumsum(_unpack(lengths, n), dtype=np.int64).tolist()
            text = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).decode()
            words = [text[i:j] for i, j in zip([0, *end], end)]
            for word in words:
                if word not in known:
                    known[word] = coder.encode_ordinary(word)
            ids = [known[word] for word in words]
            tokens = np.fromiter(chain.from_iterable(ids), np.uint32)
            rows.append((block, n, numbers, _pack(np.fromiter(map(len, ids), np.uint32)), _pack(tokens)))
            if len(known) > KNOWN_WORDS:
                known.clear()
        if rows:
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            names = [field.split()[0] for field in _WORD_TOKENS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The slices ``which`` of ``values``, one after the other."""
    size = length[which]
    shift = np.repeat(start[which] - (np.cumsum(size) - size), size)
    return values[shift + np.arange(len(shift))]


def _reassemble(texts: pa.Table, words: pa.Table, schema: pa.Schema) -> pa.Table:
    n = sum(words["n_words"].to_pylist())
    length, start, values, end = np.zeros(n, np.int64), np.zeros(n, np.int64), [np.zeros(0, np.uint32)], 0
    for known, *packed in zip(*(words[name].to_pylist() for name in ("n_words", "numbers", "n_tokens", "tokens"))):
        number, size = np.cumsum(_unpack(packed[0], known), dtype=np.int64), _unpack(packed[1], known).astype(np.int64)
        length[number], start[number] = size, end + np.cumsum(size) - size
        values.append(_unpack(packed[2], int(size.sum())))
        end += len(values[-1])
    values = np.concatenate(values)
    found = []
    for packed, n in zip(texts["codes"].to_pylist(), texts["n_words"].to_pylist()):
        found.append(_gather(values, start, length, _unpack(packed, n)).tobytes() if n else b"")
    return pa.Table.from_arrays([texts["doc_id"].combine_chunks(), pa.array(found, pa.binary())], schema=schema)


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text: (doc_id, tokens), ids as little-endian unsigned 32-bit integers.

    ``numpy.frombuffer(tokens, "<u4")`` reads them.  One row returns for each input row;
    a NULL or empty text has no tokens.  No special tokens are made or recognised.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType
    arrow = documents.select("doc_id").limit(0).toArrow().schema.field(0).type
    cut_schema = pa.schema([
        ("block", pa.int64()), ("doc_id", arrow), ("n_words", pa.int64()), ("codes", pa.binary()),
        ("bucket", pa.int32()), ("lengths", pa.binary()), ("words", pa.binary()),
    ])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cutter = partial(_cut_texts, schema=cut_schema, buckets=buckets)
    cut = stored_by(documents.select("doc_id", "text").mapInArrow(cutter, _CUT.format(kind.simpleString())), "block")
    shared = spark.sparkContext.broadcast(ranks)
    words = cut.where("bucket is not null").repartitionById(buckets, F.col("bucket"))
    numbered = words.select("block", "n_words", "codes", "lengths", "words").mapInArrow(partial(_encode_words, ranks=shared), _WORD_TOKENS)
    texts = cut.where("bucket is null").select("block", "doc_id", "n_words", "codes")
    result = pa.schema([("doc_id", arrow), ("tokens", pa.binary())])

    def rebuilt(texts: pa.Table, words: pa.Table) -> pa.Table:
        return _reassemble(texts, words, result)

    return texts.groupBy("block").cogroup(numbered.groupBy("home")).applyInArrow(rebuilt, f"doc_id {kind.simpleString()}, tokens binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes behind each row's ``tokens``, as a column ``text_bytes`` beside the others."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def text_bytes(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = sorted(table.value, key=table.value.get)
        position = np.zeros(max(table.value.values(), default=0) + 1, np.int64)
        position[[table.value[t] for t in tokens]] = np.arange(len(tokens))
        length = np.array([len(t) for t in tokens], np.int64)
        start, values = np.cumsum(length) - length, np.frombuffer(b"".join(tokens), np.uint8)
        for part in parts:
            yield pd.Series([_gather(values, start, length, position[np.frombuffer(t, "<u4")]).tobytes() for t in part], dtype=object)

    return encoded.withColumn("text_bytes", text_bytes("tokens"))


def default_ranks() -> dict[bytes, int]:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    ranks = default_ranks()
    coded = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
