"""Token ids as bit-packed files, in the order of document ids.

Every id takes the fewest bits that hold the vocabulary, so the id at position i of a
document starts at bit i times the width: any slice can be read without the rest, and
numpy unpacks whole blocks at once.  A token file is a Parquet row per document with its
place in the stream; Spark commits the files whole, wherever they lie.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcredit.llm.common import broadcast_if_small, read_table, stored, words

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: How a vocabulary must prepare texts for white space to part tokens and case not to matter.
_WORDWISE = (
    ["NFC", "Replace", "Lowercase"],
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Unsigned ids as ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` up to ``stop``, reading only their bytes."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype("<u4")
    first = start * width // 8
    part = np.frombuffer(packed, np.uint8, -(-stop * width // 8) - first, first)
    skip = start * width - first * 8
    bits = np.unpackbits(part, bitorder="little")[skip : skip + (stop - start) * width].reshape(-1, width)
    return np.packbits(np.pad(bits, ((0, 0), (0, 32 - width))), axis=1, bitorder="little").view("<u4").ravel()


def _is_wordwise(vocabulary: str) -> bool:
    """Whether texts may be encoded word by word, and capitals as small letters."""
    found = json.loads(vocabulary)
    normalizers = (found.get("normalizer") or {}).get("normalizers", [])
    cuts = (found.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    return ([n["type"] for n in normalizers], cuts[0].get("pattern", {}).get("Regex")) == _WORDWISE


class _WordIds(dict):
    """Ids of words between white space, each as little-endian unsigned 32-bit integers.

    The vocabulary is lower-case, and letters never share a token with punctuation, so a
    capitalised word or one before a full stop is put together from known ones.  Words of
    small letters need no preparation and go straight to the vocabulary's merges.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.wordwise = _is_wordwise(vocabulary)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        #: Byte-level vocabularies write every byte as a printable letter.
        self.letters = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        plain = word.lower() if word.isascii() else word
        if plain != word:
            ids = self[plain]
        elif plain[-1:] in (b".", b",") and plain[-2:-1].isalnum():
            ids = self[plain[:-1]] + self[plain[-1:]]
        else:
            text = word.decode("utf-8")
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                found = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(self.letters))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> np.ndarray:
        if not self.wordwise:
            return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, words(text))), "<u4")


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> _WordIds:
    """Shared by the tasks that run in one Python worker."""
    return _WordIds(vocabulary)


def _packed(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, width: int, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    ids_of = _word_ids(vocabulary.value)
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        counts, blocks, starts = [], [], []
        for text in batch.column(1):
            ids = np.append(ids_of.of_text(text.as_py()), np.uint32(end_id))
            starts.append(start)
            counts.append(len(ids))
            blocks.append(pack_ids(ids, width))
            start += len(ids)
        columns = [batch.column(0), [part] * len(counts), starts, counts, blocks]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema)], schema=schema)


def write_token_file(documents: DataFrame, vocabulary_path: str, end_id: int = END_ID) -> tuple[DataFrame, int]:
    """Encode all documents into a token file; returns its rows and the width of an id in bits.

    Rows are in ascending order of ``doc_id`` (NULL first) and hold the part of the file, the
    place of the first id in that part, the number of ids and the packed ids.  ``end_id`` closes
    every document, an empty or NULL text too.  Rows that share an id, or have none, are in order of
    their texts' hashes.  Strings of special tokens inside a text are ordinary text.
    """
    spark = documents.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    width = max(Tokenizer.from_str(vocabulary).get_vocab_size() - 1, end_id, 1).bit_length()
    kind = documents.schema["doc_id"].dataType
    arrow = documents.select("doc_id").limit(0).toArrow().schema.field(0).type
    schema = pa.schema([("doc_id", arrow), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("packed", pa.binary())])
    encode = partial(_packed, vocabulary=spark.sparkContext.broadcast(vocabulary), width=width, end_id=end_id, schema=schema)
    place = ["doc_id", F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*place).sortWithinPartitions(*place)
    return stored(ordered.mapInArrow(encode, f"doc_id {kind.simpleString()}, part int, part_start long, n_tokens long, packed binary")), width


def read_token_file(file: DataFrame) -> DataFrame:
    """The rows of a token file with ``start``: the number of ids in all documents before."""
    totals = file.groupBy("part").agg(F.sum("n_tokens").alias("total")).orderBy("part").collect()
    before = np.cumsum([0] + [row["total"] for row in totals]).tolist()
    starts = file.sparkSession.createDataFrame([(row["part"], n) for row, n in zip(totals, before)], "part int, before long")
    return file.join(broadcast_if_small(starts), "part").withColumn("start", F.col("before") + F.col("part_start"))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token file."""
    file, width = write_token_file(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

    @F.pandas_udf("long")
    def checksum(packed: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(unpack_ids(p, width, 0, m).tobytes()) for p, m in zip(packed, n)], dtype="int64")

    return read_token_file(file).select("doc_id", "start", "n_tokens", checksum("packed", "n_tokens").alias("ids_crc32"))
