"""Token alignment against the tokenizer libraries over whole texts and a plain two-pointer merge.

Odd texts below are made up for the test.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickcredit.llm import alignment
from clickcredit.llm.common import read_table

ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  b \n c\n\n  d\t e ", "naïve café — résumé", "日本語 テスト　x  y", "🙂 🙂🙂 👩‍👩‍👧", "x▁y", "▁",
    "<|endoftext|> <s> </s> <unk> <0x41>", "it's  they'll\r\n ok", "a\x1c b \x85  c", "null\x00byte", "word " * 3_000, "z" * 5_000, "same text", "same text",
]


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL_FILE))
    letters = {}
    number = 0
    for byte in range(256):
        shown = 32 < byte < 127 or 160 < byte < 173 or byte > 173
        letters[chr(byte if shown else 256 + number)] = byte
        number += not shown

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
        groups, links, i, j = [], [], 0, 0
        if text and b"".join(parts[0]) == b"".join(parts[1]) == whole:
            reach = [dict(zip(accumulate(map(len, side)), range(1, len(side) + 1))) for side in parts]
            for end in sorted(reach[0].keys() & reach[1].keys()):
                mine, other = ids[0][i : reach[0][end]], ids[1][j : reach[1][end]]
                i, j = reach[0][end], reach[1][end]
                groups.append(",".join(map(str, mine)) + "|" + ",".join(map(str, other)))
                links.append((mine[-1], other[-1]))
        found.append((len(ids[0]) if groups else 0, len(ids[1]) if groups else 0, ";".join(groups), links))
    return found


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_runs_close_a_group_at_every_common_end(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    ends = []
    for single, i, k, j, m in alignment.aligned_runs(a, b):
        assert a[k - 1] == b[m - 1] and (not single or a[i:k] == b[j:m])
        ends += a[i:k] if single else [a[k - 1]]
    assert ends == sorted(set(a) & set(b))


def test_words_met_before_are_not_lined_up_again(monkeypatch):
    folder, lined_up, runs = os.environ["TOKENIZER_DIR"], [], alignment.aligned_runs
    with open(f"{folder}/{alignment.BYTE_VOCABULARY_FILE}", encoding="utf-8") as vocabulary, open(f"{folder}/{alignment.PIECE_MODEL_FILE}", "rb") as model:
        known = alignment._Words(vocabulary.read(), model.read())
    monkeypatch.setattr(alignment, "aligned_runs", lambda a, b: lined_up.append(len(a)) or runs(a, b))
    texts = ["unwonted zymurgy, unwonted quokkas", None, "x▁y zymurgy,", "quokkas unwonted " * 500]
    counts, groups, links = alignment._align(texts, known)
    assert sum(lined_up) < 30
    assert [tuple(c) for c in counts] == [(len(a), len(b), len(g)) for a, b, g in (
        ([i for side in text.split(";") if text for i in side.split("|")[0].split(",")], [i for side in text.split(";") if text for i in side.split("|")[1].split(",")], found)
        for text, found in zip(groups, links)
    )]
    assert groups[1] == groups[2] == "" and len(links[3]) > 1000


def _vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{alignment.BYTE_VOCABULARY_FILE}", encoding="utf-8") as vocabulary, open(f"{folder}/{alignment.PIECE_MODEL_FILE}", "rb") as model:
        return vocabulary.read(), model.read()


def test_words_merged_by_rank_have_the_library_ids():
    known = alignment._Words(*_vocabularies())
    words = [" unwonted,", " Straße.\nÜber", " it's'll", " I'D", "\n\n a", " a\t\tb ", " x12,,34_y", " 日本語", " été!?"]
    others = [" ½x", " a\u3000b", " e\u0301", " 🙂"]
    plain = [known.bytewise.encode(word, add_special_tokens=False).ids for word in words + others]
    asked, library = [], known.bytewise
    known.bytewise = type("Library", (), {"encode_batch_fast": lambda self, texts, **how: asked.extend(texts) or library.encode_batch_fast(texts, **how)})()
    assert known.bytewise_ids(words + others) == plain
    assert asked == others


def test_a_vocabulary_out_of_merge_order_is_left_to_the_library():
    vocabulary, model = _vocabularies()
    file = json.loads(vocabulary)
    file["model"]["merges"].reverse()
    known = alignment._Words(json.dumps(file), model)
    assert known.ranked is None
    words = [" unwonted", " quokkas,"]
    assert known.bytewise_ids(words) == [Tokenizer.from_str(json.dumps(file)).encode(word, add_special_tokens=False).ids for word in words]


def test_documents_align_as_whole_texts_do(spark, data_root, tmp_path):
    texts = ODD + [r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").select("text").collect()]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 row", "'x' links").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    plain = _plain(texts)
    totals = Counter(link for *_, links in plain for link in links)
    highest = Counter()
    for (_, b), n in totals.items():
        highest[b] = max(highest[b], n)
    rows = {r.doc_id: r for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc_id, (n_a, n_b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        best = sum(totals[link] == highest[link[1]] for link in links)
        assert tuple(rows[doc_id]) == (doc_id, n_a, n_b, len(links), len(links), best, sum(totals[link] for link in links), digest), repr(texts[doc_id])[:80]
    assert 0 < len(plain[4][3]) and rows[texts.index("x▁y")].n_a == 0


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignments(spark, str(tmp_path)).count() == 0
