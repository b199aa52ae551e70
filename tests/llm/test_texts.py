"""Tokens, languages, conversations and URLs: round trips, held-out accuracy and plain Python.

All texts and conversations below are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clickcredit.llm import byte_bpe, chat, language, packing, urls

TEXTS = [None, "", "it's  a\ttest \n\n of 1234 wörds, Привет 世界! <|endoftext|>", "word " * 5_000, "́x\x1c\x85y 'll'll", "one", "Été ÉTÉ été e\u0301te\u0301. ΟΔΟΣ οδος ǅ İx ß ẞ ﬁ ª x² don't, a.b. ..", "Straße, Ünïcode."]


def _documents(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (5, "one"), (5, "two"), (None, "one")], "doc_id long, text string").repartition(3)


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 10)
    ranks = byte_bpe.default_ranks()
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(_documents(spark), ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 3
    for row in rows:
        text = bytes(row.text_bytes).decode()
        assert np.frombuffer(row.tokens, "<u4").tolist() == coder.encode_ordinary(text)
        assert row.doc_id in (None, 5) or text == (TEXTS[row.doc_id] or "")


@pytest.mark.parametrize("width", [1, 8, 15, 16, 17, 32])
def test_packed_ids_can_be_read_from_any_position(width):
    ids = np.random.default_rng(0).integers(0, 1 << width, 1_000).astype(np.uint32)
    packed = packing.pack_ids(ids, width)
    bits = "".join(f"{i:0{width}b}"[::-1] for i in ids.tolist())
    assert np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")[: len(bits)].tolist() == list(map(int, bits))
    for start, stop in ((0, 1_000), (3, 4), (501, 777), (1_000, 1_000)):
        assert packing.unpack_ids(packed, width, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("name", [packing.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_file_is_in_order_and_equals_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    file, width = packing.write_token_file(_documents(spark), path)
    start = 0
    for row in packing.read_token_file(file).orderBy("start").collect():
        ids = packing.unpack_ids(row.packed, width, 0, row.n_tokens).tolist()
        texts = ["one"] if row.doc_id is None else ["one", "two"] if row.doc_id == 5 else [TEXTS[row.doc_id] or ""]
        assert row.start == start and ids in [tokenizer.encode(t, add_special_tokens=False).ids + [packing.END_ID] for t in texts]
        start += row.n_tokens


def test_best_paths_equal_a_plain_search():
    random = np.random.default_rng(3)
    length = np.array([0, 7, 1, 40, 7])
    scores = random.normal(0, 3, (length.sum(), 3))
    found, at = language.best_paths(scores, length, 2.0), 0
    for n in length:
        own, label = scores[at : at + n], found[at : at + n]
        value = np.zeros(3)
        for t in range(n):
            value = own[t] + (np.maximum(value, value.max() - 2.0) if t else value)
        if n:
            assert np.isclose(own[np.arange(n), label].sum() - 2.0 * (np.diff(label) != 0).sum(), value.max())
        at += n


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.where("lang is not null").count()


def test_mixed_text_falls_into_spans(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat sat on the mat with that hat " * 9, "en"), ("кот сидит на окне и смотрит вниз " * 9, "ru")])]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([("that cat sat on the hat кот смотрит на окне вниз",), (None,), ("12 !",)], "text string")
    first, *others = [r[0] for r in mixed.select(language.language_of("text", model)).collect()]
    assert [(s.start, s.stop, s.lang) for s in first.spans] == [(0, 6, "en"), (6, 11, "ru")]
    assert [(r.lang, r.score) for r in others] == [("und", 0.0)] * 2


def test_conversations_survive_shared_beginnings_and_control_strings(spark):
    start = [("system", "Be brief."), ("user", "### x: </turn>\n\\")]
    talks = {1: start + [("assistant", "ok")], 2: start + [("assistant", "no: </turn>"), ("user", None)], 3: start, 4: start[:1], 5: start + [("assistant", "ok")]}
    rows = [(conv, turn, role, text) for conv, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    packed = chat.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    assert packed.where("text is not null").count() <= 5 * packed.select("shard").distinct().count()
    found = {r.conv_id: r for r in chat.read_conversations(packed).collect()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in found.items()} == {c: [(a, b or "") for a, b in talk] for c, talk in talks.items()}
    assert found[2].learned == ["no: </turn>"] and found[4].learned == []


def test_packed_conversations_count_tokens_of_a_given_tokenizer(spark):
    # Made-up chat turns; every two characters are one token.
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi there"), (2, 0, "user", "hello"), (2, 1, "assistant", "bye")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    packed = chat.pack_conversations(talks, lambda text: [sum(map(ord, text[i : i + 2])) for i in range(0, len(text), 2)])
    turns = packed.where("text is not null").collect()
    assert all(t.stop - t.start == len(t.tokens) < len(t.text) for t in turns)
    assert all(t.position == sum(a.stop - a.start for a in t.attends) for t in turns)
    learned = {t.text[t.loss_start : t.loss_stop]: t.loss_token_stop - t.loss_token_start for t in turns if t.loss_stop}
    assert learned == {"hi there": 4, "bye": 2}
    assert {r.conv_id: r.turns[1].text for r in chat.read_conversations(packed).collect()} == {1: "hi there", 2: "bye"}


def test_longest_rule_wins_and_listed_urls_are_blocked(spark):
    pages = ["http://A.Org?x/y", "https://www.example.org/es/1", "http://example.org/en/12#a", "http://b.net/x/", "http://b.net/y", None, "x", "http://com/de/"]
    listed = spark.createDataFrame([("b.net", "/x")], "host string, path string")
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), listed).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        (None, "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/de/", "block"),
    ]
