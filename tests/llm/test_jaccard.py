"""Groups of overlapping documents against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import jaccard
from clickcredit.llm.common import read_table

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _plain(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted(((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows))), key=str)


def _found(documents):
    return sorted(map(tuple, jaccard.similar_documents(documents).collect()), key=str)


def _differences(found, rows):
    """The first rows that differ, so that a failure prints little."""
    plain = _plain(rows)
    return [(mine, other) for mine, other in zip(found, plain) if mine != other][:5] + [len(found) - len(plain)]


@pytest.mark.parametrize("turns", [0, 2])
def test_groups_equal_all_pairs(spark, monkeypatch, turns):
    monkeypatch.setattr(jaccard, "HUB_TURNS", turns)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 3_000)
    rng = random.Random(turns)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    passage = rng.choices(words, k=60)
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "One two"), (1004, "one TWO"), (1005, "one two É"), (1006, "one two é"), (1007, "a b c d e " * 800)]
    for family in range(6):
        base = rng.choices(words, k=rng.choice((12, 60, 150)))
        for _ in range(30):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    rows += [(2000 + i, " ".join(passage + rng.choices(words, k=rng.randint(0, 25)))) for i in range(60)]
    rows += [(3000 + i, " ".join(rng.choices(words, k=40))) for i in range(20)]
    rows += [rows[10], (None, rows[11][1]), (None, "alone here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("x")).withColumn("n_shingles", F.lit(1))
    found = _found(documents.repartition(4))
    assert _differences(found, rows) == [0]
    assert len({r[2] for r in found}) < len(rows) - 100


def test_documents_beside_a_large_group_are_not_compared_with_all_its_members(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "HUBS", 2)
    compared, similar = [], jaccard._similar
    monkeypatch.setattr(jaccard, "_similar", lambda pairs, *others: compared.append(pairs.count()) or similar(pairs, *others))
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    base, rows = rng.choices(words, k=150), []
    for i in range(500):
        text = list(base)
        for at in rng.sample(range(0, 150, 6), 1 if i < 350 else rng.choice((3, 4, 5))):
            text[at] = rng.choice(words)
        rows.append((i, " ".join(text)))
    assert _differences(_found(spark.createDataFrame(rows, "doc_id long, text string")), rows) == [0]
    assert sum(compared) < 8 * len(rows)


def test_documents_just_outside_a_group_are_not_taken_apart_for_each_other(spark, monkeypatch):
    apart, stored = [], jaccard.stored

    def counted(frame):
        found = stored(frame)
        if "beyond_one" in found.columns:
            apart.append(found.agg(F.sum(F.size("beyond_one"))).first()[0] or 0)
        return found

    monkeypatch.setattr(jaccard, "stored", counted)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    base, rows = rng.choices(words, k=150), []
    changes = [(at, word) for at in range(0, 150, 6) for word in rng.choices(words, k=4)]
    for i in range(300):
        text = list(base)
        for at, word in rng.sample(changes, 1 if i < 150 else 5):
            text[at] = word
        rows.append((i, " ".join(text)))
    assert _differences(_found(spark.createDataFrame(rows, "doc_id long, text string")), rows) == [0]
    assert len(apart) == 1 and apart[0] < 30 * len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables_equal_all_pairs(spark, data_root, folder):
    documents = read_table(spark, f"{data_root}/{folder}", "documents")
    assert _differences(_found(documents), [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]) == [0]


def test_no_documents_give_no_rows(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string")) == []
