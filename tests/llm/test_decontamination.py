"""Benchmark passages found in documents, against a brute-force search."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from sparkforum.llm.decontamination import RADIUS, find_leaks, fingerprints
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles(ws):
    return Counter(tuple(ws[i : i + 5]) for i in range(max(len(ws) - 4, 1)))


def leaks(docs, items):
    """Every (document, item, best similarity) of 0.8 or more."""
    found = {}
    for doc_id, text in docs:
        ws = words(text)
        for item_id, item in items:
            want = words(item)
            own = shingles(want)
            if len(want) >= 5 and not own.keys() & shingles(ws).keys():
                continue
            for i in range(max(len(ws) - len(want), 0) + 1 if want and ws else 0):
                window = shingles(ws[i : i + len(want)])
                score = (window & own).total() / (window | own).total()
                if score >= 0.8:
                    found[doc_id, item_id] = max(score, found.get((doc_id, item_id), 0))
    return found


def test_edited_passages(spark, documents):
    rng = np.random.default_rng(1)
    draw = lambda n: [f"w{x}" for x in rng.integers(0, 300, n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate([3, 5, 14, 30, 30, 60, 100])]
    docs = list(enumerate(ODD_TEXTS))
    for item_id, item in items:
        for edits in (0, 1, 2, 3, 5):
            ws = item.upper().split()
            for at in rng.integers(0, len(ws), edits):
                ws[at] = "changed"
            docs.append((1000 + 10 * item_id + edits, " ".join([*draw(40), *ws, *draw(40)])))
    table = spark.createDataFrame([*items, (None, "x y z"), (90, None), (91, " ")], "id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_leaks(documents(docs), table).collect()}
    want = {k: round(v, 9) for k, v in leaks(docs, items).items()}
    assert got == want and len(want) >= 10
    assert find_leaks(documents(docs), table.where("false")).count() == 0
    assert find_leaks(documents([]), table).count() == 0


def test_documents_shorter_than_the_item(spark, documents):
    item = [f"w{i}" for i in range(30)]
    # 25, 21 and 20 of the item's 26 shingles: 0.8 of them are 20.8.
    docs = [(0, " ".join(item[:-1])), (1, " ".join(item[3:-2])), (2, " ".join(item[:-6])), (3, "w0 w1 w2")]
    table = spark.createDataFrame([(7, " ".join(item)), (8, "w0 w1 w2 w3")], "id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word, r.n_words) for r in find_leaks(documents(docs), table).collect()}
    assert got == {(0, 7): (round(25 / 26, 9), 0, 29), (0, 8): (1, 0, 4), (1, 7): (round(21 / 26, 9), 0, 25), (2, 8): (1, 0, 4)}
    assert {k: round(v, 9) for k, v in leaks(docs, [(7, " ".join(item)), (8, "w0 w1 w2 w3")]).items()} == {k: v[0] for k, v in got.items()}


def test_leaks_of_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("doc_id < 200")
    items = read_table(spark, small_dir, "benchmark").select("item_id", "text")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert got == set(leaks([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()]))


def test_similar_runs_lie_within_the_radius():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, (2000, 45)).astype(np.uint64)
    b = a.copy()
    b[:, :5] = rng.integers(0, 2**63, (2000, 5)).astype(np.uint64)  # 40 of 50 shingles are shared
    apart = np.bitwise_count(fingerprints(a) ^ fingerprints(b)).sum(axis=1)
    assert (apart <= RADIUS).mean() > 0.999
