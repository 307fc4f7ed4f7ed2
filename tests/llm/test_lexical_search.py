import math
import re
from collections import Counter

import pytest

from sparkforum.llm import lexical_search
from sparkforum.llm.lexical_search import benchmark_matches, ranked_documents
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(FOLD))


def _ranked(documents, items, k):
    """Every document scored for every item, straight from the formula."""
    counts = [(i, Counter(w)) for i, text in documents if (w := _words(text))]
    having = Counter(w for _, c in counts for w in c)
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(_words(text)) if w in c)
            if score:
                scored.append((-score, doc))
        rows += [(item, at, doc, -minus) for at, (minus, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def _rows(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_given_documents_match_the_formula(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", 170)
    texts = [read_table(spark, small_dir, t).select(i, "text").collect() for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert _rows(benchmark_matches(spark, small_dir)) == _ranked(*([tuple(r) for r in t] for t in texts), 50)


def test_odd_texts_ties_and_several_bundles(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 3)
    documents = list(enumerate(ODD_TEXTS + ["word the"] * 5 + ["Word " * 400_000 + "end"]))
    items = [(1, "the WORD été"), (2, None), (3, ""), (4, "--- ..."), (5, "absent"), (6, "end End word"), (7, "日本語 a b"), (8, "the")]
    schema = "id long, text string, score int, `item_id` string"
    frames = [spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(3) for rows in (documents, items)]
    want = _ranked(documents, items, 4)
    assert _rows(ranked_documents(*frames, 4)) == want and {r[0] for r in want} == {1, 6, 7, 8}


@pytest.mark.parametrize("documents, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([(None, "a")], [(None, "a")])])
def test_nothing_to_find(spark, documents, items):
    frames = [spark.createDataFrame(rows, "id long, text string") for rows in (documents, items)]
    assert ranked_documents(*frames, 3).collect() == []
