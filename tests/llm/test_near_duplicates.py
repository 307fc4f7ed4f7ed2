"""Near duplicates against all pairs, and the corpus pipeline's stages."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkforum.llm import near_duplicates
from sparkforum.llm.near_duplicates import duplicate_groups, near_duplicate_components, without_near_duplicates
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def shingles(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(ws[i : i + 5]) for i in range(max(len(ws) - 4, 1))) if ws else frozenset()


def components(rows):
    """(id, set size, smallest id reachable) of each row, from all pairs."""
    sets = [shingles(t) for _, t in rows]
    group, by_token = list(range(len(rows))), defaultdict(list)
    find = lambda i: i if group[i] == i else find(group[i])
    for i, s in enumerate(sets):
        shared = Counter(j for token in s for j in by_token[token])
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                group[find(i)] = find(j)
        for token in s:
            by_token[token].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return Counter((doc_id, len(sets[i]), least.get(find(i))) for i, (doc_id, _) in enumerate(rows))


def made_up(seed):
    """Copies with edits, passages that many texts share, and short texts."""
    rng = np.random.default_rng(seed)
    draw = lambda n: [f"w{x}" for x in rng.integers(0, 2000, n)]
    passage, base = draw(60), draw(100)
    texts = []
    for i in range(200):
        copy = list(base)
        for at in rng.integers(0, 100, i % 4):
            copy[at] = draw(1)[0]
        texts += [copy, [*passage, *draw(i % 14)], draw(5)[: i % 6], draw(80)]
    for _ in range(60):
        own = draw(40)
        texts += [own, own[:-1], own[3:], [*own[:20], "new", *own[21:]]]
    return [(int(i), " ".join(t)) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]


@pytest.mark.parametrize("few", [near_duplicates.FEW, 3])
def test_made_up_texts(documents, monkeypatch, few):
    monkeypatch.setattr(near_duplicates, "FEW", few)
    rows = made_up(few) + [(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id at all"), (None, "no id at all"), (5, "x y z")]
    got = Counter(tuple(r) for r in duplicate_groups(documents(rows).repartition(7)).collect())
    assert got == components(rows)


def test_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()]
    assert Counter(tuple(r) for r in near_duplicate_components(spark, small_dir).collect()) == components(rows)


def test_one_of_each_group_stays(documents):
    rows = [*made_up(9), *((20_000 + i, t) for i, t in enumerate(ODD_TEXTS)), (30_000, "a b"), (30_000, "a b"), (None, "c d"), (None, "c d"), (None, None), (None, None)]
    docs = documents(rows).withColumn("row_key", F.lit("another column"))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = components(rows)
    wordless = sum(not shingles(t) for _, t in rows)
    named = {least for _, size, least in groups if size and least is not None}
    assert kept.count() == len(named) + wordless + 1  # the texts without an id are one more group
    assert without_near_duplicates(documents([])).count() == 0


def test_pipeline(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").withColumns({"quality": F.lit("x"), "target": F.lit("y"), "row": F.lit("z")})
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, small_dir).toPandas(), docs.schema)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]


def test_pipeline_of_odd_and_no_rows(spark, documents, small_dir):
    for rows in ([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), (None, "x y")] * 2, []):
        docs = documents(rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = spark.createDataFrame(stage(spark, docs, small_dir).collect(), docs.schema)
        assert stage is not None and corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == docs.count()
