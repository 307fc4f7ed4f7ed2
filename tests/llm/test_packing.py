"""Shards, mixes and nearest vectors against what they promise."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkforum.llm.mixing import mixed_documents, plan_mix, route, share_out, source_mix
from sparkforum.llm.sharding import document_shards, shard_documents
from sparkforum.llm.top_k import nearest, nearest_embeddings
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def check_shards(rows, texts):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)


def test_shards_of_documents(spark, small_dir):
    rows = document_shards(spark, small_dir).collect()
    check_shards(rows, [r.text for r in read_table(spark, small_dir, "documents").collect()])
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.size
    assert len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 16


def test_shards_of_odd_rows(documents):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "same")] * 500 + [(5, "same")] * 500
    got = shard_documents(documents(rows), 4).collect()
    check_shards(got, [t for _, t in rows])
    # A text that most rows share is split, for no shard could hold it.
    assert len({r.shard for r in got if r.size == 5}) > 1
    assert shard_documents(documents([]), 4).count() == 0


def test_equal_texts_stay_together(documents):
    rows = [(i, f"text {i % 700} {'x' * (i % 97)}") for i in range(700)] * 2
    shards = defaultdict(set)
    for r in shard_documents(documents(rows), 4).collect():
        shards[r.doc_id].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_copies_that_fit_a_shard_stay_together(documents):
    # Each of the first texts fills an eighth of a shard with 20 copies, and one document half of one.
    groups = [(i, f"{i} " + "copy " * 24) for i in range(5)] * 20
    pairs = [(10 + i, f"text {i} {'y' * 90}") for i in range(1500)] * 2
    shards = defaultdict(set)
    for r in shard_documents(documents([*groups, *pairs, (5, "z" * 9000)]), 16).collect():
        shards[r.doc_id].add(r.shard)
    assert len(shards) == 1506 and all(len(s) == 1 for s in shards.values())


def test_share_out():
    assert share_out(100, [5, 2, 1], [300, 300, 300]) == [62.5, 25, 12.5]
    assert share_out(100, [5, 2, 1], [30, 300, 300]) == pytest.approx([30, 70 * 2 / 3, 70 / 3])
    assert share_out(0, [5, 2], [0, 0]) == [0, 0]


def test_flow_fills_quotas_and_repeats_evenly():
    # Source 0 has only shared words: one copy of those of source 1 would do.
    assert route([[0, 1], [1]], [10, 10], [10, 10]) == [10, 10]
    assert route([[0], [0, 1], [1]], [10, 10, 10], [20, 10]) == [10, 10, 10]
    for sizes, quotas in itertools.product([(4, 7, 3), (1, 0, 9)], [(12, 5), (3, 3), (40, 40)]):
        taken = route([[0], [0, 1], [1]], sizes, quotas)
        most = max(min(3 * sizes[0] + x, quotas[0]) + min(3 * sizes[2] + 3 * sizes[1] - x, quotas[1]) for x in range(3 * sizes[1] + 1))
        assert sum(taken) == most and all(t <= 3 * s for t, s in zip(taken, sizes, strict=True))


def test_mix_of_documents(spark, small_dir):
    docs = {r.doc_id: r for r in read_table(spark, small_dir, "documents").collect()}
    rows = source_mix(spark, small_dir).collect()
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text))
        assert r.taken <= 3 * r["size"]
        taken[docs[r.doc_id].source] += r.taken
        targets[docs[r.doc_id].source] = r.target
    assert len(rows) == len(docs)
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - t) < 0.01 * t for s, t in targets.items())
    assert sorted(rows) == sorted(source_mix(spark, small_dir).collect())


def test_mix_of_odd_rows(documents):
    rows = [(i, t, None, "ab"[i % 2]) for i, t in enumerate(ODD_TEXTS)] + [(None, "a b c", None, None)] * 3
    docs = documents(rows)
    got, plans = plan_mix(docs, F.array("source"), (5, 2, 1))
    assert got.count() == len(rows) and plans.count() == 3
    assert set(mixed_documents(docs, F.array("source"), (5, 2, 1)).columns) == set(docs.columns)
    assert mixed_documents(documents([]), F.array("source"), (1,)).count() == 0


def test_nearest_of_embeddings(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").select("vec_id", "embedding").collect()
    ids = np.array([r.vec_id for r in rows])
    matrix = np.floor(64 * np.array([r.embedding for r in rows])).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[q]
        hits = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if i != ids[q])[:20]
        want |= {(int(ids[q]), n + 1, i, -s) for n, (s, i) in enumerate(hits)}
    assert {tuple(r) for r in nearest_embeddings(spark, small_dir).collect()} == want


def test_nearest_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, []), (None, [9.0, 9.0]), (8, [-0.01, 0.0]), (9, [1e9, 1.0]), (10, [0.5])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").repartition(5)
    got = nearest(vectors, vectors.where("id in (0, 3, 10)"), 4).collect()
    assert sorted(tuple(r) for r in got) == [
        (0, 1, 9, 64 * 64 * 10**9), (0, 2, 1, 4096), (0, 3, 2, 4096), (0, 4, 10, 2048),
        (10, 1, 9, 32 * 64 * 10**9), (10, 2, 0, 2048), (10, 3, 1, 2048), (10, 4, 2, 2048)]
    assert nearest(vectors.where("false"), vectors, 4).count() == 0
    assert nearest(vectors, vectors.where("false"), 4).count() == 0
