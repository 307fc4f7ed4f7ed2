"""The quality classifier: accuracy on labels it has not seen, and shrinkage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkforum.llm.quality import good_documents, judge, judged_documents
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.01", "sf0.1")
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    accepted = {r.doc_id: r.accepted for r in judged_documents(docs, labels.where(~held_out), ["doc_id"]).select("doc_id", "__verdict.*").collect()}
    assert len(accepted) == docs.count()
    rows = labels.where(held_out).collect()
    clean = [accepted[r.doc_id] for r in rows if r.quality == 1 and not r.toxic]
    toxic = [accepted[r.doc_id] for r in rows if r.toxic]
    junk = [accepted[r.doc_id] for r in rows if r.quality == 0]
    print(np.mean(clean), np.mean(toxic), np.mean(junk))
    assert np.mean(clean) > 0.98 and np.mean(toxic) < 0.05 and np.mean(junk) < 0.1


def test_sparse_sites_follow_their_host(documents, spark):
    # Made-up texts: "fine" ones are good, "awful" ones bad, and "plain" ones unknown.
    rows, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        rows.append((i, ("awful" if bad else "fine") + " text here", None, "bad.example/x" if bad else "good.example/x"))
        labels.append((i, not bad))
    rows += [(1000, "plain text here", None, "bad.example/x"), (1001, "plain text here", None, "bad.example/new"),
             (1002, "plain text here", None, "good.example/x"), (1003, "plain text here", None, "new.example/x")]
    host, path = F.substring_index("source", "/", 1), F.col("source")
    judged = judge(documents(rows), spark.createDataFrame(labels, "id long, good boolean"), host, path, ["doc_id"])
    got = {r.doc_id: r for r in judged.select("doc_id", "__verdict.*").collect()}
    assert got[1000].quality < got[1001].quality < got[1003].quality < got[1002].quality
    assert all(got[i].accepted == (i % 3 != 0) for i in range(600))


def test_site_rates_leave_the_document_itself_out(documents, spark):
    # Made-up texts on a few hosts and paths, and two documents alone on theirs.
    rng = np.random.default_rng(4)
    rows = [(i, "fine text" if good else "awful text", None, f"h{i % 7}/p{i % 3}") for i, good in enumerate(rng.random(400) < 0.6)]
    rows += [(900, "fine text", None, "alone.example/x"), (901, "awful text", None, "other.example/x")]
    labels = spark.createDataFrame([(i, t == "fine text") for i, t, *_ in rows[:200]], "id long, good boolean")
    docs = documents(rows).withColumns({c: F.lit("another column") for c in ("n", "s", "p", "host_rate", "host", "c0", "evidence")})
    judged = judge(docs, labels, F.substring_index("source", "/", 1), F.col("source"), docs.columns)
    assert judged.columns == [*docs.columns, "__verdict"] and judged.where("n <> 'another column'").count() == 0
    got = {r.doc_id: r for r in judged.select("doc_id", "__verdict.*").collect()}
    assert got[900].site_rate == got[901].site_rate and got[900].accepted and not got[901].accepted

    good = {i: 1 / (1 + np.exp(-r.evidence)) for i, r in got.items()}
    mean = np.mean(list(good.values()))

    def strength(groups, centres):
        spread = sum(len(g) * (np.mean(g) - c) ** 2 for g, c in zip(groups, centres))
        chance, usual = sum(c * (1 - c) for c in centres), sum(len(g) * c * (1 - c) for g, c in zip(groups, centres))
        return min(max(usual / (spread - chance) - 1, 1.0), 1e4) if spread > chance else 1e4

    def group(key):
        groups = {}
        for i, r in got.items():
            groups.setdefault(r[key], {})[i] = good[i]
        return groups

    hosts, paths = group("host"), group("path")
    host_weight = strength([list(g.values()) for g in hosts.values()], [mean] * len(hosts))
    whole = {h: (sum(g.values()) + host_weight * mean) / (len(g) + host_weight) for h, g in hosts.items()}
    path_weight = strength([list(g.values()) for g in paths.values()], [whole[p.split("/")[0]] for p in paths])
    for i, r in got.items():
        host, path = ([p for j, p in g.items() if j != i] for g in (hosts[r.host], paths[r.path]))
        prior = (sum(host) + host_weight * mean) / (len(host) + host_weight)
        assert abs(r.site_rate - (sum(path) + path_weight * prior) / (len(path) + path_weight)) < 1e-9


def test_odd_rows(documents, spark):
    rows = [(i, t, None, None if i % 2 else "a") for i, t in enumerate(ODD_TEXTS)] + [(None, "x", None, None), (1, "again", None, "a")]
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, None), (1, 0, 1), (3, None, 0), (None, 1, 0), (77, 1, 0)], none.schema)
    docs = documents(rows).withColumn("evidence", F.lit("another column"))
    for labels in (none, some):
        got = judged_documents(docs, labels, docs.columns)
        assert got.count() == len(rows) and got.where("__verdict.accepted is null").count() == 0
    assert good_documents(docs, none).count() == len(rows) and good_documents(docs, none).columns == docs.columns
    assert good_documents(documents([]), some).count() == 0
