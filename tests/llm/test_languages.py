"""Languages: held-out accuracy, and a plain version of the distance."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np

from sparkforum.llm.languages import Profiles, document_languages, identify_languages, learn_profiles
from sparkforum.sources.tables import read_table
from pyspark.sql import functions as F
from tests.llm.conftest import ODD_TEXTS


def grams(text):
    found = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        found.update(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i : i + n].strip())
    return found


def code(gram):
    return sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))


def test_profiles_and_distance(documents):
    texts = [("en", "the cat and the dog, the end"), ("en", "and then THE rest"), ("de", "der hund und die katze"), (None, "zzz")]
    docs = documents([(i, t, lang) for i, (lang, t) in enumerate(texts)])
    got = learn_profiles(docs, F.col("lang"), F.col("text"), 20)
    for lang in ("en", "de"):
        counts = sum((grams(t) for x, t in texts if x == lang), Counter())
        assert got[lang] == [code(g) for g, _ in sorted(counts.items(), key=lambda x: (-x[1], code(x[0])))[:20]]
    sums, some = Profiles(got).counts(["the cat", "", "12 34", "der der"])
    assert some.tolist() == [True, False, False, True]
    for text, row in zip(["the cat", "", "12 34", "der der"], sums, strict=True):
        assert dict(zip(Profiles(got).grams[row > 0].tolist(), row[row > 0].tolist(), strict=True)) == {
            code(g): n for g, n in grams(text).items() if code(g) in got["en"] + got["de"]}


def test_held_out_accuracy(spark, small_dir):
    langs = {r.doc_id: r.lang for r in read_table(spark, small_dir, "documents").collect()}
    rows = document_languages(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows if r.held_out]) > 0.97


def test_odd_rows(documents):
    rows = [(i, t, "en" if i % 3 else None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "xx")]
    got = {r.doc_id: r for r in identify_languages(documents(rows)).collect()}
    assert len(got) == len(rows) and got[None].held_out
    for i, text in enumerate(ODD_TEXTS):
        assert got[i].lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und"), text
    assert {r.lang_pred for r in identify_languages(documents([(1, "abc")])).collect()} == {"und"}
    assert identify_languages(documents([])).count() == 0
