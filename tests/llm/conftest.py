"""Helpers for the tests of the text corpus operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small table of documents from (id, text, lang, source) rows."""

    def build(rows):
        full = [(*r, None, None, None)[:4] for r in rows]
        return spark.createDataFrame([(*r, len(r[1]) if r[1] else None) for r in full], SCHEMA)

    return build


@pytest.fixture(scope="session")
def word_tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


#: Texts with odd letters, white space, marks and special strings; made up for the tests.
ODD_TEXTS = [
    None, "", "   \n\t ", "word", "The THE the, thE.", "don't I'm we'LL 12345 a1b2", "Été éTÉ été İstanbul ǅ ς Σ",
    "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|>", "日本語 テキスト 🙂🙂 a b c", "x" * 3000, "a\x0bb\x0cc\rd", "the " * 5000,
    "ﬁne ½ ² ª º µm ß ẞ ", "...,,, ,. a,.b ,a. 's's", "́abc \u0000nul", "word",
]
