"""Token counts and token files agree with the tokenizer over whole texts."""

from __future__ import annotations

import zlib
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

from sparkforum.llm.token_counts import count_tokens
from sparkforum.llm.token_files import read_token_files, write_token_files
from sparkforum.llm.word_encoder import WordEncoder, read_definition
from sparkforum.llm.words import find_words
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_of_odd_texts(documents, word_tokenizer):
    docs = documents(list(enumerate(ODD_TEXTS)))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, word_tokenizer).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(ids_of(word_tokenizer, text))
        assert got[i] == (len((text or "").encode()), n, n > 2048), repr(text)[:50]


def test_files_round_trip(spark, documents, word_tokenizer, tmp_path):
    rows = [(100 - i, text) for i, text in enumerate(ODD_TEXTS)] + [(7, "again"), (7, "and again"), (None, "no id")]
    write_token_files(documents(rows), str(tmp_path / "t"), word_tokenizer, end_id=2)
    got = sorted((r for r in read_token_files(spark, str(tmp_path / "t")).collect()), key=lambda r: r.start)
    want = sorted((-1 if i is None else i, [*ids_of(word_tokenizer, text), 2]) for i, text in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids) // 4, zlib.crc32(r.ids))
        start += r.n_tokens


def test_tables_of_documents(spark, small_dir, word_tokenizer, tmp_path):
    docs = read_table(spark, small_dir, "documents").where("doc_id < 60")
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, word_tokenizer).collect()}
    assert counts == {i: len(ids_of(word_tokenizer, text)) for i, text in texts.items()}
    write_token_files(docs, str(tmp_path / "t"), word_tokenizer, end_id=2)
    for r in read_token_files(spark, str(tmp_path / "t")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids_of(word_tokenizer, texts[r.doc_id]), 2]


def test_empty_table(spark, documents, word_tokenizer, tmp_path):
    docs = documents([])
    assert count_tokens(docs, word_tokenizer).count() == 0
    write_token_files(docs, str(tmp_path / "t"), word_tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_remembered_words_take_bounded_memory(word_tokenizer):
    encoder = WordEncoder(read_definition(word_tokenizer))
    # Made up for the test: every word has 1000 ids.
    encoder.tokenizer = SimpleNamespace(encode=lambda word, **_: SimpleNamespace(ids=[int(word)] * 1000))
    for first in range(0, 20_000, 1000):
        data = " ".join(map(str, range(first, first + 1000))).encode()
        numbers = encoder.number(find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)])))
        assert encoder.ids(numbers).tolist() == np.repeat(np.arange(first, first + 1000), 1000).tolist()
        assert sum(x.nbytes for x in vars(encoder).values() if isinstance(x, np.ndarray)) < 80 << 20
