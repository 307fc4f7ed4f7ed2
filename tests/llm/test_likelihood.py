"""Pseudo-likelihood: the network beats plain frequencies on new texts."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from sparkforum.llm.likelihood import LETTERS, Network, Spelling, _train, learn_vocabulary, score_texts, train
from sparkforum.llm.words import find_words, word_blocks
from sparkforum.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS


def test_learns_from_neighbours(spark, small_dir):
    docs = read_table(spark, small_dir.replace("sf0.01", "sf0.1"), "documents").select("doc_id", "text")
    texts = docs.where("doc_id % 5 != 0").select("text").repartition(6)
    vocabulary = learn_vocabulary(texts)
    new = pa.array([r.text for r in docs.where("doc_id % 5 = 0").limit(500).collect()])
    plain, trained = Network(vocabulary), train(texts, vocabulary)
    means = []
    for network in (plain, trained):
        logs = []
        for _, words in word_blocks(new):
            numbers, at, _ = vocabulary.numbers(words)
            logs.append(network.logs(numbers)[at])
        means.append(np.concatenate(logs).mean())
    print(means)
    assert means[1] > means[0] + 0.05


def leaf_probabilities(network, before, after):
    """The probability of each leaf between two words on either side."""
    leaves = range(len(network.vocabulary.words) + 1)
    return np.exp([network.logs(np.array([*before, leaf, *after]))[2] for leaf in leaves])


def test_probabilities_of_a_word_add_up_to_one(documents, spark):
    texts = documents([(i, "a b c d e f g h a b c a b a") for i in range(9)]).select("text")
    vocabulary = learn_vocabulary(texts, least=10)
    edge = len(vocabulary.words) + 1
    for network in (Network(vocabulary), train(texts, vocabulary)):
        assert abs(leaf_probabilities(network, (edge, 0), (1, edge)).sum() - 1) < 1e-5
    # a, b, c, the beginnings of the five others, and one leaf for unknown words.
    plain = leaf_probabilities(Network(vocabulary), (edge, 0), (1, edge))
    assert np.allclose(plain, np.array([36, 27, 18, 9, 9, 9, 9, 9, 1]) / 127)


def test_letters_after_two_others_add_up_to_one():
    spelling = Spelling(np.array([5, 6, LETTERS + 6, 7 * LETTERS**2 + 5]), np.array([3, 1, 2, 4]))
    for before in (0, 1, 7 * LETTERS, 9 * LETTERS + 9):
        assert abs(np.exp(spelling.logs(before * LETTERS + np.arange(LETTERS))).sum() - 1) < 1e-9


def test_vocabulary_has_no_largest_size(documents):
    texts = documents([(i, " ".join(f"w{x}" for x in range(9000))) for i in range(40)]).select("text")
    assert len(learn_vocabulary(texts).words) == 9000


def test_training_masks_every_word_once(documents, monkeypatch):
    texts = [" ".join(f"w{(i * x) % 97}" for x in range(300)) for i in range(1, 20)]
    vocabulary = learn_vocabulary(documents(list(enumerate(texts))).select("text"), least=1)
    masked = []
    monkeypatch.setattr(Network, "step", lambda self, numbers: masked.extend(numbers[2:-2].tolist()))
    list(_train(SimpleNamespace(value=vocabulary))([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]))
    (_, words), = word_blocks(pa.array(texts))
    numbers, at, _ = vocabulary.numbers(words)
    assert [n for n in masked if n <= len(vocabulary.words)] == numbers[at].tolist()


def test_frequent_words_score_above_rare_ones(documents):
    # 6000 words are more common than "fairly"; "qzxjkv" occurs once.
    common = " ".join(f"w{x}" for x in range(6000))
    docs = documents([*((i, common) for i in range(60)), *((100 + i, "fairly") for i in range(50)), (200, "qzxjkv")])
    scores = {r.doc_id: r.log_likelihood for r in score_texts(docs).collect()}
    assert scores[100] > scores[200] + 3


def test_words_of_equal_frequency_depend_on_their_neighbours(documents):
    # Each of c and d occurs as often as the other, but in one place only.
    texts = documents([(i, "a a c a a " * 50 if i % 2 else "b b d b b " * 50) for i in range(2000)]).select("text").coalesce(2)
    vocabulary = learn_vocabulary(texts)
    network = train(texts, vocabulary)
    word = {w: int(vocabulary.numbers(find_words(np.frombuffer(w.encode(), np.uint8), np.array([0, 1])))[0][2]) for w in "abcd"}
    near_a, near_b = (leaf_probabilities(network, (word[x],) * 2, (word[x],) * 2) for x in "ab")
    assert near_a[word["c"]] > 5 * near_a[word["d"]] and near_b[word["d"]] > 5 * near_b[word["c"]]


def test_odd_rows(documents):
    got = {r.doc_id: r for r in score_texts(documents([*enumerate(ODD_TEXTS), (None, "a b")])).collect()}
    assert len(got) == len(ODD_TEXTS) + 1
    for i, text in enumerate(ODD_TEXTS):
        assert (got[i].n_words > 0) == bool((text or "").strip()) == (got[i].mean_log_likelihood is not None)
        assert np.isfinite(got[i].log_likelihood) and got[i].log_likelihood <= 0
    assert score_texts(documents([])).count() == 0
