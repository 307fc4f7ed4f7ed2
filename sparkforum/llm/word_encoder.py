"""Token ids of words, for tokenizers that drop white space.

Such a tokenizer gives a text the ids of its words one after another. Words
repeat, so each worker process remembers the ids of those it has seen and
calls the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from sparkforum.llm.words import Words, find_words

#: Steps that leave every word to itself: white space only separates words,
#: and a run of letters is one piece, in lower case.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Remembered words by hash, and ids in all, before the memory starts afresh.
#: More ids than that would mostly be those of words whose slots others have taken.
_SLOT_BITS, _MOST_IDS = 21, 1 << 22


def read_definition(path: str) -> str:
    """The tokenizer file's text, checked to describe a tokenizer of words."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    steps = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
    split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if steps != _NORMALIZERS or split.get("pattern") != {"Regex": _SPLIT} or parts["truncation"] or parts["padding"]:
        raise ValueError(f"{path} does not encode each word by itself")
    return text


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a visible character: itself
    where it is one in Latin-1, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words as the tokenizer does, remembering what it has seen."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._numbers = np.zeros(1 << _SLOT_BITS, np.int32)
        # Word 0 has no ids.
        self._ids, self._at, self._words = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 1

    def _encode(self, word: str) -> list[int]:
        core = word.rstrip(",.")
        if core.isalpha() and max(core) < "İ" and unicodedata.is_normalized("NFC", core):
            # One run of Latin letters is one piece: only the merges are left to do.
            piece = core.lower().encode().decode("latin-1").translate(self._letters)
            ids = [t.id for t in self.tokenizer.model.tokenize(piece)]
            return ids + self._marks(word[len(core) :]) if len(core) < len(word) else ids
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    @lru_cache(maxsize=1000)
    def _marks(self, marks: str) -> list[int]:
        return self.tokenizer.encode(marks, add_special_tokens=False).ids

    def number(self, words: Words, which: np.ndarray | None = None) -> np.ndarray:
        """A number for each word (or those at ``which``), valid until the next call."""
        if self._at[self._words - 1] > _MOST_IDS:
            self._forget()
        hashes = words.hashes if which is None else words.hashes[which]
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        numbers, new = self._numbers[slots], np.flatnonzero(self._keys[slots] != hashes)
        if len(new):
            found, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first] if which is None else which[new[first]]
            data = words.data
            ids = [self._encode(data[a:b].tobytes().decode("utf-8", "replace"))
                   for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            base = self._words
            self._add(ids)
            numbers[new] = base + back
            slots = (found >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            self._keys[slots] = found
            self._numbers[slots] = base + np.arange(len(found))
            # Two new words of one slot: whichever number it kept, keep its key.
            self._keys[slots] = found[self._numbers[slots] - base]
        return numbers

    def _add(self, ids: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        begin, words = self._at[self._words - 1], self._words + len(ids)
        end = int(begin + lengths.sum())
        if words > len(self._at):
            self._at = np.concatenate([self._at, np.zeros(max(words, len(self._at)), np.int64)])
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(end, len(self._ids)), np.uint32)])
        self._at[self._words : words] = begin + np.cumsum(lengths)
        self._ids[begin:end] = np.fromiter((i for x in ids for i in x), np.uint32, end - int(begin))
        self._words = words

    def lengths(self, numbers: np.ndarray) -> np.ndarray:
        """How many ids each numbered word has."""
        return self._at[numbers] - self._at[np.maximum(numbers - 1, 0)]

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of numbered words, one word after another."""
        lengths = self.lengths(numbers)
        shift = self._at[np.maximum(numbers - 1, 0)] - (np.cumsum(lengths) - lengths)
        return self._ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder; it outlives a task."""
    return WordEncoder(definition)


def whole_tokens(definition: str) -> np.ndarray:
    """Hashes of the words that are one token by themselves.

    Each vocabulary string that can end a word is encoded, as it stands, with
    a capital and in capitals; those that give exactly one id are kept.
    """
    tokenizer = Tokenizer.from_str(definition)
    strings = {s[:-4] for s in tokenizer.get_vocab() if s.endswith("</w>")}
    words = sorted({w for s in strings if s.isascii() for w in (s, s.capitalize(), s.upper()) if w and not w.isspace()})
    proven = [w for w, e in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True) if len(e.ids) == 1]
    data = " ".join(proven).encode()
    return find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), fold=False).hashes
