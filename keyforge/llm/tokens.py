"""Text to token ids with a word-level memory in front of the tokenizer."""

from __future__ import annotations

import os
from functools import cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np

REMEMBERED_WORDS = 600_000
REMEMBERED_PARTS = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordTokens:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    For vocabularies that lower-case, drop white space and never merge across
    it, a text's ids are its words' ids in a row. Each new word is looked up
    once; most are letters with punctuation behind, whose two parts the
    vocabulary's split keeps apart, so the parts are remembered too. Both
    memories are emptied when full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._part = Tokenizer(self._whole.model)  # for single, already lower-cased parts
        self._part.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.n_ids = self._whole.get_vocab_size()
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, without special tokens."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        if len(self._parts) > REMEMBERED_PARTS:
            self._parts = {"": b""}
        words = [text.split() for text in texts]
        self._learn(set().union(*words).difference(self._words))
        return [b"".join(map(self._words.__getitem__, w)) for w in words]

    def _learn(self, new: set[bytes]) -> None:
        parted, whole = {}, []
        for word in new:
            text = word.decode("utf-8", "replace")
            stem = text.rstrip(punctuation)
            low = stem.lower()
            # a capital sigma's lower case depends on its place for Python, not for the vocabulary
            if low.isalpha() and is_normalized("NFC", stem) and "\u03a3" not in stem:
                parted[word] = (low, text[len(stem) :])
            else:
                whole.append(word)
        parts = list({part for pair in parted.values() for part in pair}.difference(self._parts))
        self._parts.update(zip(parts, _ids(self._part, parts)))
        for word, (stem, end) in parted.items():
            self._words[word] = self._parts[stem] + self._parts[end]
        self._words.update(zip(whole, _ids(self._whole, [w.decode("utf-8", "replace") for w in whole])))


def _ids(tokenizer, pieces: list[str]) -> list[bytes]:
    """The ids of each piece, from one call."""
    if not pieces:
        return []
    found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
    ids = np.array(found.ids, "<u4").tobytes()
    ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces) + 1))
    return [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


@cache
def word_tokens(path: str) -> WordTokens:
    """The worker's one memory for a vocabulary file; it outlives a task."""
    return WordTokens(path)
