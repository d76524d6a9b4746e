"""Token ids of whole texts from a word-level BPE tokenizer, remembering words already encoded."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import compress

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words of these characters need no normalisation beyond lower case, so they can skip the tokenizer's own.
_LETTERS = "a-zß-öø-ÿ"
_SIMPLE = re.compile(r"[ -~À-ÖØ-öø-ÿ]*")
#: How the tokenizer cuts words of those characters further; each space between words is a part of its own.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^0-9 {_LETTERS}]+| ")
#: Stands between the ids of two words; no id is as large.
_BETWEEN = b"\xff" * 4
REMEMBERED = 500_000


class TokenIds:
    """Encodes texts exactly as ``Tokenizer.from_file(path)`` does without special tokens.

    For tokenizers that lower-case, never join characters across white space, and mark the
    last token of each part with ``</w>``.  Up to ``REMEMBERED`` distinct words are kept, and
    as many parts, which words that differ in case or punctuation share.
    """

    def __init__(self, path: str):
        self._full = Tokenizer.from_file(path)
        self._lean = Tokenizer(self._full.model)
        self._lean.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._closes = np.zeros(self._full.get_vocab_size(), bool)
        for token, i in self._full.get_vocab().items():
            self._closes[i] = token.endswith("</w>")
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {" ": _BETWEEN}

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        words = text.split()  # at ASCII white space
        ids = list(map(self._known.get, words))
        if None in ids:
            places, at = [], -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                places.append(at)
            new = [words[at] for at in places]
            found = self._encode_words(new)
            if len(self._known) > REMEMBERED:
                self._known.clear()
            self._known.update(zip(new, found))
            for at, word_ids in zip(places, found):
                ids[at] = word_ids
        return b"".join(ids)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        text = b" ".join(words).decode()
        if _SIMPLE.fullmatch(text) and "<|" not in text:
            return self._encode_simple(text)
        texts = text.split(" ")
        simple = [bool(_SIMPLE.fullmatch(word)) and "<|" not in word for word in texts]
        rest = iter(self._encode_simple(" ".join(compress(texts, simple))))
        return [next(rest) if plain else np.array(self._full.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word, plain in zip(texts, simple)]

    def _encode_simple(self, text: str) -> list[bytes]:
        """The ids of each word of a text of simple words with one space between them."""
        parts = _PARTS.findall(text.lower())
        if len(self._parts) > REMEMBERED:
            self._parts = {" ": _BETWEEN}
        new = [part for part in dict.fromkeys(parts) if part not in self._parts]
        if new:
            ids = np.array(self._lean.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            raw, at = ids.tobytes(), 0
            for part, end in zip(new, (4 * np.flatnonzero(self._closes[ids]) + 4).tolist()):
                self._parts[part] = raw[at:end]
                at = end
        return b"".join(map(self._parts.__getitem__, parts)).split(_BETWEEN)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder per file and Python worker, so that tasks share what it has learnt."""
    return TokenIds(path)
