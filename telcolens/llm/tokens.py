"""Token ids of whole texts, with each distinct word encoded once per task."""

from __future__ import annotations

import unicodedata

import numpy as np

CACHED_WORDS = 800_000
#: Letters whose lower case depends on where they stand.
CONTEXT_CASED = "Σİ"


class _ByteLetters(dict):
    """Characters as the byte-level alphabet of the vocabulary writes them, looked up once each."""

    def __init__(self, level) -> None:
        self.level = level

    def __missing__(self, code: int) -> str:
        self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class _WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, worked out when a word is first asked for."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = False
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _ByteLetters(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.closings = {end: self._whole(end) for end in (".", ",")}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        closing = self.closings.get(word[-1:])
        letters = word[:-1] if closing else word
        # Only letters are sure not to merge with a stop behind them, "yes)" for one may.
        if not letters.isalpha() or not (letters.isascii() or self._plain(letters)):
            ids = self._whole(word)
        elif closing:
            ids = self[letters] + closing
        else:
            low = word.lower()
            ids = self._letters(low) if low == word else self[low]
        self[word] = ids
        return ids

    def _plain(self, word: str) -> bool:
        return unicodedata.is_normalized("NFC", word) and not any(c in word for c in CONTEXT_CASED)

    def _letters(self, word: str) -> bytes:
        found = self.tokenize(word if word.isascii() else word.translate(self.letters))
        return self.packed[found[0].id] if len(found) == 1 else b"".join([self.packed[t.id] for t in found])


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and lower-cases.

    Such a tokenizer never joins characters across white space, so a text's
    ids are its words' ids in a row. Words are kept in a bounded cache. Words
    of letters, with or without a closing stop or comma, go straight to the
    vocabulary's model; all others through the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self.known = _WordIds(definition)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, t.replace("\n", " ").split(" "))) for t in texts]
