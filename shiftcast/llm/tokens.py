"""Token ids of whole texts, with a per-process memory of words already encoded.

Meant for tokenizers that drop white space and encode every word by itself: the ids of a text
are then the ids of its words in order, and each worker process encodes a word only once.
Other tokenizers are detected and get the whole text in one call.
"""

from __future__ import annotations

import os
import re
import struct

#: Words made of these letters only are one piece to the tokenizer and composed already, so its
#: model can be asked directly.
LETTERS = "[a-zA-ZÀ-ÖØ-öø-įı-ňŊ-ž]+"
#: Such a word, and the marks behind it, which are a piece of their own.
MARKED = re.compile(f"({LETTERS})([!-/:-@\\[-`{{-~]*)")
#: Bound on remembered words in one worker process, about 150 MB.
REMEMBERED_WORDS = 700_000

_encoders: dict[str, "WordIds"] = {}


class _Characters(dict):
    """Maps a character's code to the form in which the tokenizer's model reads it."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))
        self[code] = "".join(piece for piece, _ in pieces)
        return self[code]


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.characters = self.tokenizer.model, _Characters(self.tokenizer)
        self.coded = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        probe = ["Thé", "a,b.", "Ünder", "42", "it's", "zzq.", "Thé***"]
        joined = self._encode(" ".join(probe[:3]) + "\n" + "  ".join(probe[3:]))
        self.by_word = joined == b"".join(map(self._encode, probe))
        self.by_letters = self.by_word and all(self._letters(w) == self._encode(w) for w in ("Thé", "Ünder", "zzQ"))

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, word: str) -> bytes:
        word = word.lower()
        pieces = self.model.tokenize(word if word.isascii() else word.translate(self.characters))
        return b"".join([self.coded[piece.id] for piece in pieces])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        parts = MARKED.fullmatch(word) if self.by_letters else None
        if not parts:
            ids = self._encode(word) if word else b""
        elif parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = self._letters(word)
        self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """Ids of the whole text; empty for null."""
        if not text:
            return b""
        if not self.by_word:
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def word_ids(path: str) -> WordIds:
    """The encoder of this process for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
