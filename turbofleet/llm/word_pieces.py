"""Token ids of single words, for tokenizers that drop white space.

Such a tokenizer never joins characters across white space, so a text's ids
are those of its words in a row.  Words repeat far more than texts do.
"""

from __future__ import annotations

import os
import string
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept in a worker's cache; a full cache is emptied, which costs time and changes no result.
CACHED_WORDS = 800_000

_PUNCTUATION = string.punctuation.encode()


def read_definition(path: str) -> str:
    """The tokenizer's definition (a ``tokenizers`` JSON file), checked to drop white space."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    one, other, both = (tokenizer(definition).encode(t, add_special_tokens=False).ids for t in ("a", "b", "\n a  b "))
    if both != one + other:
        raise ValueError(f"{path} keeps white space; its ids depend on more than single words")
    return definition


@cache
def tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for each worker process, without padding, truncation or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_str(definition)
    made.no_padding()
    made.no_truncation()
    return made


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text between ASCII white space.

    A-Z are lower-cased, as these tokenizers do themselves, unless the text
    may hold a special token, whose spelling counts.
    """
    return text.split() if b"<|" in text else text.lower().split()


def _ends_in_letter(word: bytes) -> bool:
    """Whether the last character is A-Z, a-z or a Latin letter from U+00C0 to U+00FF."""
    return word[-1:].isalpha() or (word[-2:-1] == b"\xc3" and word[-1] not in b"\x97\xb7")


class WordIds(dict):
    """Maps a word to its ids, as little-endian 32-bit integers in bytes."""

    def __init__(self, made: Tokenizer):
        super().__init__()
        self._made, self._model = made, made.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(_PUNCTUATION)
        if b"<|" not in word and 0 < len(stem) < len(word) and _ends_in_letter(stem):
            ids = self[stem] + self[word[len(stem) :]]  # a letter and the punctuation after it are never in one piece
        elif word.isalpha() and word.islower():  # lower-case ASCII letters reach the model as they are
            ids = np.array([t.id for t in self._model.tokenize(word.decode())], "<u4").tobytes()
        else:
            ids = np.array(self._made.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@cache
def word_ids(definition: str) -> WordIds:
    """One cache for each worker process."""
    return WordIds(tokenizer(definition))


def text_ids(text: bytes, words: WordIds) -> bytes:
    """A text's ids, as in ``WordIds``."""
    return b"".join(map(words.__getitem__, split_words(text)))
