"""Token ids of whole texts, quickly and exactly, with a byte-level BPE of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_WORDS = 1_200_000

# Marks that may follow a word's letters; a run of them is a piece of its own.
_MARKS = ".,!?:;#*$%&|"

# White space in which the tokenizer's pieces may not begin at a space: three in a row, or two at the end.
_LONG_SPACE = re.compile(r"\s\s\s|\s\s\Z")

# The letters by which a byte-level BPE names the bytes 0 to 255: printable ones name themselves, the
# others take the code points from 256 on, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Words(dict):
    """The ids of words that follow the same text, worked out when a word is first asked for."""

    def __init__(self, tokenizer: Tokenizer, before: str, marks: dict[str, bytes] | None = None) -> None:
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.tokenize = tokenizer.model.tokenize
        self.marks = self if marks is None else marks

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            found = _packed(self.tokenizer.encode(self.before + word, add_special_tokens=False).ids)
        elif letters == word:  # one piece
            mapped = (self.before + word).encode().decode("latin-1").translate(_BYTE_LETTERS)
            found = _packed([t.id for t in self.tokenize(mapped)])
        else:
            found = self[letters] + self.marks[word[len(letters) :]]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    A byte-level BPE first cuts a text into pieces that it encodes on their own. Every single space and line
    end starts such a piece, so the ids of a text are those of its words in a row. Texts where that doesn't
    hold, with long white space or a special token's text, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = _Words(self.tokenizer, "")  # at the start of a line
        self.later = _Words(self.tokenizer, " ", self.first)  # after a space
        self.line_end = self.first["\n"]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers, without special tokens."""
        if _LONG_SPACE.search(text) or any(s in text for s in self.special):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        return self.line_end.join(lines)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a file, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordEncoder(path)
