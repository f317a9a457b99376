"""Token ids of whole texts, with the tokenizer asked once for each word.

Byte-level BPE cuts a text into words by a fixed pattern and never merges
across them, so the ids of a text are those of its words in order. A text
goes to the tokenizer whole if that does not hold for it: with a tokenizer of
another kind, an added token in the text, or a rare character that Unicode
versions may class differently.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
from array import array
from codecs import charmap_decode
from unicodedata import category

#: Words whose ids a Python worker remembers (about 160 MB), and the length of the longest of them.
KNOWN_WORDS = 500_000
WORD_CHARS = 64

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _byte_characters() -> str:
    """The printable characters that stand for the 256 bytes in the vocabulary of byte-level BPE."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


_BYTES = _byte_characters()


@functools.lru_cache(maxsize=1)
def word_pattern() -> re.Pattern:
    """The words of byte-level BPE, for texts without ``_rare`` characters."""
    letter, number = ("".join(c for c in map(chr, range(1 << 16)) if category(c)[0] == kind) for kind in "LN")
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{_SPACE}{letter}{number}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _rare(char: str) -> bool:
    """Unassigned characters, and letters and numbers that the pattern does not list."""
    kind = category(char)
    return kind == "Cn" or (char > "\uffff" and kind[0] in "LN")


@functools.lru_cache(maxsize=1)
def _unlisted() -> re.Pattern:
    """Finds the characters that may be rare: all but the assigned ones of the basic plane."""
    return re.compile("[^" + re.escape("".join(c for c in map(chr, range(1 << 16)) if category(c) != "Cn")) + "]")


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class RareCharacter(Exception):
    """A text has to be encoded whole."""


class TextEncoder(dict):
    """Ids of texts as little-endian 32-bit integers; the mapping itself holds those of known words."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        # Each task has one core; the tokenizer's own threads would compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        cut, model = spec.get("pre_tokenizer") or {}, spec["model"]
        self._by_word = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
                         and model.get("type") == "BPE" and not model.get("dropout")
                         and not any(spec.get(k) for k in ("normalizer", "truncation", "padding")))
        self._added = [t["content"] for t in spec.get("added_tokens", [])]
        self._words, self._unlisted = word_pattern().findall, _unlisted().search
        self.tokenize_word = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if self._unlisted(word) and any(map(_rare, word)):
            raise RareCharacter
        ids = _packed([t.id for t in self.tokenize_word(charmap_decode(word.encode(), "strict", _BYTES)[0])])
        if len(word) <= WORD_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self._by_word and not any(t in text for t in self._added):
            try:
                return b"".join(map(self.__getitem__, self._words(text)))
            except RareCharacter:
                pass
        return _packed(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(tokenizer_json)
