"""Restore disguised words: leetspeak, spaced-out letters and repeated letters.

A written word is seen as the output of a noisy channel. Every character
could stand for some letters, or for nothing (a separator or a repetition);
the Viterbi algorithm finds the letters that the channel and a character
trigram model of the corpus explain best. In a row of single characters the
same search goes over whole words, as a space there may be a boundary or nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a digit or sign stands for in leetspeak.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¥": "y"}

#: Log-probabilities of the channel: a letter for itself, in disguise or repeated; a sign that stands for
#: nothing, though it could be a letter or because it can't.
AS_IS, DISGUISED, REPEATED, IGNORED, SEPARATOR = 0.0, -1.0, -1.5, -12.0, -0.5

#: Log-probability of a word that is not known, and of each letter in it.
UNKNOWN_WORD, UNKNOWN_LETTER = -12.0, -5.0
_WORD_LETTERS = 24

#: Surroundings of doubled letters whose reading is remembered.
_SETTLED = 50_000

_CHUNK = 1 << 19
_DENSE = 1 << 21

SPACED = re.compile(r"(?<!\S)\S(?:[ .*_-]\S){2,}(?!\S)")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_DRAWN_OUT = re.compile(r"(.)\1{2,}", re.DOTALL)
_SIGNS = {c for c in LEET if not c.isdigit()}


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with 32 for all that is no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").copy()
    plain = codes < 128
    codes[plain & ((codes < 97) | (codes > 122))] = 32
    return codes


def _trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(three code points of 21 bits in one integer, count) of the distinct runs of three characters."""
    letters = np.flatnonzero(np.bincount(codes))
    rank = np.zeros(letters[-1] + 1, dtype=np.int64)
    rank[letters] = np.arange(len(letters))
    place, size = rank[codes], len(letters)
    runs = (place[:-2] * size + place[1:-1]) * size + place[2:]
    if size ** 3 <= _DENSE:
        counts = np.bincount(runs)
        found = np.flatnonzero(counts)
        counts = counts[found]
    else:
        found, counts = np.unique(runs, return_counts=True)
    return letters[found // size ** 2] << 42 | letters[found // size % size] << 21 | letters[found % size], counts


def count_characters(texts: DataFrame, text_col: str) -> "CharacterModel":
    """Count the runs of three characters in all texts; one count for each distinct run reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            joined = " ".join(batch[text_col].dropna())
            for start in range(0, len(joined), _CHUNK):
                c = _codes(" " + joined[start:start + _CHUNK] + " ")
                c = c[np.concatenate([[True], (c[1:] != 32) | (c[:-1] != 32)])]
                if len(c) > 2:
                    yield pd.DataFrame(dict(zip(("run", "n"), _trigrams(c), strict=True)))

    rows = texts.select(text_col).mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect()
    return CharacterModel({"".join(chr(r["run"] >> shift & 0x1FFFFF) for shift in (42, 21, 0)): r["n"] for r in rows})


class CharacterModel:
    """Log-probability of a character after two others, and the restoration of words with it."""

    def __init__(self, threes: dict[str, int]) -> None:
        self._threes, self._twos = threes, Counter()
        for run, n in threes.items():
            self._twos[run[:2]] += n
        self._seen: dict[str, float] = {}
        self._settled: dict[str, str] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_seen": {}, "_settled": {}}

    def log_probability(self, before: str, char: str) -> float:
        """Of ``char`` after the two characters ``before``."""
        known = self._seen.get(before + char)
        if known is None:
            known = math.log(self._threes.get(before + char, 0) + 0.05) - math.log(self._twos.get(before, 0) + 5)
            self._seen[before + char] = known
        return known

    def restore(self, word: str) -> str:
        """The most likely letters behind one written word (lower case).

        Among letters only, all paths meet again after the letter that follows
        a doubled one. So each doubled letter is searched with its two
        neighbours alone, once for all words that have it between the same two.
        """
        word = _DRAWN_OUT.sub(r"\1\1", word)
        return _DOUBLED.sub(self._settle, word) if word.isalpha() else self._search(word)

    def _settle(self, doubled: re.Match) -> str:
        """The doubled letter as it is, or once if it is a repetition."""
        around = doubled.string[max(doubled.start() - 1, 0):doubled.end() + 1]
        place = around if doubled.start() else " " + around
        if place not in self._settled:
            if len(self._settled) >= _SETTLED:
                self._settled.clear()
            self._settled[place] = doubled[0] if self._search(around) == around else doubled[1]
        return self._settled[place]

    def _search(self, word: str) -> str:
        """The most likely path through all letters that the characters could stand for."""
        best = {"  ": (0.0, None)}  # last two letters -> (log-probability, (last letter, those before it))
        for char in word:
            if len(best) == 1 and char not in LEET:
                # Without a choice there is nothing to weigh.
                (state, (score, letters)), = best.items()
                if not char.isalpha():
                    continue
                if state[1] != char:
                    best = {state[1] + char: (score, (char, letters))}
                    continue
            after: dict[str, tuple[float, tuple | None]] = {}
            options = [(char, AS_IS)] if char.isalpha() else [(c, DISGUISED) for c in LEET.get(char, "")]
            for state, (score, letters) in best.items():
                steps = [(state[1] + c, score + cost + self.log_probability(state, c), (c, letters)) for c, cost in options]
                if not char.isalpha():
                    steps.append((state, score + (IGNORED if char in LEET else SEPARATOR), letters))
                elif state[1] == char:
                    steps.append((state, score + REPEATED, letters))
                for key, value, out in steps:
                    if key not in after or value > after[key][0]:
                        after[key] = (value, out)
            best = after
        last = max(best, key=lambda state: best[state][0] + self.log_probability(state, " "))
        letters, found = best[last][1], []
        while letters:
            found.append(letters[0])
            letters = letters[1]
        return "".join(reversed(found))


def is_disguised(word: str) -> bool:
    """Has a doubled letter, or signs among or instead of its letters; numbers are no words."""
    return _DOUBLED.search(word) is not None or not word.isalpha() and any(c.isalpha() or c in _SIGNS for c in word)


def _place_boundaries(row: str, characters: CharacterModel, words: dict[str, float]) -> list[str]:
    """The most likely words behind characters written one by one, given the log-probabilities of known words."""
    best: list[tuple[float, int, str]] = [(0.0, 0, "")]  # for each end: log-probability, start of the last word, that word
    for end in range(1, len(row) + 1):
        options = []
        for start in range(max(0, end - _WORD_LETTERS), end):
            written = row[start:end]
            forms = {written if written.isalpha() else characters.restore(written): 0.0}
            if is_disguised(written):
                forms.setdefault(characters.restore(written), DISGUISED)
            options += [(best[start][0] + cost + words.get(f, UNKNOWN_WORD + UNKNOWN_LETTER * len(written)), start, f) for f, cost in forms.items()]
        best.append(max(options))
    found, end = [], len(row)
    while end:
        found.append(best[end][2])
        end = best[end][1]
    return found[::-1]


def spaced_words(text: str, characters: CharacterModel, words: dict[str, float]) -> list[str]:
    """Words written letter by letter, like "w o r d"; single letters are no such words."""
    rows = [m[::2].lower() for m in SPACED.findall(text)]
    return [w for row in rows if any(map(str.isalpha, row)) for w in _place_boundaries(row, characters, words) if len(w) > 1]
