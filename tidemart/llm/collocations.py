"""Phrases whose words stand together far more often than their parts would by chance.

Texts are turned into the numbers of their frequent words once. Phrases then
grow by a word at a time: one can only be frequent if the phrases without its
first and without its last word are. All phrases that pass this rule form the
candidates of a length. They are sent to the tasks as a trie, in which NumPy
moves all positions of a text forward together and counts where they arrive.

Frequent words can combine to more candidates than a trie should hold, mostly
at two and three words. Then the phrases that do occur are counted by their
prefix and last word, and Spark adds them up. Both ways count everything.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemart.llm.corpus import Scratch, python_ready, stored, text_of, word_lists
from tidemart.llm.double_array import Trie

MIN_COUNT = 100
LONGEST = 5
BEST = 2000
#: More candidates than this are counted by prefix and last word instead.
TRIE_CANDIDATES = 200_000

#: Sizes that bound the memory of a task: distinct words, numbers in a stored row, phrases counted at once.
_DISTINCT_WORDS = 1_000_000
_ROW_NUMBERS = 1 << 20
_PHRASES = 1 << 22

_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case; every break a full stop, so none is left inside a word.
_CLEAN = bytes(46 if c in _BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_LAST = 1 << 31


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """Words, and a full stop wherever a piece of text ends."""
    return word_lists(text.translate(_CLEAN).replace(b".", b" . ").replace(b"\t", b" "))


def _rows(groups: dict[str, tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One batch for each language, from its columns."""
    for lang, columns in groups.items():
        arrays = [pa.array(c, f.type) for c, f in zip(columns, [*schema][1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(arrays[0]), pa.string()), *arrays], schema=schema)


def _word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) of all words."""
    schema = "lang string, word binary, n long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                for part in _tokens(text.as_py()):
                    found.setdefault(lang, Counter()).update(part)
            if sum(map(len, found.values())) > _DISTINCT_WORDS:
                yield from _rows({g: (list(c), list(c.values())) for g, c in found.items()}, arrow)
                found = {}
        yield from _rows({g: (list(c), list(c.values())) for g, c in found.items()}, arrow)

    return texts.mapInArrow(count, schema).where(F.col("word") != F.lit(b".")).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(texts: DataFrame, numbers: dict[str, dict[bytes, int]]) -> DataFrame:
    """(lang, numbers): the texts as 32-bit numbers of their frequent words, 0 for breaks and other words."""
    schema = "lang string, numbers binary"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def packed(parts: list[np.ndarray]) -> tuple[list[bytes]]:
        whole = np.concatenate(parts)
        return ([whole[(whole > 0) | (np.roll(whole, 1) > 0)].tobytes()],)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        sizes: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if lang not in numbers:
                    continue
                number = numbers[lang].get
                for part in _tokens(text.as_py()):
                    waiting.setdefault(lang, []).append(np.fromiter(map(number, part, repeat(0)), np.int32, len(part)))
                    sizes[lang] += len(part)
                waiting[lang].append(np.zeros(1, np.int32))
                if sizes[lang] >= _ROW_NUMBERS:
                    yield from _rows({lang: packed(waiting.pop(lang))}, arrow)
                    sizes[lang] = 0
        yield from _rows({lang: packed(parts) for lang, parts in waiting.items()}, arrow)

    return texts.where(F.col("lang").isin(list(numbers))).mapInArrow(encode, schema)


class Phrases:
    """The frequent phrases of one language: states of a trie with their counts, prefixes and suffixes."""

    def __init__(self, words: list[str], counts: list[int]) -> None:
        n = len(words)
        self.words, self.trie, self.length = words, Trie(n), 1
        self.levels = [{"state": np.arange(1, n + 1), "last": np.arange(1, n + 1), "count": np.asarray(counts, np.int64),
                        "prefix": np.zeros(n, np.int64), "suffix": np.zeros(n, np.int64)}]

    def joined(self) -> int:
        """How many phrases of the next length have only frequent parts."""
        top = self.levels[-1]
        if self.length == 1:
            return len(self.words) ** 2
        return int(np.bincount(top["prefix"], minlength=len(self.trie.check))[top["suffix"]].sum()) if len(top["state"]) else 0

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """(prefix, last word) of those phrases."""
        top = self.levels[-1]
        order = np.argsort(top["prefix"], kind="stable")
        first = np.searchsorted(top["prefix"][order], top["suffix"])
        sizes = np.searchsorted(top["prefix"][order], top["suffix"], side="right") - first
        at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        return np.repeat(top["state"], sizes), top["last"][order][at]

    def grow(self, prefix: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Add phrases of the next length; returns their states."""
        return self.trie.add(prefix, last)

    def keep(self, prefix: np.ndarray, last: np.ndarray, state: np.ndarray, count: np.ndarray) -> None:
        """Record the frequent ones among the phrases added last."""
        top = self.levels[-1]
        suffix_of = np.zeros(len(self.trie.check), np.int64)
        suffix_of[top["state"]] = top["suffix"]
        # Without its first word a phrase is the prefix's suffix and the last word.
        before = suffix_of[prefix]
        suffix = self.trie.step(before, last) if self.length > 1 else last
        self.levels.append({"state": state, "last": last, "count": count, "prefix": prefix, "suffix": suffix})
        self.length += 1

    def table(self) -> Iterator[dict]:
        """Every frequent phrase of two words or more that no longer one makes superfluous, with the counts of its parts."""
        size = len(self.trie.check)
        count, prefix, suffix, last, covered = (np.zeros(size, np.int64) for _ in range(5))
        for level in self.levels:
            for into, name in ((count, "count"), (prefix, "prefix"), (suffix, "suffix"), (last, "last")):
                into[level["state"]] = level[name]
        for level in self.levels[2:]:
            for part in (level["prefix"], level["suffix"]):
                covered[part[count[part] == level["count"]]] = 1
        for length, level in enumerate(self.levels[1:], 2):
            state = level["state"][covered[level["state"]] == 0]
            if not len(state):
                continue
            heads, tails, words = [state], [state], []
            for _ in range(length - 1):
                words.append(last[heads[-1]])
                heads.append(prefix[heads[-1]])
                tails.append(suffix[tails[-1]])
            words.append(last[heads[-1]])
            lefts = np.stack([count[h] for h in heads[:0:-1]], axis=1)
            rights = np.stack([count[t] for t in tails[1:]], axis=1)
            for n, left, right, numbers in zip(count[state].tolist(), lefts.tolist(), rights.tolist(), np.stack(words[::-1], axis=1), strict=True):
                yield {"phrase": " ".join(self.words[i - 1] for i in numbers), "a": n, "lefts": left, "rights": right}


def _count_phrases(encoded: DataFrame, phrases: dict[str, Phrases], length: int, in_trie: set[str]) -> DataFrame:
    """(lang, key, n): arrivals at each state for languages ``in_trie``, else counts of prefix and last word together."""
    schema = "lang string, key long, n long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    tries = {lang: p.trie for lang, p in phrases.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrivals: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for lang, coded in zip(batch.column("lang").to_pylist(), batch.column("numbers"), strict=True):
                numbers = np.frombuffer(coded.as_py(), np.int32)
                trie = tries[lang]
                if len(numbers) < length:
                    continue
                if lang in in_trie:
                    states = trie.walk(numbers, length)
                    found = np.bincount(states, minlength=len(trie.check))
                    arrivals[lang] = arrivals[lang] + found if lang in arrivals else found
                    continue
                states = trie.walk(numbers, length - 1)
                safe = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
                waiting.setdefault(lang, []).append(states[safe].astype(np.int64) * _LAST + numbers[safe + length - 1])
                if sum(map(len, waiting[lang])) >= _PHRASES:
                    yield from _rows({lang: np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)}, arrow)
        yield from _rows({lang: np.unique(np.concatenate(keys), return_counts=True) for lang, keys in waiting.items()}, arrow)
        for lang, found in arrivals.items():
            found[0] = 0
            states = np.flatnonzero(found)
            yield from _rows({lang: (states, found[states])}, arrow)

    return encoded.where(F.col("lang").isin(list(phrases))).mapInArrow(count, schema).groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _lengthen(encoded: DataFrame, phrases: dict[str, Phrases], length: int, min_count: int, trie_candidates: int) -> None:
    """Find the frequent phrases of ``length`` words in every language."""
    added = {}
    for lang, p in phrases.items():
        if p.joined() <= trie_candidates:
            prefix, last = p.candidates()
            added[lang] = prefix, last, p.grow(prefix, last)
    found = _count_phrases(encoded, phrases, length, set(added)).where(F.col("n") >= min_count).toArrow()
    langs = np.asarray(found["lang"].to_pylist(), dtype=object)
    keys, counts = found["key"].to_numpy(), found["n"].to_numpy()
    for lang, p in phrases.items():
        mine = np.flatnonzero(langs == lang)
        key, count = keys[mine], counts[mine]
        if lang in added:
            prefix, last, state = added[lang]
            order = np.argsort(state)
            frequent = order[np.searchsorted(state[order], key)]
            p.trie.remove(np.setdiff1d(state, key))
            p.keep(prefix[frequent], last[frequent], key, count)
        else:
            prefix, last = key // _LAST, key % _LAST
            p.keep(prefix, last, p.grow(prefix, last), count)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST,
                     trie_candidates: int = TRIE_CANDIDATES) -> DataFrame:
    """(lang, phrase, a, lefts, rights, n) of the phrases of 2 to ``longest`` words that occur ``min_count`` times or more.

    ``a`` counts the phrase, ``lefts`` and ``rights`` the two parts for each
    place where it can be cut, ``n`` all words of the language. Phrases that
    stand inside a longer one each time they occur are left out. Punctuation
    and line ends separate phrases. Null texts have no words; rows without a
    language are the language ``und``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = python_ready(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                                     text_of(text_col).cast("binary").alias("text")))
    words = scratch.stored(_word_counts(texts), "words")
    total = dict(map(tuple, words.groupBy("lang").agg(F.sum("n")).collect()))
    frequent = words.where(F.col("n") >= min_count).orderBy("lang", F.col("n").desc(), "word").toArrow().to_pylist()
    by_lang: dict[str, list[dict]] = {}
    for row in frequent:
        by_lang.setdefault(row["lang"], []).append(row)
    numbers = {lang: {r["word"]: i for i, r in enumerate(rows, 1)} for lang, rows in by_lang.items()}
    phrases = {lang: Phrases([r["word"].decode() for r in rows], [r["n"] for r in rows]) for lang, rows in by_lang.items()}
    if phrases:
        encoded = scratch.stored(_numbered(texts, numbers), "word-numbers")
        for length in range(2, longest + 1):
            _lengthen(encoded, phrases, length, min_count, trie_candidates)
    schema = "lang string, phrase string, a long, lefts array<long>, rights array<long>, n long"
    rows = [{"lang": lang, **row, "n": total[lang]} for lang, p in phrases.items() for row in p.table()]
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    result = stored(spark.createDataFrame(pa.Table.from_pylist(rows, arrow), schema), "phrases")
    scratch.clear()
    return result


def best_collocations(phrases: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts suggest.

    The score is 1000 * a * n / (l * r), rounded down, at the cut where that
    is lowest; equal scores go by the count and then by the phrase.
    """
    cuts = F.expr("""array_min(transform(sequence(1, size(lefts)), k -> struct(
        (cast(1000 as decimal(38, 0)) * a * n) div (cast(lefts[k - 1] as decimal(38, 0)) * rights[k - 1]) as score,
        k, lefts[k - 1] as l, rights[k - 1] as r)))""")
    order = W.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    scored = phrases.withColumn("cut", cuts).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
