"""Passages of benchmark items in training texts, also when they were edited.

The rarer word trigrams of the test items are the seeds. How often each one
occurs in the texts is counted first; then every item goes without its most
frequent trigrams, but only as many as any copy worth finding can spare: one
that kept more trigrams than that has a seed left, whichever words were edited.
Phrases that many texts and items share thus start no comparisons.

Where a text has a seed, the passage around it is aligned with the item by the
Smith-Waterman algorithm on words; the score is the share of the item that the
best alignment covers, less what was changed. A passage of many words counts
however small its share of a long item is. The test items are the query set:
they go to every task in blocks of bounded size, and the texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.corpus import python_ready, text_of
from tidemart.llm.grams import parts, shingles, word_hashes

SEED_WORDS = 3
MIN_SCORE = 0.5

#: An alignment worth this many words is a leak whatever its share of the item.
MIN_WORDS = 25
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5

#: One in so many trigrams of an item, or of ``MIN_WORDS`` of its words, is no seed.
SPARED = 3

#: Characters of test items that are sent to every task at once.
BLOCK_CHARS = 20_000_000
_CELLS = 1 << 20
_MASK = np.uint64((1 << 20) - 1)


class Items:
    """Test items as word hashes, with their trigrams sorted by hash."""

    def __init__(self, rows: list[tuple]) -> None:
        self.ids = np.array([r[0] for r in rows], dtype=object)
        self.words, self.offsets = word_hashes([r[1] for r in rows])
        grams, starts = shingles(self.words, self.offsets, SEED_WORDS)
        lengths = np.diff(self.offsets)
        item = np.repeat(np.arange(len(rows)), np.diff(starts))
        place = np.arange(len(grams)) - starts[item]
        use = lengths[item] >= SEED_WORDS
        order = np.argsort(grams[use], kind="stable")
        self.grams, self.item, self.place = grams[use][order], item[use][order], place[use][order]

    def keep_rare(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Leave out the most frequent trigrams of each item; ``counts`` belong to the ascending ``grams``, others count 0."""
        if not len(grams):
            return
        at = np.minimum(np.searchsorted(grams, self.grams), len(grams) - 1)
        often = np.where(grams[at] == self.grams, counts[at], 0)
        of_item = np.bincount(self.item, minlength=len(self.ids))
        spared = np.minimum(of_item, MIN_WORDS - SEED_WORDS + 1) // SPARED
        order = np.lexsort((self.grams, often, self.item))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(of_item) - of_item, of_item)
        use = np.sort(order[rank < np.repeat(of_item - spared, of_item)])
        self.grams, self.item, self.place = self.grams[use], self.item[use], self.place[use]

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Places in ``grams`` that hold a trigram of an item."""
        table = np.zeros(int(_MASK) + 1, dtype=bool)
        table[self.grams & _MASK] = True
        maybe = np.flatnonzero(table[grams & _MASK])
        at = np.searchsorted(self.grams, grams[maybe])
        return maybe[self.grams[np.minimum(at, len(self.grams) - 1)] == grams[maybe]] if len(self.grams) else maybe[:0]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``passages`` (zeros are padding)."""
    width = passages.shape[1]
    slope = GAP * np.arange(width + 1, dtype=np.float32)
    above = np.zeros((len(items), width + 1), dtype=np.float32)
    best = np.zeros(len(items), dtype=np.float32)
    for i in range(items.shape[1]):
        word = items[:, i:i + 1]
        step = np.where((passages == word) & (word != 0), np.float32(MATCH), np.float32(MISMATCH))
        row = np.maximum(above + np.float32(GAP), 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + step)
        # Gaps in the item: the best cell to the left, less one gap for each step.
        above = np.maximum.accumulate(row - slope, axis=1) + slope
        best = np.maximum(best, above.max(axis=1))
    return best


def _pad(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))), dtype=np.uint64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _candidates(items: Items, words: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
    """(text, item, first and last word of the passage) around the seeds found in some texts."""
    grams, starts = shingles(words, offsets, SEED_WORDS)
    at = items.hits(grams)
    text = np.searchsorted(starts, at, side="right") - 1
    first = np.searchsorted(items.grams, grams[at], side="left")
    many = np.searchsorted(items.grams, grams[at], side="right") - first
    entry = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    text, place = np.repeat(text, many), np.repeat(at - starts[text], many)
    item = items.item[entry]
    found = pd.DataFrame({"text": text, "item": item, "begin": place - items.place[entry]}).drop_duplicates()
    found = found.sort_values(["text", "item", "begin"], ignore_index=True)
    length = np.diff(items.offsets)[found["item"]]
    # Seeds that place the item at about the same word belong to one passage.
    same = (found["text"].diff() == 0) & (found["item"].diff() == 0) & (found["begin"].diff() <= length // 2)
    passages = found.assign(passage=(~same).cumsum()).groupby("passage").agg(
        text=("text", "first"), item=("item", "first"), begin=("begin", "min"), end=("begin", "max"))
    length = np.diff(items.offsets)[passages["item"]]
    slack = length // 3 + 2
    passages["end"] = np.minimum(passages["end"] + length + slack, np.diff(offsets)[passages["text"]])
    passages["begin"] = np.maximum(passages["begin"] - slack, 0)
    return passages


def _scored(items: Items, words: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
    found = _candidates(items, words, offsets)
    found = found.iloc[np.argsort((found["end"] - found["begin"]).to_numpy(), kind="stable")]
    scores, start = [], 0
    spans = (found["end"] - found["begin"]).to_numpy()
    while start < len(found):
        # Passages of similar length are aligned together.
        end = start + 1
        while end < len(found) and (end + 1 - start) * spans[end] <= _CELLS:
            end += 1
        rows = found.iloc[start:end]
        own = [items.words[items.offsets[i]:items.offsets[i + 1]] for i in rows["item"]]
        passages = [words[offsets[t] + a:offsets[t] + b] for t, a, b in zip(rows["text"], rows["begin"], rows["end"], strict=True)]
        scores.append(align(_pad(own), _pad(passages)))
        start = end
    words_worth = np.concatenate(scores) if scores else np.empty(0)
    return found.assign(words=words_worth, score=words_worth / np.diff(items.offsets)[found["item"]])


def _count(texts: DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """(trigrams of the items that occur in the texts, ascending; how often they do)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = batch["_text"].to_list()
            for part in parts(known):
                grams, _ = shingles(*word_hashes(known[part]), SEED_WORDS)
                found, n = np.unique(grams[items.hits(grams)], return_counts=True)
                yield pd.DataFrame({"gram": found.astype(np.int64), "n": n})

    # At most one row for each trigram of this block of items.
    found = texts.select("_text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, counts = found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE,
                 min_words: int = MIN_WORDS) -> DataFrame:
    """(id, item, ``score``, ``first_word``) for each text that holds a passage of an item, with the best passage.

    A passage counts if its score reaches ``min_score``, or if it is worth
    ``min_words`` words of the item after deductions for changes. A score of 1
    is a verbatim copy. Texts without such a passage have no row. Null texts
    and null or empty items match nothing, nor do items of fewer than three
    words. Rows that share an id are searched one by one.
    """
    texts = python_ready(docs.select(F.col(id_col).cast("string").alias("_id"), text_of(text_col).alias("_text")))
    queries = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).cast("string").alias("i"), F.col(item_text_col).alias("t"))
    size = queries.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    out = None
    for block in range(blocks):
        items = Items([tuple(r) for r in queries.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).orderBy("i", "t").collect()])
        items.keep_rare(*_count(texts, items))

        def search(batches: Iterator[pd.DataFrame], items: Items = items) -> Iterator[pd.DataFrame]:
            for batch in batches:
                known, ids = batch["_text"].to_list(), batch["_id"].to_numpy()
                for part in parts(known):
                    found = _scored(items, *word_hashes(known[part]))
                    found = found[(found["score"] >= min_score) | (found["words"] >= min_words)]
                    found = found.sort_values("score", ascending=False).drop_duplicates(["text", "item"])
                    yield pd.DataFrame({"id": ids[part][found["text"]], "item": items.ids[found["item"]],
                                        "score": found["score"], "first_word": found["begin"]})

        found = texts.mapInPandas(search, "id string, item string, score double, first_word long")
        out = found if out is None else out.unionByName(found)
    return out.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
                      F.col("item").cast(benchmark.schema[item_col].dataType).alias(item_col), "score", "first_word")
