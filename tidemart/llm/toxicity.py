"""Toxicity of a text, scored on its words after disguises are undone.

The evidence is which words and word beginnings occur. Counts over all
labelled texts select those that mark toxic texts; a logistic regression on
a bounded sample weighs them against each other, so that words which only
travel with a much-copied toxic text gain little.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.corpus import python_ready, text_of
from tidemart.llm.deobfuscate import LEET, CharacterModel, count_characters, is_disguised, spaced_words

#: Labelled texts on which the weights are fitted; the selection of words counts every labelled text.
SAMPLE_ROWS = 20_000
BEGINNINGS = (4, 5, 6)
MIN_TEXTS = 3

#: Words in at least this share of the labelled texts help to tell where spaced-out words begin and end.
COMMON = 1e-4
TOXIC = 0.7

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…–—¿¡"
#: Punctuation that stands for no letter, and the punctuation that often just follows or encloses a word.
_PLAIN_EDGES = "".join(c for c in _EDGES if c not in LEET)
_CLOSING_EDGES = "".join(c for c in _EDGES if c not in "@$")
#: Words whose features are remembered, the last ones used.
_CACHED_WORDS = 100_000


def _features_of_word(characters: CharacterModel, wanted: dict[str, int] | None, whole: str) -> tuple:
    """Features of a word without the plain punctuation around it; numbers if the wanted ones are given."""
    word = whole.strip(_EDGES)
    # A sign at the edge may be a letter or punctuation.
    readings = {whole} if whole.isalpha() else {word, whole, whole.rstrip(_CLOSING_EDGES), whole.strip(_CLOSING_EDGES)}
    forms = {word, *(characters.restore(r) for r in readings if is_disguised(r))}
    found = {f[:n] + "*" for f in forms for n in BEGINNINGS if len(f) >= n} | {f for f in forms if f}
    return tuple(found if wanted is None else (wanted[f] for f in found if f in wanted))


class Features:
    """Words and word beginnings of a text, remembering what each word gives, whatever punctuation encloses it."""

    def __init__(self, characters: CharacterModel, wanted: dict[str, int] | None = None, words: dict[str, float] | None = None) -> None:
        self._characters, self._words = characters, words or {}
        # The cache holds no reference to this object, so both are freed together at once.
        self._of_word = lru_cache(_CACHED_WORDS)(partial(_features_of_word, characters, wanted))

    def of(self, text: str) -> set:
        """Distinct features of a text; numbers if the wanted ones were given."""
        words = {w.strip(_PLAIN_EDGES) for w in {*text.lower().split(), *spaced_words(text, self._characters, self._words)}}
        return set().union(*map(self._of_word, words))


def _select(labelled: DataFrame, characters: CharacterModel) -> tuple[list[str], dict[str, float]]:
    """Features of at least ``MIN_TEXTS`` toxic texts that are more often toxic than not.

    Also the log-probabilities of the words among them and of common words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(characters)
        for batch in batches:
            for start in range(0, len(batch), 500):
                seen = Counter(), Counter()
                for text, toxic in zip(batch["_text"].iloc[start:start + 500], batch["_toxic"].iloc[start:start + 500], strict=True):
                    seen[int(toxic)].update(features.of(text))
                found = list(seen[0].keys() | seen[1].keys())
                yield pd.DataFrame({"feature": found, "clean": [seen[0].get(f, 0) for f in found], "toxic": [seen[1].get(f, 0) for f in found]})

    counts = (labelled.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    marked = (F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") > F.col("clean"))
    common = F.col("feature").rlike(r"^\p{L}+$") & (F.col("toxic") + F.col("clean") >= F.lit(max(MIN_TEXTS, COMMON * labelled.count())))
    rows = counts.withColumn("marked", marked).where(F.col("marked") | common).orderBy("feature").collect()
    texts = {r["feature"]: r["clean"] + r["toxic"] for r in rows if r["feature"].isalpha()}
    total = sum(texts.values())
    return [r["feature"] for r in rows if r["marked"]], {w: float(np.log(n / total)) for w, n in texts.items()}


def _regress(rows: list[list[int]], labels: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression with a small quadratic penalty, by gradient steps scaled for each weight."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.fromiter((c for r in rows for c in r), dtype=np.int64, count=len(row))
    weights, bias = np.zeros(width), 0.0
    past, past_bias = np.full(width, 1e-6), 1e-6
    for _ in range(800):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[column], len(rows)), -30, 30))) - labels
        slope = np.bincount(column, error[row], width) + 0.002 * weights
        past += slope ** 2
        past_bias += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(past)
        bias -= 0.5 * error.sum() / np.sqrt(past_bias)
    return weights, float(bias)


class ToxicityModel:
    """Weights of the selected features, with the character model that undoes disguises."""

    def __init__(self, characters: CharacterModel, features: list[str], words: dict[str, float], weights: np.ndarray, bias: float) -> None:
        self.characters, self.words, self.weights, self.bias = characters, words, weights, bias
        self.numbers = {f: i for i, f in enumerate(features)}

    def scores(self, texts: list[str]) -> list[float]:
        features = Features(self.characters, self.numbers, self.words)
        return [float(1 / (1 + np.exp(-(self.bias + self.weights[list(features.of(t))].sum())))) for t in texts]


def fit(texts: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        toxic_col: str = "toxic") -> ToxicityModel:
    """Learn characters from all ``texts`` and toxicity from the rows of ``labelled`` with a label of 0 or 1.

    Without labelled rows every text scores one half.
    """
    characters = count_characters(python_ready(texts), text_col)
    train = labelled.where(F.col(toxic_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), text_of(text_col).alias("_text"), F.col(toxic_col).cast("int").alias("_toxic"))
    names, words = _select(train.select("_text", "_toxic"), characters)
    numbers = {f: i for i, f in enumerate(names)}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(characters, numbers, words)
        for batch in batches:
            yield pd.DataFrame({"found": [sorted(features.of(t)) for t in batch["_text"]], "toxic": batch["_toxic"]})

    chosen = train.select("_id", F.xxhash64("_id").alias("_order")).orderBy("_order", "_id").limit(SAMPLE_ROWS)
    sample = train.join(F.broadcast(chosen.select("_id").distinct()), "_id", "left_semi")
    found = sample.select("_text", "_toxic").mapInPandas(rows, "found array<int>, toxic int").collect()
    weights, bias = _regress([r["found"] for r in found], np.array([r["toxic"] for r in found], dtype=float), len(names))
    return ToxicityModel(characters, names, words, weights, bias)


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that the text is toxic; null counts as empty."""
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").to_list()), dtype=float)

    return F.pandas_udf(scores, "double")(text)


def with_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", result: str = "toxicity") -> DataFrame:
    """``docs`` with the score as one more column."""
    return python_ready(docs).withColumn(result, score(model, text_of(text_col)))
