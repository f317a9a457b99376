"""Language of a text by the nearest of several centroids per language.

A text becomes a vector of hashed character trigrams, weighted by TF-IDF
and scaled to length one. Each language is described by a few centroids,
found by clustering a sample of its labelled texts; the closest centroid by
cosine names the language. A text further from its centroid than nearly all
texts of the sample by a wide margin is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemart.llm.corpus import python_ready, text_of

DIMENSIONS = 4096

#: Labelled texts per language that are clustered into centroids; document frequencies count every labelled text.
SAMPLE_ROWS = 1000
CENTROIDS = 4

#: A text is rejected below this share of the similarity that all but a few texts of the sample reach; those few
#: may be labelled wrongly or hold no prose.
REJECT_SHARE = 0.35
FEW = 0.01

#: A text of fewer trigrams is less similar to any centroid, by the square root of their number; so is its limit.
FULL_TRIGRAMS = 200

UNKNOWN = "und"
_PIECE = 1 << 19
_TEXTS = 64

# Letters keep their byte, all others become a space.
_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def trigram_counts(texts: Sequence[str]) -> np.ndarray:
    """One row of hashed trigram counts for each text."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i, text in enumerate(texts):
        for start in range(0, len(text), _PIECE):
            data = _LETTER[np.frombuffer((" " + text[start:start + _PIECE + 2].lower() + " ").encode("utf-8", "replace"), np.uint8)]
            code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])
            code = code[code != 0x202020] * np.uint32(0x9E3779B1) >> np.uint32(20)
            out[i] += np.bincount(code, minlength=DIMENSIONS)
    return out


def _batched(texts: Sequence[str]) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(texts), _TEXTS):
        part = slice(start, start + _TEXTS)
        yield part, trigram_counts(texts[part])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Centroids (one row each), the language and the usual least similarity of each, and the trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the closest centroid, cosine) for each row of counts."""
        cosine = _unit(counts * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means started from texts far from each other."""
    centers = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    for _ in range(count - 1):
        centers.append(vectors[(vectors @ np.array(centers).T).max(axis=1).argmin()])
    found = np.array(centers)
    for _ in range(15):
        own = (vectors @ found.T).argmax(axis=1)
        found = _unit(np.array([vectors[own == c].mean(axis=0) if (own == c).any() else found[c] for c in range(count)]))
    return found


def _document_frequency(train: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each trigram occurs, and the number of texts (as one more entry)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            seen[-1] += len(batch)
            for _, counts in _batched(batch["_text"].to_list()):
                seen[:-1] += (counts > 0).sum(axis=0)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": found, "n": seen[found]})

    total = np.zeros(DIMENSIONS + 1)
    for r in train.select("_text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        total[r["gram"]] = r["n"]
    return total[:-1], int(total[-1])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a language and a text with letters.

    The sample of each language holds the rows with the smallest hash of
    their id. Without any such row the model knows no language.
    """
    train = python_ready(labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")))
    frequency, texts = _document_frequency(train)
    idf = np.log((1 + texts) / (1 + frequency)).astype(np.float32) + np.float32(0.1)
    order = W.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    # Only rows with a small hash are ranked: four times the sample, in expectation.
    share = train.groupBy("_lang").agg((F.lit(4.0 * sample_rows) / F.count(F.lit(1))).alias("_share"))
    small = train.join(F.broadcast(share), "_lang").where(F.expr("cast(xxhash64(_id) as double) / 18446744073709551616D + 0.5D <= _share"))
    chosen = small.select("_id", "_lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample_rows)
    # At most sample_rows ids for each language.
    sample = train.join(F.broadcast(chosen.select("_id").distinct()), "_id", "left_semi")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, counts in _batched(batch["_text"].to_list()):
                rows = _unit(counts * idf).astype("<f4")
                yield pd.DataFrame({"lang": batch["_lang"].iloc[part], "vector": [r.tobytes() for r in rows]})

    def clusters(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.array([np.frombuffer(v, "<f4") for v in pdf["vector"]])
        found = _cluster(rows, min(centroids, len(rows)))
        nearest = np.quantile((rows @ found.T).max(axis=1), FEW)
        return pd.DataFrame({"lang": pdf["lang"].iloc[0], "centroid": [c.astype("<f4").tobytes() for c in found], "least": float(nearest)})

    rows = sorted(sample.mapInPandas(vectors, "lang string, vector binary").groupBy("lang")
                  .applyInPandas(clusters, "lang string, centroid binary, least double").collect())
    return LanguageModel([r["lang"] for r in rows],
                         np.array([np.frombuffer(r["centroid"], "<f4") for r in rows]).reshape(len(rows), DIMENSIONS),
                         np.array([r["least"] for r in rows]), idf)


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine to the closest centroid) and ``rejected`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.
    """
    def label(texts: pd.Series) -> pd.DataFrame:
        known = texts.fillna("").to_list()
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(known)))
        usable = [i for i, t in enumerate(known) if model.languages and has_letter(t)]
        for part, counts in _batched([known[i] for i in usable]):
            best, cosine = model.nearest(counts)
            rows = usable[part]
            out.loc[rows, "lang_pred"] = [model.languages[b] for b in best]
            out.loc[rows, "score"] = cosine.astype(float)
            length = np.minimum(np.sqrt(counts.sum(axis=1) / FULL_TRIGRAMS), 1)
            out.loc[rows, "rejected"] = cosine < REJECT_SHARE * length * model.least[best]
        return out

    return F.pandas_udf(label, "lang_pred string, score double, rejected boolean")(text)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", result: str = "language") -> DataFrame:
    """``docs`` with the struct of ``predict`` as one more column."""
    return python_ready(docs).withColumn(result, predict(model, text_of(text_col)))
