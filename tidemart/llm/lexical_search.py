"""The documents that match an item's words best, found without scoring them all.

Every word of the items has a list of the documents holding it, by falling
impact: what the word adds to a document's score. A search reads the lists
from the top, and each document it meets is scored at once by direct access
to its entries in all lists. Those entries count as seen too, so the unbroken
run of seen places at the head of a list is often longer than what was read.
No other document can beat the sum of the impacts where these runs end, and
the search stops when that sum falls strictly below the k-th best score.

Texts are read once to count words; afterwards each task searches the
documents it holds, and the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemart.llm.corpus import Scratch, python_ready, stored, text_of, word_lists

#: Items searched with one reading of the texts have at most so many characters, or are a single one.
BLOCK_CHARS = 20_000_000
#: A task indexes documents until they have so many entries in the lists, and then searches them.
INDEX_ENTRIES = 2_000_000
#: Places read from each list before the first look at the threshold; doubled each time.
FIRST_STEP = 32

_SEPARATED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_COUNTS = "id long, n_terms long, terms array<int>, times array<int>"


def words(text: bytes) -> Iterator[list[bytes]]:
    """Runs of ASCII letters, digits and any non-ASCII characters, A-Z in lower case; long texts in pieces."""
    return word_lists(text.translate(_SEPARATED))


def _count_words(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, number of words, known words, how often each occurs) for every document."""
    arrow = to_arrow_schema(T.StructType.fromDDL(_COUNTS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, ends, terms, times = [], [0], [], []
            for text in batch.column("text"):
                found, total = Counter(), 0
                for part in words(text.as_py()):
                    found.update(map(numbers.get, part))
                    total += len(part)
                found.pop(None, None)
                totals.append(total)
                terms.extend(found.keys())
                times.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), *lists], schema=arrow)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).cast("binary").alias("text"))
    return python_ready(narrow).mapInArrow(count, _COUNTS)


class ImpactLists:
    """The lists of some documents, reachable by place and by document."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        """``sizes`` holds the entries per document; ``terms`` and ``impacts`` list them document by document."""
        self.sizes, self.firsts = sizes, np.cumsum(sizes) - sizes
        self.terms, self.impacts = terms, impacts
        by_place = np.lexsort((-impacts, terms))
        self.place = np.empty(len(terms), np.int64)
        self.place[by_place] = np.arange(len(terms))
        self.document = np.repeat(np.arange(len(sizes)), sizes)[by_place]
        self.falling = impacts[by_place]
        self.starts = np.searchsorted(terms[by_place], np.arange(n_terms + 1))

    def _entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of the documents, and which of the documents each belongs to."""
        sizes = self.sizes[documents]
        owner = np.repeat(np.arange(len(documents)), sizes)
        return np.arange(len(owner)) + np.repeat(self.firsts[documents] - (np.cumsum(sizes) - sizes), sizes), owner

    def search(self, weights: np.ndarray, best: Best) -> None:
        """Add the documents that belong to the best ones; ``weights`` has one number for each term, mostly 0."""
        lists = [(self.starts[t], self.starts[t + 1], weights[t]) for t in np.flatnonzero(weights) if self.starts[t] < self.starts[t + 1]]
        heads = [start for start, _, _ in lists]
        seen, met, step = np.zeros(len(self.place), bool), np.zeros(len(self.sizes), bool), FIRST_STEP
        while lists:
            read = np.unique(np.concatenate([self.document[h:min(h + step, end)] for h, (_, end, _) in zip(heads, lists, strict=True)]))
            new = read[~met[read]]
            met[new] = True
            entries, owner = self._entries(new)
            weight = weights[self.terms[entries]]
            scores = np.zeros(len(new), np.int64)
            np.add.at(scores, owner, weight * self.impacts[entries])
            seen[self.place[entries[weight > 0]]] = True
            best.add(scores, new)
            threshold = 0
            for i, (_, end, w) in enumerate(lists):
                rest = seen[heads[i]:end]
                gap = int(rest.argmin()) if len(rest) else 0
                heads[i] = end if not len(rest) or rest[gap] else heads[i] + gap
                threshold += int(w * self.falling[heads[i]]) if heads[i] < end else 0
            if threshold < max(best.least, 1):
                return
            step *= 2


class Best:
    """The k best documents of one item: highest score, then smallest id; rows without an id come last."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 0
        self.scores, self.ids, self.known = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def within(self, ids: np.ndarray, known: np.ndarray) -> Best:
        """The documents added next are places in these arrays."""
        self._ids, self._known = ids, known
        return self

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        good = scores >= max(self.least, 1)
        scores = np.concatenate([self.scores, scores[good]])
        ids, known = np.concatenate([self.ids, self._ids[documents[good]]]), np.concatenate([self.known, self._known[documents[good]]])
        order = np.lexsort((ids, ~known, -scores))[:self.k]
        self.scores, self.ids, self.known = scores[order], ids[order], known[order]
        self.least = int(self.scores[-1]) if len(order) == self.k else 0


def _search_block(docs: DataFrame, items: list[tuple], k: int, id_col: str, text_col: str, item_type: T.StructField) -> DataFrame:
    """The best documents for items that fit in memory together."""
    asked = [Counter(w for part in words((text or "").encode()) for w in part) for _, text in items]
    numbers = {w: i for i, w in enumerate(sorted(set().union(*asked)))}
    scratch = Scratch(docs.sparkSession)
    counts = scratch.stored(_count_words(docs, numbers, id_col, text_col), "word-counts")
    n_docs, length = counts.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = dict(map(tuple, counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holders.items()}
    queries = [[(numbers[w], weight[numbers[w]] * times) for w, times in words_of.items() if numbers[w] in weight] for words_of in asked]
    names = [name for name, _ in items]
    schema = T.StructType([item_type, *T.StructType.fromDDL("_item int, _id long, score long")])
    arrow = to_arrow_schema(schema)
    # Long documents count for less: 100 at the mean length, a quarter of it in proportion to the length.
    norm = F.expr(f"cast(75 + (cast(25 * n_terms as decimal(38, 0)) * {n_docs}) div {max(length, 1)} as long)")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for group in _grouped(batches):
            ids, known = group["id"].fill_null(0).to_numpy(), group["id"].is_valid().to_numpy()
            sizes = group["terms"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
            terms, times = (group[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            impacts = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(group["norm"].to_numpy(), sizes))
            lists = ImpactLists(sizes, terms, impacts, len(numbers))
            for query, found in zip(queries, best, strict=True):
                weights = np.zeros(len(numbers), np.int64)
                for t, w in query:
                    weights[t] = w
                lists.search(weights, found.within(ids, known))
        rows = [{item_type.name: names[i], "_item": i, "_id": int(d) if ok else None, "score": int(s)}
                for i, found in enumerate(best) for s, d, ok in zip(found.scores, found.ids, found.known, strict=True)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)

    found = counts.where("size(terms) > 0").select("id", norm.alias("norm"), "terms", "times").mapInArrow(search, schema)
    rank = F.row_number().over(W.partitionBy("_item").orderBy(F.col("score").desc(), F.col("_id").asc_nulls_last()))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        item_type.name, "rank", F.col("_id").alias(id_col), "score")
    result = stored(ranked, "search-results")
    scratch.clear()
    return result


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive batches joined until they have ``INDEX_ENTRIES`` entries."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= INDEX_ENTRIES:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` best documents of every item with a score above 0.

    A score adds up, for each word of the item (repeats included), how rare
    the word is times how often the document has it, less for long
    documents. All of it is whole numbers, so equal texts score the same;
    equal scores go by id. Null texts have no words. Documents without an id
    rank last among equal scores, rows that share an id rank each by itself,
    and so do items that share one.
    """
    item_type = T.StructField(item_col, items.schema[item_col].dataType)
    results, block, size = [], [], 0
    for row in items.select(F.col(item_col), text_of(item_text_col)).toLocalIterator():
        if block and size + len(row[1]) > BLOCK_CHARS:
            results.append(_search_block(docs, block, k, id_col, text_col, item_type))
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    results.append(_search_block(docs, block, k, id_col, text_col, item_type))
    return reduce(DataFrame.unionByName, results)
