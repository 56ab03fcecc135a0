"""The highest-scoring documents of each query by the words they share (Best Position Algorithm).

Documents are indexed once: how often each holds the words that any query uses.
The index is searched in blocks of documents.  A block keeps, for each word, its
documents by falling impact, and reads the lists of a query side by side.  Each
document that appears is looked up in the query's other lists at once, which also
tells its positions there.  Up to its best position, every entry of a list has been
seen; no unseen document can score more than the impacts at these positions add up
to.  A block is done when its k-th score is above that sum.  The highest of all blocks
are the result.

Weights and scores are whole numbers, so every machine ranks alike.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpointed

#: On UTF-8 bytes: letters A-Z become small, ASCII other than letters and digits becomes a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of query text that are looked for in one pass over the documents.
QUERY_BYTES = 4_000_000


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in lower case as far as A-Z go."""
    return text.translate(FOLD).split()


def impact(weight: np.ndarray, times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a word adds to the score of a document that holds it some ``times``."""
    return weight * (1_000_000_000 * times // (1000 * times + 8 * damping))


def count_words(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with words: id, length in words, and numbers and counts of those in ``vocabulary``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text in pdf.pop("text"):
                found = Counter(words(text))
                known = found.keys() & vocabulary.keys()
                rows.append((found.total(), [vocabulary[w] for w in known], [found[w] for w in known]))
            yield pdf.assign(**dict(zip(["length", "words", "times"], map(list, zip(*rows)))))

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInPandas(count, f"id {kind}, length long, words array<int>, times array<int>").where("length > 0")


class Lists:
    """The impact lists of one block; documents are numbered in the order that breaks ties."""

    def __init__(self, owner: np.ndarray, word: np.ndarray, value: np.ndarray, size: int):
        order = np.lexsort((owner, -value, word))
        self.owner, self.value, self.size = owner[order], value[order], size
        self.borders = np.searchsorted(word[order], np.arange(word.max(initial=-1) + 2))

    def of(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        if word + 1 >= len(self.borders):
            return self.owner[:0], self.value[:0]
        part = slice(self.borders[word], self.borders[word + 1])
        return self.owner[part], self.value[part]


def best_documents(lists: Lists, query: Iterable[int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``k`` highest documents, equal scores by number; scores of zero are left out."""
    held = [(owner, value) for owner, value in map(lists.of, query) if len(owner) and value[0] > 0]
    if not held:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Direct access: each document's impact and position in every list.
    value = np.zeros((len(held), lists.size), np.int64)
    place = np.full((len(held), lists.size), -1, np.int32)
    seen = [np.zeros(len(owner) + 1, bool) for owner, _ in held]  # one more entry, never seen, ends each
    for i, (owner, impacts) in enumerate(held):
        value[i, owner], place[i, owner] = impacts, np.arange(len(owner))
    met = np.zeros(lists.size, bool)
    best = [0] * len(held)
    top, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, step = 0, 64
    while True:
        new = np.unique(np.concatenate([owner[depth:depth + step] for owner, _ in held]))
        new = new[~met[new]]
        met[new] = True
        top, scores = np.append(top, new), np.append(scores, value[:, new].sum(axis=0))
        first = np.lexsort((top, -scores))[:k]
        top, scores = top[first], scores[first]
        depth, step = depth + step, 2 * step
        bound = 0
        for i, (owner, impacts) in enumerate(held):
            at = place[i, new]
            seen[i][at[at >= 0]] = True
            best[i] += int(np.argmin(seen[i][best[i]:]))
            if best[i] < len(owner):
                bound += int(impacts[best[i] - 1])
        if not bound or len(top) == k and bound < scores[-1]:
            return top[scores > 0], scores[scores > 0]


def search_blocks(index: DataFrame, queries: list[list[int]], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` highest documents of each query in each block of the index: query, id, score.

    A block is an Arrow batch; it takes 12 bytes for each of its documents and each word of a query.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches if queries else ():
            damping = np.array([10 + 90 * int(n) * documents // length for n in pdf["length"]], np.int64)
            owner = np.repeat(np.arange(len(pdf)), pdf["words"].map(len))
            word, times = (np.concatenate(pdf[c].to_list()).astype(np.int64) for c in ("words", "times"))
            lists = Lists(owner, word, impact(weights[word], times, damping[owner]), len(pdf))
            found = [best_documents(lists, query, k) for query in queries]
            yield pd.DataFrame({"query": np.repeat(np.arange(len(found)), [len(top) for top, _ in found]),
                                "id": pdf["id"].take(np.concatenate([top for top, _ in found])).to_numpy(),
                                "score": np.concatenate([scores for _, scores in found])})

    kind = index.schema["id"].dataType.simpleString()
    return index.hint("rebalance").sortWithinPartitions("id").mapInPandas(search, f"query long, id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: the query's id, rank (from 1), the document's id, score.

    A word weighs more the fewer documents hold it, adds more the more often a
    document holds it, and less in long documents.  Equal scores go by ascending
    id, null first.  Null or empty texts match nothing.  Repeated documents each
    take a rank; repeated rows of ``queries`` count once.  Queries are read in
    parts of bounded size, each of which is looked for in all documents.
    """
    asked = queries.select(F.col(query_col).alias("id"), F.col(query_text_col).alias("text")).where("text is not null").distinct()
    kind = queries.schema[query_col].dataType.simpleString()
    results, part, size = [], [], 0
    for row in asked.toLocalIterator():
        part.append((row["id"], words(row["text"].encode())))
        size += len(row["text"])
        if size > QUERY_BYTES:
            results.append(_search_part(docs, part, kind, k, id_col, text_col))
            part, size = [], 0
    if part or not results:
        results.append(_search_part(docs, part, kind, k, id_col, text_col))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _search_part(docs: DataFrame, queries: list[tuple], kind: str, k: int, id_col: str, text_col: str) -> DataFrame:
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, text in queries for w in text}))}
    index = checkpointed(count_words(docs, vocabulary, id_col, text_col))
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = {r["word"]: r["count"] for r in index.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))],
                       np.int64)
    numbers = [sorted({vocabulary[w] for w in text}) for _, text in queries]
    found = search_blocks(index, numbers, weights, documents, length, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    ranked = found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(queries)], f"number long, name {kind}")
    return ranked.join(F.broadcast(names), F.col("query") == F.col("number")).select("name", "rank", "id", "score")
