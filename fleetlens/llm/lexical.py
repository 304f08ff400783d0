"""Ranked lexical search of many items at once, with two trees.

Documents and items are sparse vectors over the items' terms: a document holds
what each term adds for it, an item how much it asks for the term.  A score is
their inner product.  Both sides stand in trees of like rows whose nodes keep the
greatest value of each term below them, so the product of two nodes bounds every
score between their rows.  Where that bound is below the weakest k-th best score
of the node's items, all its pairs are skipped at once.  Nothing is approximated.

Tasks search blocks of documents.  They begin with the k-th best scores that a
share of the documents already reaches, so they skip most pairs from the start.
Items are taken in batches of bounded size, whatever their number.

A term weighs more the fewer documents have it; its further occurrences in one
document add less and less, and all of them count for less in long documents.  All
numbers are integers, so results do not depend on the order of sums.

Texts that are null or have no term are neither found nor counted.  Ties go to the
smaller id.  Documents without an id count in the statistics but are not found; repeated
rows are found separately, and each row of a repeated item gets its own results.
An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import session, stored
from .words import word_lists


def term_counts(text: str | None) -> Counter:
    out: Counter = Counter()
    for words in word_lists(text):
        out.update(words)
    return out


class Rows:
    """Sparse rows: the terms and values of all rows one after the other."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.sizes, self.terms, self.values = sizes, terms, values
        self.begins = np.concatenate([[0], np.cumsum(sizes)])

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.sizes[rows]
        at = np.repeat(self.begins[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return Rows(sizes, self.terms[at], self.values[at])

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.sizes)


class Node:
    """Rows ``numbers``, with the greatest value of each term among them.  Inner
    nodes have two ``parts``; leaves keep their ``rows``."""

    def __init__(self, rows: Rows, numbers: np.ndarray, weight: np.ndarray, leaf: int):
        self.numbers, self.rows, self.parts = numbers, None, ()
        top = np.zeros(len(weight), np.int64)
        np.maximum.at(top, rows.terms, rows.values)
        self.terms = np.flatnonzero(top)
        self.top = top[self.terms]
        if len(rows) <= leaf:
            self.rows = rows
        else:
            self.parts = tuple(Node(rows.take(half), numbers[half], weight, leaf) for half in self.halves(rows, weight))

    @staticmethod
    def halves(rows: Rows, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows with and without the weightiest term that cuts them about evenly."""
        n, every = len(rows), np.arange(len(rows))
        having = np.bincount(rows.terms, minlength=len(weight))
        fewer = np.minimum(having, n - having)
        term = int(np.argmax(np.where(fewer * 8 >= n, fewer * (weight + 1), 0)))
        if fewer[term] * 8 < n:
            return every[:n // 2], every[n // 2:]
        has = np.zeros(n, bool)
        has[rows.owners()[rows.terms == term]] = True
        return every[has], every[~has]


class Search:
    """The k best documents of each item.  ``floor`` is what a further document
    must score to be among them."""

    def __init__(self, items: Node, k: int, floor: np.ndarray, width: int):
        self.items, self.k, self.floor = items, k, floor.copy()
        self.ids = [np.zeros(0, np.int64)] * len(floor)
        self.scores = list(self.ids)
        self.dense = np.zeros(width, np.int64)

    def bounds(self, item: Node, docs: tuple[Node, ...]) -> list[int]:
        self.dense[item.terms] = item.top
        out = [int(self.dense[d.terms] @ d.top) for d in docs]
        self.dense[item.terms] = 0
        return out

    def visit(self, item: Node, doc: Node, ids: np.ndarray) -> None:
        """All pairs below two nodes whose bound may still reach a result."""
        if doc.parts and (not item.parts or len(doc.numbers) > 8 * len(item.numbers)):
            pairs = [(b, item, d) for b, d in zip(self.bounds(item, doc.parts), doc.parts, strict=True)]
        elif item.parts:
            pairs = [(*self.bounds(i, (doc,)), i, doc) for i in item.parts]
        else:
            return self.score(item, doc, ids)
        for bound, i, d in sorted(pairs, key=lambda p: -p[0]):  # the most promising first, to raise the floor
            if bound >= self.floor[i.numbers].min():
                self.visit(i, d, ids)
        return None

    def score(self, item: Node, doc: Node, ids: np.ndarray) -> None:
        """Every document of a leaf for every item of a leaf."""
        owners = doc.rows.owners()
        for number, row in zip(item.numbers.tolist(), range(len(item.rows)), strict=True):
            span = slice(item.rows.begins[row], item.rows.begins[row + 1])
            self.dense[item.rows.terms[span]] = item.rows.values[span]
            scores = np.zeros(len(doc.rows), np.int64)
            np.add.at(scores, owners, self.dense[doc.rows.terms] * doc.rows.values)
            self.dense[item.rows.terms[span]] = 0
            good = np.flatnonzero(scores >= self.floor[number])
            if len(good):
                self.keep(number, ids[doc.numbers[good]], scores[good])

    def keep(self, number: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[number], ids]), np.concatenate([self.scores[number], scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids[number], self.scores[number] = ids[order], scores[order]
        if len(order) == self.k:
            self.floor[number] = max(self.floor[number], scores[order[-1]])


def _postings(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): the number of words, and which of ``terms`` a text has how often."""

    def run(batches):
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch["text"].to_pylist():
                words = term_counts(text)
                own = {terms[w]: n for w, n in words.items() if w in terms}
                sizes.append(words.total())
                numbers.append(list(own))
                counts.append(list(own.values()))
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                                  ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n long, terms array<int>, counts array<long>")


def _best(postings: DataFrame, items: Node, weight: np.ndarray, documents: int, words: int, k: int, floor: np.ndarray,
          leaf: int) -> DataFrame:
    """(item, id, score, rank): the k best of each item among ``postings``, if they reach its floor."""

    def run(batches):
        search = Search(items, k, floor, len(weight))
        for batch in batches:
            numbers, counts = batch["terms"], batch["counts"].flatten().to_numpy()
            sizes = np.diff(numbers.offsets.to_numpy())
            damp = np.array([12 * (75 + 25 * n * documents // words) for n in batch["n"].to_pylist()], np.int64)
            rows = Rows(sizes, numbers.flatten().to_numpy(), 1_000_000_000 * counts // (1000 * counts + np.repeat(damp, sizes)))
            block = Node(rows, np.arange(len(rows)), weight, leaf)
            search.visit(items, block, batch["id"].to_numpy())
        found = [len(x) for x in search.ids]
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(found)), found)), pa.array(np.concatenate(search.ids)), pa.array(np.concatenate(search.scores))],
                              ["item", "id", "score"])

    found = postings.select("id", "n", "terms", "counts").mapInArrow(run, "item long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_batch(docs: DataFrame, asked: list, k: int, leaf: int, id_col: str, text_col: str) -> DataFrame | None:
    """(item, id, score, rank) for a batch of item texts that fits one task."""
    counts = [term_counts(text) for text in asked]
    terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    if not terms:
        return None
    postings = stored(_postings(docs, terms, id_col, text_col).where("n > 0"), "postings")
    documents, words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(terms), np.int64)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[r.term] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)
    numbers = np.array([terms[t] for c in counts for t in c], np.int64)
    values = np.array([n for c in counts for n in c.values()], np.int64) * weight[numbers]
    items = Node(Rows(np.array([len(c) for c in counts]), numbers, values), np.arange(len(asked)), weight, leaf=8)
    able = postings.where("id is not null and size(terms) > 0")
    # What the k best of any share of the documents reach, the k best of all reach as well.
    floor = np.ones(len(asked), np.int64)
    some = able.where(F.pmod(F.xxhash64("id"), F.lit(32)) == 0)
    for r in _best(some, items, weight, documents, words, k, floor, leaf).where(F.col("rank") == k).collect():
        floor[r.item] = r.score
    return _best(able, items, weight, documents, words, k, floor, leaf)


def search(docs: DataFrame, items: DataFrame, k: int = 20, leaf: int = 32, batch_chars: int = 1 << 19, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the k best documents of every item whose score
    is above 0, with ranks from 1.  Ids of documents must be integers.  Items are
    searched in batches of about ``batch_chars`` characters."""
    spark = session(docs.sparkSession)
    asked = stored(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")), "items")
    asked = asked.withColumn("place", F.monotonically_increasing_id())
    chars = asked.agg(F.sum(F.char_length("text") + 1)).first()[0] or 0
    batches = max(1, math.ceil(chars / batch_chars))
    kind = asked.schema["item_id"].dataType
    out = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, id long, score long")
    for batch in range(batches):
        rows = asked.where(F.pmod(F.xxhash64("place"), F.lit(batches)) == batch).select("item_id", "text").collect()
        found = _search_batch(docs, [r.text for r in rows], k, leaf, id_col, text_col) if rows else None
        if found is not None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {kind.simpleString()}")
            out = out.unionByName(found.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return out
