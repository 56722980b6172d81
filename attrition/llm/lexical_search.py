"""Ranking all documents for each of many search items, without an index of the documents.

The terms of all items form one Aho-Corasick automaton, which reads every
document once and reports each term where it occurs. A space guards both ends
of a term, so that it matches whole terms only. Per document this leaves the
items' terms with their counts; from those come the terms' weights and then the
scores, which the automaton's outputs carry over to the items that hold the term.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased. In UTF-8 that is a property of single bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.ranking import first_per_group
from attrition.llm.storage import save

ITEM_BYTES_PER_BLOCK = 8 << 20
SCORES_AT_ONCE = 1 << 21
# BM25 with k1 = 1.2 and b = 0.25, in integers.
LENGTH_PERCENT = 25
SATURATION = 12

_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return text.translate(_TERM_BYTES).split()


def guarded(text: bytes) -> str:
    """A UTF-8 text's terms between spaces, one character a byte."""
    return f" {text.translate(_TERM_BYTES).decode('latin-1')} "


@dataclass
class ItemBlock:
    """Some of the items, and all their terms."""

    ids: list
    texts: list[bytes]

    @cached_property
    def terms(self) -> list[bytes]:
        return sorted({term for text in self.texts for term in terms_of(text)})

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Made where it is first used, so that it never travels with the items."""
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(guarded(term), i)
        found.make_automaton()
        return found

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and repeats for each term: where a term's part begins (one more at the end), items, repeats."""
        place = {term: i for i, term in enumerate(self.terms)}
        found = [
            (place[term], item, repeats)
            for item, text in enumerate(self.texts)
            for term, repeats in Counter(terms_of(text)).items()
        ]
        terms, items, repeats = np.array(sorted(found), np.int64).reshape(-1, 3).T
        return np.searchsorted(terms, np.arange(len(self.terms) + 1)), items, repeats


def _blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """All items in blocks of about ITEM_BYTES_PER_BLOCK, which bounds what is broadcast."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n = -(-size // ITEM_BYTES_PER_BLOCK)
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        yield ItemBlock([r[0] for r in rows], [r[1].encode() for r in rows])


def count_terms(docs: DataFrame, block) -> DataFrame:
    """Per document its number of terms, and those of the broadcast block that it holds with their counts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            find = block.value.automaton.iter
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                text = text.as_py() or b""
                found = Counter([term for _, term in find(guarded(text))])
                sizes.append(len(terms_of(text)))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, _COUNTS)


class BestDocuments:
    """The ``k`` highest-scoring documents of every item so far, equal scores by doc_id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.rows = np.empty((3, 0), np.int64)  # item, doc_id, score
        self.least = np.ones(n_items, np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        docs, items = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, [items, doc_ids[docs], scores[docs, items]]], 1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self.rows = rows[:, place < self.k]
        full = rows[:, place == self.k - 1]
        self.least[full[0]] = full[2]


def _scores(block: ItemBlock, weights: np.ndarray, lengths: np.ndarray, held: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Score of each document (row) for each item (column); ``held`` is the number of terms per document."""
    begins, items, repeats = block.postings
    docs = np.repeat(np.arange(len(held)), held)
    values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * lengths[docs]))
    n = begins[terms + 1] - begins[terms]
    at = np.repeat(begins[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
    scores = np.zeros(len(held) * len(block.ids), np.int64)
    np.add.at(scores, np.repeat(docs, n) * len(block.ids) + items[at], np.repeat(values, n) * repeats[at])
    return scores.reshape(len(held), len(block.ids))


def _search_block(docs: DataFrame, items: ItemBlock, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    block = context.broadcast(items)
    found = save(count_terms(docs, block), "term-counts")
    n_docs, n_terms = found.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(items.terms), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        best = BestDocuments(len(items.ids), k)
        step = max(1, SCORES_AT_ONCE // len(items.ids))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                doc_ids, sizes, terms, counts = batch.slice(first, step).columns
                # Python's integers, as the product may pass 64 bits.
                lengths = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes.to_numpy().astype(object) * n_docs // n_terms
                held = np.diff(terms.offsets.to_numpy())
                best.add(
                    doc_ids.to_numpy(),
                    _scores(items, weights, lengths.astype(np.int64), held, terms.flatten().to_numpy(), counts.flatten().to_numpy()),
                )
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.rows], names=["item", "doc_id", "score"])

    scored = found.where("size(terms) > 0 and doc_id is not null").mapInArrow(score, "item long, doc_id long, score long")
    ranked = first_per_group(scored, "item", [F.desc("score"), F.asc("doc_id")], k)
    names = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long"))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Only scores above 0
    count, and equal ones rank by doc_id. A null text has no terms, and documents
    without a doc_id count for the terms' weights but are never listed. A repeated
    item is searched for each time; repeated documents are ranked one by one.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        if block.terms:
            found = found.unionByName(_search_block(docs, block, k))
    return found
